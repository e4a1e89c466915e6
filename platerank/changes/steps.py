"""Individual CDC steps as jobs, for previewing a capture before it is committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.changes.capture import (
    capture_new_runs,
    build_change_events,
    compare_since_run,
    find_pending_observations,
    state_rows,
)
from platerank.changes.images import NUMERIC_FIELD_PARSERS, get_image_value, parse_image
from platerank.changes.observations import (
    read_snapshot_observations,
    parse_array_columns,
)
from platerank.sources.schemas import ARRAY_FIELDS, CAPTURED_EVENTS
from platerank.sources.scratch import output_folder
from platerank.sources.store import empty_table
from platerank.sources.tables import ChangeStore, read_table


@job
def scan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the current CDC state with recomputed fingerprints; empty if there is none."""
    return state_rows(ChangeStore(spark, data_dir, seed_dir=data_dir).state())


@job
def json_to_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the parsed types and hours per place and run; malformed values become null."""
    return parse_array_columns(read_snapshot_observations(spark, data_dir)).select(
        "run_ts", "place_id", *ARRAY_FIELDS
    )


@job
def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the change events for new runs and late-arriving rows without writing anything."""
    store = ChangeStore(spark, data_dir, seed_dir=data_dir)
    pending, changed_runs = find_pending_observations(
        read_table(spark, data_dir, "place_snapshots"), store
    )
    if not changed_runs:
        return empty_table(spark, CAPTURED_EVENTS)
    return build_change_events(compare_since_run(pending, store, min(changed_runs)))


@job
def cdc_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the INSERT events for places that are not yet in the state."""
    return detect_changes(spark, data_dir).filter("change_type = 'INSERT'")


@job
def cdc_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the UPDATE events for places whose tracked fields changed."""
    return detect_changes(spark, data_dir).filter("change_type = 'UPDATE'")


@job
def change_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the before and after images of each change."""
    events = detect_changes(spark, data_dir)
    return events.select("place_id", "detected_at", "old_value", "new_value")


@job
def event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the event id that each change will be assigned."""
    return detect_changes(spark, data_dir).select("place_id", "detected_at", "event_id")


@job
def append_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Capture snapshot changes and return the full change log, including existing events."""
    store = ChangeStore(spark, output_folder(spark, out_dir), seed_dir=data_dir)
    capture_new_runs(read_table(spark, data_dir, "place_snapshots"), store)
    return store.events()


@job
def json_path_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the parse status and numeric fields of each event's before and after images."""
    return (
        read_table(spark, data_dir, "cdc_events")
        .selectExpr(
            "event_id", "stack(2, 'old', old_value, 'new', new_value) AS (side, text)"
        )
        .withColumn("image", parse_image("text", list(NUMERIC_FIELD_PARSERS)))
        .withColumns(
            {field: get_image_value("image", field) for field in NUMERIC_FIELD_PARSERS}
        )
        .selectExpr(
            "event_id", "side", "image IS NOT NULL AS readable", *NUMERIC_FIELD_PARSERS
        )
    )
