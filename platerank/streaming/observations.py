"""Streaming jobs over flattened observations.

State is kept in a stored table that is committed with each micro-batch. This keeps processing in
the JVM, reuses the batch jobs' logic, and reduces a place's duplicate rows before any shuffle. The
table is hash-partitioned by place, and a micro-batch rewrites only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.changes.capture import (
    build_change_events,
    compare_observations,
    build_next_state,
)
from platerank.changes.observations import (
    get_latest_observations,
    sightings,
    parse_array_columns,
)
from platerank.sources.inputs import stream_input
from platerank.sources.schemas import CAPTURED_EVENTS, PLACES, STATE
from platerank.sources.scratch import cached, output_folder
from platerank.sources.store import PartitionedTable
from platerank.sources.tables import UpsertTable
from platerank.streaming.deliveries import process_available_batches

# Determines the layout of stored tables, so it must not change once one has been written.
_PARTITION_SQL = "pmod(xxhash64(place_id), 16)"

# Lineage of each stored row, so that a late row from an earlier run cannot overwrite it.
_SOURCE_COLUMNS = {"run_ts": "timestamp_ntz", "observation_id": "bigint"}


def filter_new_observations(observations: DataFrame, state: DataFrame) -> DataFrame:
    """Return observations of new places, or from runs later than the place's ``last_seen``."""
    return (
        sightings(observations)
        .join(state.select("place_id", "last_seen"), "place_id", "left")
        .filter("last_seen IS NULL OR run_ts > last_seen")
        .drop("last_seen")
    )


@job
def stream_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Capture inserts and updates as observations arrive in run order. State never expires."""
    state_table = PartitionedTable(
        spark, f"{output_folder(spark, out_dir)}/live_changes", STATE, _PARTITION_SQL
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if (prior_state := state_table.read_beside(batch_df)) is None:
            return
        new_observations = parse_array_columns(
            filter_new_observations(batch_df, prior_state)
        )
        with cached(
            compare_observations(new_observations, prior_state)
        ) as compared_df, state_table.commit(label) as folder:
            state_table.write_parts(build_next_state(compared_df), folder)
            build_change_events(compared_df).write.parquet(f"{folder}/events")

    # Process a backlog as one micro-batch: splitting it by file timestamp could break run order.
    process_available_batches(
        stream_input(spark, data_dir, "place_snapshots", max_bytes=None),
        state_table,
        process_batch,
    )
    return state_table.scan(
        [f"{folder}/events" for folder in state_table.committed()], CAPTURED_EVENTS
    )


@job
def stream_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert observations into a copy of the place table as they arrive, in any order.

    Places that were never observed stay in sync with the place table, including after a refresh.
    """
    path = f"{output_folder(spark, out_dir)}/live_restaurants"
    live_table = PartitionedTable(
        spark, path, {**PLACES, **_SOURCE_COLUMNS}, _PARTITION_SQL
    )
    base_table = UpsertTable(spark, data_dir, data_dir, "raw_restaurants")

    def merge_latest(target: DataFrame, source: DataFrame) -> DataFrame:
        return get_latest_observations(target.unionByName(source))

    if (version := base_table.number()) != live_table.notes().get("copied"):
        null_lineage_exprs = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in _SOURCE_COLUMNS.items()
        )
        live_table.merge(
            base_table.read().selectExpr("*", *null_lineage_exprs),
            lambda target, source: merge_latest(
                target.filter("run_ts IS NOT NULL"), source
            ),
            live_table.label(),
            {"copied": version},
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        live_table.merge(
            parse_array_columns(get_latest_observations(batch_df)), merge_latest, label
        )

    process_available_batches(
        stream_input(spark, data_dir, "place_snapshots"), live_table, process_batch
    )
    return live_table.read().drop(*_SOURCE_COLUMNS)
