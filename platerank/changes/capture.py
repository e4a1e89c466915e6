"""Change data capture: compare observations with the stored state and log the differences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.changes.images import TRACKED_STRUCT_SQL, fingerprint_sql, image_sql
from platerank.changes.observations import sightings, parse_array_columns
from platerank.functions.times import timestamp_sql
from platerank.operators.merge import upsert
from platerank.operators.ranking import first_per_key
from platerank.sources.runs import RunChecksums, find_changed_runs, parse_run_label
from platerank.sources.schemas import STATE, TRACKED_FIELDS, to_struct_type
from platerank.sources.scratch import cached, output_folder
from platerank.sources.tables import ChangeStore, read_table


def compare_observations(observations: DataFrame, state: DataFrame) -> DataFrame:
    """Union the state and observations, and compare each observation to its place's previous row.

    Processes any number of runs in one shuffle, with the same result as applying them in order.
    Compares values rather than hashes, so state from another writer can be used as is.
    Returns the changed rows and each place's latest row, as input to ``build_change_events`` and
    ``build_next_state``.
    """
    tracked = f"{TRACKED_STRUCT_SQL} AS tracked"
    combined = state.selectExpr(
        "place_id", "false AS observed", "last_seen AS seen_at", tracked
    ).union(observations.selectExpr("place_id", "true", "run_ts", tracked))
    window = "OVER (PARTITION BY place_id ORDER BY observed, seen_at)"
    return (
        combined.selectExpr(
            "*",
            f"lag(tracked) {window} AS previous",
            f"lead(observed) {window} IS NULL AS is_latest",
        )
        .selectExpr(
            "*",
            """CASE WHEN observed AND previous IS NULL THEN 'INSERT'
                    WHEN observed AND previous IS DISTINCT FROM tracked THEN 'UPDATE'
               END AS change_type""",
        )
        .filter("change_type IS NOT NULL OR is_latest")
    )


def build_change_events(comparison: DataFrame) -> DataFrame:
    """Build INSERT and UPDATE events. Ids depend only on place and run, so retries reuse them."""
    return comparison.filter("change_type IS NOT NULL").selectExpr(
        "md5(concat(CAST(seen_at AS string), '|', place_id)) AS event_id",
        "place_id",
        "change_type",
        f"{image_sql('previous')} AS old_value",
        f"{image_sql('tracked')} AS new_value",
        "seen_at AS detected_at",
        "previous.rating AS old_rating",
        "tracked.rating AS new_rating",
        "previous.review_count AS old_review_count",
        "tracked.review_count AS new_review_count",
    )


def build_next_state(comparison: DataFrame) -> DataFrame:
    """Build the state after applying the observations. Unobserved places keep their values."""
    return state_rows(
        comparison.filter("is_latest").selectExpr(
            "place_id", "tracked.*", "seen_at AS last_seen"
        )
    )


def state_rows(places: DataFrame) -> DataFrame:
    """Project tracked fields and ``last_seen`` to the state schema, recomputing the fingerprint."""
    return places.selectExpr(
        *(f"{fingerprint_sql()} AS hash" if name == "hash" else name for name in STATE)
    )


def compare_since_run(
    observations: DataFrame, store: ChangeStore, first_run: str
) -> DataFrame:
    """Run ``compare_observations`` from ``first_run`` onward, even if it was already captured.

    For late-arriving rows, the change log is used to roll the state back to that run. Later
    observations are then reconstructed from the log and the state and replayed, so changes
    captured from another feed in the meantime are not lost.
    """
    state = store.state()
    if first_run > store.label():
        return compare_observations(observations, state)

    image_schema = to_struct_type({field: STATE[field] for field in TRACKED_FIELDS})
    observation_columns = ["place_id", "run_ts", *TRACKED_FIELDS]

    def expand_images(events: DataFrame, side: str) -> DataFrame:
        fields_sql = f"inline(array(from_json({side}_value, '{image_schema}')))"
        return events.selectExpr(
            "place_id", "change_type", "detected_at AS run_ts", fields_sql
        )

    replay_events = store.captured_events(since=first_run)
    before_images = expand_images(
        first_per_key(replay_events, ["place_id"], "detected_at"), "old"
    )
    before_images = before_images.withColumnRenamed("run_ts", "last_seen")
    rolled_back_state = upsert(
        state.drop("hash"),
        before_images,
        ["place_id"],
        deleted="change_type = 'INSERT'",
    )

    state_observations = (
        state.filter(f"last_seen >= {timestamp_sql(parse_run_label(first_run))}")
        .join(store.seed_state, ["place_id", "last_seen"], "left_anti")
        .withColumnRenamed("last_seen", "run_ts")
    )
    combined = (
        observations.selectExpr(*observation_columns, "0 AS source")
        .union(state_observations.selectExpr(*observation_columns, "1"))
        .union(
            expand_images(replay_events, "new").selectExpr(*observation_columns, "2")
        )
    )
    return compare_observations(
        first_per_key(combined, ["place_id", "run_ts"], "source"), rolled_back_state
    )


def capture_changes(
    observations: DataFrame,
    store: ChangeStore,
    run_range: tuple[str, str],
    metadata: dict,
    on_events_written: Callable[[], None] = lambda: None,
) -> None:
    """Write the change events for ``run_range`` (inclusive) and the new state in one commit."""
    with cached(compare_since_run(observations, store, run_range[0])) as comparison:
        store.save(
            build_change_events(comparison),
            build_next_state(comparison),
            run_range,
            metadata,
            on_events_written,
        )


def find_pending_observations(
    observations: DataFrame, store: ChangeStore
) -> tuple[DataFrame, RunChecksums]:
    """Return deduplicated observations from the first changed run on, and changed-run checksums."""
    changed_runs = find_changed_runs(
        observations, "observation_id", store.notes().get("observations", {})
    )
    run_filter = (
        f"run_ts >= {timestamp_sql(parse_run_label(min(changed_runs)))}"
        if changed_runs
        else "false"
    )
    return parse_array_columns(sightings(observations.filter(run_filter))), changed_runs


def build_observation_metadata(store: ChangeStore, changed_runs: RunChecksums) -> dict:
    """Build commit metadata that adds ``changed_runs`` to the store's already processed runs."""
    return {"observations": store.notes().get("observations", {}) | changed_runs}


def capture_new_runs(observations: DataFrame, store: ChangeStore) -> None:
    """Capture changes from new runs and late-arriving rows. No-op if there are none."""
    pending, changed_runs = find_pending_observations(observations, store)
    if changed_runs:
        capture_changes(
            pending,
            store,
            (min(changed_runs), max(changed_runs)),
            build_observation_metadata(store, changed_runs),
        )


@job
def cdc_cycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Capture snapshot changes against the stored state and return the new events."""
    store = ChangeStore(spark, output_folder(spark, out_dir), seed_dir=data_dir)
    capture_new_runs(read_table(spark, data_dir, "place_snapshots"), store)
    return store.captured_events()


@job
def backfill_change_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the full change log from snapshots and initialize the state for weekly capture."""
    store = ChangeStore(spark, output_folder(spark, out_dir))
    capture_new_runs(read_table(spark, data_dir, "place_snapshots"), store)
    return store.captured_events()
