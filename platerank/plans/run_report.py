"""A standalone ingestion job that reports metrics for each run.

The report is incremental: each call computes metrics only for new runs, or for all runs from the
earliest one affected by late-arriving data. Report rows for earlier runs are left unchanged.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from platerank.catalog import job
from platerank.plans.loads import extract_photos
from platerank.plans.refresh import Warehouse
from platerank.sources.runs import filter_by_runs, run_label_sql
from platerank.sources.store import OverwriteTable, run_of
from platerank.sources.tables import read_table

_COUNT_COLUMNS = (
    "responses failed_responses places photos inserts updates unchanged".split()
)
# Maps each table's row count column to the column that holds its per-run increment.
_TABLE_GROWTH_COLUMNS = {
    "place_rows": "new_places",
    "photo_rows": "new_photos",
    "state_rows": "inserts",
}
RUN_REPORT = {
    "run_ts": "timestamp_ntz",
    **dict.fromkeys([*_COUNT_COLUMNS, *_TABLE_GROWTH_COLUMNS], "bigint"),
}

# The run in which a place first appeared in the place table or the photo table.
_FIRST_SEEN_SCHEMA = {"place_id": "string", "kind": "string", "run_ts": "timestamp_ntz"}


def update_report(responses_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update and return the report: input, change and table row counts for each ingested run."""
    report_table = OverwriteTable(
        responses_df.sparkSession, f"{warehouse.out_dir}/run_report", RUN_REPORT
    )
    checkpoint = {
        "tallies": warehouse.extracts.tallies(),
        "events": warehouse.changes.run_folders(),
    }
    start_run = _first_changed_run(report_table.notes(), checkpoint)
    if start_run is None:
        return report_table.read()

    retained_df = _before(report_table.read(), start_run)
    if last_row := retained_df.orderBy(desc("run_ts")).first():
        base_counts = [last_row[name] for name in _TABLE_GROWTH_COLUMNS]
    else:
        seed_dfs = (
            warehouse.places.seed,
            warehouse.photos.seed,
            warehouse.changes.seed_state,
        )
        base_counts = [seed_df.count() for seed_df in seed_dfs]
    # An unpartitioned window is safe here, since there is only one row per run.
    running_totals = (
        f"{base_count} + sum({increment_column}) OVER (ORDER BY run_ts) AS {name}"
        for base_count, (name, increment_column) in zip(
            base_counts, _TABLE_GROWTH_COLUMNS.items()
        )
    )
    counts_df = _compute_run_counts(responses_df, warehouse, start_run)
    recomputed_df = counts_df.selectExpr(
        "*", "places - inserts - updates AS unchanged", *running_totals
    )
    return report_table.replace(
        retained_df.union(recomputed_df.select(*RUN_REPORT)),
        warehouse.label(),
        checkpoint,
    )


def _first_changed_run(reported: dict, ingested: dict) -> str | None:
    """Return the run label from which the report is stale, or None if it is up to date."""
    if "tallies" not in reported:
        return ""
    run_stats = ingested["tallies"]
    changed_runs = [
        run for run in run_stats if run_stats[run] != reported["tallies"].get(run)
    ]
    changed_runs += map(run_of, set(ingested["events"]) ^ set(reported["events"]))
    return min(changed_runs, default=None)


def _compute_run_counts(
    responses_df: DataFrame, warehouse: Warehouse, start_run: str
) -> DataFrame:
    runs = [run for run in warehouse.extracts.tallies() if run >= start_run]
    snapshots_df = warehouse.extracts.snapshots(runs)
    count_dfs = [
        _aggregate_per_run(
            filter_by_runs(responses_df, runs), responses="count(DISTINCT response_id)"
        ),
        _aggregate_per_run(
            warehouse.extracts.rejects(runs), failed_responses="count(*)"
        ),
        _aggregate_per_run(
            snapshots_df, places="count(*)", photos="count_if(photo_url <> '')"
        ),
        _aggregate_per_run(
            warehouse.changes.captured_events(start_run).withColumnRenamed(
                "detected_at", "run_ts"
            ),
            inserts="count_if(change_type = 'INSERT')",
            updates="count_if(change_type = 'UPDATE')",
        ),
        _aggregate_per_run(
            _update_first_seen(snapshots_df, warehouse, start_run),
            new_places="count_if(kind = 'place')",
            new_photos="count_if(kind = 'photo')",
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    return _aggregate_per_run(
        combined_df,
        **{name: f"coalesce(sum({name}), 0)" for name in combined_df.columns[1:]},
    )


def _update_first_seen(
    snapshots_df: DataFrame, warehouse: Warehouse, start_run: str
) -> DataFrame:
    """Overwrite the stored first-seen records from ``start_run`` onward, and return them."""

    def union_with_kind(
        places_df: DataFrame, photos_df: DataFrame, *columns: str
    ) -> DataFrame:
        df = places_df.selectExpr("place_id", "'place' AS kind", *columns)
        return df.union(photos_df.selectExpr("place_id", "'photo'", *columns))

    keys = ["place_id", "kind"]
    first_seen_table = OverwriteTable(
        snapshots_df.sparkSession, f"{warehouse.out_dir}/arrivals", _FIRST_SEEN_SCHEMA
    )
    retained_df = _before(first_seen_table.read(), start_run)
    existing_keys_df = union_with_kind(
        warehouse.places.seed, warehouse.photos.seed
    ).union(retained_df.select(keys))
    observed_df = union_with_kind(snapshots_df, extract_photos(snapshots_df), "run_ts")
    new_df = (
        observed_df.groupBy(keys)
        .agg(F.min("run_ts"))
        .join(existing_keys_df, keys, "left_anti")
    )
    return first_seen_table.replace(retained_df.union(new_df)).filter(
        f"{run_label_sql('run_ts')} >= '{start_run}'"
    )


def _before(df: DataFrame, run: str) -> DataFrame:
    return df.filter(f"{run_label_sql('run_ts')} < '{run}'")


def _aggregate_per_run(df: DataFrame, **aggregations: str) -> DataFrame:
    agg_exprs = (expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    return df.groupBy("run_ts").agg(*agg_exprs)


@job
def ingest_and_capture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract, merge and capture the new runs without scoring, and return the per-run report."""
    warehouse = Warehouse(spark, out_dir, seed_dir=data_dir)
    responses_df = read_table(spark, data_dir, "search_responses")
    warehouse.ingest(responses_df)
    return update_report(responses_df, warehouse)
