"""Streaming jobs over raw search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.functions.times import timestamp_sql
from platerank.operators.merge import upsert
from platerank.plans.refresh import Warehouse
from platerank.search.responses import parse_responses, rejected_responses
from platerank.search.snapshots import SEARCH_ORDER, deduplicate_places, build_snapshots
from platerank.sources.inputs import stream_input
from platerank.sources.schemas import PLACES, REJECTS
from platerank.sources.scratch import cached, output_folder
from platerank.sources.store import PartitionedTable
from platerank.streaming.deliveries import process_available_batches, run_available_now

# Deduplicated rows keep their search order, so a late row from an earlier search can replace them.
_LIVE_SNAPSHOTS_SCHEMA = {"run_ts": "timestamp_ntz", **PLACES, **SEARCH_ORDER}


@job
def stream_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new runs one at a time and in order, then publish and validate the scores.

    Late responses amend their run. The warehouse tracks what it ingested, so replay is idempotent.
    """
    warehouse = Warehouse(spark, out_dir, seed_dir=data_dir)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        for (run_ts,) in sorted(batch_df.select("run_ts").distinct().collect()):
            warehouse.ingest(batch_df.filter(f"run_ts = {timestamp_sql(run_ts)}"))
        warehouse.publish()

    run_available_now(
        stream_input(spark, data_dir, "search_responses"),
        warehouse.extracts,
        process_batch,
    )
    return warehouse.scores.read()


@job
def stream_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each run's snapshot as its responses arrive, even if late or out of order."""
    out_dir = output_folder(spark, out_dir)
    snapshots_table = PartitionedTable(
        spark, f"{out_dir}/live_snapshots", _LIVE_SNAPSHOTS_SCHEMA, "date(run_ts)"
    )
    rejects_table = live_rejects(spark, out_dir)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(parse_responses(batch_df)) as parsed_df:
            rejects_table.merge(
                rejected_responses(parsed_df),
                lambda target, source: upsert(target, source, ["response_id"]),
            )
            snapshots_table.merge(
                build_snapshots(parsed_df),
                lambda target, source: deduplicate_places(target.unionByName(source)),
                label,
            )

    process_available_batches(
        stream_input(spark, data_dir, "search_responses"),
        snapshots_table,
        process_batch,
    )
    return snapshots_table.read().drop(*SEARCH_ORDER)


def live_rejects(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the deduplicated table of failed responses quarantined by ``stream_snapshot``."""
    return PartitionedTable(spark, f"{out_dir}/live_rejects", REJECTS, "date(run_ts)")
