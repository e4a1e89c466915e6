"""Fault injection to verify that a refresh recovers from crashes on its real storage backend."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.functions.times import timestamp_sql
from platerank.plans.refresh import RefreshStep, Warehouse
from platerank.sources.runs import get_latest_run
from platerank.sources.scratch import output_folder
from platerank.sources.tables import read_table

# A crash at the first point leaves the place table ahead of the event log; a crash at the second
# leaves the event log ahead of the CDC state.
FAILURE_POINTS = (RefreshStep.PLACES_MERGED, RefreshStep.EVENTS_WRITTEN)


class SimulatedCrash(Exception):
    """Raised to abort a refresh, simulating a node failure."""


def crash_at(failure_step: RefreshStep) -> Callable[[RefreshStep], None]:
    """Return an ``on_step`` listener that aborts the refresh at ``failure_step``."""

    def listener(step: RefreshStep) -> None:
        if step is failure_step:
            raise SimulatedCrash(step.value)

    return listener


@job
def resume_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh with two simulated crashes in the latest run, and return the captured events.

    Each restart uses only persisted state. After a real crash, just rerun ``weekly_refresh``.
    """
    out_dir = output_folder(spark, out_dir)
    responses_df = read_table(spark, data_dir, "search_responses")
    if latest_run := get_latest_run(responses_df):
        earlier_df = responses_df.filter(f"run_ts < {timestamp_sql(latest_run)}")
        Warehouse(spark, out_dir, data_dir).ingest(earlier_df)
    for step in FAILURE_POINTS:
        with suppress(SimulatedCrash):
            Warehouse(spark, out_dir, data_dir, crash_at(step)).refresh(responses_df)
    warehouse = Warehouse(spark, out_dir, data_dir)
    warehouse.refresh(responses_df)
    return warehouse.changes.captured_events()
