"""Compact the change log into a small live log for scoring and an archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW, midnight_before_sql, timestamp_sql
from platerank.operators.ranking import first_per_key
from platerank.scoring.rules import DEFAULT_RULES, ScoringRules
from platerank.sources import files
from platerank.sources.inputs import input_path
from platerank.sources.runs import run_label
from platerank.sources.schemas import EVENTS
from platerank.sources.scratch import output_folder
from platerank.sources.store import VersionStore
from platerank.sources.tables import ChangeStore, read_table

_LIVE_EVENT_SCHEMA = {**EVENTS, "reason": "string"}


def split_log(
    events: DataFrame, now: datetime, rules: ScoringRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split events into a live log, with a ``reason`` column, and an archive.

    Every row goes to exactly one output. Scoring at ``now`` or later needs only recent events and
    each place's first INSERT. Only old inserts are joined; all other rows are routed by filters
    that are pushed down to the scan.
    """
    cutoff = midnight_before_sql(timestamp_sql(now), rules.velocity_days)
    is_old_insert = (
        f"detected_at < {cutoff} AND change_type = 'INSERT' AND place_id IS NOT NULL"
    )
    is_other_old_event = (
        f"detected_at IS NULL OR (detected_at < {cutoff} AND "
        "(change_type IS NULL OR change_type <> 'INSERT' OR place_id IS NULL))"
    )
    old_inserts = events.filter(is_old_insert)
    first_insert_ids = first_per_key(
        old_inserts, ["place_id"], "detected_at, event_id"
    ).select("event_id")
    first_inserts, later_inserts = (
        old_inserts.join(first_insert_ids, "event_id", how)
        for how in ("left_semi", "left_anti")
    )
    recent_events = events.filter(f"detected_at >= {cutoff}").selectExpr(
        "*", "'recent' AS reason"
    )
    live = recent_events.unionByName(
        first_inserts.selectExpr("*", "'first_insert' AS reason")
    )
    return live, events.filter(is_other_old_event).unionByName(later_inserts)


class CompactedLog(VersionStore):
    """A live log and its archive, committed together after row count validation."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, f"{out_dir}/compacted_log")

    def replace(
        self, events: DataFrame, now: datetime, sources: dict | None = None
    ) -> None:
        """Split ``events`` and commit both parts, raising if input and output row counts differ.

        Scoring uses the live log only if ``sources`` identifies the log it was built from.
        """
        live, archive = split_log(events, now)
        with self.commit(run_label(now), sources or {"seed": None}) as folder:
            live.write.parquet(f"{folder}/live")
            archive.write.parquet(f"{folder}/archive")
            input_count = events.count()
            output_count = self.scan([folder], EVENTS).count()
            if output_count != input_count:
                raise RuntimeError(
                    f"Compaction wrote {output_count} rows for a log of {input_count}."
                )

    def live(self) -> DataFrame:
        """Read the events that scoring still needs."""
        return self.scan(
            [f"{folder}/live" for folder in self.committed()[-1:]], _LIVE_EVENT_SCHEMA
        )

    def archive(self) -> DataFrame:
        """Read the archived events."""
        return self.scan(
            [f"{folder}/archive" for folder in self.committed()[-1:]], EVENTS
        )


def _get_log_sources(spark: SparkSession, data_dir: str) -> dict:
    seed_fingerprint = files.get_path_fingerprint(
        spark, input_path(data_dir, "cdc_events")
    )
    return {
        "seed": seed_fingerprint,
        "captured": ChangeStore(spark, data_dir).run_folders(),
    }


def read_live_log(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    """Read the events needed to score at ``now``: the live log plus events captured since.

    Falls back to the full log if there is no compaction, if ``now`` precedes it, or if any
    compacted events have since been corrected.
    """
    compacted = CompactedLog(spark, data_dir)
    if "" < compacted.label() <= run_label(now):
        compacted_sources = compacted.notes()
        current_sources = _get_log_sources(spark, data_dir)
        if compacted_sources["seed"] == current_sources["seed"] and {
            *compacted_sources["captured"]
        } <= {*current_sources["captured"]}:
            new_run_folders = sorted(
                {*current_sources["captured"]} - {*compacted_sources["captured"]}
            )
            new_events = ChangeStore(spark, data_dir).scan_runs(new_run_folders, EVENTS)
            return compacted.live().drop("reason").union(new_events)
    return read_table(spark, data_dir, "cdc_events")


@job
def compact_change_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Archive events that scoring no longer needs and list the remaining live events."""
    compacted = CompactedLog(spark, output_folder(spark, out_dir))
    sources = _get_log_sources(spark, data_dir)
    compacted.replace(read_table(spark, data_dir, "cdc_events"), now, sources)
    return (
        compacted.live()
        .groupBy("event_id", "place_id", "change_type", "detected_at", "reason")
        .agg(expr("count(*) AS copies"))
    )
