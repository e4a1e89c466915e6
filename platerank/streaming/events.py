"""Streaming jobs over change events. No watermark is set, so late events are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.functions.json_text import with_column_once
from platerank.operators.merge import merge_counts, upsert
from platerank.scoring.rules import DEFAULT_RULES, RATING_CHANGE_SQL, ScoringRules
from platerank.scoring.staging import stage_events
from platerank.sources.scratch import output_folder
from platerank.sources.store import PartitionedTable
from platerank.sources.tables import read_table
from platerank.streaming.change_feed import FEED_COLUMNS, stream_change_log
from platerank.streaming.deliveries import process_available_updates, deduplicate_stream

_VELOCITY_KEY = {"as_of_date": "date", "place_id": "string"}
_VELOCITY_SCHEMA = {
    **_VELOCITY_KEY,
    "updates": "bigint",
    "net_change": "double",
    "is_hot": "boolean",
}

# Maps each weekly count column to the predicate for the events it counts.
_COUNT_CONDITIONS = {
    "inserts": "change_type = 'INSERT'",
    "updates": "change_type = 'UPDATE'",
    "rating_rises": "change_type = 'UPDATE' AND new_rating > old_rating",
    "rating_falls": "change_type = 'UPDATE' AND new_rating < old_rating",
}
_COUNTS_KEY = {"week_start": "date", "neighborhood": "string"}
_COUNTS_SCHEMA = {**_COUNTS_KEY, **dict.fromkeys(_COUNT_CONDITIONS, "bigint")}


def weekly_velocity(
    events: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Sum each place's rating changes over the inclusive lookback window ending each Sunday."""
    updates = stage_events(events, FEED_COLUMNS).filter(
        "change_type = 'UPDATE' AND place_id IS NOT NULL AND detected_at IS NOT NULL"
    )
    sundays_sql = f"""filter(
        sequence(date(detected_at), date_add(date(detected_at), {rules.velocity_days})),
        day -> dayofweek(day) = 1)"""
    return (
        with_column_once(updates, "change", expr(RATING_CHANGE_SQL))
        .filter("change IS NOT NULL")
        .selectExpr(
            "place_id", "change", "sign", f"explode({sundays_sql}) AS as_of_date"
        )
        .groupBy(*_VELOCITY_KEY)
        .agg(
            expr("sum(sign) AS updates"),
            expr("double(sum(sign * change)) AS net_change"),
            expr("sum(sign * change) > 0 AS is_hot"),
        )
    )


def compute_weekly_counts(staged_events: DataFrame, places: DataFrame) -> DataFrame:
    """Count inserts, updates and rating changes per week and neighborhood from signed events.

    Events are pre-aggregated by place and week, so a hot key adds one row per week to the join.
    """
    week_start = expr("trunc(date(detected_at), 'week') AS week_start")
    place_counts = staged_events.groupBy("place_id", week_start).agg(
        *(
            expr(f"sum(if({condition}, sign, 0)) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        )
    )
    return (
        place_counts.join(places.select("place_id", "neighborhood"), "place_id", "left")
        .groupBy(*_COUNTS_KEY)
        .agg(*(expr(f"sum({name}) AS {name}") for name in _COUNT_CONDITIONS))
    )


@job
def stream_velocity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each place's 30-day rating change per week as change events arrive."""
    path = f"{output_folder(spark, out_dir)}/weekly_velocity"
    velocity_table = PartitionedTable(
        spark, path, _VELOCITY_SCHEMA, "trunc(as_of_date, 'month')"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        velocity_table.merge(
            batch_df,
            lambda target, source: upsert(target, source, list(_VELOCITY_KEY)),
            label,
        )

    process_available_updates(
        weekly_velocity(stream_change_log(spark, data_dir, velocity_table)),
        velocity_table,
        process_batch,
    )
    return velocity_table.read().filter("updates > 0")


@job
def stream_change_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count deduplicated inserts, updates and rating changes per neighborhood and week."""
    path = f"{output_folder(spark, out_dir)}/weekly_change_counts"
    counts_table = PartitionedTable(
        spark, path, _COUNTS_SCHEMA, "trunc(week_start, 'month')"
    )
    places = read_table(spark, data_dir, "raw_restaurants")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_counts = compute_weekly_counts(batch_df, places)
        counts_table.merge(
            batch_counts,
            lambda target, source: merge_counts(target, source, list(_COUNTS_KEY)),
            label,
        )

    events = stage_events(
        stream_change_log(spark, data_dir, counts_table), FEED_COLUMNS
    )
    dated_events = events.filter("detected_at IS NOT NULL").drop(
        "old_review_count", "new_review_count"
    )
    process_available_updates(
        deduplicate_stream(dated_events), counts_table, process_batch
    )
    return counts_table.read().filter("inserts <> 0 OR updates <> 0")
