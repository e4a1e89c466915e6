"""Point-in-time place scores, reconstructed from the change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.changes.history import filter_valid_changes
from platerank.changes.images import NUMERIC_FIELD_PARSERS, get_image_value, parse_image
from platerank.functions.times import DEFAULT_NOW, midnight_before_sql, timestamp_sql
from platerank.operators.ranking import first_per_key
from platerank.scoring.rules import DEFAULT_RULES, ScoringRules, with_scores
from platerank.scoring.scores import (
    first_inserts,
    aggregate_rating_changes,
    with_neighborhood_totals,
)
from platerank.sources.schemas import SCORES_AND_FLAGS
from platerank.sources.scratch import materialize
from platerank.sources.store import publish
from platerank.sources.tables import read_table


def month_starts(now: datetime, count: int = 12) -> list[datetime]:
    """Return the first day of each of the last ``count`` months up to ``now``, oldest first."""
    month_index = now.year * 12 + now.month - 1
    return [
        datetime(m // 12, m % 12 + 1, 1)
        for m in range(month_index - count + 1, month_index + 1)
    ]


def compute_scores_as_of(
    places: DataFrame,
    events: DataFrame,
    as_of_times: Sequence[datetime],
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute every place's scores at each of ``as_of_times``, using the events up to that time.

    ``as_of_times`` must be in ascending order. The change log is parsed once for all of them.
    It does not record neighborhoods, so each place's current neighborhood is used.
    """
    as_of_array_sql = f"array({', '.join(map(timestamp_sql, as_of_times))})"
    changes = materialize(_parse_event_metrics(events, until=as_of_times[-1]))

    lookback_start_sql = midnight_before_sql("as_of", rules.velocity_days)
    updates = (
        changes.filter("change_type = 'UPDATE' AND new_rating <> old_rating")
        .selectExpr("*", f"explode({as_of_array_sql}) AS as_of")
        .filter(f"detected_at BETWEEN {lookback_start_sql} AND as_of")
    )
    places_as_of = materialize(
        _get_versions_as_of(changes, as_of_array_sql)
        .join(places.select("place_id", "neighborhood"), "place_id", "left")
        .join(first_inserts(changes), "place_id", "left")
        .selectExpr("* EXCEPT (in_force)", "explode(in_force) AS as_of")
        .withColumn(
            "first_seen_at", expr("if(first_seen_at <= as_of, first_seen_at, NULL)")
        )
    )
    metrics_df = with_neighborhood_totals(places_as_of, ["as_of", "neighborhood"]).join(
        aggregate_rating_changes(updates, ["as_of", "place_id"]),
        ["as_of", "place_id"],
        "left",
    )
    return with_scores(metrics_df, "as_of", rules).selectExpr(
        "as_of", "place_id", "neighborhood", "rating", "review_count", *SCORES_AND_FLAGS
    )


def _parse_event_metrics(events: DataFrame, until: datetime) -> DataFrame:
    images = {
        "new": parse_image("new_value", list(NUMERIC_FIELD_PARSERS)),
        "old": parse_image("old_value", ["rating"]),
    }
    changes = filter_valid_changes(events).filter(
        f"detected_at <= {timestamp_sql(until)}"
    )
    return changes.withColumns(images).select(
        "event_id",
        "place_id",
        "change_type",
        "detected_at",
        expr("new IS NOT NULL AS is_version"),
        get_image_value("new", "rating").alias("new_rating"),
        get_image_value("new", "review_count").alias("new_review_count"),
        get_image_value("old", "rating").alias("old_rating"),
    )


def _get_versions_as_of(changes: DataFrame, as_of_array_sql: str) -> DataFrame:
    """Return the rated versions, each with the as-of times at which it was valid in ``in_force``.

    Only the latest version up to each as-of time matters, so each place is deduplicated to at
    most one row per as-of time.
    """
    bucketed_df = changes.filter("is_version").selectExpr(
        "*", f"size(filter({as_of_array_sql}, t -> t < detected_at)) AS slot"
    )
    next_slot_sql = f"lead(slot, 1, size({as_of_array_sql})) OVER (PARTITION BY place_id ORDER BY slot)"
    return (
        first_per_key(
            bucketed_df, ["place_id", "slot"], "detected_at DESC, event_id DESC"
        )
        .selectExpr(
            "place_id",
            "new_rating AS rating",
            "new_review_count AS review_count",
            f"slice({as_of_array_sql}, slot + 1, {next_slot_sql} - slot) AS in_force",
        )
        .filter("rating IS NOT NULL")
    )


def compute_score_history(
    spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    """Compute the stored places' scores at the start of each of the twelve months up to ``now``."""
    places = read_table(spark, data_dir, "raw_restaurants")
    return compute_scores_as_of(
        places, read_table(spark, data_dir, "cdc_events"), month_starts(now)
    )


@job
def score_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Backfill and write the scores and flags as of the start of each of the last twelve months."""
    return publish(
        compute_score_history(spark, data_dir, now), out_dir, "score_history"
    )
