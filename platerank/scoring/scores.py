"""The score table and the place and event aggregates it is built from."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.changes.compaction import read_live_log
from platerank.functions.times import DEFAULT_NOW, midnight_before_sql, timestamp_sql
from platerank.operators.skew import salted_join
from platerank.scoring.rules import (
    DEFAULT_RULES,
    RATING_CHANGE_SQL,
    ScoringRules,
    exact_rating_sql,
    with_scores,
)
from platerank.scoring.staging import (
    register_view,
    read_staged_events,
    read_staged_places,
    stage_events,
    stg_cdc_events,
    stg_restaurants,
)
from platerank.sources.schemas import SCORES
from platerank.sources.scratch import output_folder
from platerank.sources.store import OverwriteTable
from platerank.sources.tables import get_table_fingerprint

SCORES_TABLE = "mart_restaurant_scores"


def compute_neighborhood_totals(
    places: DataFrame, keys: Sequence[str] = ("neighborhood",)
) -> DataFrame:
    """Compute the exact sums and counts for each neighborhood's mean rating and review count."""
    return places.groupBy(*keys).agg(
        expr("count(*) AS places"),
        expr(f"sum({exact_rating_sql('rating')}) AS rating_sum"),
        expr("count(review_count) AS counted_places"),
        expr("sum(CAST(review_count AS decimal(19, 0))) AS review_sum"),
    )


def with_neighborhood_totals(
    places: DataFrame, keys: Sequence[str] = ("neighborhood",)
) -> DataFrame:
    """Join each place to its neighborhood's totals. Places with no neighborhood get nulls."""
    totals = compute_neighborhood_totals(places, keys)
    return salted_join(places, totals, keys, spread_by="place_id", how="left")


def with_means(totals: DataFrame) -> DataFrame:
    """Replace the sums from ``compute_neighborhood_totals`` with the corresponding means."""
    return totals.selectExpr(
        "* EXCEPT (rating_sum, review_sum)",
        "double(rating_sum) / places AS avg_rating",
        "try_divide(double(review_sum), counted_places) AS avg_review_count",
    )


def filter_recent_updates(
    events: DataFrame, now: datetime, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the staged updates in the velocity lookback window, including any after ``now``."""
    cutoff = midnight_before_sql(timestamp_sql(now), rules.velocity_days)
    return events.filter(
        f"change_type = 'UPDATE' AND place_id IS NOT NULL AND detected_at >= {cutoff}"
    )


def aggregate_rating_changes(
    updates: DataFrame, keys: Sequence[str] = ("place_id",)
) -> DataFrame:
    """Count the ``updates`` with both an old and a new rating, and sum their exact ``net_change``.

    The aggregates ignore null changes. Filtering on the ratings would parse each CDC image again.
    """
    return updates.groupBy(*keys).agg(
        expr(f"count({RATING_CHANGE_SQL}) AS updates"),
        expr(f"sum({RATING_CHANGE_SQL}) AS net_change"),
    )


def first_inserts(events: DataFrame) -> DataFrame:
    """Return the timestamp of each place's first insert."""
    return (
        events.filter("change_type = 'INSERT' AND place_id IS NOT NULL")
        .groupBy("place_id")
        .agg(expr("min(detected_at) AS first_seen_at"))
    )


def explain_scores(
    places: DataFrame,
    events: DataFrame,
    now: datetime,
    rules: ScoringRules = DEFAULT_RULES,
    first_seen: DataFrame | None = None,
) -> DataFrame:
    """Return the staged places with their scores, flags and all underlying metrics.

    The change log is aggregated to one row per place before the join, and CDC images are read
    only for recent updates. If a precomputed ``first_inserts`` result is passed as
    ``first_seen``, ``events`` only needs to contain those recent updates.
    """
    metrics_df = (
        with_neighborhood_totals(places)
        .join(
            aggregate_rating_changes(filter_recent_updates(events, now, rules)),
            "place_id",
            "left",
        )
        .join(
            first_inserts(events) if first_seen is None else first_seen,
            "place_id",
            "left",
        )
    )
    return with_scores(metrics_df, timestamp_sql(now), rules)


def score_places(
    places: DataFrame,
    events: DataFrame,
    now: datetime,
    rules: ScoringRules = DEFAULT_RULES,
    first_seen: DataFrame | None = None,
) -> DataFrame:
    """Build the score table from staged places and staged events."""
    return explain_scores(places, events, now, rules, first_seen).selectExpr(*SCORES)


def score_table(
    places: DataFrame,
    events: DataFrame,
    now: datetime,
    first_seen: DataFrame | None = None,
) -> DataFrame:
    """Build the same table as ``score_places``, optimized for writing all columns.

    Place IDs must be unique and non-null. Only the scoring inputs go through the neighborhood
    join, so the text columns are shuffled just once.
    """
    input_columns = ["rating", "review_count", "neighborhood"]
    inputs_df = places.select("place_id", *input_columns)
    scored_df = explain_scores(inputs_df, events, now, first_seen=first_seen)
    return places.drop(*input_columns).join(scored_df, "place_id").selectExpr(*SCORES)


def get_score_input_fingerprint(
    spark: SparkSession, data_dir: str, now: datetime
) -> list:
    """Return a fingerprint of the scoring inputs: ``now`` and the source tables in ``data_dir``."""
    table_fingerprints = (
        get_table_fingerprint(spark, data_dir, name)
        for name in ("raw_restaurants", "cdc_events")
    )
    return [now.isoformat(), *table_fingerprints]


def compute_scores(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    score: Callable[[DataFrame, DataFrame, datetime], DataFrame] = score_places,
) -> DataFrame:
    """Score the stored places, reusing the published table if its inputs are unchanged."""
    published_table = OverwriteTable(spark, f"{data_dir}/{SCORES_TABLE}", SCORES)
    if (
        fingerprint := published_table.notes().get("basis")
    ) and fingerprint == get_score_input_fingerprint(spark, data_dir, now):
        return published_table.read()
    events = stage_events(read_live_log(spark, data_dir, now))
    return score(read_staged_places(spark, data_dir), events, now)


@job
def restaurant_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Register the staging views and overwrite the score table with one row per rated place."""
    stg_restaurants(spark, data_dir)
    stg_cdc_events(spark, data_dir)
    table = OverwriteTable(
        spark, f"{output_folder(spark, out_dir)}/{SCORES_TABLE}", SCORES
    )
    metadata = {"basis": get_score_input_fingerprint(spark, data_dir, now)}
    scores = compute_scores(spark, data_dir, now, score_table)
    return register_view(table.replace(scores, notes=metadata), SCORES_TABLE)


@job
def neighborhood_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighborhood's mean rating and mean review count, the baselines for scoring."""
    return with_means(compute_neighborhood_totals(read_staged_places(spark, data_dir)))


@job
def rating_velocity(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Sum each place's rating changes over the last 30 days."""
    changes = aggregate_rating_changes(
        filter_recent_updates(read_staged_events(spark, data_dir), now)
    )
    return changes.filter("updates > 0").withColumn(
        "net_change", expr("double(net_change)")
    )
