"""Jobs that show each score and flag alongside its inputs, to explain a place's rank."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from platerank.catalog import job
from platerank.functions.json_text import with_column_once
from platerank.functions.times import (
    DEFAULT_NOW,
    days_before_sql,
    midnight_before_sql,
    timestamp_sql,
)
from platerank.scoring.rules import DEFAULT_RULES
from platerank.scoring.scores import (
    explain_scores,
    first_inserts,
    filter_recent_updates,
    with_means,
)
from platerank.scoring.staging import (
    EVENTS_VIEW,
    PLACES_VIEW,
    PRICE_TIER_SQL,
    read_staged_events,
    read_staged_places,
    stg_cdc_events,
    stg_restaurants,
)
from platerank.sources.tables import read_table


def _select_score_details(
    spark: SparkSession, data_dir: str, now: datetime, columns: str
) -> DataFrame:
    """Select ``columns`` from the full score calculation. The optimizer prunes unused work."""
    places = read_staged_places(spark, data_dir)
    events = read_staged_events(spark, data_dir)
    details_df = with_means(explain_scores(places, events, now))
    return details_df.withColumn("net_change", expr("double(net_change)")).select(
        "place_id", *columns.split()
    )


@job
def price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the tier that each place's price level maps to."""
    places = read_table(spark, data_dir, "raw_restaurants")
    return places.selectExpr(
        "place_id", "price_level", f"{PRICE_TIER_SQL} AS price_tier"
    )


@job
def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both staging views and count their rows and distinct places using SQL."""
    stg_restaurants(spark, data_dir)
    stg_cdc_events(spark, data_dir)
    count_sql = """SELECT '{0}' AS view_name, count(*) AS row_count, count(DISTINCT place_id) AS places
              FROM {0}"""
    return spark.sql(
        f"{count_sql.format(PLACES_VIEW)} UNION ALL {count_sql.format(EVENTS_VIEW)}"
    )


@job
def time_cutoffs(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Show which of the three lookback windows each staged event falls in."""
    now_sql, rules = timestamp_sql(now), DEFAULT_RULES
    return read_staged_events(spark, data_dir).selectExpr(
        "event_id",
        "detected_at",
        f"detected_at >= {midnight_before_sql(now_sql, rules.velocity_days)} AS for_velocity",
        f"detected_at >= {midnight_before_sql(now_sql, rules.newcomer_days)} AS for_newcomer",
        f"detected_at >= {days_before_sql(now_sql, rules.newcomer_days)} AS for_new_spot",
    )


@job
def recent_rating_updates(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """List the updates that count towards velocity: recent ones with an old and a new rating."""
    updates = filter_recent_updates(read_staged_events(spark, data_dir), now)
    return (
        with_column_once(updates, "ratings", struct("old_rating", "new_rating"))
        .select("event_id", "place_id", "detected_at", "ratings.*")
        .filter("old_rating IS NOT NULL AND new_rating IS NOT NULL")
    )


@job
def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each place's first insert."""
    return first_inserts(read_table(spark, data_dir, "cdc_events"))


@job
def join_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each rated place with the neighborhood means it is compared against."""
    return _select_score_details(
        spark, data_dir, DEFAULT_NOW, "neighborhood avg_rating avg_review_count"
    )


@job
def join_velocity(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Show each rated place's recent net rating change; null if it had no update."""
    return _select_score_details(spark, data_dir, now, "rating net_change")


@job
def join_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when each rated place was first seen (null if no insert was logged) and last seen."""
    return _select_score_details(
        spark, data_dir, DEFAULT_NOW, "first_seen_at ingested_at"
    )


@job
def rating_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the rating score: twice the rating."""
    return _select_score_details(spark, data_dir, DEFAULT_NOW, "rating rating_score")


@job
def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the popularity score: 5 at the neighborhood's mean review count, capped at 10."""
    return _select_score_details(
        spark, data_dir, DEFAULT_NOW, "review_count avg_review_count popularity_score"
    )


@job
def velocity_score(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Explain the velocity score: twice the net rating change over the last 30 days."""
    return _select_score_details(spark, data_dir, now, "net_change velocity_score")


@job
def hidden_gem_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the hidden-gem score: ``rating / log10(review_count + 1)``."""
    return _select_score_details(
        spark, data_dir, DEFAULT_NOW, "rating review_count hidden_gem_score"
    )


@job
def newcomer_score(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Explain the newcomer score: rated at or above the mean, first seen within 180 calendar days."""
    return _select_score_details(
        spark, data_dir, now, "rating avg_rating first_seen_at newcomer_score"
    )


@job
def is_best_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the best-overall flag: rated 4 or higher, with at least the mean review count."""
    columns = "rating review_count avg_review_count is_best_overall"
    return _select_score_details(spark, data_dir, DEFAULT_NOW, columns)


@job
def is_hot_right_now(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Explain the hot-right-now flag: a net rating increase over the last 30 days."""
    return _select_score_details(spark, data_dir, now, "net_change is_hot_right_now")


@job
def is_hidden_gem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the hidden-gem flag: an unrounded gem score of 1.8 or more and at least 30 reviews."""
    return _select_score_details(
        spark, data_dir, DEFAULT_NOW, "review_count hidden_gem_score is_hidden_gem"
    )


@job
def is_new_spot(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Explain the new-spot flag: rated at or above the mean, first seen within 180 days of now."""
    return _select_score_details(
        spark, data_dir, now, "rating avg_rating first_seen_at is_new_spot"
    )
