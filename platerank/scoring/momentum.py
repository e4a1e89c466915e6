"""Ranking of places by recent review growth within their neighborhood."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.operators.skew import salted_join
from platerank.scoring.scores import filter_recent_updates
from platerank.scoring.staging import read_staged_events, read_staged_places
from platerank.sources.scratch import materialize


def rank_by_reviews_gained(
    places: DataFrame, events: DataFrame, now: datetime
) -> DataFrame:
    """Rank staged places within their neighborhood by recent reviews gained. Ties share a rank.

    Ranks are computed from a histogram of the gains to avoid sorting each neighborhood's places.
    """
    gains = (
        filter_recent_updates(events, now)
        .groupBy("place_id")
        .agg(expr("sum(new_review_count - old_review_count) AS gain"))
    )
    places_with_gains = materialize(
        places.join(gains, "place_id", "left").selectExpr(
            "place_id",
            "neighborhood",
            "review_count",
            "coalesce(gain, 0) AS reviews_gained",
        )
    )
    rank_keys = ["neighborhood", "reviews_gained"]
    preceding_count_sql = "sum(count) OVER (PARTITION BY neighborhood ORDER BY reviews_gained DESC) - count"
    ranks = (
        places_with_gains.groupBy(*rank_keys)
        .count()
        .selectExpr(*rank_keys, f"1 + {preceding_count_sql} AS neighborhood_rank")
    )
    ranked_df = salted_join(
        places_with_gains, ranks, rank_keys, spread_by="place_id", how="left"
    )
    return ranked_df.select(*places_with_gains.columns, "neighborhood_rank")


@job
def review_momentum(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Rank places within their neighborhood by the reviews they gained in the last 30 days."""
    return rank_by_reviews_gained(
        read_staged_places(spark, data_dir), read_staged_events(spark, data_dir), now
    )
