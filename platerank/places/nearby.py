"""Comparisons between places based on geographic distance rather than search labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.operators.proximity import POSITION, aggregate_within, nearest_within
from platerank.operators.skew import salted_join
from platerank.scoring.rules import MAX_POPULARITY, POPULARITY_AT_MEAN
from platerank.scoring.scores import compute_scores
from platerank.scoring.staging import read_staged_places
from platerank.sources.scratch import materialize

NEARBY_RADIUS_M = 1000
WALKING_RADIUS_M = 2000
MAX_SUGGESTIONS = 5

HAS_LOCATION_SQL = "lat IS NOT NULL AND lng IS NOT NULL"


def compute_local_popularity(
    places_df: DataFrame, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Score each located place's review count against the mean within the radius, self included."""
    located_df = places_df.filter(HAS_LOCATION_SQL).select(
        "place_id", "review_count", *POSITION
    )
    points_df = materialize(
        located_df.groupBy(*POSITION).agg(
            expr("count(*) AS places"),
            expr("count(review_count) AS counted"),
            expr("sum(double(review_count)) AS reviews"),
        )
    )
    aggregations = dict.fromkeys(("places", "counted", "reviews"), "sum")
    nearby_totals_df = aggregate_within(
        points_df.select(*POSITION), points_df, radius_m, aggregations
    )
    return (
        salted_join(located_df, nearby_totals_df, POSITION, spread_by="place_id")
        .selectExpr("*", "try_divide(reviews, counted) AS mean")
        .selectExpr(
            "*", f"try_divide({POPULARITY_AT_MEAN}D * review_count, mean) AS ratio"
        )
        .selectExpr(
            "place_id",
            "places AS nearby_places",
            "mean AS avg_review_count",
            f"if(ratio > {MAX_POPULARITY}, {MAX_POPULARITY}, ratio) AS nearby_popularity",
        )
    )


def find_best_places_nearby(
    scores_df: DataFrame, radius_m: float = WALKING_RADIUS_M, k: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return each located place's ``k`` nearest other best-overall places within the radius.

    Ties are broken by id.
    """
    located_df = materialize(
        scores_df.filter(HAS_LOCATION_SQL).select(
            "place_id", "is_best_overall", *POSITION
        )
    )
    best_df = located_df.filter("is_best_overall").selectExpr(
        "place_id AS target_id", *POSITION
    )
    # Fetch one extra neighbor, since a best-overall place also matches itself.
    nearest_df = nearest_within(
        located_df.select(*POSITION).distinct(), best_df, radius_m, k + 1
    )
    neighbors_sql = f"slice(filter(nearest, n -> n.target_id <> place_id), 1, {k})"
    return (
        salted_join(located_df, nearest_df, POSITION, spread_by="place_id")
        .selectExpr("place_id", f"posexplode({neighbors_sql}) AS (index, best)")
        .selectExpr(
            "place_id",
            "index + 1 AS rank",
            "best.target_id AS best_place_id",
            "best.distance_m",
        )
    )


@job
def nearby_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rated place's popularity against the places within a kilometre."""
    return compute_local_popularity(read_staged_places(spark, data_dir))


@job
def nearest_best_places(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """For each scored place, suggest the five nearest best-overall places in walking distance."""
    return find_best_places_nearby(compute_scores(spark, data_dir, now))
