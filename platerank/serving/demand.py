"""Request log analytics: frequent filters, filters with no results, and place exposure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.scoring.scores import compute_scores
from platerank.scoring.staging import read_staged_places
from platerank.serving.recommend import answer_queries, get_candidates
from platerank.serving.requests import FILTERS, get_valid_requests, read_requests
from platerank.sources.scratch import materialize

# A filter combination is worth caching if it accounts for at least 1 in this many requests.
FREQUENT_ONE_IN = 200


def find_unmatched_filters(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the filter combinations in valid requests that match no place."""
    requested_filters = materialize(
        get_valid_requests(requests)
        .groupBy(*FILTERS, "price")
        .agg(
            expr("count(*) AS requests"),
            expr("min(requested_at) AS first_requested_at"),
            expr("max(requested_at) AS last_requested_at"),
        )
    )
    matched_filters = (
        get_candidates(scores, requested_filters, depth=1).select(*FILTERS).distinct()
    )
    return requested_filters.join(matched_filters, FILTERS, "left_anti").selectExpr(
        *(
            f"nullif({name}, '') AS {name}"
            for name in ("category", "neighborhood", "cuisine", "price")
        ),
        "requests",
        "first_requested_at",
        "last_requested_at",
    )


def exposure(requests: DataFrame, scores: DataFrame, places: DataFrame) -> DataFrame:
    """Compute how often each of ``places`` is recommended and at what mean rank.

    Each query's results are weighted by its request count instead of duplicated per request.
    """
    impressions = materialize(
        answer_queries(get_valid_requests(requests), scores)
        .groupBy("place_id")
        .agg(
            expr("sum(requests) AS shown"),
            expr("sum(if(rank = 1, requests, 0)) AS shown_first"),
            expr("sum(rank * requests) AS rank_sum"),
        )
    )
    return (
        places.join(impressions, "place_id", "left")
        .withColumn("all_shown", impressions.selectExpr("sum(shown)").scalar())
        .selectExpr(
            "place_id",
            "neighborhood",
            "coalesce(shown, 0) AS times_shown",
            "coalesce(shown_first, 0) AS times_first",
            "rank_sum / shown AS mean_rank",
            "coalesce(shown / all_shown, 0) AS exposure_share",
        )
    )


def find_frequent_filters(
    requests: DataFrame, one_in_n: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Return filter combinations, valid or not, used by at least 1 in ``one_in_n`` requests.

    Counts are exact. Partial aggregation collapses frequent combinations before the shuffle, so
    an approximate sketch would save little compared with the cost of deduplicating the requests.
    """
    counts = requests.groupBy(
        expr("nullif(category, '') AS category"),
        expr("nullif(lower(neighborhood), '') AS neighborhood"),
        expr("nullif(lower(cuisine), '') AS cuisine"),
        expr("nullif(price, '') AS price"),
    ).agg(expr("count(*) AS approx_requests"))
    return counts.withColumn(
        "total_requests", requests.selectExpr("count(*)").scalar()
    ).filter(f"approx_requests * {one_in_n} >= total_requests")


@job
def unanswered_requests(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Find requested filter combinations that match no place, to reveal coverage gaps."""
    scores = compute_scores(spark, data_dir, now)
    return find_unmatched_filters(read_requests(spark, data_dir), scores)


@job
def place_exposure(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Measure how often each scored place is recommended, including those never shown."""
    scores = compute_scores(spark, data_dir, now)
    return exposure(
        read_requests(spark, data_dir), scores, read_staged_places(spark, data_dir)
    )


@job
def frequent_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filter combinations that account for at least 0.5% of requests, for caching."""
    return find_frequent_filters(read_requests(spark, data_dir))
