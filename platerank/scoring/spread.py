"""Score distributions, for tuning the category thresholds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.scoring.scores import compute_scores

PERCENTILES = (10, 25, 50, 75, 90, 99)

_SCORE_COLUMNS = (
    "rating_score",
    "popularity_score",
    "velocity_score",
    "hidden_gem_score",
)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def compute_score_quantiles(scores: DataFrame) -> DataFrame:
    """Estimate each score's percentiles by price tier and overall, merging per-task sketches."""
    fractions_sql = ", ".join(str(pct / 100) for pct in PERCENTILES)
    summaries_sql = ", ".join(
        f"""struct('{score}' AS score_name, count({score}) AS scored_places,
                   percentile_approx({score}, array({fractions_sql}), {_PERCENTILE_ACCURACY}) AS quantiles)"""
        for score in _SCORE_COLUMNS
    )
    price_group_sql = (
        "explode(array(coalesce(string(price_level), 'unknown'), 'all')) AS price_group"
    )
    return (
        scores.selectExpr(*_SCORE_COLUMNS, price_group_sql)
        .groupBy("price_group")
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("price_group", "inline(summaries)")
        .selectExpr("*", "posexplode(quantiles) AS (index, approx_score)")
        .selectExpr(
            "price_group",
            "score_name",
            f"array{PERCENTILES}[index] AS pct",
            "scored_places",
            "approx_score",
        )
    )


@job
def approx_score_quantiles(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Estimate the distribution of each score per price tier and overall."""
    return compute_score_quantiles(compute_scores(spark, data_dir, now))
