"""Definitions of the five scores and four category flags.

Ratings are summed and compared as decimals, and means are kept as a sum and a count. With
floating-point error, a rating that rose and fell by 0.1 would be flagged as hot, and the flags
of a place exactly at its neighborhood's mean would depend on row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from platerank.functions.times import days_before_sql, midnight_before_sql


@dataclass(frozen=True)
class ScoringRules:
    """Lookback windows and thresholds for the categories."""

    velocity_days: int = 30
    newcomer_days: int = 180
    best_min_rating: float = 4.0
    gem_min_ratio: float = 1.8
    gem_min_reviews: int = 30


DEFAULT_RULES = ScoringRules()

# The popularity score at the neighborhood's mean review count, and the score's upper bound.
POPULARITY_AT_MEAN = 5
MAX_POPULARITY = 10


def exact_rating_sql(rating_sql: str) -> str:
    """Return SQL that casts a rating to a decimal with four decimal places."""
    return f"try_cast({rating_sql} AS decimal(7, 4))"


RATING_CHANGE_SQL = (
    f"{exact_rating_sql('new_rating')} - {exact_rating_sql('old_rating')}"
)


def with_scores(
    places: DataFrame, as_of_sql: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add the score and flag columns as of the SQL timestamp expression ``as_of_sql``.

    The input must have ``rating``, ``review_count``, ``net_change``, ``first_seen_at`` and the
    neighborhood totals ``places``, ``rating_sum``, ``counted_places`` and ``review_sum``.
    Flags compare unrounded values and are false when an input they need is null.
    """
    scaled_df = places.selectExpr(
        "*",
        f"{exact_rating_sql('rating')} AS exact_rating",
        "CAST(review_count AS decimal(19, 0)) * counted_places AS scaled_reviews",
    )
    metrics_df = scaled_df.selectExpr(
        "*",
        "exact_rating * places >= rating_sum AS rated_above_mean",
        # Round off floating-point error so a ratio such as 3.6 / log10(100) equals its threshold.
        """CASE WHEN review_count > 0
                THEN CAST(exact_rating / log10(review_count + 1D) AS decimal(18, 14))
           END AS gem_ratio""",
        # Round half up by adding half the divisor before the integer division.
        f"""CASE WHEN review_sum > 0
                 THEN ({200 * POPULARITY_AT_MEAN} * scaled_reviews + review_sum)
                      div (2 * review_sum)
            END AS popularity_cents""",
    )

    def is_new_sql(cutoff: str) -> str:
        return f"(rated_above_mean AND first_seen_at >= {cutoff}) IS TRUE"

    return metrics_df.selectExpr(
        *places.columns,
        "double(round(2 * exact_rating, 2)) AS rating_score",
        f"""if(popularity_cents > {100 * MAX_POPULARITY}, {MAX_POPULARITY}, popularity_cents / 100)
            AS popularity_score""",
        "coalesce(double(round(2 * net_change, 2)), 0) AS velocity_score",
        "double(round(gem_ratio, 2)) AS hidden_gem_score",
        f"int({is_new_sql(midnight_before_sql(as_of_sql, rules.newcomer_days))}) AS newcomer_score",
        f"""(exact_rating >= {rules.best_min_rating} AND scaled_reviews >= review_sum) IS TRUE
            AS is_best_overall""",
        "(net_change > 0) IS TRUE AS is_hot_right_now",
        f"""(gem_ratio >= {rules.gem_min_ratio} AND review_count >= {rules.gem_min_reviews}) IS TRUE
            AS is_hidden_gem""",
        f"{is_new_sql(days_before_sql(as_of_sql, rules.newcomer_days))} AS is_new_spot",
    )
