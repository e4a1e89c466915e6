"""Top-five leaderboards per category: overall, per filter combination, and month over month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW, midnight_before_sql, timestamp_sql
from platerank.operators.ranking import top_per_group
from platerank.scoring.history import compute_score_history, month_starts
from platerank.scoring.scores import compute_scores
from platerank.scoring.staging import read_staged_places
from platerank.serving.choices import (
    RANKING_ORDER_SQL,
    CATEGORIES,
    RANKING_COLUMNS,
    explode_by_category,
    explode_by_filters,
)
from platerank.sources.store import publish
from platerank.sources.tables import read_table

LEADERBOARD_SIZE = 5

# A place that no run has returned for this many days has probably closed.
STALE_DAYS = 30

_FILTER_KEYS = ("neighborhood", "cuisine", "tier")

# In published tables, null means that a filter is not set.
_FILTER_KEY_EXPRS = (
    "nullif(neighborhood, '') AS neighborhood",
    "nullif(cuisine, '') AS cuisine",
    "int(nullif(tier, '')) AS price_level",
)


def build_leaderboards(
    scores: DataFrame, group_keys: Sequence[str] = (), size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top places per category and ``group_keys`` with ``rank`` and ``score``, in one scan."""
    return top_per_group(
        explode_by_category(scores), [*group_keys, "category"], RANKING_ORDER_SQL, size
    )


def leaderboards_per_filter(scores: DataFrame, cuisines: DataFrame) -> DataFrame:
    """Build the four leaderboards for each non-empty neighborhood, cuisine and price combination."""
    leaderboards = build_leaderboards(
        explode_by_filters(scores, cuisines, RANKING_COLUMNS), _FILTER_KEYS
    )
    return leaderboards.selectExpr(
        *_FILTER_KEY_EXPRS, "category", "rank", "place_id", "score"
    )


def counts_per_filter(scores: DataFrame, cuisines: DataFrame) -> DataFrame:
    """Return the place count, category counts and mean rating per non-empty filter combination."""
    return (
        explode_by_filters(scores, cuisines, ["rating", *(c.flag for c in CATEGORIES)])
        .groupBy(*map(expr, _FILTER_KEY_EXPRS))
        .agg(
            expr("count(*) AS places"),
            *(expr(f"count_if({c.flag}) AS {c.name}") for c in CATEGORIES),
            expr("avg(rating) AS avg_rating"),
        )
    )


def compute_rank_changes(
    history: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Compute rank changes on each neighborhood's leaderboards between consecutive ``timestamps``.

    ``timestamps`` must be ascending. Each leaderboard entry is emitted twice: at its own timestamp
    and, as the previous rank, at the next one. A single aggregation then pairs the two, so the
    history is ranked only once.
    """
    next_ts_map_args = ", ".join(
        timestamp_sql(ts) for pair in pairwise(timestamps) for ts in pair
    )
    stack_sql = f"""stack(2, as_of, rank, NULL, try_element_at(map({next_ts_map_args}), as_of), NULL, rank)
                AS (as_of, rank, previous_rank)"""
    return (
        build_leaderboards(
            history.filter("neighborhood IS NOT NULL"), ["as_of", "neighborhood"]
        )
        .selectExpr("neighborhood", "category", "place_id", stack_sql)
        .filter(f"as_of > {timestamp_sql(timestamps[0])}")
        .groupBy("as_of", "neighborhood", "category", "place_id")
        .agg(expr("max(rank) AS rank"), expr("max(previous_rank) AS previous_rank"))
        .selectExpr(
            "*",
            """CASE WHEN previous_rank IS NULL THEN 'entered'
                    WHEN rank IS NULL THEN 'left'
                    WHEN rank < previous_rank THEN 'up'
                    WHEN rank > previous_rank THEN 'down'
                    ELSE 'same' END AS movement""",
        )
    )


def find_stale_leaderboard_places(
    places: DataFrame, scores: DataFrame, now: datetime
) -> DataFrame:
    """Return staged places unseen for ``STALE_DAYS``, with their neighborhood leaderboard counts."""
    leaderboards = build_leaderboards(
        scores.filter("neighborhood IS NOT NULL"), ["neighborhood"]
    )
    return (
        places.filter(
            f"ingested_at < {midnight_before_sql(timestamp_sql(now), STALE_DAYS)}"
        )
        .join(leaderboards.groupBy("place_id").count(), "place_id", "left")
        .selectExpr(
            "place_id",
            "neighborhood",
            "ingested_at",
            f"datediff(date({timestamp_sql(now)}), date(ingested_at)) AS days_unseen",
            "int(coalesce(count, 0)) AS board_slots",
        )
    )


@job
def category_boards(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the top five places in each category, for a dashboard's landing page."""
    return build_leaderboards(compute_scores(spark, data_dir, now)).selectExpr(
        "category",
        "rank",
        "place_id",
        "score",
        "name",
        "neighborhood",
        "rating",
        "review_count",
        "price_level",
    )


@job
def filter_boards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Precompute and store leaderboards for every neighborhood, cuisine and price combination."""
    cuisines = read_table(spark, data_dir, "cuisine_terms")
    leaderboards = leaderboards_per_filter(
        compute_scores(spark, data_dir, now), cuisines
    )
    return publish(leaderboards, out_dir, "filter_boards")


@job
def facet_counts(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Count the places that match each filter combination, in total and per category."""
    cuisines = read_table(spark, data_dir, "cuisine_terms")
    return counts_per_filter(compute_scores(spark, data_dir, now), cuisines)


@job
def board_movements(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Report monthly entries, exits and rank changes on each neighborhood's leaderboards."""
    return compute_rank_changes(
        compute_score_history(spark, data_dir, now), month_starts(now)
    )


@job
def stale_places(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """List scored places that no run has returned for 30 days, with their leaderboard counts."""
    scores = compute_scores(spark, data_dir, now)
    return find_stale_leaderboard_places(
        read_staged_places(spark, data_dir), scores, now
    )
