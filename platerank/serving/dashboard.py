"""Dashboard page data: the four leaderboards for a user's filters, with a card for each entry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import mode

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.scoring.scores import compute_scores
from platerank.serving.boards import LEADERBOARD_SIZE, build_leaderboards
from platerank.serving.cards import build_place_cards
from platerank.serving.recommend import filter_places


def build_leaderboard_cards(
    scores: DataFrame,
    neighborhood: str | None = None,
    cuisine: str | None = None,
    price: str | int | None = None,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return cards for each category's top places that match the filters, in one scan."""
    leaderboards = build_leaderboards(
        filter_places(scores, None, neighborhood, cuisine, price), size=size
    )
    return build_place_cards(leaderboards, lead=("category", "rank", "score"))


@job
def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    neighborhood: str | None = None,
    cuisine: str = "restaurant",
    price: str | int = 2,
) -> DataFrame:
    """Build the four leaderboards for one filter combination.

    ``neighborhood`` defaults to the one with the most places. Pass '' to leave a filter unset.
    """
    scores = compute_scores(spark, data_dir, now)
    if neighborhood is None:
        neighborhood = scores.select(mode("neighborhood", deterministic=True)).first()[
            0
        ]
    return build_leaderboard_cards(scores, neighborhood, cuisine, price)
