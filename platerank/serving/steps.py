"""Jobs that apply one recommendation filter or card transformation to the full score table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from platerank.catalog import job
from platerank.functions.times import DEFAULT_NOW
from platerank.scoring.scores import compute_scores, neighborhood_stats
from platerank.serving.cards import DEFAULT_PHOTO_BASE, restaurant_cards
from platerank.serving.recommend import RECORD_COLUMNS, filter_places, recommend
from platerank.serving.requests import DEFAULT_LIMIT


@job
def category_top_k(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    category: str = "best_overall",
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top places in a category, by default the 20 best overall."""
    return recommend(compute_scores(spark, data_dir, now), category, limit=limit)


@job
def filter_category(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    category: str = "hidden_gem",
) -> DataFrame:
    """Filter scored places by category, defaulting to hidden gems."""
    return filter_places(compute_scores(spark, data_dir, now), category=category)


@job
def filter_neighborhood(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    neighborhood: str | None = None,
) -> DataFrame:
    """Filter scored places by neighborhood (case-insensitive), defaulting to the most common."""
    if neighborhood is None:
        stats = neighborhood_stats(spark, data_dir).filter("neighborhood <> ''")
        largest = stats.orderBy(desc("places"), "neighborhood").first()
        neighborhood = largest and largest.neighborhood
    return filter_places(
        compute_scores(spark, data_dir, now), neighborhood=neighborhood
    )


@job
def filter_cuisine(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    cuisine: str = "burger",
) -> DataFrame:
    """Filter scored places to those whose types match a cuisine, defaulting to 'burger'."""
    return filter_places(compute_scores(spark, data_dir, now), cuisine=cuisine)


@job
def filter_price(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW, price: str = "2"
) -> DataFrame:
    """Filter scored places by price tier, defaulting to tier 2."""
    return filter_places(compute_scores(spark, data_dir, now), price=price)


@job
def project_recommendation(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Select the recommendation record columns for every scored place."""
    return compute_scores(spark, data_dir, now).selectExpr(*RECORD_COLUMNS)


@job
def price_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored place's price as dollar signs, or 'N/A'."""
    return restaurant_cards(spark, data_dir).select("place_id", "price_label")


@job
def photo_media_url(
    spark: SparkSession, data_dir: str, photo_base: str = DEFAULT_PHOTO_BASE
) -> DataFrame:
    """Return each scored place's photo URL, or null if it has no photo."""
    cards = restaurant_cards(spark, data_dir, photo_base=photo_base)
    return cards.select("place_id", "photo_link")


@job
def badges(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each scored place's category badges in display order."""
    return restaurant_cards(spark, data_dir, now).select("place_id", "badges")


@job
def score_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill fractions, from 0 to 1, of each scored place's three score bars."""
    return restaurant_cards(spark, data_dir).select(
        "place_id", "rating_fraction", "popularity_fraction", "hidden_gem_fraction"
    )
