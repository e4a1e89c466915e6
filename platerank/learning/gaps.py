"""Impute missing price tiers and cuisines so the price and cuisine filters cover more places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.functions.text import words
from platerank.learning.metrics import report_metrics
from platerank.learning.naive_bayes import predict_held_out
from platerank.scoring.staging import read_staged_places
from platerank.serving.choices import explode_by_cuisine
from platerank.sources.scratch import materialize
from platerank.sources.store import publish
from platerank.sources.tables import read_table

# Default price tier when no training data is available.
FALLBACK_TIER = 2


def predict_tiers(places: DataFrame) -> DataFrame:
    """Return a ``predicted_tier`` for each staged place, trained on the other places' known tiers.

    The features are the place's types, its rating in half-star bins, and whether it has a website.
    """
    features = """array_distinct(concat(
        transform(array_compact(coalesce(all_types, array())), kind -> 'type ' || kind),
        array('rating ' || floor(rating * 2), if(website <> '', 'website', 'no website'))))"""
    examples = places.selectExpr(
        "place_id AS id",
        f"{features} AS features",
        "array_compact(array(price_level)) AS labels",
    )
    predictions = predict_held_out(examples).withColumnRenamed("id", "place_id")
    return places.join(predictions, "place_id", "left").selectExpr(
        "place_id",
        "price_level AS known_tier",
        f"coalesce(predicted, {FALLBACK_TIER}) AS predicted_tier",
    )


def compute_tier_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy on known tiers, along with the majority-class baseline."""
    return (
        predictions.filter("known_tier IS NOT NULL")
        .groupBy("known_tier")
        .agg(
            expr("count(*) AS places"),
            expr("count_if(predicted_tier = known_tier) AS hits"),
        )
        .selectExpr(
            "coalesce(sum(places), 0) AS known_tiers",
            "sum(hits) / sum(places) AS accuracy",
            "max(places) / sum(places) AS baseline_accuracy",
        )
    )


def predict_cuisines(places: DataFrame, cuisines: DataFrame) -> DataFrame:
    """Return a ``predicted_term`` for each named place, trained on words in other places' names.

    ``known_terms`` is the number of cuisines matching the place's types, and ``hit`` indicates
    whether the prediction is one of them.
    """
    named_places = places.filter("name <> ''").select("place_id", "name", "all_types")
    examples = materialize(
        explode_by_cuisine(named_places, cuisines)
        .groupBy("place_id", "name")
        .agg(expr("collect_list(nullif(cuisine, '')) AS labels"))
        .select(expr("place_id AS id"), words("name").alias("features"), "labels")
    )
    return examples.join(predict_held_out(examples), "id", "left").selectExpr(
        "id AS place_id",
        "size(labels) AS known_terms",
        "predicted AS predicted_term",
        "array_contains(labels, predicted) AS hit",
    )


def compute_cuisine_hit_rate(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of labeled places whose prediction matches one of their cuisines."""
    return predictions.filter("known_terms > 0").selectExpr(
        "count(*) AS known_places", "try_divide(count_if(hit), count(*)) AS hit_rate"
    )


@job
def predict_price_tier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a price tier for every rated place, and report the held-out accuracy."""
    places = read_staged_places(spark, data_dir)
    predictions = publish(predict_tiers(places), out_dir, "price_tiers")
    report_metrics(compute_tier_accuracy(predictions), out_dir, "price_tier_metrics")
    return predictions


@job
def infer_cuisine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a cuisine from every rated place's name, and report the held-out hit rate."""
    places = read_staged_places(spark, data_dir)
    cuisine_terms = read_table(spark, data_dir, "cuisine_terms")
    predictions = publish(predict_cuisines(places, cuisine_terms), out_dir, "cuisines")
    report_metrics(compute_cuisine_hit_rate(predictions), out_dir, "cuisine_metrics")
    return predictions.drop("hit")
