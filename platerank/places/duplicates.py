"""Duplicate detection for businesses that are listed under multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from platerank.catalog import job
from platerank.functions.text import char_ngrams, normalize_alphanumeric
from platerank.operators.near_duplicates import find_near_duplicate_pairs
from platerank.operators.proximity import POSITION, cluster_within
from platerank.operators.skew import salted_join
from platerank.places.nearby import HAS_LOCATION_SQL
from platerank.sources.scratch import materialize
from platerank.sources.tables import read_table

DUPLICATE_RADIUS_M = 100
MIN_TEXT_SIMILARITY = 0.85


def group_duplicate_listings(
    places_df: DataFrame, radius_m: float = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Assign each place to a duplicate group and pick the most reviewed listing as canonical.

    Two listings match if their normalized alphanumeric names are equal and they are within the
    radius. Groups are the connected components of matches; an unmatched place is its own group.
    """
    match_columns = ["plain_name", *POSITION]
    normalized_df = materialize(
        places_df.withColumn("plain_name", normalize_alphanumeric("name")).select(
            "place_id", "review_count", *match_columns
        )
    )
    matchable_df = normalized_df.filter(f"plain_name <> '' AND {HAS_LOCATION_SQL}")
    clusters_df = cluster_within(
        materialize(matchable_df.select(*match_columns).distinct()),
        radius_m,
        match_columns[:1],
    )
    members_df = materialize(
        salted_join(
            normalized_df, clusters_df, match_columns, spread_by="place_id", how="left"
        ).selectExpr(
            "place_id",
            "review_count",
            "coalesce('site ' || cluster, 'id ' || place_id) AS listing",
        )
    )
    groups_df = members_df.groupBy("listing").agg(
        expr("min(place_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr(
            "min(struct(isnull(review_count), -review_count, place_id)).place_id keep_place_id"
        ),
    )
    return salted_join(members_df, groups_df, ["listing"], spread_by="place_id").select(
        "place_id", "group_id", "group_size", "keep_place_id"
    )


def find_similar_listings(
    places_df: DataFrame, threshold: float = MIN_TEXT_SIMILARITY
) -> DataFrame:
    """Return near-duplicate place pairs by character trigram similarity of name and address."""
    trigrams_df = (
        places_df.filter("name <> '' AND address <> ''")
        .repartition("place_id")
        .withColumn("text", normalize_alphanumeric("concat(name, address)"))
        .select(col("place_id").alias("id"), char_ngrams("text", 3).alias("pieces"))
    )
    return find_near_duplicate_pairs(trigrams_df, threshold).toDF(
        "place_id_a", "place_id_b", "similarity"
    )


@job
def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings by name and location, and pick a canonical listing per group."""
    return group_duplicate_listings(read_table(spark, data_dir, "raw_restaurants"))


@job
def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates by name and address, even where coordinates are missing or wrong."""
    return find_similar_listings(read_table(spark, data_dir, "raw_restaurants"))
