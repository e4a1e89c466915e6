"""Similar-place recommendations based on shared place types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.operators.similar_sets import find_most_similar_sets
from platerank.places.nearby import MAX_SUGGESTIONS
from platerank.scoring.staging import read_staged_places


def find_places_with_similar_types(
    places_df: DataFrame, k: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return each staged place's top ``k`` neighborhood matches by Jaccard similarity of types.

    Ties are broken by higher rating, then lower id.
    """
    type_sets_df = places_df.filter("neighborhood IS NOT NULL").selectExpr(
        "place_id AS id",
        "neighborhood AS group",
        "array_distinct(array_compact(all_types)) AS elements",
        "rating AS merit",
    )
    similar_df = find_most_similar_sets(type_sets_df, k)
    return similar_df.toDF("place_id", "rank", "similar_place_id", "similarity")


@job
def similar_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rated place, suggest the five in its neighborhood with the most similar types."""
    return find_places_with_similar_types(read_staged_places(spark, data_dir))
