"""Jobs that expose each intermediate step from responses to snapshots, for tracing data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.search.responses import (
    ID_ONLY_FIELDS,
    read_distinct_responses,
    read_responses,
    get_results_with_id,
    explode_results,
)
from platerank.search.snapshots import (
    SEARCH_ORDER,
    SNAPSHOT_KEY,
    deduplicate_places,
    build_snapshots,
    with_json_arrays,
)
from platerank.sources.schemas import ARRAY_FIELDS


@job
def scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw search result, before IDs are validated or defaults are applied."""
    return explode_results(read_distinct_responses(spark, data_dir)).selectExpr(
        "response_id",
        "pos",
        "place_id",
        "place.displayName.text AS name",
        "place.rating",
        "place.userRatingCount AS review_count",
        "place.priceLevel AS price_level",
        "place.websiteUri AS website",
        "place.photos.name AS photos",
        "place.formattedAddress AS address",
        "place.types",
        "place.regularOpeningHours.weekdayDescriptions AS hours",
        "place.location.latitude AS lat",
        "place.location.longitude AS lng",
    )


@job
def filter_valid_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the search results that have a valid place ID."""
    results = get_results_with_id(read_responses(spark, data_dir, ID_ONLY_FIELDS))
    return results.select("response_id", "pos", "place_id").distinct()


@job
def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first search to return each place in each run, which determines its neighborhood."""
    deduplicated = deduplicate_places(
        get_results_with_id(read_responses(spark, data_dir, ID_ONLY_FIELDS))
    )
    return deduplicated.select(*SNAPSHOT_KEY, *SEARCH_ORDER, "neighborhood")


@job
def arrays_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each snapshot row's types and hours in their stored form, as JSON strings."""
    snapshots = with_json_arrays(build_snapshots(read_responses(spark, data_dir)))
    return snapshots.select(*SNAPSHOT_KEY, *ARRAY_FIELDS)
