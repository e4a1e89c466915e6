"""Read and parse raw search responses. Bad responses are quarantined and never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.functions.json_text import (
    parse_object,
    with_column_once,
    blank_string_values_sql,
)
from platerank.operators.skew import salted_join
from platerank.sources.schemas import REJECTS, SEARCH_RESULT, Schema, to_struct_type
from platerank.sources.scratch import materialize
from platerank.sources.store import publish
from platerank.sources.tables import read_table

# Pruned schema for jobs that only need place IDs; the parser skips all other fields.
ID_ONLY_FIELDS = {"id": SEARCH_RESULT["id"]}

# Source expression for each flattened column. Missing strings and arrays default to empty.
_PLACE_COLUMNS = {
    "name": "coalesce(place.displayName.text, '')",
    "rating": "place.rating",
    "review_count": "place.userRatingCount",
    "price_level": "place.priceLevel",
    "website": "coalesce(place.websiteUri, '')",
    "photo_url": "coalesce(get(place.photos, 0).name, '')",
    "address": "coalesce(place.formattedAddress, '')",
    "types": "coalesce(place.types, array())",
    "hours": "coalesce(place.regularOpeningHours.weekdayDescriptions, array())",
    "lat": "place.location.latitude",
    "lng": "place.location.longitude",
}


def parse_responses(responses: DataFrame, fields: Schema = SEARCH_RESULT) -> DataFrame:
    """Add ``places`` (the parsed results) and ``reason`` (the failure reason, null on success).

    Failed responses have no places and keep their ``body``; it is set to null for the rest.
    """
    result_type = to_struct_type(fields)
    typed_parse = parse_object(
        "if(error IS NULL, body, NULL)", {"places": f"array<{result_type}>"}
    )
    # A single schema mismatch fails the typed parse, so fall back to parsing each result separately.
    fallback_schema = {"places": "array<string>"}
    fallback_body_sql = "if(error IS NULL AND typed IS NULL, body, NULL)"
    fallback_parse = parse_object(fallback_body_sql, fallback_schema)
    # Parsed as strings, an object and a string containing one are identical. Blanking the string
    # values tells them apart.
    blanked_parse = parse_object(
        blank_string_values_sql(fallback_body_sql), fallback_schema
    )
    parse_result_sql = f"(text, shape) -> if(startswith(shape, '{{'), from_json(text, '{result_type}'), NULL)"
    parsed = with_column_once(
        with_column_once(responses, "typed", typed_parse), "loose", fallback_parse
    )
    return parsed.withColumn("shapes", blanked_parse).selectExpr(
        "* EXCEPT (body, typed, loose, shapes)",
        "if(typed IS NULL AND loose IS NULL, body, NULL) AS body",
        """CASE WHEN error IS NOT NULL THEN 'error'
                WHEN body IS NULL OR body = '' THEN 'no_body'
                WHEN typed IS NULL AND loose IS NULL THEN 'malformed' END AS reason""",
        f"coalesce(typed.places, zip_with(loose.places, shapes.places, {parse_result_sql})) AS places",
    )


def rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the distinct failed responses with their body and failure reason."""
    return parsed.filter("reason IS NOT NULL").selectExpr(*REJECTS).distinct()


def explode_results(parsed: DataFrame) -> DataFrame:
    """Return one row per result, valid or not, with ``pos``, ``place_id`` and the ``place`` struct."""
    # posexplode_outer stops the optimizer from inferring a filter that would parse the JSON again.
    results = parsed.selectExpr(
        "* EXCEPT (places)", "posexplode_outer(places) AS (pos, place)"
    )
    return results.filter("pos IS NOT NULL").selectExpr("*", "place.id AS place_id")


def get_results_with_id(parsed: DataFrame) -> DataFrame:
    """Return the results that have a non-empty ``place_id``."""
    return explode_results(parsed).filter("place_id <> ''")


def flat_places(parsed: DataFrame) -> DataFrame:
    """Return one flattened row per returned place, with the search that returned it."""
    return get_results_with_id(parsed).selectExpr(
        "response_id",
        "pos",
        "run_ts",
        "request_seq",
        "area_id",
        "included_type",
        "place_id",
        *(f"{expr} AS {name}" for name, expr in _PLACE_COLUMNS.items()),
        "neighborhood",
    )


def read_responses(
    spark: SparkSession, data_dir: str, fields: Schema = SEARCH_RESULT
) -> DataFrame:
    """Read and parse the raw responses without deduplicating them."""
    return parse_responses(read_table(spark, data_dir, "search_responses"), fields)


def read_distinct_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the raw responses, deduplicated by ``response_id``."""
    responses = read_table(spark, data_dir, "search_responses")
    return parse_responses(responses.dropDuplicates(["response_id"]))


@job
def flatten_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each response into one row per returned place, with its position."""
    return flat_places(read_distinct_responses(spark, data_dir))


@job
def failed_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the failed responses and report whether each request succeeded on a retry."""
    responses = materialize(
        read_responses(spark, data_dir, ID_ONLY_FIELDS).drop("places")
    )
    rejects = publish(rejected_responses(responses), out_dir, "rejected_responses")
    request_key = ["run_ts", "request_seq"]
    succeeded = (
        responses.filter("reason IS NULL")
        .selectExpr(*request_key, "true AS answered")
        .distinct()
    )
    return salted_join(
        rejects, succeeded, request_key, spread_by="response_id", how="left"
    ).selectExpr(
        "response_id",
        *request_key,
        "neighborhood",
        "included_type",
        "error",
        "reason",
        "answered IS NOT NULL AS recovered",
    )
