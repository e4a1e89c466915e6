"""CDC row images and fingerprints. An image is a JSON object of a place's tracked fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.changes.observations import parse_array_columns
from platerank.functions.json_text import decimal_number, parse_object, whole_number
from platerank.operators.skew import salted_join
from platerank.sources.schemas import ARRAY_FIELDS, TRACKED_FIELDS
from platerank.sources.scratch import materialize
from platerank.sources.tables import read_table

# SQL for a struct of the tracked fields, sorted to match the key order of an image.
TRACKED_STRUCT_SQL = f"struct({', '.join(sorted(TRACKED_FIELDS))})"

NUMERIC_FIELD_PARSERS = {"rating": decimal_number, "review_count": whole_number}


def image_sql(struct_sql: str = TRACKED_STRUCT_SQL) -> str:
    """Return SQL that serializes a struct of tracked fields to JSON, including null fields."""
    return f"to_json({struct_sql}, map('ignoreNullFields', 'false'))"


def fingerprint_sql(struct_sql: str = TRACKED_STRUCT_SQL) -> str:
    """Return SQL for a hash that matches between rows when all their tracked fields are equal."""
    return f"md5({image_sql(struct_sql)})"


def parse_image(text: str, fields: Sequence[str] = TRACKED_FIELDS) -> Column:
    """Parse an image into a struct of strings, or null if it is not one complete JSON object."""
    return parse_object(text, dict.fromkeys(fields, "string"))


def get_image_value(image: str, field: str) -> Column:
    """Extract a typed field from a parsed image, so that 4, 4.0 and "4.0" compare equal."""
    field_path = f"{image}.{field}"
    if field in NUMERIC_FIELD_PARSERS:
        return NUMERIC_FIELD_PARSERS[field](field_path)
    return expr(
        f"from_json({field_path}, 'array<string>')"
        if field in ARRAY_FIELDS
        else field_path
    )


def fingerprint_observations(observations: DataFrame) -> DataFrame:
    """Return each observation's fingerprint and the lowest observation id that shares it."""
    fingerprints = materialize(
        parse_array_columns(observations)
        .selectExpr("observation_id", "place_id", f"{fingerprint_sql()} AS fingerprint")
        .distinct()
    )
    first_ids = fingerprints.groupBy("fingerprint").agg(
        expr("min(observation_id) AS first_equal_id")
    )
    joined = salted_join(
        fingerprints, first_ids, ["fingerprint"], spread_by="observation_id"
    )
    return joined.select(*fingerprints.columns, "first_equal_id")


@job
def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the tracked fields of every observation to identify duplicate content."""
    return fingerprint_observations(read_table(spark, data_dir, "place_snapshots"))
