"""Validate logged recommendation requests and normalize their filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.functions.text import to_sql_literals
from platerank.serving.choices import CATEGORIES
from platerank.sources.tables import read_table

DEFAULT_LIMIT = 20

INTEGER_PATTERN = "-?[0-9]+"

# The columns that determine which places a request returns, and in which order.
FILTERS = ["category", "neighborhood", "cuisine", "tier"]

_REJECT_REASON_SQL = rf"""
    CASE WHEN row_limit < 0 THEN 'negative_limit'
         WHEN price <> '' AND price NOT RLIKE r'\A{INTEGER_PATTERN}\z' THEN 'price_not_an_integer'
    END"""


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests with their original columns and a rejection ``reason``."""
    return requests.selectExpr("*", f"{_REJECT_REASON_SQL} AS reason").filter(
        "reason IS NOT NULL"
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests, with '' for unset filters and the default for a missing limit.

    An unknown category is treated as unset. ``tier`` is the price without leading zeros; it stays
    a string so that an arbitrarily large number matches no place instead of overflowing.
    """
    known_categories = to_sql_literals(*(category.name for category in CATEGORIES))
    return requests.filter(f"{_REJECT_REASON_SQL} IS NULL").selectExpr(
        "request_id",
        "requested_at",
        f"if(category IN ({known_categories}), category, '') AS category",
        "coalesce(lower(neighborhood), '') AS neighborhood",
        "coalesce(lower(cuisine), '') AS cuisine",
        "coalesce(price, '') AS price",
        "coalesce(regexp_replace(price, '^0+(?=[0-9])', ''), '') AS tier",
        f"coalesce(row_limit, {DEFAULT_LIMIT}) AS row_limit",
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the logged requests."""
    return read_table(spark, data_dir, "recommendation_requests").distinct()
