"""Staging models that convert the raw place table and change log to typed inputs for scoring."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.changes.images import NUMERIC_FIELD_PARSERS, get_image_value, parse_image
from platerank.functions.text import to_sql_literals
from platerank.sources.tables import read_table

PLACES_VIEW = "stg_restaurants"
EVENTS_VIEW = "stg_cdc_events"

CHANGE_TYPES = ("INSERT", "UPDATE")
IS_CHANGE_SQL = f"change_type IN ({to_sql_literals(*CHANGE_TYPES)})"

# The search service's price levels, in order of tiers 1 to 4.
PRICE_LEVELS = (
    "PRICE_LEVEL_INEXPENSIVE",
    "PRICE_LEVEL_MODERATE",
    "PRICE_LEVEL_EXPENSIVE",
    "PRICE_LEVEL_VERY_EXPENSIVE",
)
PRICE_TIER_SQL = f"int(nullif(array_position(array({to_sql_literals(*PRICE_LEVELS)}), price_level), 0))"


def stage_places(places: DataFrame) -> DataFrame:
    """Filter to rated places and map the price level to a tier of 1 to 4, or null if unknown."""
    return places.filter("rating IS NOT NULL").selectExpr(
        "place_id",
        "name",
        "rating",
        "review_count",
        "address",
        "lat",
        "lng",
        "neighborhood",
        "website",
        "photo_url",
        "ingested_at",
        f"{PRICE_TIER_SQL} AS price_level",
        "types AS all_types",
        "hours",
    )


def stage_events(events: DataFrame, extra_columns: Iterable[str] = ()) -> DataFrame:
    """Filter to inserts and updates, and parse their CDC images into ratings and review counts.

    An image is read from storage and parsed only if the caller uses one of its fields. Columns
    in ``extra_columns`` are passed through unchanged.
    """
    images = {
        prefix: parse_image(f"{prefix}_value", list(NUMERIC_FIELD_PARSERS))
        for prefix in ("new", "old")
    }
    return (
        events.filter(IS_CHANGE_SQL)
        .withColumns(images)
        .select(
            "event_id",
            "place_id",
            "change_type",
            "detected_at",
            *(
                get_image_value(prefix, field).alias(f"{prefix}_{field}")
                for field in NUMERIC_FIELD_PARSERS
                for prefix in images
            ),
            *extra_columns,
        )
    )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def read_staged_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the place table."""
    return stage_places(read_table(spark, data_dir, "raw_restaurants"))


def read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the change log."""
    return stage_events(read_table(spark, data_dir, "cdc_events"))


@job
def stg_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the rated places and register them as the view ``stg_restaurants``."""
    return register_view(read_staged_places(spark, data_dir), PLACES_VIEW)


@job
def stg_cdc_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the change log and register it as the view ``stg_cdc_events``."""
    return register_view(read_staged_events(spark, data_dir), EVENTS_VIEW)
