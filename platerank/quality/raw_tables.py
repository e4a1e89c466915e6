"""Checks on the raw tables for data issues that staging would mask or that would break a merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from platerank.catalog import job
from platerank.changes.images import TRACKED_STRUCT_SQL
from platerank.functions.text import to_sql_literals
from platerank.scoring.staging import CHANGE_TYPES, PRICE_LEVELS
from platerank.sources.tables import read_table

# SQL predicate for each inconsistency. A table's column is null if the place is missing from it.
_INCONSISTENCY_CONDITIONS = {
    "no_state": "place IS NOT NULL AND state IS NULL",
    "state_differs": "place <> state",
    "no_insert": "place IS NOT NULL AND inserted IS NOT TRUE",
    "photo_differs": "place.photo_url <> '' AND photo IS DISTINCT FROM place.photo_url",
    "orphan_state": "place IS NULL AND state IS NOT NULL",
    "orphan_photo": "place IS NULL AND photo IS NOT NULL",
    "orphan_events": "place IS NULL AND inserted IS NOT NULL",
}


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with counts of rows (``occurrences``) and distinct rows (``versions``).

    Rows are compared by a 64-bit hash, so only keys and hashes are shuffled.
    """
    # xxhash64 skips nulls, so add a null flag per column to distinguish (null, 'a') from ('a', null).
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in df.columns)
    return (
        df.groupBy(*keys)
        .agg(
            expr("count(*) AS occurrences"),
            expr(f"count(DISTINCT xxhash64({hash_args})) AS versions"),
        )
        .filter("occurrences > 1")
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the column's values not in ``accepted_values``, with row counts. Nulls are ignored."""
    return (
        df.filter(f"{column} NOT IN ({to_sql_literals(*accepted_values)})")
        .groupBy(lit(column).alias("column_name"), col(column).alias("bad_value"))
        .agg(expr("count(*) AS failing_rows"))
    )


def find_inconsistencies(
    places: DataFrame, photos: DataFrame, state: DataFrame, events: DataFrame
) -> DataFrame:
    """Reconcile the four stored tables, returning one row per place and inconsistency type."""
    insert_flags_df = (
        events.filter("place_id IS NOT NULL")
        .groupBy("place_id")
        .agg(expr("bool_or(change_type <=> 'INSERT') AS inserted"))
    )
    source_dfs = {
        "place": places.selectExpr("place_id", f"{TRACKED_STRUCT_SQL} AS place"),
        "state": state.selectExpr("place_id", f"{TRACKED_STRUCT_SQL} AS state"),
        "photo": photos.selectExpr("place_id", "photo_resource_name AS photo"),
    }
    # A union plus groupBy needs one shuffle, whereas chained full outer joins need one per join.
    union_df = insert_flags_df
    for source_df in source_dfs.values():
        union_df = union_df.unionByName(source_df, allowMissingColumns=True)
    joined_df = union_df.groupBy("place_id").agg(
        *(
            expr(f"any_value({name}, true) AS {name}")
            for name in [*source_dfs, "inserted"]
        )
    )
    problems_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _INCONSISTENCY_CONDITIONS.items()
    )
    return joined_df.selectExpr(
        "place_id", f"explode(array({problems_sql})) AS problem"
    ).filter("problem IS NOT NULL")


@job
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the change log and the snapshots, and whether their rows differ."""
    duplicate_events = find_duplicate_keys(
        read_table(spark, data_dir, "cdc_events"), ["event_id"]
    )
    duplicate_places = find_duplicate_keys(
        read_table(spark, data_dir, "place_snapshots"), ["place_id", "run_ts"]
    )
    count_columns = ("occurrences", "versions")
    return duplicate_places.selectExpr(
        "'place_snapshots' AS table_name",
        "place_id AS key_value",
        "run_ts",
        *count_columns,
    ).union(
        duplicate_events.selectExpr("'cdc_events'", "event_id", "NULL", *count_columns)
    )


@job
def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the change types and price levels that staging would silently drop or set to null."""

    def check_column(
        table: str, column: str, accepted_values: Sequence[str]
    ) -> DataFrame:
        failures_df = find_unaccepted_values(
            read_table(spark, data_dir, table), column, accepted_values
        )
        return failures_df.selectExpr(f"'{table}' AS table_name", "*")

    return check_column("cdc_events", "change_type", CHANGE_TYPES).union(
        check_column("raw_restaurants", "price_level", PRICE_LEVELS)
    )


@job
def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that are inconsistent across tables, e.g. after a load's CDC step failed."""
    tables = (
        "raw_restaurants",
        "raw_restaurant_photos",
        "restaurant_hashes",
        "cdc_events",
    )
    return find_inconsistencies(*(read_table(spark, data_dir, name) for name in tables))
