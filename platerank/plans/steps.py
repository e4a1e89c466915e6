"""Jobs for inspecting the inputs of the loads and the output of a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.changes.observations import read_snapshot_observations
from platerank.plans.loads import extract_photos
from platerank.plans.refresh import Warehouse
from platerank.sources.conform import conform_to_schema
from platerank.sources.inputs import input_path
from platerank.sources.schemas import PLACES
from platerank.sources.tables import read_table


@job
def scan_table(
    spark: SparkSession, data_dir: str, table: str = "raw_restaurants"
) -> DataFrame:
    """Read a table using its declared schema. Defaults to the place table."""
    return read_table(spark, data_dir, table)


@job
def typed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the snapshots from their source file types to the place table's schema."""
    raw_df = spark.read.parquet(input_path(data_dir, "place_snapshots"))
    return conform_to_schema(raw_df, {"observation_id": "bigint", **PLACES})


@job
def photo_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that each run contributes to the photo table."""
    return extract_photos(read_snapshot_observations(spark, data_dir))


@job
def refresh_pipeline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the weekly refresh and return its quality report."""
    warehouse = Warehouse(spark, out_dir, seed_dir=data_dir)
    warehouse.refresh(read_table(spark, data_dir, "search_responses"))
    return warehouse.quality.read()
