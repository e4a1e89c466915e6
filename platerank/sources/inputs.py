"""Readers for input tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.sources import files
from platerank.sources.schemas import INPUT_TABLES, to_ddl
from platerank.sources.store import empty_table

MAX_BATCH_BYTES = 256 << 30


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        input_path(data_dir, name)
    )


def read_input_or_empty(
    spark: SparkSession, data_dir: str | None, name: str
) -> DataFrame:
    """Read an input table, or return an empty one if it is missing, as before the first run."""
    if data_dir and files.exists(spark, input_path(data_dir, name)):
        return read_input(spark, data_dir, name)
    return empty_table(spark, INPUT_TABLES[name])


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream an input table. Each micro-batch reads new files, up to about ``max_bytes``."""
    # The file source accepts a single file only as a glob pattern, hence the braces.
    pattern = input_path(data_dir, f"{{{name}}}")
    options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return (
        spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
        .options(**options)
        .parquet(pattern)
    )
