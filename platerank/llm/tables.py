"""Helpers to read the corpus, materialize intermediate tables, and join them back to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from platerank.operators.skew import salted_join
from platerank.sources.inputs import input_path
from platerank.sources.scratch import scratch_folder

# Document text as passed to the operators: never null, and always valid UTF-8.
TEXT_SQL = "make_valid_utf8(coalesce(CAST(text AS string), ''))"

# Content-based row key: stable across scans and retries, even with null or duplicate ids.
DOC_KEY_SQL = (
    "named_struct('doc_id', CAST(doc_id AS bigint), 'text_hash', xxhash64(text))"
)

MAX_BROADCAST_BYTES = 24 << 20
_ROW_OVERHEAD_BYTES = 48
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, name))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{TEXT_SQL} AS text"
    )


def with_doc_key(documents: DataFrame) -> DataFrame:
    """Select ``doc_key`` and ``text``, nesting the row in ``original`` to avoid name collisions."""
    return documents.selectExpr(
        f"{DOC_KEY_SQL} AS doc_key", f"{TEXT_SQL} AS text", "struct(*) AS original"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This truncates the lineage and the result survives executor loss, so upstream shuffle files are
    cleaned up immediately. A job's disk usage is then that of its largest step, not of all steps.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a materialized table's in-memory size, which compressed file sizes don't reflect."""
    row_bytes = f"{_ROW_OVERHEAD_BYTES} + octet_length(CAST(struct(*) AS string))"
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized table, broadcasting it if small and salting hot keys otherwise."""
    if estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, spread_by=spread_by, how=how)


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a materialized table with one row per ``doc_key``.

    A small table is broadcast to avoid shuffling the documents. Otherwise only duplicate rows share
    a join key, and adaptive query execution handles any resulting skew.
    """
    can_broadcast = estimate_size_bytes(findings) <= MAX_BROADCAST_BYTES
    return documents.join(
        broadcast(findings) if can_broadcast else findings, "doc_key", how
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
