"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from platerank.sources import files

# The root scratch folder of each Spark application.
_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for temporary data that is deleted when the application exits.

    The path is under the shared folder configured in ``spark.checkpoint.dir``. Only a local
    session may omit that setting, in which case the system temp folder is used.
    """
    context = spark.sparkContext
    if context not in _scratch_roots:
        base_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not base_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = base_dir or f"file://{tempfile.gettempdir()}"
        _scratch_roots[context] = f"{base_dir.rstrip('/')}/platerank-{uuid.uuid4().hex}"
        files.make_temporary_folder(spark, _scratch_roots[context])
    return f"{_scratch_roots[context]}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir`` if given, or a scratch folder for a dry run."""
    return str(out_dir).rstrip("/") if out_dir else scratch_folder(spark)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, in ``spark`` or their own session.

    This truncates the lineage, lets several consumers reuse one computation, and gives the
    optimizer accurate size statistics, so it broadcasts the result only if it really is small.
    """
    spark = spark or rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the writes inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
