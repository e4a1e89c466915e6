"""Operators that merge a batch into a target table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    deleted: str = "false",
) -> DataFrame:
    """Upsert ``batch_df`` into ``target_df``, replacing matched rows in full and keeping the rest.

    Both inputs must have unique, non-null keys. Batch rows that satisfy the SQL condition
    ``deleted`` delete their key instead. The operation is idempotent.
    """
    unchanged_df = target_df.join(batch_df.select(*keys), list(keys), "left_anti")
    return (
        batch_df.filter(f"NOT ({deleted})")
        .selectExpr(*target_df.columns)
        .unionByName(unchanged_df)
    )


def merge_counts(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the non-key columns of both tables per key. Null is treated as a regular key value."""
    sums = (
        expr(f"sum({name}) AS {name}") for name in target_df.columns if name not in keys
    )
    return target_df.unionByName(batch_df).groupBy(*keys).agg(*sums)
