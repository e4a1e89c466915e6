"""Top-N rows per group, without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Spark's default for spark.sql.optimizer.windowGroupLimitThreshold.
MAX_TOP_ROWS = 1000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's top ``count`` rows by the SQL ``order_by``, with a 1-based ``rank_col``.

    Spark plans a constant bound on ``row_number`` as a limit on both sides of the shuffle, so
    each task emits at most ``count`` rows per group, regardless of group size. This optimization
    does not apply above ``MAX_TOP_ROWS``; use ``sequence.with_sequence`` for larger limits.
    """
    if count > MAX_TOP_ROWS:
        raise ValueError(f"count must be at most {MAX_TOP_ROWS}, got {count}")
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}"
    return df.selectExpr("*", rank_sql).filter(f"{rank_col} <= {count}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to the SQL ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")
