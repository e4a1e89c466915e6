"""Salted joins for skewed data, where one join key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle. That excludes the most common case here: joining rows back to their group's aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

# A key with more rows than this is considered hot and is salted across several tasks.
ROWS_PER_TASK = 200_000

# Caps the broadcast list of hot keys (16 bytes each). A key that is not on the list is joined
# unsalted, and holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the hottest keys as ``_key`` (a hash) and ``_salts`` (the number of salt buckets)."""
    return (
        df.groupBy(expr(f"xxhash64({', '.join(keys)}) AS _key"))
        .agg(expr(f"ceil(count(*) / {rows_per_task}) AS _salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key")
        .limit(MAX_HOT_KEYS)
    )


def has_hot_key(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> bool:
    """Return whether any key is hot. Reads only the key columns."""
    return not find_hot_keys(df, keys, rows_per_task).isEmpty()


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    fan_out: bool = False,
) -> DataFrame:
    """Compute ``df.join(lookup_df, keys, how)``, salting the hot keys of ``df`` across tasks.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. Lookup rows
    are replicated to every salt bucket for hot keys only. ``how`` must be an inner or left join
    type, and the join keys must have the same types on both sides. The key columns of ``df`` are
    read twice. Lower ``rows_per_task`` when each row matches many lookup rows.
    Set ``fan_out`` when small inputs can produce a very large result: it prevents Spark from
    broadcasting or coalescing them, which would collapse the salt buckets into a single task.
    """
    hot_keys_df = broadcast(find_hot_keys(df, keys, rows_per_task))
    key_hash_sql = f"xxhash64({', '.join(keys)}) AS _key"

    def with_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = input_df.selectExpr("*", key_hash_sql).join(
            hot_keys_df, "_key", "left"
        )
        return joined_df.selectExpr("* EXCEPT (_key, _salts)", f"{salt_sql} AS _salt")

    salted_df = with_salt(df, f"coalesce(pmod(xxhash64({spread_by}), _salts), 0)")
    replicated_df = with_salt(
        lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    if fan_out:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_df = salted_df.repartition(num_partitions, *keys, "_salt").hint("merge")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
