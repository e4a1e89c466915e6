"""Row numbering and lag/lead over ordered groups of any size.

A window function sorts each group in a single task. These operators instead range-partition a large
group into consecutive slices, and exchange only the slices' row counts and boundary rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from platerank.sources.scratch import materialize


def number_rows(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global, gapless, 1-based row number, ascending by the SQL expressions ``order``."""
    sliced_df = _slice(df, order)
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))), initial=0
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    row_number_sql = (
        f"row_number() OVER (PARTITION BY _slice ORDER BY {', '.join(order)})"
    )
    return sliced_df.selectExpr(
        "* EXCEPT (_slice)", f"{offset_sql} + {row_number_sql} AS {output_col}"
    )


def with_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    *,
    split: bool,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and values from its two adjacent rows.

    ``previous`` and ``following`` are structs of those rows' ``carry`` columns, null at group
    boundaries. Keys must be non-null, and ``order`` (ascending) must be unique within a group. Set
    ``split`` if a group may be too large for one task; this costs an extra pass over the data.
    """
    carry_struct = f"struct({', '.join(carry)})"
    if not split:
        return _with_window_sequence(df, keys, order, carry_struct)

    sliced_df = _slice(df, [*keys, *order])
    slice_keys = [*keys, "_slice"]
    slice_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY _slice)"
    boundaries = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            expr("count(*) AS size"),
            expr(f"min_by({carry_struct}, struct({', '.join(order)})) AS head"),
            expr(f"max_by({carry_struct}, struct({', '.join(order)})) AS tail"),
        )
        .selectExpr(
            *slice_keys,
            f"sum(size) {slice_window} - size AS _offset",
            f"lag(tail) {slice_window} AS _before",
            f"lead(head) {slice_window} AS _after",
        )
        .filter("_before IS NOT NULL OR _after IS NOT NULL")
    )
    # Only a slice's first and last groups can span slices, so at most two rows each are broadcast.
    return (
        _with_window_sequence(sliced_df, slice_keys, order, carry_struct)
        .join(broadcast(boundaries), slice_keys, "left")
        .selectExpr(
            *df.columns,
            "position + coalesce(_offset, 0) AS position",
            "coalesce(previous, _before) AS previous",
            "coalesce(following, _after) AS following",
        )
    )


def _slice(df: DataFrame, order: Sequence[str]) -> DataFrame:
    # Range bounds come from sampling, so materialize the result to keep slice ids stable.
    partitioned_df = df.repartitionByRange(*map(expr, order))
    return materialize(partitioned_df.selectExpr("*", "spark_partition_id() AS _slice"))


def _with_window_sequence(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry_struct: str
) -> DataFrame:
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return df.selectExpr(
        "*",
        f"CAST(row_number() {window} AS bigint) AS position",
        f"lag({carry_struct}) {window} AS previous",
        f"lead({carry_struct}) {window} AS following",
    )
