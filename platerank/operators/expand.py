"""Cross join of rows with a list of entries, such as place types or runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from platerank.operators.sequence import number_rows
from platerank.operators.skew import salted_join

# Maximum number of entries to send to every task as a single array.
MAX_INLINE_ENTRIES = 1000


def cross_join_entries(
    df: DataFrame, entries: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> DataFrame:
    """Cross join ``df`` with ``entries``, adding a 0-based ``entry_index`` and ``entry_count``.

    Entries are indexed in ascending order of their columns. A short list is exploded within each
    task, avoiding a join or shuffle. A long list is joined on its index.
    """
    entry_count = entries.count()
    if entry_count <= max_inline:
        entry_array = entries.selectExpr("array_sort(collect_list(struct(*)))").scalar()
        expanded_df = df.select(
            "*", posexplode(entry_array).alias("entry_index", "entry")
        )
    else:
        indexed_entries = number_rows(entries, entries.columns, "_number").selectExpr(
            "CAST(_number - 1 AS int) AS entry_index",
            "struct(* EXCEPT (_number)) AS entry",
        )
        exploded_df = df.selectExpr(
            "*", f"explode(sequence(0, {entry_count - 1})) AS entry_index"
        )
        expanded_df = salted_join(
            exploded_df,
            indexed_entries,
            ["entry_index"],
            spread_by=", ".join(df.columns),
        )
    return expanded_df.selectExpr(
        *df.columns, "entry.*", "entry_index", f"{entry_count}L AS entry_count"
    )
