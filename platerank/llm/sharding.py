"""Size-balanced sharding using longest-processing-time-first (LPT) scheduling.

Groups are assigned in descending size order, each to the least loaded shard (Graham, "Bounds on
multiprocessing timing anomalies", 1969). LPT is sequential, but groups of equal size are
interchangeable, so the heap only processes the group count for each size and computes per-shard
quotas; a corpus of B bytes has fewer than sqrt(2B) distinct sizes. Groups then fill the quotas in
parallel, producing exactly the same loads as sequential assignment.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from platerank.llm.batches import Batches, iter_rows
from platerank.llm.tables import join_materialized, read_corpus, materialize
from platerank.operators.sequence import number_rows

NUM_SHARDS = 16
_TEXT_BYTES_SQL = "CAST(coalesce(CAST(text AS string), '') AS binary)"


def distribute_equal_groups(
    heap: list[tuple[int, int]], group_size: int, num_groups: int
) -> list[int]:
    """Add equal-sized groups to a ``(load, shard)`` heap in place and return each shard's quota."""
    quotas = [0] * len(heap)
    # With more groups than shards, binary search for the highest load level to bulk-fill up to.
    low = heap[0][0]
    high = heap[0][0] + group_size * num_groups
    while num_groups > len(heap) and low < high:
        level = (low + high + 1) // 2
        if sum(max(level - load, 0) // group_size for load, _ in heap) <= num_groups:
            low = level
        else:
            high = level - 1
    for index, (load, shard) in enumerate(heap):
        quotas[shard] = max(low - load, 0) // group_size
        heap[index] = (load + quotas[shard] * group_size, shard)
    heapq.heapify(heap)

    for _ in range(num_groups - sum(quotas)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + group_size, shard))
        quotas[shard] += 1
    return quotas


def schedule_groups(groups: DataFrame, num_shards: int) -> DataFrame:
    """Map ``(group_key, weight)`` rows to ``(group_key, shard)``. Weights must be positive."""

    def compute_quotas(batches: Batches) -> Batches:
        heap = [(0, shard) for shard in range(num_shards)]
        num_assigned = 0
        for batch in batches:
            target_shards, last_ranks = [], []
            for weight, count in iter_rows([batch]):
                quotas = distribute_equal_groups(heap, weight, count)
                target_shards.append(
                    [shard for shard, quota in enumerate(quotas) if quota]
                )
                last_ranks.append(
                    [num_assigned + total for total in accumulate(filter(None, quotas))]
                )
                num_assigned += count
            yield pa.record_batch(
                {"weight": batch[0], "takers": target_shards, "last_ranks": last_ranks}
            )

    quotas = materialize(
        groups.groupBy("weight")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("weight"))
        .mapInArrow(
            compute_quotas,
            "weight bigint, takers array<bigint>, last_ranks array<bigint>",
        )
    )
    ranked = number_rows(groups, ["-weight", "group_key"], "rank")
    return join_materialized(
        ranked, quotas, ["weight"], spread_by="group_key"
    ).selectExpr(
        "group_key",
        "int(takers[size(filter(last_ranks, last -> last < rank))]) AS shard",
    )


def assign_shards(
    documents: DataFrame, num_shards: int = NUM_SHARDS, together_by: str | None = None
) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` per row, with 0-based slots in each shard.

    Rows with identical text, or with the same value of the SQL expression ``together_by`` if given,
    are co-located in one shard. ``size`` is the text's UTF-8 byte length plus 1, and null text is
    treated as empty. Shard loads differ by at most the size of the largest group, and ties go to
    the lowest shard id. Duplicate rows and rows with null ids each get their own slot, and extra
    columns are ignored. The text itself is never shuffled.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be at least 1, got {num_shards}")
    group_sql = f"to_json(array({together_by}))" if together_by else _TEXT_BYTES_SQL
    doc_metadata = materialize(
        documents.selectExpr(
            "doc_id",
            f"octet_length({_TEXT_BYTES_SQL}) + 1L AS size",
            f"crc32({_TEXT_BYTES_SQL}) AS text_crc32",
            f"substring(unhex(sha2({group_sql}, 256)), 1, 16) AS group_key",
            "monotonically_increasing_id() AS row_id",
        )
    )
    groups = materialize(
        doc_metadata.groupBy("group_key").agg(F.sum("size").alias("weight"))
    )
    schedule = materialize(schedule_groups(groups, num_shards))
    assigned = materialize(
        join_materialized(doc_metadata, schedule, ["group_key"], spread_by="row_id")
    )

    rows_per_shard = dict(assigned.groupBy("shard").count().collect())
    shard_offsets = accumulate(
        (rows_per_shard.get(shard, 0) for shard in range(num_shards)), initial=1
    )
    slot_sql = f"number - array({', '.join(f'{offset}L' for offset in shard_offsets)})[shard] AS slot"
    numbered = number_rows(
        assigned, ["shard", "group_key", "doc_id", "row_id"], "number"
    )
    return numbered.selectExpr("doc_id", "size", "text_crc32", "shard", slot_sql)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 16 shards of near-equal byte size, co-locating identical texts."""
    return assign_shards(read_corpus(spark, data_dir)).selectExpr(
        "* EXCEPT (shard, slot)",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
