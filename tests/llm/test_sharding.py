"""Tests for shard assignment against a sequential greedy reference implementation."""

import random
import zlib
from collections import Counter, defaultdict

from platerank.llm.sharding import (
    assign_shards,
    balanced_shards,
    distribute_equal_groups,
)
from tests.llm.corpus import (
    assert_rows_equal,
    edge_case_rows,
    documents,
    random_text,
    read_stored_rows,
)


def reference_shard_loads(weights, num_shards):
    loads = [0] * num_shards
    for weight in sorted(weights, reverse=True):
        loads[loads.index(min(loads))] += weight
    return loads


def assert_valid_sharding(result, rows, num_shards):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    ]
    assert_rows_equal(result.select("doc_id", "size", "text_crc32"), expected)

    loads = [0] * num_shards
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    weights = Counter()
    for row in result.collect():
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row.text_crc32].add(row.shard)
        weights[row.text_crc32] += row.size
    assert loads == reference_shard_loads(weights.values(), num_shards)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())


def test_quotas_match_sequential_greedy_assignment():
    rng = random.Random(1)
    for num_shards in (1, 2, 5, 16) * 20:
        counts = {rng.randrange(1, 3000): rng.choice([1, 2, 17, 200]) for _ in range(6)}
        heap, loads = [(0, shard) for shard in range(num_shards)], [0] * num_shards
        for size in sorted(counts, reverse=True):
            quotas = distribute_equal_groups(heap, size, counts[size])
            loads = [load + size * quota for load, quota in zip(loads, quotas)]
        assert loads == reference_shard_loads(Counter(counts).elements(), num_shards)


def test_sample_corpus_matches_reference(spark, sample_dir):
    result = balanced_shards(spark, sample_dir)
    assert_valid_sharding(
        result, read_stored_rows(sample_dir, "documents", "doc_id", "text"), 16
    )
    assert_rows_equal(result.select("law", "grown_shard").distinct(), [("bytes", None)])


def test_handles_edge_cases_and_skew_regardless_of_partitioning(
    spark, too_large_to_broadcast
):
    rows = (
        [(i, random_text(i, 400 + i % 3)) for i in range(400)]
        + [(7, "hot")] * 200
        + edge_case_rows("é")
    )
    result = assign_shards(documents(spark, rows), 3)
    assert_valid_sharding(result, rows, 3)
    assert_rows_equal(
        assign_shards(documents(spark, rows[::-1]).repartition(5), 3), result.collect()
    )


def test_colocates_rows_by_custom_grouping_expression(spark):
    df = documents(spark, [(i, random_text(i, 9)) for i in range(50)])
    result = assign_shards(df, 8, together_by="nullif(doc_id % 5, 0)")
    assert result.selectExpr("doc_id % 5", "shard").distinct().count() == 5


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, [])).isEmpty()
