"""Near-duplicate set detection using MinHash LSH banding followed by exact verification.

Identical sets are deduplicated first, so exact duplicates are never compared and never missed. Many
distinct sets can still share a bucket, such as the branches of a chain with a long name. In those
buckets, two lossless filters prune the candidates. Sets that meet the threshold must share one of
their rarest tokens (prefix filter), and they differ in at least as many tokens as the Hamming
distance between their parity bitmaps (bitmap filter).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platerank.operators.skew import salted_join
from platerank.sources.scratch import materialize

# Allowed miss rate for pairs exactly at the threshold. The rate is lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.002

# Buckets with up to this many sets are compared pairwise, without further filtering.
MAX_BUCKET_SETS = 32

_HASHES_PER_BAND = 10
_BITMAP_WORDS = 4
_SETS_PER_TASK = 1000


def find_near_duplicate_pairs(
    items: DataFrame, threshold: float, max_bucket_sets: int = MAX_BUCKET_SETS
) -> DataFrame:
    """Return the pairs ``id_a < id_b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``items`` must have the columns ``id`` and ``pieces``, an array of distinct string tokens.
    """
    hashed_df = items.selectExpr(
        "id", "sort_array(transform(pieces, p -> xxhash64(p))) AS codes"
    )
    keyed_df = hashed_df.selectExpr(
        "*", "unhex(md5(string(codes))) AS set_id", "size(codes) AS size"
    )
    items = materialize(keyed_df).filter("size > 0")
    sets = materialize(items.groupBy("set_id", "codes").agg(expr("count(*) AS copies")))
    candidates = _find_candidate_pairs(
        _assign_lsh_buckets(sets, threshold), sets, threshold, max_bucket_sets
    )
    exact_matches = sets.filter("copies > 1").selectExpr("set_id", "set_id", "1D")
    matches = materialize(
        _filter_by_jaccard(candidates, sets, threshold).union(exact_matches)
    )

    a, b = (items.selectExpr(f"set_id AS set_{side}", f"id AS {side}") for side in "ab")
    matches_with_a = salted_join(a, matches, ["set_a"], spread_by="a")
    return (
        salted_join(
            b,
            matches_with_a,
            ["set_b"],
            spread_by="b",
            rows_per_task=_SETS_PER_TASK,
            fan_out=True,
        )
        .filter("set_a <> set_b OR a < b")
        .selectExpr("least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity")
    )


def _assign_lsh_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per set and band, where ``bucket`` is a hash of the band's MinHash values."""
    num_bands = int(
        np.ceil(np.log(FALSE_NEGATIVE_RATE) / np.log1p(-(threshold**_HASHES_PER_BAND)))
    )
    # Multiplying by an odd number permutes the 64-bit token hashes.
    rng = np.random.default_rng(0)
    multipliers = (
        rng.integers(2**64, size=(num_bands, _HASHES_PER_BAND), dtype="u8") | 1
    )

    def compute_band_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_hashes = batch["codes"].flatten().to_numpy().view("u8")
            sizes = batch["codes"].value_lengths().to_numpy()
            starts = sizes.cumsum() - sizes
            permuted = np.empty_like(token_hashes)
            buckets = np.zeros((len(batch), num_bands), dtype="u8")
            for (band, _), multiplier in np.ndenumerate(multipliers):
                np.multiply(token_hashes, multiplier, out=permuted)
                buckets[:, band] += np.minimum.reduceat(permuted, starts)
            offsets = pa.array(np.arange(len(batch) + 1) * num_bands, pa.int32())
            bucket_lists = pa.ListArray.from_arrays(offsets, buckets.view("i8").ravel())
            yield pa.record_batch({"set_id": batch["set_id"], "buckets": bucket_lists})

    signatures = materialize(
        sets.mapInArrow(compute_band_hashes, "set_id binary, buckets array<bigint>")
    )
    return signatures.selectExpr("set_id", "explode(buckets) AS bucket")


def _find_candidate_pairs(
    buckets: DataFrame, sets: DataFrame, threshold: float, max_bucket_sets: int
) -> DataFrame:
    """Return the distinct candidate pairs ``set_a < set_b`` for exact verification."""
    # Both sides are materialized, so adaptive query execution can split a skewed bucket's join.
    bucket_sizes = materialize(buckets.groupBy("bucket").count().filter("count > 1"))
    shared_buckets = materialize(buckets.join(bucket_sizes, "bucket"))
    pairs = _candidate_pairs_in_buckets(
        shared_buckets.filter(f"count <= {max_bucket_sets}"), "true"
    )
    large_buckets = shared_buckets.filter(f"count > {max_bucket_sets}")
    if not large_buckets.isEmpty():
        pairs = pairs.union(
            _candidate_pairs_in_large_buckets(large_buckets, sets, threshold)
        )
    return pairs.distinct()


def _candidate_pairs_in_large_buckets(
    large_buckets: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    tokens = materialize(
        sets.join(large_buckets, "set_id", "left_semi").selectExpr(
            "set_id", "explode(codes) AS code"
        )
    )
    prefix_length = f"int(count(*) - ceil({threshold} * count(*)) + 1)"
    prefix_sql = (
        f"slice(sort_array(collect_list(struct(count, code))).code, 1, {prefix_length})"
    )
    word_indexes = range(_BITMAP_WORDS)
    word_sql = f"pmod(code >> 6, {_BITMAP_WORDS})"
    bit_sql = "shiftleft(1L, int(code & 63))"
    set_summaries = (
        salted_join(
            tokens, tokens.groupBy("code").count(), ["code"], spread_by="set_id"
        )
        .groupBy("set_id")
        .agg(
            expr(f"{prefix_sql} AS prefix"),
            expr("count(*) AS size"),
            *(
                expr(f"bit_xor(if({word_sql} = {i}, {bit_sql}, 0)) AS bits{i}")
                for i in word_indexes
            ),
        )
    )
    prefix_buckets = materialize(
        large_buckets.join(set_summaries, "set_id")
    ).selectExpr(
        "* EXCEPT (bucket, prefix)",
        "explode(transform(prefix, code -> xxhash64(bucket, code))) AS bucket",
    )
    hamming_distance = " + ".join(
        f"bit_count(a.bits{i} ^ b.bits{i})" for i in word_indexes
    )
    max_distance = f"ceil((a.size + b.size) * {(1 - threshold) / (1 + threshold)}D)"
    return _candidate_pairs_in_buckets(
        prefix_buckets, f"{hamming_distance} <= {max_distance}"
    )


def _candidate_pairs_in_buckets(buckets: DataFrame, condition: str) -> DataFrame:
    a, b = (
        buckets.selectExpr("bucket", f"struct(* EXCEPT (bucket)) AS {side}")
        for side in "ab"
    )
    return (
        salted_join(
            a, b, ["bucket"], spread_by="a.set_id", rows_per_task=_SETS_PER_TASK
        )
        .filter(f"{condition} AND a.set_id < b.set_id")
        .selectExpr("a.set_id AS set_a", "b.set_id AS set_b")
    )


def _filter_by_jaccard(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    for side in "ab":
        aliased_sets = sets.selectExpr(f"set_id AS set_{side}", f"codes AS {side}")
        pairs = pairs.join(aliased_sets, f"set_{side}")
    return (
        pairs.selectExpr("*", "size(array_intersect(a, b)) AS shared")
        .selectExpr(
            "set_a", "set_b", "shared / (size(a) + size(b) - shared) AS similarity"
        )
        .filter(f"similarity >= {threshold}")
    )
