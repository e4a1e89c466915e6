"""Prefix filtering on each text's rarest shingles: an exact filter for oversized sketch buckets.

If two texts share most of their shingles, then under any fixed shingle ordering their first common
shingle falls within a short prefix of both. Ordering by rarity keeps boilerplate out of those
prefixes. The frequencies need not be exact, so they come from a fixed-size table of hashed counters.
Hash collisions overestimate frequencies, which adds work but never loses a match.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platerank.llm.batches import Batches, iter_rows, slice_batches
from platerank.llm.order_minhash import label_occurrences, hash_shingles

# The counter table is split into stripes for aggregation and takes 32 MB in total.
_NUM_STRIPES = 256
_STRIPE_SIZE = 1 << 14
_NUM_COUNTERS = _NUM_STRIPES * _STRIPE_SIZE


def _shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    texts = (np.frombuffer(words, np.uint32) for words in batch["words"].to_pylist())
    return [label_occurrences(hash_shingles(words)).view(np.int64) for words in texts]


def _count_shingles(batches: Batches) -> Batches:
    counters = np.zeros(_NUM_COUNTERS, np.int64)
    for batch in slice_batches(batches, "words"):
        np.add.at(counters, np.concatenate(_shingle_sets(batch)) % _NUM_COUNTERS, 1)
    nonzero = np.flatnonzero(counters)
    offsets = np.searchsorted(nonzero, np.arange(_NUM_STRIPES + 1) * _STRIPE_SIZE)
    indices, counts = (
        pa.ListArray.from_arrays(offsets, v)
        for v in (nonzero % _STRIPE_SIZE, counters[nonzero])
    )
    stripes = pa.record_batch(
        {"stripe": np.arange(_NUM_STRIPES), "places": indices, "counts": counts}
    )
    yield stripes.filter(np.diff(offsets) > 0)


def _sum_stripes(batches: Batches) -> Batches:
    for stripe, rows in groupby(
        iter_rows(slice_batches(batches, "counts")), lambda row: row[0]
    ):
        totals = np.zeros(_STRIPE_SIZE, np.int64)
        for _, indices, counts in rows:
            totals[indices] += counts
        yield pa.record_batch({"stripe": [stripe], "counters": [totals.tobytes()]})


def select_rarest_shingles(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``(node, lot, key)`` rows such that texts meeting ``min_similarity`` share a key.

    ``texts`` must have ``node`` and ``words`` columns. ``lot`` is a sort key that is lowest for the
    texts with the smallest fraction of rare shingles, which are the most likely to match others.
    """
    texts = texts.select("node", "words")
    stripes = (
        texts.mapInArrow(
            _count_shingles, "stripe bigint, places array<bigint>, counts array<bigint>"
        )
        .repartition("stripe")
        .sortWithinPartitions("stripe")
        .mapInArrow(_sum_stripes, "stripe bigint, counters binary")
    )
    counter_table = np.zeros((_NUM_STRIPES, _STRIPE_SIZE), np.int64)
    for stripe, totals in stripes.collect():
        counter_table[stripe] = np.frombuffer(totals, np.int64)
    downcast_table = counter_table.ravel().astype(
        np.min_scalar_type(counter_table.max())
    )
    counters = texts.sparkSession.sparkContext.broadcast(downcast_table)

    def select_prefixes(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "words"):
            rare_fractions, keys = [], []
            for shingles in _shingle_sets(batch):
                counts = counters.value[shingles % _NUM_COUNTERS]
                max_mismatches = int(len(shingles) * (1 - min_similarity) + 1e-6)
                prefix = np.lexsort((shingles, counts))[: max_mismatches + 1]
                keys.append(shingles[prefix[counts[prefix] > 1]])
                rare_fractions.append(
                    int(1000 * np.mean(counts <= np.median(counts) / 2))
                )
            sort_keys = np.array(rare_fractions) << 48 | batch["node"].to_numpy() % (
                1 << 48
            )
            yield pa.record_batch(
                {"node": batch["node"], "lot": sort_keys, "keys": keys}
            )

    prefixes = texts.mapInArrow(
        select_prefixes, "node bigint, lot bigint, keys array<bigint>"
    )
    return prefixes.selectExpr("node", "lot", "explode(keys) AS key")
