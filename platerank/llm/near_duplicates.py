"""Near-duplicate clustering using Order MinHash and banded alignment.

Two texts are *linked* if the edit similarity of their five-word shingle sequences is at least 0.8,
i.e. their edit distance is at most 20% of the longer sequence's length. Words are split on
whitespace and lowercased. Clusters are the connected components of the resulting graph.

1. Collapse texts with identical word sequences into one *node*.
2. Form a *candidate group* from the nodes that share a sketch, with one of them as the *pivot*.
   Oversized buckets are mostly caused by boilerplate, so their nodes are regrouped by their rarest
   shingles instead, with no loss of recall.
3. Verify each group in tiles of bounded size, each of which includes the pivot. Only *unmatched*
   nodes, which do not connect to the pivot, are then compared with the other tiles. Candidate pairs
   are never materialized or capped.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from platerank.llm.alignment import merge_similar
from platerank.llm.batches import (
    Batches,
    from_bytes,
    iter_rows,
    slice_batches,
    hash_words,
)
from platerank.llm.order_minhash import hash_shingles, compute_sketches
from platerank.llm.rare_shingles import select_rarest_shingles
from platerank.llm.tables import (
    join_findings,
    join_materialized,
    with_doc_key,
    read_corpus,
    get_shuffle_partitions,
    materialize,
)
from platerank.operators.components import connected_components
from platerank.operators.ranking import first_per_key

SIMILARITY_THRESHOLD = 0.8
# The next two settings only affect how the work is partitioned. A node's weight is its word count
# plus a fixed overhead.
LARGE_BUCKET_THRESHOLD = 64
TILE_WEIGHT = 600_000
_NODE_WEIGHT = 200
_ROWS_PER_BATCH = 10_000


def _sketch_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        word_hashes, offsets = hash_words(batch["text"])
        texts = np.split(word_hashes, offsets[1:-1])
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                "form": [xxhash.xxh3_128_digest(text.tobytes()) for text in texts],
                "words": from_bytes(word_hashes, offsets * word_hashes.itemsize).cast(
                    pa.binary()
                ),
                "sketches": [compute_sketches(hash_shingles(text)) for text in texts],
            }
        )


def _group_candidates(postings: DataFrame) -> DataFrame:
    """Return ``(pivot, node, members)`` for nodes that share a ``key``.

    The pivot is the node with the smallest ``lot``. Both sides of the join read directly from a
    shuffle, so adaptive query execution can split skewed keys.
    """
    shared_keys = materialize(
        postings.groupBy("key")
        .agg(expr("min_by(node, lot) AS pivot"), expr("count(*) AS members"))
        .filter("members > 1")
    )
    return postings.join(shared_keys, "key").select("pivot", "node", "members")


def _verify_candidates(cells: DataFrame, threshold: float) -> DataFrame:
    """Align the probes within each ``cell`` of each group and return ``(pivot, node, label)``."""

    def verify_partition(batches: Batches) -> Batches:
        buffer = {"pivot": [], "node": [], "label": []}
        for (pivot, _), cell_rows in groupby(
            iter_rows(slice_batches(batches, "words")), lambda row: row[:2]
        ):
            _, _, nodes, labels, probe_mask, word_hashes = zip(*cell_rows)
            shingles = [
                hash_shingles(np.frombuffer(text, np.uint32)) for text in word_hashes
            ]
            merged_labels = merge_similar(
                shingles, labels, np.flatnonzero(probe_mask), pivot, threshold
            )
            for name, values in zip(
                buffer, ([pivot] * len(nodes), nodes, merged_labels.tolist())
            ):
                buffer[name] += values
            if len(buffer["node"]) >= _ROWS_PER_BATCH:
                yield pa.record_batch(buffer)
                buffer = {name: [] for name in buffer}
        if buffer["node"]:
            yield pa.record_batch(buffer)

    return materialize(
        cells.select("pivot", "cell", "node", "label", "probe", "words")
        .repartition(get_shuffle_partitions(cells.sparkSession), "pivot", "cell")
        .sortWithinPartitions("pivot", "cell", expr("node <> pivot"))
        .mapInArrow(verify_partition, "pivot bigint, node bigint, label bigint")
    )


def _link_candidate_groups(
    candidate_groups: DataFrame, texts: DataFrame, threshold: float, tile_weight: int
) -> DataFrame:
    """Return ``(node, label)`` edges with the same connectivity as an all-pairs check per group."""
    num_tiles = expr(f"ceil(sum(weight) / {tile_weight})")
    tile_expr = "pmod(xxhash64(node), tiles)"
    weighted_nodes = materialize(
        candidate_groups.distinct().join(texts.select("node", "weight"), "node")
    )
    members = materialize(
        weighted_nodes.join(
            materialize(weighted_nodes.groupBy("pivot").agg(num_tiles.alias("tiles"))),
            "pivot",
        )
    )
    words = texts.select("node", "words")

    tile_assignments = members.join(words, "node").selectExpr(
        "*",
        f"explode(if(node = pivot, sequence(0, tiles - 1), array({tile_expr}))) AS cell",
        "node AS label",
        "true AS probe",
    )
    labels = _verify_candidates(tile_assignments, threshold)

    multi_tile_nodes = materialize(
        members.filter("tiles > 1 AND node <> pivot").join(labels, ["pivot", "node"])
    )
    unmatched_tile_counts = materialize(
        multi_tile_nodes.filter("label <> pivot")
        .groupBy("pivot")
        .agg(num_tiles.alias("stray_tiles"))
    )
    if not unmatched_tile_counts.isEmpty():
        grid = multi_tile_nodes.join(unmatched_tile_counts, "pivot").join(words, "node")
        row_offset_expr = "pmod(xxhash64(node), stray_tiles) * tiles"
        target_cells_expr = f"transform(sequence(0, stray_tiles - 1), i -> (i * tiles + {tile_expr}, false))"
        probe_cells_expr = (
            f"transform(sequence(0, tiles - 1), i -> ({row_offset_expr} + i, true))"
        )
        cells_expr = f"concat({target_cells_expr}, if(label = pivot, array(), {probe_cells_expr}))"
        cross_tile_labels = _verify_candidates(
            grid.selectExpr("*", f"inline({cells_expr}) AS (cell, probe)"), threshold
        )
        labels = labels.union(cross_tile_labels)
    return labels.select("node", "label")


def cluster_documents(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    crowd: int = LARGE_BUCKET_THRESHOLD,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_key, class_id, class_size, kept)`` for each row.

    In each cluster, the row with the smallest id is marked ``kept`` and provides the ``class_id``.
    Null ids sort last, and ties are broken by a hash of the text. Repeated rows count as exact
    duplicates, as do all texts with no words, including nulls. Texts of five words or fewer match
    only their exact duplicates. Long texts are sketched and aligned without truncation. Extra
    columns are ignored. ``crowd`` is the bucket size above which nodes are regrouped by their
    rarest shingles.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, got {threshold}")
    keyed_docs = with_doc_key(documents).select("doc_key", "text")
    schema = f"doc_key {keyed_docs.dtypes[0][1]}, form binary, words binary, sketches array<bigint>"
    sketched_docs = materialize(
        keyed_docs.mapInArrow(_sketch_batches, schema).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    distinct_texts = materialize(
        sketched_docs.groupBy("form")
        .agg(
            expr(
                "min(struct(isnull(doc_key.doc_id) AS unnamed, doc_key, node)) AS first"
            ),
            expr("count(*) AS copies"),
            expr("any_value(sketches) AS sketches"),
        )
        .selectExpr("*", "first.node")
    )

    buckets = _group_candidates(
        distinct_texts.selectExpr("node", "node AS lot", "explode(sketches) AS key")
    )
    memberships = materialize(
        buckets.selectExpr("pivot", "node", f"members > {crowd} AS crowded").distinct()
    )
    candidates = materialize(
        memberships.groupBy("node").agg(expr("max(crowded) AS crowded"))
    )
    texts = join_materialized(
        sketched_docs.select("node", "words"), candidates, ["node"], spread_by="node"
    )
    texts = materialize(
        texts.selectExpr("*", f"octet_length(words) div 4 + {_NODE_WEIGHT} AS weight")
    )
    candidate_groups = memberships.filter("NOT crowded").select("pivot", "node")
    if not candidates.filter("crowded").isEmpty():
        rare_shingles = materialize(
            select_rarest_shingles(texts.filter("crowded"), threshold)
        )
        candidate_groups = candidate_groups.union(
            _group_candidates(rare_shingles).select("pivot", "node")
        )

    edges = _link_candidate_groups(
        candidate_groups, texts, threshold, tile_weight
    ).toDF("a", "b")
    duplicates = materialize(
        distinct_texts.join(connected_components(edges), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("form", "first", "copies", "nvl(component, node) AS component")
    )
    clusters = materialize(
        duplicates.groupBy("component").agg(
            expr("min(first) leader"), expr("sum(copies) size")
        )
    )
    cluster_lookup = materialize(
        duplicates.join(clusters, "component").select("form", "leader", "size")
    )
    return sketched_docs.join(cluster_lookup, "form", "left").selectExpr(
        "doc_key",
        "nvl(leader.doc_key, doc_key).doc_id AS class_id",
        "nvl(size, 1) AS class_size",
        "nvl(leader.node = node, true) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep one full row per cluster. Text is shuffled only for rows with a duplicate ``doc_key``."""
    affected_keys = materialize(
        cluster_documents(documents, threshold)
        .filter("class_size > 1")
        .groupBy("doc_key")
        .agg(expr("bool_or(kept) AS one_stays"), expr("bool_and(kept) AS all_stay"))
        .filter("NOT all_stay")
    )
    flagged_docs = join_findings(with_doc_key(documents), affected_keys).drop("text")
    deduplicated = flagged_docs.filter("one_stays IS NULL")
    if not affected_keys.filter("one_stays").isEmpty():
        duplicate_key_rows = flagged_docs.filter("one_stays")
        deduplicated = deduplicated.union(
            first_per_key(duplicate_key_rows, ["doc_key"], "CAST(original AS string)")
        )
    return deduplicated.select("original.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep in each cluster."""
    clusters = cluster_documents(read_corpus(spark, data_dir))
    return clusters.select("doc_key.doc_id", "class_id", "class_size", "kept")
