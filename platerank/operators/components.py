"""Connected components by randomized contraction.

In each iteration, every node merges into its leader: the node with the lowest hash among itself and
its neighbors. This removes a constant fraction of the nodes regardless of graph topology, so even a
long chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platerank.operators.skew import salted_join
from platerank.sources.scratch import materialize

# Stop contracting at this many edges, where a single task is faster than further shuffles.
EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` rows for the undirected edges ``(a, b)``.

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    edges = materialize(_deduplicate_edges(edges))
    leader_history = []
    while edges.count() > edges_per_task:
        leaders = materialize(_choose_leaders(edges, seed=len(leader_history)))
        edges = materialize(_deduplicate_edges(_contract_edges(edges, leaders)))
        leader_history.append(leaders)

    components = materialize(_label_components_locally(edges))
    for leaders in reversed(leader_history):
        leader_components = components.withColumnRenamed("node", "leader")
        joined_df = salted_join(
            leaders, leader_components, ["leader"], spread_by="node", how="left"
        )
        components = materialize(
            joined_df.selectExpr("node", "nvl(component, leader) AS component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS leader)"
        for endpoint in "ab"
    )
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"least({a}, {b}) AS lowest")
        .groupBy("node")
        .agg(expr("min(lowest).leader AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        endpoint_leaders = leaders.selectExpr(
            f"node AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        edges = salted_join(
            edges, endpoint_leaders, [endpoint], spread_by=other_endpoint
        )
    return edges.selectExpr("leader_a AS a", "leader_b AS b")


def _label_components_locally(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_batches = list(batches)
        if not all_batches:
            return
        nodes = pa.concat_arrays(
            [batch[col] for col in "ab" for batch in all_batches]
        ).dictionary_encode()
        a, b = np.split(nodes.indices.to_numpy(), 2)
        root = np.arange(len(nodes.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
        )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        label_partition, f"node {node_type}, component {node_type}"
    )
