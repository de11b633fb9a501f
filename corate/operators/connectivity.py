"""Distributed connected components for graphs of any size and topology.

Each task first reduces its local edges to star graphs. While the remaining edges exceed the per-task
limit, every node is merged into the node with the lowest hash among itself and its neighbors.
Reseeding the hash removes a constant fraction of the nodes per iteration, regardless of graph diameter
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from corate.functions.batches import Batches, Columns, coalesce_batches, map_batches
from corate.operators import skew
from corate.operators.skew import look_up
from corate.sources.scratch import materialize, materialize_with_count, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each ``node`` to its ``component``, the lowest reachable node id.

    ``edges`` has two id columns and is undirected. The lowest node of each component is omitted.
    """
    merge_history: list[DataFrame] = []
    edges, n_edges = materialize_with_count(_reduce_to_local_stars(edges))
    while n_edges > skew.ROWS_PER_TASK:
        merge_history.append(_choose_merge_targets(edges, seed=len(merge_history)))
        contracted, n_edges = materialize_with_count(
            _reduce_to_local_stars(_contract_edges(edges, merge_history[-1]))
        )
        release(edges)
        edges = contracted

    labels = materialize(_reduce_to_local_stars(edges.coalesce(1)))
    if not merge_history:
        return labels
    for merge_targets in reversed(merge_history):
        joined = look_up(
            merge_targets, labels.toDF("into", "component"), ["into"], ["node"], "left"
        )
        labels = materialize(
            joined.select("node", coalesce("component", "into").alias("component"))
        )
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("lowest"))
    )
    non_roots = look_up(labels, min_nodes, ["component"], ["node"]).filter(
        "node != lowest"
    )
    return materialize(non_roots.selectExpr("node", "lowest as component"))


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array(*edges.columns)
    candidates = edges.withColumn("end", explode(endpoints)).select(
        "end", explode(endpoints).alias("choice")
    )
    min_hash_node = min_by("choice", xxhash64(lit(seed), "choice"))
    return materialize(
        candidates.groupBy(col("end").alias("node")).agg(min_hash_node.alias("into"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    src_mapped = look_up(
        edges, merge_targets.toDF("node", "a"), ["node"], ["component"]
    )
    both_mapped = look_up(
        src_mapped, merge_targets.toDF("component", "b"), ["component"], ["node"]
    )
    return (
        both_mapped.filter("a != b")
        .selectExpr("least(a, b)", "greatest(a, b)")
        .distinct()
    )


def _reduce_to_local_stars(edges: DataFrame) -> DataFrame:
    """Replace each bounded batch of a partition's edges with edges from each node to its lowest reachable node."""
    batch_size = skew.ROWS_PER_TASK

    def reduce_partition(batches: Batches) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, batch_size):
            nodes, endpoint_indices = np.unique(
                np.concatenate([batch["a"], batch["b"]]), return_inverse=True
            )
            roots = nodes[
                local_connected_components(len(nodes), *np.split(endpoint_indices, 2))
            ]
            yield {"node": nodes[roots != nodes], "component": roots[roots != nodes]}

    return map_batches(
        edges.toDF("a", "b"), reduce_partition, "node long, component long"
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` of an in-memory graph with the lowest node in their component."""
    parent = np.arange(n_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent
