"""Computes cosine similarity between vectors in tiles of bounded size.

*Points* are materialized rows of ``node, space, vector``. Points are only compared within a space,
where all vectors have the same dimension. *Neighbours* are rows of ``node, other, cosine``.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from corate.functions.batches import (
    Batches,
    Columns,
    lists_to_matrix,
    top_k_per_row,
    map_batches,
    iter_groups,
)
from corate.llm.tiles import map_tiles
from corate.operators.connectivity import local_connected_components

# Each point is compared with at least this many points on either side in projection tree order.
LEAF_SIZE = 128
TREE_DEPTH = 64

_NEIGHBOURS_SCHEMA = "node long, other long, cosine double"


def tree_neighbours(points: DataFrame, trees: range, k: int) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours in random projection trees, with no cosine threshold.

    A point's path encodes which side of each of the tree's hyperplanes it falls on. Sorting by path and
    slicing the rows into leaves gives equal-sized leaves, however skewed the point distribution is.
    """

    def compute_paths(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(dims == dim)
                vectors = _unit_vectors(rows)
                for tree in trees:
                    hyperplanes = np.random.default_rng(tree).standard_normal(
                        (dim, TREE_DEPTH)
                    )
                    path = (
                        np.packbits(vectors @ hyperplanes > 0, axis=1)
                        .view(">i8")
                        .ravel()
                        .astype(np.int64)
                    )
                    columns = {name: rows[name] for name in rows.schema.names}
                    yield columns | {"tree": np.full(len(rows), tree), "path": path}

    def search_leaves(batches: Batches) -> Iterator[Columns]:
        for rows in chain.from_iterable(
            iter_groups([batch], ["tree", "space"]) for batch in batches
        ):
            nodes = rows["node"].to_numpy()
            vectors = _unit_vectors(rows)
            for start in range(0, len(rows), LEAF_SIZE):
                leaf = slice(start, start + LEAF_SIZE)
                candidates = slice(max(start - LEAF_SIZE, 0), start + 2 * LEAF_SIZE)
                cosines = vectors[leaf] @ vectors[candidates].T
                yield _select_nearest(
                    nodes[leaf],
                    nodes[candidates],
                    cosines,
                    np.full(len(cosines), k),
                    -np.inf,
                )

    schema = "node long, space long, vector array<double>, tree int, path long"
    sort_keys = ["tree", "space", "path", "node"]
    paths = map_batches(points.select("node", "space", "vector"), compute_paths, schema)
    return map_batches(
        paths.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        search_leaves,
        _NEIGHBOURS_SCHEMA,
    )


def pool_neighbours(
    members: DataFrame, points: DataFrame, threshold: Column | float
) -> DataFrame:
    """Find the nearest targets for the probes in each pool.

    ``members`` is materialized and has ``pool, node, wanted``. For a probe, ``wanted`` is the number of
    nearest targets to return per tile, among those with a cosine of at least ``threshold``. For a target
    it is 0. If ``threshold`` is a column of ``points``, each pair uses the lower of its two values.
    """

    def search_tile(tile: pa.RecordBatch) -> Columns:
        nodes = tile["node"].to_numpy()
        k_per_row = tile["wanted"].to_numpy()
        vectors = _unit_vectors(tile)
        is_probe = k_per_row > 0
        cosines = vectors[is_probe] @ vectors[~is_probe].T
        thresholds = tile["floor"].to_numpy()
        pair_thresholds = np.minimum.outer(thresholds[is_probe], thresholds[~is_probe])
        return _select_nearest(
            nodes[is_probe],
            nodes[~is_probe],
            cosines,
            k_per_row[is_probe],
            pair_thresholds,
        )

    return map_tiles(
        members,
        points.select("node", "vector", lit(threshold).alias("floor")),
        search_tile,
        _NEIGHBOURS_SCHEMA,
    )


def count_pool_matches(
    members: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Count probe-target pairs with a cosine of at least ``threshold``, without emitting the pairs.

    Each tile emits one row per matched ``node``: whether it is a ``probe``, the total ``copies`` of its
    matches (``n_linked``), and the ``lowest`` node of its connected component within the tile.
    """

    def count_matches(tile: pa.RecordBatch) -> Columns:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _unit_vectors(tile)
        is_probe = tile["wanted"].to_numpy() > 0
        probes = np.flatnonzero(is_probe)
        targets = np.flatnonzero(~is_probe)
        is_match = (vectors[probes] @ vectors[targets].T >= threshold) & (
            nodes[probes, None] != nodes[targets]
        )
        n_linked = np.zeros(len(tile), np.int64)
        n_linked[probes], n_linked[targets] = (
            is_match @ copies[targets],
            copies[probes] @ is_match,
        )
        edges = np.nonzero(is_match)
        component_ids = nodes[
            local_connected_components(len(tile), probes[edges[0]], targets[edges[1]])
        ]
        columns = {
            "node": nodes,
            "probe": is_probe,
            "n_linked": n_linked,
            "lowest": component_ids,
        }
        return {name: values[n_linked > 0] for name, values in columns.items()}

    schema = "node long, probe boolean, n_linked long, lowest long"
    return map_tiles(
        members, points.select("node", "vector", "copies"), count_matches, schema
    )


def _unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    vectors = lists_to_matrix(batch["vector"]).astype(float)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _select_nearest(
    probes: np.ndarray,
    targets: np.ndarray,
    cosines: np.ndarray,
    k_per_row: np.ndarray,
    threshold: np.ndarray | float,
) -> Columns:
    is_candidate = (cosines >= threshold) & (probes[:, None] != targets)
    if 0 < (max_k := k_per_row.max(initial=0)) < len(targets):
        # Prefilter to each row's top values to avoid sorting the whole tile.
        is_candidate &= (
            cosines
            >= np.partition(np.where(is_candidate, cosines, -np.inf), -max_k, axis=1)[
                :, [-max_k]
            ]
        )
    rows, columns = top_k_per_row(cosines, is_candidate, k_per_row)
    return {
        "node": probes[rows],
        "other": targets[columns],
        "cosine": cosines[rows, columns],
    }
