"""A sort-based LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree derives its key from a different offset in the signature. Sorting by that key makes every
subtree contiguous and places each set next to those with the longest common prefix. The *region* of
a set is its largest subtree, at depth ``MIN_DEPTH`` or more, with at most ``REGION_SIZE`` sets.
Regions are shallow where sets are sparse and deep where they are dense. Range partitioning keeps
tasks balanced regardless of skew.
"""

from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from corate.functions.batches import Batches, Columns, coalesce_batches, map_batches
from corate.llm.texts import ngram_hashes, mix64

# The first MIN_DEPTH hashes of a tree key form its 64-bit head, which identifies the LSH bucket.
# One byte from each of the next TAIL_DEPTH hashes forms its tail.
MIN_DEPTH = 5
TAIL_DEPTH = 8
REGION_SIZE = 6
# Sets that only share a passage can collide on the head but match few tail bytes. Requiring a minimum
# number of matching tail bytes loses at most this fraction of the true pairs in each tree.
TAIL_LOSS = 0.06
# Approximate probability that every tree misses a pair whose similarity is exactly the threshold.
MISS_PROBABILITY = 1e-6
SHINGLES_PER_STEP = 2048
ROWS_PER_SCAN = 500_000


class LSHForest:
    """Hash functions for an LSH forest, with the number of trees derived from the similarity threshold."""

    def __init__(self, threshold: float):
        pmf = [
            comb(TAIL_DEPTH, k) * threshold**k * (1 - threshold) ** (TAIL_DEPTH - k)
            for k in range(TAIL_DEPTH)
        ]
        self._min_agreement = int(np.searchsorted(np.cumsum(pmf), TAIL_LOSS))
        recall_per_tree = threshold**MIN_DEPTH * (1 - TAIL_LOSS)
        self.n_trees = ceil(log(MISS_PROBABILITY) / log(1 - recall_per_tree))
        n_hashes = self.n_trees * MIN_DEPTH
        self._factors = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        tree_offsets = np.arange(0, n_hashes, MIN_DEPTH)
        self._tails = (
            tree_offsets[:, None] + MIN_DEPTH + np.arange(TAIL_DEPTH)
        ).ravel() % n_hashes

    def readings(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the heads and tails of the tree keys, each with one row per set and one column per tree."""
        signatures = np.full(
            (len(shingle_sets), len(self._factors)), 0xFFFFFFFF, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets, strict=True):
            shingles32 = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(shingles32), SHINGLES_PER_STEP):
                hashes = shingles32[start : start + SHINGLES_PER_STEP] * self._factors
                np.minimum(signature, hashes.min(axis=0), out=signature)
        # Mix in the signature position so that heads from different trees do not collide.
        mixed_hashes = mix64(
            signatures.astype(np.uint64) << 32
            | np.arange(signatures.shape[1], dtype=np.uint64)
        )
        heads = ngram_hashes(mixed_hashes.ravel(), MIN_DEPTH)[::MIN_DEPTH].reshape(
            len(shingle_sets), -1
        )
        tails = np.ascontiguousarray(mixed_hashes[:, self._tails], np.uint8).view(">i8")
        return heads.astype(np.int64), tails.astype(np.int64)

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Return candidate pairs ``a, b`` and their common prefix length, ``depth``.

        ``nodes`` holds materialized rows of ``node, head, tail``. Two sets are candidates if they
        share a region or are adjacent within a bucket, provided enough of their tail bytes match.
        A row is ``crowded`` if its bucket may contain sets that it is not paired with. Such a set
        always appears in the output, if only in a placeholder row of depth 0 that is not a candidate.
        """
        sort_cols = ["head", "tail", "node"]
        tree_keys = nodes.selectExpr("node", "inline(arrays_zip(head, tail))")
        sorted_keys = tree_keys.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        return map_batches(
            sorted_keys, self._scan, "a long, b long, depth long, crowded boolean"
        )

    def _scan(self, batches: Batches) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, ROWS_PER_SCAN):
            nodes, heads, tails = (
                batch[name].to_numpy() for name in ("node", "head", "tail")
            )
            overflow_depths = np.pad(
                _compare_signatures(heads, tails, REGION_SIZE)[0],
                (REGION_SIZE, REGION_SIZE + 1),
            )
            max_overflow_depth = sliding_window_view(
                overflow_depths, REGION_SIZE + 1
            ).max(axis=1)[: len(nodes)]
            region_depth = np.maximum(max_overflow_depth + 1, MIN_DEPTH)
            # The first and last buckets may extend beyond this batch.
            at_boundary = (heads == heads[0]) | (heads == heads[-1])
            crowded = at_boundary | (max_overflow_depth > 0)
            boundary = nodes[at_boundary]
            yield {
                "a": boundary,
                "b": boundary,
                "depth": np.zeros_like(boundary),
                "crowded": crowded[at_boundary],
            }
            for offset in range(1, REGION_SIZE):
                depth, agreement = _compare_signatures(heads, tails, offset)
                is_neighbour = depth >= (
                    MIN_DEPTH if offset == 1 else region_depth[:-offset]
                )
                depth[agreement < self._min_agreement] = 0
                rows = np.flatnonzero(is_neighbour & ((depth > 0) | crowded[:-offset]))
                yield {
                    "a": nodes[rows],
                    "b": nodes[rows + offset],
                    "depth": depth[rows],
                    "crowded": crowded[rows],
                }


def _compare_signatures(
    heads: np.ndarray, tails: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common prefix length and matching tail byte count for rows ``i`` and ``i + offset``.

    Both are 0 if the heads differ.
    """
    depth, agreement = np.zeros((2, max(len(heads) - offset, 0)), np.int64)
    rows = np.flatnonzero(heads[offset:] == heads[:-offset])
    byte_matches = (tails[rows] ^ tails[rows + offset]).astype(">i8").view(
        np.uint8
    ).reshape(-1, TAIL_DEPTH) == 0
    depth[rows], agreement[rows] = MIN_DEPTH + np.cumprod(byte_matches, axis=1).sum(
        axis=1
    ), byte_matches.sum(axis=1)
    return depth, agreement
