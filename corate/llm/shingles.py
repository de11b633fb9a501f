"""Word shingling and exact Jaccard comparison of documents."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from corate.llm.texts import ngram_hashes, split_words
from corate.operators.skew import KeySplit, hot_keys, with_join_hint
from corate.sources.scratch import materialize_with_metrics

WHITE_SPACE = b" \t\n\v\f\r"
# Candidate pairs per task for a single document. Each pair carries a full shingle set.
PAIRS_PER_SHARE = 256
# Cost of joining a shingle set to a pair, relative to processing an ordinary row.
SET_WORK = 50
# Approximate number of cells in the in-memory indicator matrices used to compare sets.
CELLS_PER_STEP = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words = split_words(texts, WHITE_SPACE)
    ngrams = ngram_hashes(words.hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            shingles = np.sort(ngrams[start : end - width + 1])
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
        else:
            yield ngram_hashes(words.hashes[start:end], max(end - start, 1))


def meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Check exactly whether two sets meet a Jaccard threshold, given their overlap and summed sizes."""
    return (
        threshold.numerator + threshold.denominator
    ) * overlap >= threshold.numerator * size_sum


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying indicator matrices."""
    left_values = pc.unique(left.flatten())
    common = left_values.filter(pc.is_in(left_values, right.flatten()))
    chunk_size = max(CELLS_PER_STEP // (len(left) + len(right)), 1)

    def iter_indicator_matrices(sets: pa.ListArray) -> Iterator[np.ndarray]:
        value_indices = (
            pc.index_in(sets.flatten(), common)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        flat_indices = np.sort(
            value_indices * len(sets) + pc.list_parent_indices(sets).to_numpy()
        )
        for start, end in pairwise(
            len(sets) * np.append(np.arange(0, len(common), chunk_size), len(common))
        ):
            matrix = np.zeros(end - start, np.float32)
            matrix[
                flat_indices[slice(*np.searchsorted(flat_indices, [start, end]))]
                - start
            ] = 1
            yield matrix.reshape(-1, len(sets))

    sizes = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        iter_indicator_matrices(left), iter_indicator_matrices(right), strict=True
    ):
        # Per-chunk counts stay below 2 ** 24, so float32 is exact.
        sizes += (left_matrix.T @ right_matrix).astype(np.int64)
    return sizes


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Filter materialized pairs ``a, b`` by Jaccard similarity of their materialized ``node, shingles`` sets."""
    degrees = pairs.selectExpr("explode(array(a, b)) as node").groupBy("node").count()
    degrees, metrics = materialize_with_metrics(
        degrees.withColumn("shares", expr(f"int(ceil(count / {PAIRS_PER_SHARE}))")),
        n_nodes="count(*)",
        n_hot="count_if(shares > 1)",
        n_uses="coalesce(sum(count), 0)",
    )
    joined = pairs
    candidate_sets = sets.join(
        with_join_hint(degrees.select("node"), metrics["n_nodes"]), "node", "left_semi"
    )
    for side, other in ("ab", "ba"):
        hot_nodes = hot_keys(
            degrees.withColumnRenamed("node", side), [side], metrics["n_hot"]
        )
        split = KeySplit([side], hot_nodes, metrics["n_nodes"])
        joined = split.join(
            joined,
            candidate_sets.toDF(side, f"set_{side}"),
            [other],
            SET_WORK * metrics["n_uses"],
        )
    overlap = expr("bigint(size(array_intersect(set_a, set_b)))")
    size_sum = expr("bigint(size(set_a)) + size(set_b)")
    return joined.filter(meets_jaccard_threshold(overlap, size_sum, threshold)).select(
        "a", "b"
    )
