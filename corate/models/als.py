"""Alternating least squares, for explicit ratings and for implicit feedback (Hu, Koren and Volinsky, 2008).

Each id's factor vector solves a small system of normal equations, which is a sum over the id's rows.
Tasks compute partial sums, which are merged by id before the system is solved once. The rows of a
hot key can therefore span many tasks, and the model does not depend on how they are partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from corate.functions.batches import (
    Batches,
    Columns,
    matrix_to_lists,
    lists_to_matrix,
    map_batches,
    align_batches_to_groups,
)
from corate.operators.iteration import RatingGraph
from corate.operators.skew import KeySplit, hash_bucket, spread
from corate.sources.scratch import materialize, release

SEED = 7
# Each task computes outer products in chunks of this many rows.
ROWS_PER_STEP = 4096


def fit_factors(
    interactions: DataFrame,
    rank: int,
    iterations: int,
    regularization: float,
    confidence: float | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fit ``user_id, vector`` and ``item_id, vector`` factors to materialized ``user_id, item_id, value`` rows.

    If ``confidence`` is set, values are treated as implicit feedback, weighted by ``confidence`` per unit.
    The L2 penalty on each vector is ``regularization`` times its row count.
    """
    graph = RatingGraph(interactions)

    def update_factors(
        target: KeySplit, fixed: KeySplit, fixed_factors: DataFrame
    ) -> DataFrame:
        rows = target.with_shares(
            fixed.look_up(interactions, fixed_factors, target.keys, rank)
        )
        rows = rows.select(
            *target.keys,
            hash_bucket(fixed.keys, col("shares")).alias("share"),
            "value",
            "vector"
        )
        rows = spread(
            rows.toDF("id", *rows.columns[1:]), "id", "share", work=target.n_rows * rank
        )
        # With implicit feedback, every unobserved pair also contributes, with a weight of 1 and a target of 0.
        gram = 0.0 if confidence is None else _gram_matrix(fixed_factors, rank)
        sums = _partial_sums(rows.sortWithinPartitions("id"), confidence)
        # The partial sums are larger than the rows, so shuffle them only if a hot key spans several tasks.
        if target.hot is not None:
            sums = spread(
                sums, "id", work=target.n_keys * rank**2
            ).sortWithinPartitions("id")
        return materialize(
            _solve_normal_equations(sums, gram, regularization).toDF(
                *target.keys, "vector"
            )
        )

    noise = (
        xxhash64(lit(SEED + axis), "user_id") / 2.0**63 * (3 / rank) ** 0.5
        for axis in range(rank)
    )
    users = items = materialize(
        interactions.select("user_id").distinct().withColumn("vector", array(*noise))
    )
    for _ in range(iterations):
        previous_factors = users, items
        items = update_factors(graph.items, graph.users, users)
        users = update_factors(graph.users, graph.items, items)
        release(*previous_factors)
    return users, items


def _partial_sums(df: DataFrame, confidence: float | None) -> DataFrame:
    """Aggregate each run of an ``id`` into a row count and its normal equations' upper triangle and right-hand side."""

    def aggregate(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_STEP):
                chunk = batch[start : start + ROWS_PER_STEP]
                vectors = lists_to_matrix(chunk["vector"])
                values = chunk["value"].to_numpy()[:, None]
                weights, targets = (
                    (1, values)
                    if confidence is None
                    else (confidence * values, 1 + confidence * values)
                )
                row_idx, col_idx = np.triu_indices(vectors.shape[1])
                upper_triangles = (weights * vectors)[:, row_idx] * vectors[:, col_idx]
                ids, n, lhs, rhs = _sum_by_id(
                    chunk, np.ones(len(chunk)), upper_triangles, targets * vectors
                )
                yield {
                    "id": ids,
                    "n": n,
                    "left": matrix_to_lists(lhs),
                    "right": matrix_to_lists(rhs),
                }

    return map_batches(
        df, aggregate, "id long, n double, left array<double>, right array<double>"
    )


def _solve_normal_equations(
    sums: DataFrame, gram: np.ndarray | float, regularization: float
) -> DataFrame:
    def solve(batches: Batches) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, ["id"]):
            partials = (
                batch["n"].to_numpy(),
                lists_to_matrix(batch["left"]),
                lists_to_matrix(batch["right"]),
            )
            ids, n, upper_triangles, rhs = _sum_by_id(batch, *partials)
            rank = rhs.shape[1]
            lhs, (row_idx, col_idx) = np.zeros((len(ids), rank, rank)), np.triu_indices(
                rank
            )
            lhs[:, row_idx, col_idx] = lhs[:, col_idx, row_idx] = upper_triangles
            lhs += gram + regularization * n[:, None, None] * np.eye(rank)
            yield {
                "id": ids,
                "vector": matrix_to_lists(np.linalg.solve(lhs, rhs[..., None])[..., 0]),
            }

    return map_batches(sums, solve, "id long, vector array<double>")


def _sum_by_id(batch: pa.RecordBatch, *columns: np.ndarray) -> list[np.ndarray]:
    ids, starts = np.unique(batch["id"].to_numpy(), return_index=True)
    return [ids, *(np.add.reduceat(column, starts) for column in columns)]


def _gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix, the sum of the outer products of all vectors."""

    def compute_partial_grams(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            factors = lists_to_matrix(batch["vector"])
            yield {
                "cell": np.arange(rank * rank),
                "value": (factors.T @ factors).ravel(),
            }

    cells = map_batches(
        vectors.select("vector"), compute_partial_grams, "cell int, value double"
    )
    totals = dict(cells.groupBy("cell").sum("value").collect())
    return np.array([totals.get(cell, 0.0) for cell in range(rank * rank)]).reshape(
        rank, rank
    )
