"""Neighbour weights fitted by ridge regression, one small regression per movie.

Each regression covers all users, but its normal equations contain only co-rating counts.
These are looked up in the co-occurrence matrix, which avoids another pass over the users.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from corate.operators.matrix import CELL, cooccurrence, top_k_neighbors
from corate.sources.scratch import materialize

# Weights below this magnitude are floating-point noise and are reported as 0.
NEGLIGIBLE_THRESHOLD = 1e-9


def fit_item_weights(
    interactions: DataFrame, n_sources: int = 10, regularization: float = 10
) -> DataFrame:
    """Regress each movie's raters on its top neighbours and return ``item_id, source_id, n_both, weight``."""

    @pandas_udf("array<double>")
    def solve_ridge(grams: pd.Series, targets: pd.Series) -> pd.Series:
        weights = pd.Series(None, index=targets.index, dtype=object)
        for size, rows in targets.groupby(targets.map(len)):
            lhs = np.stack(grams[rows.index]).reshape(
                -1, size, size
            ) + regularization * np.eye(size)
            solutions = np.linalg.solve(lhs, np.stack(rows)[:, :, None])[:, :, 0]
            weights[rows.index] = pd.Series(list(solutions), index=rows.index)
        return weights

    matrix = materialize(cooccurrence(interactions.withColumn("n_rows", lit(1))))
    source = struct(col("item_b").alias("source_id"), col("n").alias("n_both"))
    neighborhoods = materialize(
        top_k_neighbors(matrix, n_sources)
        .groupBy(col("item_a").alias("item_id"))
        .agg(sort_array(collect_list(source)).alias("sources"))
    )
    grams = (
        neighborhoods.withColumn("item_a", explode("sources.source_id"))
        .select("item_id", "item_a", explode("sources.source_id").alias("item_b"))
        .join(matrix, CELL, "left")
        .fillna(0, ["n"])
        .groupBy("item_id")
        .agg(sort_array(collect_list(struct(*CELL, "n"))).n.alias("gram"))
    )
    fitted = neighborhoods.join(grams, "item_id").withColumn(
        "weights", solve_ridge("gram", "sources.n_both")
    )
    exploded = fitted.select("item_id", inline(arrays_zip("sources", "weights")))
    weight = when(F.abs("weights") < NEGLIGIBLE_THRESHOLD, 0.0).otherwise(
        col("weights")
    )
    return exploded.select("item_id", "sources.*", weight.alias("weight"))
