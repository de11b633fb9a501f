"""Recommendations from viewing history alone, using implicit-feedback matrix factorization.

The top-k search is exact but does not score every movie. A dot product is bounded by the product of
the two norms, so movies are scanned in descending norm order, in progressively larger batches. The
search stops for a user once their k-th score exceeds the upper bound for all remaining movies.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    expr,
    lit,
    sqrt,
    when,
)

from corate.functions.batches import (
    lists_to_matrix,
    top_k_per_row,
    add_library_to_worker_path,
)
from corate.functions.vectors import dot
from corate.models.als import fit_factors
from corate.operators.lists import top_k
from corate.operators.ranking import number_rows
from corate.operators.similarity import audience_sizes
from corate.operators.skew import look_up, hash_bucket, spread
from corate.sources.files import require_paths_absent
from corate.sources.scratch import materialize, materialize_with_count, release
from corate.sources.tables import write_table

RANK = 16
# Scores are computed in tiles of this many movies and about this many users.
BLOCK_MOVIES, LANE_USERS = 512, 2048
# The total number of blocks searched grows by this factor in each iteration.
SEARCH_GROWTH_FACTOR = 4
# Tolerance added to the score upper bound to allow for floating-point error.
MARGIN = 1e-9


def train_viewing_model(
    user_items: DataFrame,
    path: str,
    iterations: int = 5,
    regularization: float = 1.0,
    confidence: float = 20.0,
) -> None:
    """Fit the model and write ``users`` and ``items`` tables with a ``vector`` column. Repeat views count once.

    Regularization removes popularity from the factors, so an extra element is appended to restore it:
    1 for a user, and for a movie the square root of the fraction of users who watched it.
    """
    require_paths_absent(user_items.sparkSession, path)
    watched = user_items.withColumn("value", lit(1.0))
    users, items = fit_factors(watched, RANK, iterations, regularization, confidence)
    users = write_table(
        users.withColumn("vector", array_append("vector", 1.0)), f"{path}/users"
    )
    vector = array_append("vector", sqrt(col("n_users") / users.count())).alias(
        "vector"
    )
    write_table(
        items.join(audience_sizes(user_items), "item_id").select("item_id", vector),
        f"{path}/items",
    )


def recommend_unwatched(user_items: DataFrame, path: str, k: int) -> DataFrame:
    """Return the top ``k`` movies by dot product ``score`` per user in the model, excluding pairs in ``user_items``."""
    spark = user_items.sparkSession
    norm = sqrt(dot("vector", "vector", RANK))
    items = spark.read.parquet(f"{path}/items").withColumns(
        {"length": norm, "bonus": col("vector")[RANK]}
    )
    items = number_rows(
        items, [(col("length") + col("bonus")).desc(), "item_id"], "place"
    )
    items, n_items = materialize_with_count(
        items.withColumn("block", expr(f"(place - 1) div {BLOCK_MOVIES}"))
    )
    watched = look_up(
        user_items, items.select("item_id", "block"), ["item_id"], ["user_id"]
    )
    watched = materialize(
        watched.groupBy("user_id", "block").agg(
            collect_list("item_id").alias("watched")
        )
    )

    users = spark.read.parquet(f"{path}/users").withColumns(
        {"length": norm, "bar": lit(float("-inf"))}
    )
    n_users = users.count()
    n_blocks = ceil(n_items / BLOCK_MOVIES)
    top_items = spark.range(0).selectExpr(
        "id as user_id", "id as item_id", "0d as score"
    )
    blocks = range(1)
    while n_users and blocks.start < n_blocks:
        previous_dfs = top_items, users
        candidates = _top_k_per_block(users, n_users, items, watched, blocks, k)
        top_items = materialize(top_k(top_items.union(candidates), k).drop("rank"))
        blocks = range(blocks.stop, min(SEARCH_GROWTH_FACTOR * blocks.stop, n_blocks))
        if blocks:
            users, n_users = _find_unresolved_users(
                users, top_items, items.filter(col("block") >= blocks.start), k
            )
            release(*previous_dfs)
    return top_k(top_items, k)


def _find_unresolved_users(
    users: DataFrame, top_items: DataFrame, remaining: DataFrame, k: int
) -> tuple[DataFrame, int]:
    """Return the users whose k-th score (``bar``) a ``remaining`` movie could match or exceed, and their count."""
    max_norm, max_bonus = remaining.agg(F.max("length"), F.max("bonus")).first()
    thresholds = top_items.groupBy("user_id").agg(
        when(count("*") == k, F.min("score")).alias("bar")
    )
    joined = (
        users.drop("bar")
        .join(thresholds, "user_id", "left")
        .fillna(float("-inf"), ["bar"])
    )
    return materialize_with_count(
        joined.filter(col("length") * max_norm + max_bonus + MARGIN >= col("bar"))
    )


def _top_k_per_block(
    users: DataFrame,
    n_users: int,
    items: DataFrame,
    watched: DataFrame,
    blocks: range,
    k: int,
) -> DataFrame:
    """Return each user's top ``k`` unwatched movies per block that meet their score threshold (``bar``)."""

    def score_tile(bucket: pa.Table, block: pa.Table) -> pa.Table:
        if not len(bucket):
            return pa.table(
                {
                    "user_id": np.empty(0, int),
                    "item_id": np.empty(0, int),
                    "score": np.empty(0),
                }
            )
        block = block.sort_by("item_id")
        item_ids = block["item_id"].to_numpy()
        seen = bucket["watched"].combine_chunks()
        scores = (
            lists_to_matrix(bucket["vector"].combine_chunks())
            @ lists_to_matrix(block["vector"].combine_chunks()).T
        )
        scores[
            pc.list_parent_indices(seen).to_numpy(),
            np.searchsorted(item_ids, seen.flatten().to_numpy()),
        ] = np.nan
        rows, cols = top_k_per_row(
            scores, scores >= bucket["bar"].to_numpy()[:, None], np.full(len(bucket), k)
        )
        result = {
            "user_id": bucket["user_id"].take(rows),
            "item_id": item_ids[cols],
            "score": scores[rows, cols],
        }
        return pa.table(result)

    add_library_to_worker_path(users.sparkSession)
    n_buckets = ceil(n_users / LANE_USERS)
    keys = ["block", "lane"]
    user_df = users.withColumn(
        "block", expr(f"explode(sequence({blocks[0]}L, {blocks[-1]}L))")
    )
    user_df = user_df.join(watched, ["user_id", "block"], "left").withColumn(
        "lane", hash_bucket(["user_id"], n_buckets)
    )
    item_df = items.filter(col("block").between(blocks[0], blocks[-1]))
    item_df = item_df.selectExpr(
        "item_id", "vector", "block", f"explode(sequence(0, {n_buckets - 1})) as lane"
    )
    user_df, item_df = (
        spread(df, *keys, work=n_users * len(blocks) * k).groupBy(*keys)
        for df in (user_df, item_df)
    )
    return user_df.cogroup(item_df).applyInArrow(
        score_tile, "user_id long, item_id long, score double"
    )
