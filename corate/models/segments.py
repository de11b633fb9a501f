"""User segmentation: k-means over L2-normalized binary vectors of each user's rated movies.

Centroids are kept in a table with one row per movie, which is joined to the user-item pairs in every
iteration. Only a few values per segment, such as its size and norm, are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lit,
    log,
    rint,
    when,
    xxhash64,
)

from corate.functions.vectors import vector_sum
from corate.operators.iteration import RatingGraph
from corate.operators.skew import KeySplit
from corate.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    row_count,
)
from corate.sources.tables import write_table

MAX_SEGMENTS = 256
# Centroid weights are rounded to multiples of this, so their sums are exact in any order and
# identical users get the same segment.
GRID = 2.0**-30
# Squared distance within which a user is considered to coincide with a centroid.
ON_CENTRE_TOLERANCE = 1e-6


def train_segments(
    user_items: DataFrame, path: str, n_segments: int, iterations: int = 5
) -> None:
    """Fit k-means and write ``item_id, weights``, the weight of every rated movie in each centroid.

    Centroids are initialized from the most rated movies, plus one at the origin for users who rated
    none of them. An empty segment is reseeded with a user who is far from their assigned centroid.
    """
    if not 1 <= n_segments <= MAX_SEGMENTS:
        raise ValueError(
            f"n_segments must be from 1 to {MAX_SEGMENTS}, not {n_segments}"
        )
    graph = RatingGraph(user_items)
    item_counts = materialize(user_items.groupBy("item_id").count())
    seed_items = [
        row.item_id
        for row in item_counts.orderBy(desc("count"), "item_id").take(n_segments - 1)
    ]
    seed_items = [None, *seed_items, *[None] * (n_segments - 1 - len(seed_items))]
    weights = (
        col("item_id").eqNullSafe(seed_item).cast("double") / 2
        for seed_item in seed_items
    )
    centroids = item_counts.select("item_id", array(*weights).alias("weights"))
    for step in range(iterations):
        metrics = {
            f"n{segment}": f"count_if(segment = {segment})"
            for segment in range(n_segments)
        }
        nearest = _assign_nearest_centre(
            graph.with_items(centroids, n_segments), _squared_norms(centroids)
        )
        assigned, sizes = materialize_with_metrics(nearest, **metrics)
        release(centroids)
        centroids = _compute_centres(
            graph,
            *_reseed_empty_segments(assigned, [sizes[name] for name in metrics], step),
        )
        release(assigned)
    write_table(centroids, path)


def assign_segments(user_items: DataFrame, path: str) -> DataFrame:
    """Assign new or known users to a saved model's nearest centroid, returning ``user_id, n_items, segment``."""
    centroids = user_items.sparkSession.read.parquet(path)
    squared_norms = _squared_norms(centroids)
    split = KeySplit.measure(user_items, ["item_id"])
    weighted = split.look_up(
        user_items,
        centroids,
        ["user_id"],
        len(squared_norms),
        "left",
        row_count(centroids),
    )
    return _assign_nearest_centre(weighted, squared_norms).select(
        "user_id", "n_items", "segment"
    )


def _squared_norms(centroids: DataFrame) -> list[float]:
    weights = centroids.selectExpr("posexplode(weights) as (segment, weight)")
    sums = weights.groupBy("segment").agg(expr("sum(weight * weight)")).collect()
    return [total for _, total in sorted(sums)] or [0.0]


def _assign_nearest_centre(
    weighted: DataFrame, squared_norms: list[float]
) -> DataFrame:
    """Return each user's ``n_items``, nearest ``segment`` and squared ``distance``.

    ``weighted`` holds user-item pairs joined with the centroid ``weights``.
    """
    distances = ", ".join(
        f"1 + {squared_norm}d - 2 * coalesce(sums[{segment}], 0) / sqrt(n_items)"
        for segment, squared_norm in enumerate(squared_norms)
    )
    sums = vector_sum("weights", len(squared_norms)).alias("sums")
    users = weighted.groupBy("user_id").agg(count("*").alias("n_items"), sums)
    return users.withColumn("distances", expr(f"array({distances})")).selectExpr(
        "user_id",
        "n_items",
        "int(array_position(distances, array_min(distances)) - 1) as segment",
        "array_min(distances) as distance",
    )


def _reseed_empty_segments(
    assigned: DataFrame, sizes: list[int], seed: int
) -> tuple[DataFrame, list[int]]:
    """Reassign one user to each empty segment, sampled with probability proportional to squared distance."""
    empty_ids = [segment for segment, size in enumerate(sizes) if not size]
    if not empty_ids:
        return assigned, sizes
    sort_key = -log(0.5 + xxhash64(lit(seed), "user_id") / 2.0**64) / col("distance")
    sampled = (
        assigned.filter(col("distance") > ON_CENTRE_TOLERANCE)
        .orderBy(sort_key, "user_id")
        .take(len(empty_ids))
    )
    new_segment = col("segment")
    for segment, user in zip(empty_ids, sampled):
        sizes[user.segment], sizes[segment] = sizes[user.segment] - 1, 1
        new_segment = when(col("user_id") == user.user_id, segment).otherwise(
            new_segment
        )
    return assigned.withColumn("segment", new_segment), sizes


def _compute_centres(
    graph: RatingGraph, assigned: DataFrame, sizes: list[int]
) -> DataFrame:
    means = (
        rint(expr(f"sum(if(segment = {segment}, value, 0))") / max(size, 1) / GRID)
        * GRID
        for segment, size in enumerate(sizes)
    )
    entries = graph.with_users(
        assigned.selectExpr("user_id", "segment", "1 / sqrt(n_items) as value"), 2
    )
    return materialize(entries.groupBy("item_id").agg(array(*means).alias("weights")))
