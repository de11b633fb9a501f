"""Graph algorithms on movies, where an edge connects two movies with common raters.

Where possible, jobs traverse the bipartite user-movie graph instead. That is linear in the number
of ratings, while the number of movie-movie edges is quadratic in a user's history length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from corate.functions.numbers import round_to_nine_decimals
from corate.operators import skew
from corate.operators.connectivity import connected_components
from corate.operators.iteration import RatingGraph, iterate
from corate.operators.matrix import top_k_neighbors, totals_without_matrix
from corate.operators.ranking import top_per_group
from corate.operators.ratings import USER_ITEM
from corate.operators.skew import (
    KeySplit,
    fits_broadcast,
    look_up,
    hash_bucket,
    with_join_hint,
    spread,
    task_count,
)
from corate.operators.tasks import Tasks
from corate.sources.buckets import BucketedTable
from corate.sources.scratch import (
    counted,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)


def pagerank(
    interactions: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute each movie's PageRank ``centrality``, with co-occurrence counts as edge weights.

    The co-occurrence matrix is the product of the interaction matrix and its transpose, so each
    iteration propagates rank from movies to their raters and back.
    """
    totals = counted(totals_without_matrix(interactions).drop("diagonal"))
    graph = RatingGraph(
        materialize(
            look_up(interactions.drop("rating"), totals, ["item_id"], ["user_id"])
        )
    )
    uniform_prob = 1 / max(graph.items.n_keys, 1)

    def update_ranks(ranks: DataFrame) -> DataFrame:
        edges = graph.with_user_sums(ranks, held=expr("centrality * n_rows / total"))
        new_rank = (1 - damping) * uniform_prob + damping * expr("sum(held * n_rows)")
        return edges.groupBy("item_id").agg(new_rank.alias("centrality"))

    return iterate(
        totals.select("item_id", lit(uniform_prob).alias("centrality")),
        update_ranks,
        iterations,
    )


def detect_communities(matrix: DataFrame, iterations: int = 8) -> DataFrame:
    """Assign each movie a ``community_id`` and ``community_size`` by label propagation.

    ``matrix`` must be materialized. In each iteration, every movie adopts the label with the highest
    total count among its neighbors, with ties going to the lowest label. Self-loops have zero
    weight, so an isolated movie keeps its own label.
    """
    edges = matrix.selectExpr(
        "item_a", "item_b as item_id", "if(item_a = item_b, 0, n) as votes"
    )
    neighbor_split = KeySplit.measure(edges, ["item_id"])
    if neighbor_split.hot is None:
        # The matrix is symmetric, so item_a is not skewed either and one task can aggregate a whole row.
        edges = spread(edges, "item_a", work=neighbor_split.n_rows)

    def propagate_labels(labels: DataFrame) -> DataFrame:
        by_item_and_label = neighbor_split.look_up(edges, labels, ["item_a"]).groupBy(
            "item_a", "community_id"
        )
        best_label = min_by("community_id", struct(-col("votes"), "community_id"))
        by_item = by_item_and_label.agg(F.sum("votes").alias("votes")).groupBy(
            col("item_a").alias("item_id")
        )
        return by_item.agg(best_label.alias("community_id"))

    initial_labels = matrix.filter("item_a = item_b").selectExpr(
        "item_a as item_id", "item_a as community_id"
    )
    labels = iterate(initial_labels, propagate_labels, iterations)
    sizes = counted(
        labels.groupBy("community_id").agg(count("*").alias("community_size"))
    )
    return look_up(labels, sizes, ["community_id"], ["item_id"]).select(
        "item_id", *sizes.columns
    )


def related_by_random_walks(
    matrix: DataFrame,
    k: int = 10,
    n_neighbors: int = 10,
    steps: int = 4,
    restart_prob: float = 0.3,
) -> DataFrame:
    """Return each movie's top ``k`` related movies by random walk with restart.

    Walks follow only the strongest neighbors, which bounds the state per seed movie. That state
    stays in the seed's task throughout.
    """
    transition_prob = col("n") / F.sum("n").over(Window.partitionBy("item_a"))
    transitions = top_k_neighbors(matrix, n_neighbors).select(
        "item_a", "item_b", transition_prob.alias("p")
    )
    # A zero-probability self-loop keeps the seed in the state so it can receive the restart probability.
    self_loops = matrix.filter("item_a = item_b").select(
        "item_a", "item_b", lit(0.0).alias("p")
    )
    transitions, n_transitions = materialize_with_count(
        transitions.union(self_loops).toDF("related_id", "next_id", "p")
    )

    tasks = Tasks(task_count(matrix.sparkSession, n_transitions * n_neighbors * steps))
    if fits_broadcast(n_transitions * len(transitions.columns)):
        seeds = self_loops.select(
            col("item_a").alias("item_id"),
            hash_bucket(["item_a"], tasks.count).alias("task"),
        )
        transition_lookup = broadcast(transitions)
        join_keys = ["related_id"]
    else:
        seeds, reachable = _reachable_transitions(
            transitions,
            tasks,
            steps,
            max(1, skew.ROWS_PER_TASK // (n_neighbors * steps)),
        )
        transition_lookup = tasks.send(reachable).hint("merge")
        join_keys = ["task", "related_id"]

    state = tasks.send(
        seeds.selectExpr("task", "item_id", "item_id as related_id", "1d as score")
    )
    for _ in range(steps):
        restart_term = when(col("item_id") == col("next_id"), restart_prob).otherwise(
            0.0
        )
        score = (1 - restart_prob) * expr("sum(score * p)") + restart_term
        by_destination = state.join(transition_lookup, join_keys).groupBy(
            "task", "item_id", "next_id"
        )
        state = by_destination.agg(score.alias("score")).withColumnRenamed(
            "next_id", "related_id"
        )
    visited = state.filter("item_id != related_id and score > 0")
    return top_per_group(
        visited,
        ["task", "item_id"],
        round_to_nine_decimals(col("score")),
        "related_id",
        k,
    ).drop("task")


def _reachable_transitions(
    transitions: DataFrame, tasks: Tasks, steps: int, hot_key_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return each seed's ``task`` and, per task, the transitions reachable within ``steps``.

    Seeds with the same lowest neighbor id are co-located, because their walks largely overlap.
    """
    by_item = transitions.groupBy(col("related_id").alias("item_id"))
    anchored = by_item.agg(
        F.min("next_id").alias("anchor"), expr("count_if(related_id = next_id) as work")
    )
    anchored, n_seeds = materialize_with_count(anchored.filter("work > 0"))
    seeds = materialize(tasks.deal(anchored, "item_id", n_seeds))
    # Walks concentrate on movies with a high in-degree, which skews the join key.
    split = KeySplit.measure(
        transitions.selectExpr("next_id as related_id"),
        ["related_id"],
        hot_key_threshold,
    )
    reachable = split.join(
        seeds.selectExpr("task", "item_id as related_id"),
        transitions,
        ["task"],
        split.n_rows,
    )
    for _ in range(steps - 1):
        visited = reachable.selectExpr(
            "task", "explode(array(related_id, next_id)) as related_id"
        ).distinct()
        reachable = split.join(visited, transitions, ["task"], split.n_rows)
    return seeds, materialize(reachable)


def components(user_items: DataFrame) -> DataFrame:
    """Find each movie's connected component: ``component_id`` (lowest movie id), ``n_items`` and ``n_users``."""
    # Connecting a user's movies to one anchor movie gives the same components as connecting all pairs.
    anchors = counted(
        user_items.groupBy("user_id").agg(F.min("item_id").alias("anchor"))
    )
    anchored = look_up(user_items, anchors, ["user_id"], ["item_id"])
    items = anchored.groupBy("item_id").agg(
        expr("count_if(item_id = anchor)").alias("n_users")
    )

    labels = connected_components(anchored.select("anchor", "item_id")).toDF(
        "item_id", "lowest"
    )
    labeled_items = items.join(labels, "item_id", "left").withColumn(
        "component_id", coalesce("lowest", "item_id")
    )
    labeled_items = materialize(labeled_items.drop("lowest"))
    component_sizes = labeled_items.groupBy("component_id").agg(
        count("*").alias("n_items"), F.sum("n_users").alias("n_users")
    )
    items_with_sizes = look_up(
        labeled_items.drop("n_users"),
        counted(component_sizes),
        ["component_id"],
        ["item_id"],
    )
    return items_with_sizes.select("item_id", *component_sizes.columns)


def k_core(edges: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the largest subgraph in which every user and movie has at least ``min_degree`` edges.

    Nodes below the threshold are pruned iteratively until none remain. Each iteration reads only
    the buckets that contain their edges and decrements their neighbors' degrees. The result has
    one row per edge, with its degrees within the core as ``user_items`` and ``item_users``.
    """
    node_key = ["is_user", "id"]
    is_low_degree = f"degree < {min_degree}"
    directed_edges = edges.selectExpr(
        "stack(2, true, user_id, item_id, false, item_id, user_id) as (is_user, id, other)"
    )
    adjacency = BucketedTable(directed_edges, "id")
    low_degree_buckets = (
        f"collect_set(if({is_low_degree}, {adjacency.buckets.sql}, null))"
    )
    metric_exprs = {
        "count": f"count_if({is_low_degree})",
        "buckets": low_degree_buckets,
    }

    degrees, low_degree_metrics = materialize_with_metrics(
        directed_edges.groupBy(*node_key).agg(count("*").alias("degree")),
        **metric_exprs,
    )
    while low_degree_metrics["count"]:
        pruned_nodes = with_join_hint(
            degrees.filter(is_low_degree).select(*node_key),
            2 * low_degree_metrics["count"],
        )
        pruned_edges = adjacency.read(low_degree_metrics["buckets"]).join(
            pruned_nodes, node_key, "left_semi"
        )
        decrements = pruned_edges.groupBy(
            expr("not is_user as is_user"), col("other").alias("id")
        ).count()
        new_degrees = degrees.filter(f"not {is_low_degree}").join(
            decrements, node_key, "left"
        )
        old_degrees = degrees
        new_degrees = new_degrees.selectExpr(
            *node_key, "degree - coalesce(count, 0) as degree"
        )
        degrees, low_degree_metrics = materialize_with_metrics(
            new_degrees, **metric_exprs
        )
        release(old_degrees)

    users = degrees.filter("is_user").selectExpr(
        "id as user_id", "degree as user_items"
    )
    items = degrees.filter("not is_user").selectExpr(
        "id as item_id", "degree as item_users"
    )
    core = look_up(
        look_up(edges, users, ["user_id"], ["item_id"]), items, ["item_id"], ["user_id"]
    )
    return core.select(*USER_ITEM, "user_items", "item_users")
