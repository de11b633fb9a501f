"""Recommendation quality metrics: accuracy on held-out ratings, coverage and diversity."""

from collections.abc import Sequence
from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from corate.operators.matrix import CELL, count_common_raters
from corate.operators.product import group_by_candidate
from corate.operators.ranking import running_totals, top_per_group
from corate.operators.ratings import USER_ITEM, interactions
from corate.operators.recommender import Recommender
from corate.operators.scoring import (
    score_contributions,
    exact_score,
    is_rated,
    partitioned_scores,
    rounded_score,
    score_terms,
)
from corate.operators.similarity import audience_sizes, count_users, jaccard
from corate.operators.skew import look_up, task_count
from corate.operators.tasks import Tasks
from corate.sources.scratch import materialize, materialize_with_metrics


def ranking_metrics(
    model: Recommender, holdout: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute mean precision, recall, hit rate and NDCG at each ``k`` in ``cutoffs``.

    A user's targets are their movies in ``holdout`` that are not in their profile. Every user with
    a profile and at least one target is included, even if they get no recommendations.
    """
    unseen = (
        holdout.select(*USER_ITEM)
        .distinct()
        .join(model.profiles, USER_ITEM, "left_anti")
    )
    targets = materialize(unseen)
    eval_model = model.for_users(targets)
    hits = eval_model.top_lists(max(cutoffs)).join(targets, USER_ITEM, "left_semi")
    user_stats = (
        targets.groupBy("user_id")
        .agg(count("*").alias("n_targets"))
        .join(eval_model.profiles.select("user_id").distinct(), "user_id")
        .join(
            hits.groupBy("user_id").agg(collect_list("rank").alias("ranks")),
            "user_id",
            "left",
        )
    )
    ideal_dcgs = lit(
        list(accumulate(1 / log2(rank + 2) for rank in range(max(cutoffs))))
    )

    def metrics_at_k(k: int) -> Column:
        hit_ranks = F.filter(coalesce("ranks", array()), lambda rank: rank <= k)
        dcg = aggregate(
            hit_ranks, lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1)
        )
        ideal_dcg = element_at(ideal_dcgs, least("n_targets", lit(k)).cast("int"))
        return struct(
            lit(k).alias("k"),
            count("*").alias("n_users"),
            avg(size(hit_ranks) / k).alias("mean_precision"),
            avg(size(hit_ranks) / col("n_targets")).alias("mean_recall"),
            avg((size(hit_ranks) > 0).cast("double")).alias("hit_rate"),
            avg(dcg / ideal_dcg).alias("ndcg"),
        )

    return user_stats.agg(array(*map(metrics_at_k, cutoffs)).alias("rows")).select(
        inline("rows")
    )


def leave_last_out(ratings: DataFrame) -> DataFrame:
    """Hold out each user's latest movie and compute its ``rank`` among ``n_candidates``.

    Only users with at least two distinct movies are evaluated. The rank is the number of better
    candidates plus one, which avoids sorting the candidates.
    """
    latest = ratings.groupBy("user_id").agg(
        F.max(struct("rated_at", "item_id")).item_id.alias("item_id"),
        (F.min("item_id") < F.max("item_id")).alias("has_two"),
    )
    holdout = materialize(latest.filter("has_two").select(*USER_ITEM))
    train = interactions(ratings).join(holdout, USER_ITEM, "left_anti")
    model = Recommender.of_interactions(materialize(train))

    terms = score_contributions(
        look_up(holdout, model.divisors(), ["item_id"], ["user_id"]),
        model.profiles,
        model.matrix,
    )
    holdout_scores = terms.groupBy("user_id", col("item_id").alias("hidden_id")).agg(
        (F.sum("product") / F.max("total")).alias("hidden_score")
    )
    outranks_holdout = expr(
        "item_id != hidden_id and "
        "(score > hidden_score or (score = hidden_score and item_id < hidden_id))"
    )
    rank = when(count("hidden_id") > 0, count_if(outranks_holdout) + 1).cast("int")
    candidates = partitioned_scores(
        score_terms(model.profiles, model.matrix, load=model.load)
    ).filter("not rated")
    holdout_ranks = (
        model.load.owners.with_users(candidates, materialize(holdout_scores), "left")
        .groupBy("user_id")
        .agg(count("*").alias("n_candidates"), rank.alias("rank"))
    )
    return holdout.join(materialize(holdout_ranks), "user_id", "left").fillna(
        0, ["n_candidates"]
    )


def evaluate_neighbor_counts(
    model: Recommender, holdout: DataFrame, neighbor_counts: Sequence[int], k: int
) -> DataFrame:
    """Report model size, recommendation count and ``holdout`` hits for each neighbor count.

    Each smaller model is a subset of the largest, so a single matrix product scores them all.
    """
    size_exprs = {
        f"cells_{n}": f"count_if(rank between 1 and {n})" for n in neighbor_counts
    }
    cells, cell_counts = materialize_with_metrics(
        model.pruned_cells(max(neighbor_counts)), **size_exprs
    )

    def score_trial(n: int) -> Column:
        pruned_sum = F.sum(when(col("rank") <= n, col("product")))
        return struct(
            lit(n).alias("n_neighbors"), (pruned_sum / F.max("total")).alias("score")
        )

    scores = (
        group_by_candidate(score_terms(model.profiles, cells, model.divisors()))
        .agg(
            array(*map(score_trial, neighbor_counts)).alias("trials"),
            is_rated().alias("rated"),
        )
        .filter("not rated")
        .select(*USER_ITEM, inline("trials"))
        .filter(isnotnull("score"))
    )
    targets = holdout.select(*USER_ITEM, lit(True).alias("hit")).distinct()
    user_stats = (
        top_per_group(scores, ["user_id", "n_neighbors"], "score", "item_id", k)
        .join(targets, USER_ITEM, "left")
        .groupBy("user_id", "n_neighbors")
        .agg(count("*").alias("n_listed"), count("hit").alias("n_hits"))
    )

    def summarize_trial(n: int) -> Column:
        in_trial = (col("n_neighbors") == n).cast("bigint")
        return struct(
            lit(n).alias("n_neighbors"),
            lit(cell_counts[f"cells_{n}"]).cast("bigint").alias("n_cells"),
            F.sum(in_trial * col("n_listed")).alias("n_listed"),
            F.sum(in_trial * col("n_hits")).alias("n_hits"),
            F.sum(when(col("n_hits") > 0, in_trial)).alias("n_users_hit"),
        )

    summaries = user_stats.agg(
        array(*map(summarize_trial, neighbor_counts)).alias("rows")
    )
    return summaries.select(inline("rows")).fillna(0)


def item_exposure(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the lists that contain each movie or rank it first, and add its cumulative exposure share."""
    entries = recommendations.select("item_id", "rank").unionByName(
        movies.select("item_id"), allowMissingColumns=True
    )
    counts, metrics = materialize_with_metrics(
        entries.groupBy("item_id").agg(
            count("rank").alias("n_lists"), count_if(col("rank") == 1).alias("n_first")
        ),
        n_entries="sum(n_lists)",
    )
    ranked = running_totals(
        counts,
        [desc("n_lists"), "item_id"],
        exposure_rank=lit(1),
        so_far=col("n_lists"),
    )
    share = try_divide("so_far", lit(metrics["n_entries"] or 0))
    return ranked.withColumn("cumulative_share", share).drop("so_far")


def diversity_and_novelty(
    recommendations: DataFrame, user_items: DataFrame
) -> DataFrame:
    """Compute the intra-list diversity and novelty of each user's top-k recommendations.

    ``novelty`` is the mean of log2(users / raters of the movie). ``diversity`` is the mean pairwise
    Jaccard distance between the rater sets of the recommended movies.
    """
    n_users = float(count_users(user_items))
    user_lists = (
        look_up(
            materialize(recommendations),
            audience_sizes(user_items),
            ["item_id"],
            ["user_id"],
        )
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(struct("item_id", "n_users"))).alias("items"),
            avg(F.log2(n_users / col("n_users"))).alias("novelty"),
            F.min("item_id").alias("anchor"),
            F.pow(count("*"), 2).alias("work"),
        )
    )
    # Co-locate lists with the same lowest movie id, since they share most of their pair lookups.
    user_lists, metrics = materialize_with_metrics(
        user_lists, work="coalesce(sum(work), 0)"
    )
    tasks = Tasks(task_count(recommendations.sparkSession, metrics["work"]))
    user_lists = tasks.send(tasks.deal(user_lists, "user_id", metrics["work"]))
    # Keep the self-pair of single-item lists so that their users are not dropped.
    pairs = (
        user_lists.select(
            "*", size("items").alias("n_listed"), inline("items").alias("item_a", "n_a")
        )
        .select("*", inline("items").alias("item_b", "n_b"))
        .filter("item_a < item_b or n_listed = 1")
    )
    pairs = tasks.look_up(pairs, count_common_raters(user_items), CELL, "left")
    distance = when(col("n_listed") > 1, 1 - coalesce(jaccard(), lit(0.0)))
    by_user = pairs.groupBy("task", "user_id", "n_listed")
    return by_user.agg(
        F.max("novelty").alias("novelty"), avg(distance).alias("diversity")
    ).drop("task")


def rounding_effects(profiles: DataFrame, matrix: DataFrame, k: int) -> DataFrame:
    """Per user, count the scores zeroed by rounding terms and compare the exact and rounded top ``k``."""
    scores = group_by_candidate(score_terms(profiles, matrix)).agg(
        exact_score().alias("exact"),
        rounded_score().alias("rounded"),
        is_rated().alias("rated"),
    )
    user_task_window = Window.partitionBy("user_id", "task")

    def local_top_k_sort_key(score_col: str) -> Column:
        """Return a sort key for the top ``k`` per user and task, a superset of the user's top ``k``."""
        rank = row_number().over(user_task_window.orderBy(desc(score_col), "item_id"))
        return when(rank <= k, struct(-col(score_col), "item_id"))

    def collect_top_k(sort_key_col: str) -> Column:
        return F.slice(sort_array(collect_list(sort_key_col)), 1, k).item_id

    candidates = scores.filter("not rated").withColumns(
        {
            "by_exact": local_top_k_sort_key("exact"),
            "by_rounded": local_top_k_sort_key("rounded"),
        }
    )
    return candidates.groupBy("user_id").agg(
        count("*").alias("n_candidates"),
        expr("count_if(rounded = 0 and exact != 0)").alias("n_zeroed"),
        size(
            array_intersect(collect_top_k("by_exact"), collect_top_k("by_rounded"))
        ).alias("n_shared"),
        (collect_top_k("by_exact")[0] == collect_top_k("by_rounded")[0]).alias(
            "same_first"
        ),
    )
