"""Finds the top-scoring users per movie without joining a hot item's raters to its full matrix row.

*Hot items* are the few movies that generate most score terms. Users with identical ratings of the hot
items form an equivalence *class* and get the same terms from them. Members whose score for a candidate
comes only from hot items therefore tie, and only the lowest ids can rank in the top k. Hot item rows
are multiplied once per class, and each class is expanded to only its first k members, plus one for
each member that other terms could displace.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, count, lit, struct

from corate.operators import search
from corate.operators.product import Workload, group_by_candidate
from corate.operators.ranking import running_totals, top_per_group
from corate.operators.ratings import USER_ITEM
from corate.operators.scoring import is_rated, score_terms, sum_scores
from corate.operators.skew import explode_range, look_up
from corate.sources.scratch import materialize, materialize_with_metrics

# More hot items than this would split the users into classes too small to save any work.
MAX_HITS = 3

_OFFER = ["class", "item_id"]


def top_users_per_item(profiles: DataFrame, matrix: DataFrame, k: int) -> DataFrame:
    """Return ``item_id, user_id, score, rank`` for each movie's top ``k`` users who have not rated it.

    ``matrix`` must be built from ``profiles``. Ties are broken by the lower user id.
    """
    workload = Workload.measure(profiles, matrix)
    hot_items = workload.costliest_rows(MAX_HITS, search.MIN_TERMS_SAVED)
    # Scoring by class materializes and shuffles the scores from all other movies, so their share must be small.
    if (
        hot_items
        and workload.n_terms - sum(hot_items.values())
        <= search.MAX_HEAD_SHARE * workload.n_terms
    ):
        scores = _score_candidate_users(
            profiles, matrix, workload.totals, list(hot_items), k
        )
    else:
        scores = sum_scores(score_terms(profiles, matrix, load=workload))
    candidates = scores.filter("not rated").select("item_id", "user_id", "score")
    return top_per_group(candidates, ["item_id"], "score", "user_id", k)


def _score_candidate_users(
    profiles: DataFrame,
    matrix: DataFrame,
    totals: DataFrame,
    hot_items: list[int],
    k: int,
) -> DataFrame:
    def sum_terms(profile_subset: DataFrame) -> DataFrame:
        aggs = (
            F.sum("product").alias("product"),
            F.max("total").alias("total"),
            is_rated().alias("rated"),
        )
        return (
            group_by_candidate(score_terms(profile_subset, matrix, totals))
            .agg(*aggs)
            .drop("task")
        )

    is_hot = col("item_id").isin(hot_items)
    signature = array_sort(collect_list(struct("item_id", "rating"))).alias("taste")
    signatures = materialize(profiles.filter(is_hot).groupBy("user_id").agg(signature))
    classes = materialize(
        signatures.groupBy("taste").agg(
            F.min("user_id").alias("class"), count("*").alias("size")
        )
    )
    members = look_up(signatures, classes, ["taste"], ["user_id"]).select(
        "class", "user_id"
    )
    members = materialize(
        running_totals(members, ["user_id"], per=["class"], place=lit(1))
    )

    class_sums = sum_terms(classes.selectExpr("class as user_id", "inline(taste)"))
    class_sums = materialize(
        class_sums.toDF(*_OFFER, "hit_product", "hit_total", "hit_rated")
    )
    user_sums = materialize(
        look_up(
            sum_terms(profiles.filter(~is_hot)),
            members,
            ["user_id"],
            ["item_id"],
            "left",
        )
    )

    # Include one extra member for each one who rated the candidate or whose other terms lower its score.
    displaced = (
        user_sums.filter("class is not null and (rated or product < 0)")
        .groupBy(*_OFFER)
        .count()
    )
    limits = look_up(
        class_sums.filter("not hit_rated"),
        classes.drop("taste"),
        ["class"],
        ["item_id"],
    )
    limits = limits.join(displaced, _OFFER, "left").selectExpr(
        *_OFFER, f"least(size, {k} + coalesce(count, 0)) as depth"
    )
    limits, metrics = materialize_with_metrics(limits, deepest="max(depth)")
    candidates = explode_range(
        limits, "depth", "place", metrics["deepest"] or 0, _OFFER
    )
    candidates = look_up(candidates, members, ["class", "place"], ["item_id"]).select(
        "user_id", *_OFFER
    )
    combined = user_sums.unionByName(
        candidates.join(user_sums, USER_ITEM, "left_anti"), allowMissingColumns=True
    )
    return look_up(combined, class_sums, _OFFER, ["user_id"], "left").selectExpr(
        *USER_ITEM,
        "(coalesce(product, 0) + coalesce(hit_product, 0)) / coalesce(total, hit_total) as score",
        "rated is true or hit_rated is true as rated",
    )
