"""Find each user's exact top-k candidates, pruning those that cannot qualify.

A movie rated by a third of all users co-occurs with nearly the whole catalogue. Scoring its row
for each of them costs users x movies, only to keep ten per user. When long rows dominate the
workload, the search follows the threshold algorithm (Fagin, Lotem and Naor, 2001):

1. Multiply only the head of each row, i.e. its highest-weight cells. The largest excluded weight
   bounds what the rest of the row can add, which gives every score a lower and an upper bound.
2. Use each user's k-th highest lower bound as their threshold. Candidates whose upper bound
   reaches it are scored exactly using individual cell lookups.
3. If a movie outside all heads could still reach the threshold, fall back to full scoring for that user.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    nth_value,
    when,
)

from corate.functions.numbers import hundredths
from corate.operators import product
from corate.operators.lists import exclude_seen, top_k
from corate.operators.matrix import CELL, normalize_cooccurrence, row_totals
from corate.operators.product import (
    UserPartitioning,
    Workload,
    multiply,
    group_by_candidate,
)
from corate.operators.ranking import top_per_group
from corate.operators.ratings import USER_ITEM, of_users
from corate.operators.scoring import (
    is_rated,
    partitioned_contributions,
    partitioned_scores,
    score_terms,
)
from corate.operators.skew import look_up
from corate.sources.scratch import materialize, materialize_with_metrics

# Pruning takes extra passes, so it is used only if the heads are at most this fraction of all terms.
MAX_HEAD_SHARE = 0.2
# Pruning must also save at least this many terms to justify those passes.
MIN_TERMS_SAVED = 20_000_000
# Score bounds are widened by this much, relative to the ratings, to cover floating-point error.
MARGIN = 2e-9


def top_candidates(
    profiles: DataFrame,
    matrix: DataFrame,
    k: int,
    *,
    totals: DataFrame | None = None,
    seen: DataFrame | None = None,
    by: Column | str = "score",
) -> DataFrame:
    """Return ``user_id, item_id, score, rank`` for each user's top ``k`` movies by unrounded score.

    ``profiles`` has one row per user and movie. Those movies are excluded, unless ``seen`` gives
    the pairs to exclude instead. ``by`` may rank by the score at a lower precision.
    """
    return partitioned_top_candidates(
        Workload.measure(profiles, matrix), k, totals=totals, seen=seen, by=by
    ).drop("task")


def partitioned_top_candidates(
    load: Workload,
    k: int,
    *,
    totals: DataFrame | None = None,
    seen: DataFrame | None = None,
    by: Column | str = "score",
) -> DataFrame:
    """Like ``top_candidates``, but take a measured workload and keep the ``task`` column."""
    totals = load.totals if totals is None else totals
    width = product.HEAD_WIDTH if _should_prune(load, k) else None
    return _search(load, totals, k, width, seen, by)


def pruned_top_candidates(
    profiles: DataFrame, matrix: DataFrame, k: int, width: int
) -> DataFrame:
    """Like ``top_candidates``, but prune with heads of ``width`` cells regardless of input size.

    ``width`` affects only the cost. The rest of each row is bounded, shortlisted candidates are
    scored exactly, and users who cannot be resolved from the heads fall back to full scoring.
    """
    load = Workload.measure(profiles, matrix)
    # The diagonal cell, which marks rated movies, takes up one position in each head.
    return _search(load, load.totals, k, width + 1, seen=None, by="score").drop("task")


def prune_terms_by_min_score(
    profiles: DataFrame,
    matrix: DataFrame,
    totals: DataFrame | None,
    min_score: float | None,
    rounded: bool,
) -> tuple[DataFrame, Workload]:
    """Like ``score_terms``, but prune terms that cannot affect any score of ``min_score`` or more.

    Drops users who stay below ``min_score`` even with the maximum weight of every row and, if terms
    are rounded, cells whose terms round to 0 for the largest rating.
    Returns the remaining terms and their workload.
    """
    load = Workload.measure(profiles, matrix)
    totals = load.totals if totals is None else totals
    if (
        (min_score or 0) <= 0
        or load.has_negative_cells
        or load.n_terms < MIN_TERMS_SAVED
    ):
        return score_terms(profiles, matrix, totals, load), load

    weights = normalize_cooccurrence(matrix, totals)
    max_weights = weights.groupBy(col("item_a").alias("item_id")).agg(
        F.max("weight").alias("weight")
    )
    max_term = expr("greatest(rating, 0) * weight") * (1 + MARGIN) + (
        0.005 if rounded else 0
    )
    copies = col("copies") if "copies" in profiles.columns else 1
    by_user = profiles.join(materialize(max_weights), "item_id").groupBy("user_id")
    eligible_users = by_user.agg(
        (F.sum(max_term * copies) >= min_score).alias("hopeful")
    ).filter("hopeful")
    profiles, metrics = materialize_with_metrics(
        of_users(profiles, eligible_users), largest="max(abs(rating))"
    )
    if rounded:
        has_nonzero_term = (
            hundredths((metrics["largest"] or 0.0) * col("n") / col("total")) != 0
        )
        matrix = materialize(
            weights.filter(has_nonzero_term | expr("item_a = item_b")).select(
                *CELL, "n"
            )
        )
    load = Workload.measure(profiles, matrix)
    return score_terms(profiles, matrix, totals, load), load


def _search(
    load: Workload,
    totals: DataFrame,
    k: int,
    width: int | None,
    seen: DataFrame | None,
    by: Column | str,
) -> DataFrame:
    """Return each user's top ``k`` unseen movies with their exact scores.

    Falls back to full scoring if ``width`` is None or negative cells would invalidate the bounds.
    """
    profiles = load.profiles
    matrix = load.matrix
    owners = load.owners

    def filter_unseen(scores: DataFrame) -> DataFrame:
        return (
            scores.filter("not rated")
            if seen is None
            else exclude_seen(scores, seen, owners)
        ).drop("rated")

    def search_exhaustively(workload: Workload) -> DataFrame:
        return top_k(
            filter_unseen(
                partitioned_scores(
                    score_terms(workload.profiles, matrix, totals, workload)
                )
            ),
            k,
            by,
            owners,
        )

    if width is None or load.has_negative_cells:
        return search_exhaustively(load)

    bounds = filter_unseen(
        _score_bounds(
            profiles, normalize_cooccurrence(load.needed(matrix), totals), owners, width
        )
    )
    shortlist = materialize(
        _prune_candidates(
            bounds, owners, k, by_exact_score=isinstance(by, str) and by == "score"
        )
    )
    grouped_terms = group_by_candidate(
        partitioned_contributions(shortlist, load, totals)
    )
    resolved_top_k = top_k(
        grouped_terms.agg(expr("sum(product) / max(total) as score")), k, by, owners
    )
    fallback_profiles = materialize(
        profiles.join(shortlist.select("user_id").distinct(), "user_id", "left_anti")
    )
    return resolved_top_k.unionByName(
        search_exhaustively(Workload.measure(fallback_profiles, matrix, owners))
    )


def _should_prune(load: Workload, k: int) -> bool:
    return (
        k < product.HEAD_WIDTH
        and load.n_head_terms <= MAX_HEAD_SHARE * load.n_terms
        and load.n_terms - load.n_head_terms >= MIN_TERMS_SAVED
    )


def _prune_candidates(
    bounds: DataFrame, owners: UserPartitioning, k: int, by_exact_score: bool
) -> DataFrame:
    """Return a superset of the top ``k`` candidates for each user who can be resolved from the heads.

    A user is resolved if no movie outside the heads can reach their threshold (``bar``). Rows with
    many tied weights never satisfy that, so having ``k`` ``dominant`` candidates is also sufficient.
    This requires ``by_exact_score``: at a lower precision, a lower-scoring movie can tie and win on id.
    """
    user_window = Window.partitionBy(*owners.per_user).orderBy(desc("low"))
    full_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bounds.withColumn("bar", nth_value("low", k).over(full_window) - col("margin"))
        .withColumn(
            "dominated", (count_if("dominant").over(full_window) >= k) & by_exact_score
        )
        .filter("(bar > outside_high or dominated) and high >= bar")
        .select("task", *USER_ITEM)
    )


def _score_bounds(
    profiles: DataFrame, weights: DataFrame, owners: UserPartitioning, width: int
) -> DataFrame:
    """Compute score bounds: ``low`` and ``high`` for candidates in a head, ``outside_high`` for all others.

    A candidate is ``dominant`` if all ratings are positive and it is in the head of every truncated
    row. It then outranks every movie outside the heads, by score or by the lower id.
    Long histories are left to full scoring, which limits the number of candidates per user here.
    """
    diagonal_first = when(expr("item_a = item_b"), float("inf")).otherwise(
        col("weight")
    )
    ranked = materialize(
        top_per_group(weights, ["item_a"], diagonal_first, "item_b", width + 1)
    )
    heads = ranked.filter(col("rank") <= width)
    max_tail_weights = ranked.filter(col("rank") > width).selectExpr(
        "item_a as item_id", "weight"
    )

    # A cell outside the head adds between ``loss`` and ``gain`` to a score.
    tail_bound = col("rating") * coalesce("weight", lit(0.0))
    sources = look_up(
        profiles, max_tail_weights, ["item_id"], ["user_id"], "left"
    ).select(
        *USER_ITEM,
        "rating",
        greatest(tail_bound, lit(0.0)).alias("gain"),
        least(tail_bound, lit(0.0)).alias("loss"),
        isnotnull("weight").alias("cut"),
    )
    user_stats = sources.groupBy("user_id").agg(
        count("*").alias("length"),
        count_if("cut").alias("n_cut"),
        F.min("rating").alias("lowest_rating"),
        F.sum("gain").alias("outside_high"),
        F.sum("loss").alias("outside_low"),
        (MARGIN * (1 + F.sum(F.abs("rating")))).alias("margin"),
    )
    user_stats = materialize(user_stats.filter(col("length") <= width))
    sources = materialize(sources.join(user_stats, "user_id", "left_semi"))

    load = Workload.measure(sources, heads, owners)
    terms = multiply(
        load, heads.select(*CELL, "weight"), "rating", "gain", "loss", "cut"
    )
    partial_bounds = group_by_candidate(terms).agg(
        expr("sum(rating * weight - loss)").alias("low"),
        expr("sum(rating * weight - gain)").alias("high"),
        count_if("cut").alias("in_cut_heads"),
        is_rated().alias("rated"),
    )
    return owners.with_users(partial_bounds, user_stats).selectExpr(
        "task",
        *USER_ITEM,
        "rated",
        "low + outside_low as low",
        "high + outside_high as high",
        "outside_high",
        "margin",
        "lowest_rating > 0 and in_cut_heads = n_cut as dominant",
    )
