"""Compute scores by multiplying ratings with the normalised co-occurrence matrix.

A rating r of movie i contributes the term ``r * n(i, j) / total(j)`` to each movie j in row i.
Dividing by the candidate's total keeps popular movies from dominating every list. A user's
score for j is the sum of their terms for it.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from corate.functions.numbers import from_hundredths, hundredths
from corate.operators import skew
from corate.operators.matrix import normalize_cooccurrence
from corate.operators.product import CANDIDATE, Workload, multiply, group_by_candidate
from corate.operators.ratings import USER_ITEM
from corate.operators.skew import KeySplit, explode_range, look_up

# Expected number of selected candidates per user, used to size the tasks that look up their terms.
CHOSEN_PER_USER = 16
# Limits for exploding duplicates before multiplying: the fraction of extra rows, and the copies per rating.
FEW_REPEATS = 0.1
FEW_COPIES = 100

# If the ratings sum to less than this, a double represents every sum of their hundredths exactly.
_EXACT_SUM = 1e13


def score_terms(
    profiles: DataFrame,
    matrix: DataFrame,
    totals: DataFrame | None = None,
    load: Workload | None = None,
) -> DataFrame:
    """Return one row per rating and matrix cell: ``user_id, source_id, item_id, product, total, term``.

    Both inputs are read twice, so they should be materialized. ``totals`` defaults to the row totals of
    ``matrix``; a pruned matrix needs those of the full one. Pass ``load`` to reuse workload statistics.
    """
    load = load or Workload.measure(profiles, matrix)
    cells = normalize_cooccurrence(matrix, load.totals if totals is None else totals)
    copies_cols = ["copies"] if "copies" in profiles.columns else []
    terms = multiply(load, cells.drop("weight"), "rating", *copies_cols)
    default_exprs = [] if copies_cols else ["1 as copies"]
    return terms.selectExpr(
        "*", *default_exprs, "rating * n as product", "rating * n / total as term"
    )


def round_terms(terms: DataFrame) -> DataFrame:
    """Round each ``term`` to two decimals."""
    return terms.withColumn("term", from_hundredths(hundredths(col("term"))))


def exact_score() -> Column:
    """Sum terms with a single division, so the result is order-independent for half-star ratings."""
    return F.sum(col("product") * col("copies")) / F.max("total")


def rounded_score() -> Column:
    """Round each term to two decimals and aggregate to the exact decimal sum."""
    return from_hundredths(F.sum(hundredths(col("term")) * col("copies")))


def is_rated() -> Column:
    """Return an aggregate that is true if the candidate is already in the user's profile.

    Checking for the diagonal cell avoids joining all scores with all ratings.
    """
    return F.max(col("source_id") == col("item_id"))


def sum_scores(terms: DataFrame, rounded: bool = False) -> DataFrame:
    """Return ``user_id, item_id, score`` for every scored movie, and whether the user has ``rated`` it."""
    return partitioned_scores(terms, rounded).drop("task")


def partitioned_scores(terms: DataFrame, rounded: bool = False) -> DataFrame:
    """Like ``sum_scores``, but keep the ``task`` column so downstream steps can reuse the partitioning."""
    score = rounded_score() if rounded else exact_score()
    return group_by_candidate(terms).agg(
        score.alias("score"), is_rated().alias("rated")
    )


def score_contributions(
    candidates: DataFrame, profiles: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Return the ``source_id`` and ``product`` of each term for a few selected candidates per user.

    Looks up individual cells instead of reading whole matrix rows. Long histories are split into
    salt buckets, and the candidates are replicated to each bucket.
    """
    sources = profiles.select("user_id", col("item_id").alias("source_id"), "rating")
    cells = matrix.withColumnsRenamed({"item_a": "source_id", "item_b": "item_id"})
    user_split = KeySplit.measure(
        sources, ["user_id"], ceil(skew.ROWS_PER_TASK / CHOSEN_PER_USER)
    )
    source_candidates = user_split.join(
        sources, candidates, ["source_id"], user_split.n_rows * CHOSEN_PER_USER
    )
    terms = look_up(source_candidates, cells, ["source_id", "item_id"], ["user_id"])
    return terms.withColumn("product", col("rating") * col("n"))


def partitioned_contributions(
    candidates: DataFrame, load: Workload, totals: DataFrame, whole_rows: bool = False
) -> DataFrame:
    """Like ``score_contributions``, but preserve the partitioning and add the candidate's ``total``.

    ``candidates`` must be materialized and carry their ``task`` from ``load``. Each task looks up
    every cell its users need once. With ``whole_rows``, it takes the cells from the matrix rows
    already shuffled to it for scoring. The candidates are then read once and need not be
    materialized, so a plan that also scores them reuses its shuffles.
    """
    tasks = load.owners.tasks
    if whole_rows:
        cells = normalize_cooccurrence(load.matrix, totals).drop("weight")
        terms = tasks.look_up(
            multiply(load, cells, "rating", by_user=False), candidates, USER_ITEM
        )
    else:
        sources = tasks.send(
            load.entries.selectExpr("task", "user_id", "item_id as source_id", "rating")
        )
        cells = load.matrix.selectExpr("item_a as source_id", "item_b as item_id", "n")
        source_candidates = sources.join(
            tasks.send(candidates).hint("merge"), ["task", "user_id"]
        )
        terms = tasks.look_up(source_candidates, cells, ["source_id", "item_id"])
        terms = tasks.look_up(
            terms, totals.select("item_id", "total"), ["item_id"], wanted=candidates
        )
    return terms.withColumn("product", col("rating") * col("n"))


def score_steps(profiles: DataFrame, matrix: DataFrame) -> DataFrame:
    """Break each rounded score into its terms, with a ``step`` number and ``running_score``.

    Steps are ordered by source movie, then by term. ``profiles`` must have ``copies``. If duplicate
    ratings are few, they are exploded before multiplying, so each term is one step. Otherwise that
    would inflate the sort, so the window runs over the deduplicated rows and the individual steps
    are derived afterwards.
    """
    running_window = (
        Window.partitionBy(*USER_ITEM, "task")
        .orderBy("source_id", "amount")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    amount, copies = col("amount"), col("copies")
    max_copies, has_few_duplicates, sums_are_exact = profiles.selectExpr(
        "coalesce(max(copies), 0)",
        f"avg(copies - 1) <= {FEW_REPEATS} and max(copies) <= {FEW_COPIES}",
        f"sum(abs(rating) * copies) < {_EXACT_SUM}",
    ).first()

    def explode_copies(df: DataFrame) -> DataFrame:
        return explode_range(df, "copies", "copy", max_copies, USER_ITEM)

    def compute_amounts(ratings: DataFrame) -> DataFrame:
        rounded = hundredths(col("term")).alias("amount")
        return score_terms(ratings, matrix).select(
            *CANDIDATE, "source_id", copies, rounded
        )

    if has_few_duplicates and sums_are_exact:
        running_cols = {
            "steps": row_number().over(running_window),
            "sum": F.sum(amount).over(running_window),
        }
        steps = compute_amounts(
            explode_copies(profiles).drop("copies", "copy")
        ).withColumns(running_cols)
        remaining_copies = lit(0)
    else:
        running_cols = {
            "steps": F.sum(copies).over(running_window),
            "sum": F.sum(copies * amount).over(running_window),
        }
        steps = explode_copies(compute_amounts(profiles).withColumns(running_cols))
        remaining_copies = copies - col("copy")
    return steps.select(
        *USER_ITEM,
        (col("steps") - remaining_copies).cast("int").alias("step"),
        "source_id",
        from_hundredths(amount).alias("term"),
        from_hundredths(col("sum") - remaining_copies * amount).alias("running_score"),
    )
