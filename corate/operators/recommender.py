"""Combines this package's operators into a pipeline from ratings to recommendations."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from corate.operators.cohort import Cohort
from corate.operators.lists import attach_titles, exclude_seen, filter_min_score, top_k
from corate.operators.matrix import (
    CELL,
    cooccurrence,
    cooccurrence_rows,
    sum_duplicate_cells,
    row_totals,
    top_k_neighbors,
)
from corate.operators.product import Workload
from corate.operators.ratings import (
    distinct_ratings,
    collapse_to_interactions,
    interactions,
    of_users,
    valid_ratings,
)
from corate.operators.scoring import (
    partitioned_contributions,
    partitioned_scores,
    score_terms,
    sum_scores,
)
from corate.operators.search import (
    top_candidates,
    partitioned_top_candidates,
    prune_terms_by_min_score,
)
from corate.sources.scratch import counted, materialize, row_count

# When scoring at most this fraction of the ratings, build only the required part of the matrix.
FEW_PROFILES = 0.02
# Up to this many terms per rating, recomputing them is cheaper than shuffling individual cells.
FEW_TERMS = 128


@dataclass(frozen=True)
class Recommender:
    """Scores materialized profiles against a materialized matrix that has a diagonal cell in every row.

    ``totals`` is set only when the divisors differ from the row totals of ``matrix``.
    """

    profiles: DataFrame
    matrix: DataFrame
    totals: DataFrame | None = None

    @classmethod
    def fit(cls, ratings: DataFrame) -> "Recommender":
        """Build both the matrix and the profiles to score from the valid rows of ``ratings``."""
        return cls.of_interactions(interactions(valid_ratings(ratings)))

    @classmethod
    def of_interactions(cls, profiles: DataFrame) -> "Recommender":
        """Build a recommender from a materialized table of ``user_id, item_id, n_rows, rating``."""
        return cls(profiles, materialize(cooccurrence(profiles)))

    @cached_property
    def load(self) -> Workload:
        """Workload statistics for multiplying the profiles by the matrix."""
        return Workload.measure(self.profiles, self.matrix)

    def for_users(self, users: DataFrame) -> "Recommender":
        """Return a copy that scores only ``users``, still using the matrix built from all users."""
        return replace(self, profiles=materialize(of_users(self.profiles, users)))

    def divisors(self) -> DataFrame:
        """Return each movie's materialized ``total``, reusing the workload statistics if already computed."""
        if self.totals is not None:
            return self.totals
        return (
            self.load.totals
            if "load" in vars(self)
            else counted(row_totals(self.matrix))
        )

    def pruned_cells(self, n_neighbors: int) -> DataFrame:
        """Return each movie's top neighbours with their ``rank``, plus its diagonal cell at rank 0."""
        diagonal = self.matrix.filter("item_a = item_b").withColumn("rank", lit(0))
        return top_k_neighbors(self.matrix, n_neighbors).unionByName(diagonal)

    def candidates(self) -> DataFrame:
        """Return ``user_id, item_id, score`` for every scored movie not in the user's profile."""
        scores = sum_scores(
            score_terms(self.profiles, self.matrix, self.totals, self.load)
        )
        return scores.filter("not rated").drop("rated")

    def top_lists(
        self, k: int, by: Column | str = "score", with_task: bool = False
    ) -> DataFrame:
        """Return each user's top ``k`` candidates with ``rank``. Keeping ``task`` avoids a join in ``explain``."""
        recommendations = self.owned_lists(k, by)
        return recommendations if with_task else recommendations.drop("task")

    def owned_lists(self, k: int, by: Column | str = "score") -> DataFrame:
        """Return ``top_lists`` with each entry's ``task`` in ``load``, so later steps can reuse the partitioning."""
        return partitioned_top_candidates(self.load, k, totals=self.totals, by=by)

    def explain(self, recommendations: DataFrame) -> DataFrame:
        """Add the rated movie that contributes most to each entry, its ``contribution``, and ``n_sources``."""
        load = self.load
        scan_full_rows = load.n_terms <= FEW_TERMS * load.raters.n_rows
        entries = load.owners.of_candidates(recommendations)
        terms = partitioned_contributions(
            entries if scan_full_rows else materialize(entries),
            load,
            self.divisors(),
            scan_full_rows,
        )
        contribution = col("product") / col("total")
        explanations = terms.groupBy(*entries.drop("task").columns, "task").agg(
            min_by("source_id", struct(-contribution, "source_id")).alias("source_id"),
            F.max(contribution).alias("contribution"),
            count("*").alias("n_sources"),
        )
        return explanations.drop("task")


def recommend(
    ratings: DataFrame,
    titles: DataFrame | None = None,
    *,
    matrix: DataFrame | None = None,
    exclude: DataFrame | None = None,
    users: DataFrame | None = None,
    rounded: bool = False,
    min_score: float | None = None,
    k: int | None = None,
) -> DataFrame:
    """Score unseen movies for each user.

    :param ratings: ``user_id, item_id, rating``. Duplicates are counted; invalid rows are dropped.
    :param titles: ``item_id, title``, used to add a ``title`` column.
    :param matrix: a precomputed matrix to use instead of building one from ``ratings``.
    :param exclude: ``user_id, item_id`` pairs to exclude instead of the rated movies.
    :param users: ``user_id`` of the users to score. Co-occurrence counts still come from all users.
    :param rounded: whether each term is rounded to two decimals before it is summed.
    :param min_score: the minimum score to keep.
    :param k: the number of movies to keep per user. Adds a ``rank`` column.
    """
    ratings = valid_ratings(ratings)
    all_profiles = distinct_ratings(ratings) if rounded else interactions(ratings)
    profiles = all_profiles if users is None else counted(of_users(all_profiles, users))
    totals = cohort = load = None
    if matrix is not None:
        # Duplicate cells must be rounded individually. Without rounding, they can be summed first.
        matrix = (
            matrix.select(*CELL, "n")
            if rounded
            else materialize(sum_duplicate_cells(matrix))
        )
        # A precomputed matrix may lack the diagonal cells used to identify rated movies.
        exclude = profiles if exclude is None else exclude
    else:
        counts = collapse_to_interactions(all_profiles) if rounded else all_profiles
        if users is not None and row_count(profiles) <= FEW_PROFILES * row_count(
            all_profiles
        ):
            cohort = Cohort.measure(profiles, counts)
            # Rounding applies to individual terms, so it requires the matrix cells.
            if rounded or not cohort.peers_pay_off:
                matrix = materialize(cooccurrence_rows(counts, profiles))
                totals = cohort.totals
        else:
            matrix = materialize(cooccurrence(counts))

    if matrix is None:
        scores = exclude_seen(cohort.scores(), profiles if exclude is None else exclude)
        scores = scores if k is None else top_k(scores, k)
    elif k is not None and not rounded:
        scores = top_candidates(profiles, matrix, k, totals=totals, seen=exclude)
    else:
        terms, load = prune_terms_by_min_score(
            profiles, matrix, totals, min_score, rounded
        )
        scores = partitioned_scores(terms, rounded)
        scores = (
            scores.filter("not rated")
            if exclude is None
            else exclude_seen(scores, exclude, load.owners)
        )
        scores = (
            scores.drop("rated")
            if k is None
            else top_k(scores.drop("rated"), k, owners=load.owners)
        )
    if min_score is not None:
        scores = filter_min_score(scores, min_score)
    if titles is not None:
        # Shuffling the top-k lists is cheaper than shuffling the titles of all candidates.
        scores = attach_titles(
            scores,
            titles,
            load=load if k is None else None,
            tasks=load and load.owners.tasks,
        )
    return scores.drop("task")
