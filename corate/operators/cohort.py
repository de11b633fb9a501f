"""Scores a small cohort of users against all ratings without building the full co-occurrence matrix.

A co-occurrence count is a sum over raters, so a rated movie's score terms can be aggregated in two
ways: through its matrix row, or through the histories of its raters (the user's *peers*). The row is
cheaper if many cohort users rated the movie, or if it has so many raters that the row is much smaller
than their histories. Any other row would be built only to be read once, so peers are used instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from corate.operators.matrix import cooccurrence_rows, history_lengths
from corate.operators.product import Workload, multiply, group_by_candidate
from corate.operators.ratings import USER_ITEM
from corate.operators.skew import look_up, with_join_hint
from corate.sources.scratch import materialize, materialize_with_metrics

# Maximum number of cohort raters and of total raters for a movie to be scored through peers.
MAX_READERS, MAX_RATERS = 4, 1024
# Cost of counting, shuffling and storing one matrix pair, relative to one score term.
PAIR_COST = 4


@dataclass(frozen=True)
class Cohort:
    """Materialized ``profiles`` to score, all users' ``interactions``, and statistics about both.

    ``movies`` holds each movie's ``total``, and a ``by_peers`` flag for those the cohort rated.
    """

    profiles: DataFrame
    interactions: DataFrame
    movies: DataFrame
    n_movies: int
    n_rows_needed: int
    peers_pay_off: bool

    @classmethod
    def measure(cls, profiles: DataFrame, interactions: DataFrame) -> "Cohort":
        """Compute statistics and choose peer-based or row-based scoring for each rated movie."""
        rated = look_up(
            interactions, history_lengths(interactions), ["user_id"], ["item_id"]
        )
        rows = rated.selectExpr("item_id", "n_rows * length as pairs").union(
            profiles.selectExpr("item_id", "null")
        )
        item_stats = rows.groupBy("item_id").agg(
            expr("sum(pairs) as total"),
            expr("count(pairs) as raters"),
            expr("count_if(pairs is null) as readers"),
        )
        by_peers = f"if(readers > 0, readers <= {MAX_READERS} and raters <= {MAX_RATERS}, null) as by_peers"
        movies, metrics = materialize_with_metrics(
            item_stats.selectExpr("item_id", "total", "readers", by_peers),
            n_movies="count(*)",
            n_rows_needed="count_if(not by_peers)",
            pairs_saved="sum(if(by_peers, double(total), 0))",
            row_reads="sum(if(by_peers, 0, readers))",
            row_terms="sum(if(by_peers, 0, readers * double(total)))",
        )
        counts = {name: value or 0 for name, value in metrics.items()}
        # Peer-based scoring reads the remaining matrix rows in full, whereas a row-only search can prune cells.
        row_terms = min(counts["row_terms"], counts["row_reads"] * counts["n_movies"])
        use_peers = PAIR_COST * counts["pairs_saved"] > row_terms
        return cls(
            profiles,
            interactions,
            movies,
            counts["n_movies"],
            counts["n_rows_needed"],
            use_peers,
        )

    @property
    def totals(self) -> DataFrame:
        """``item_id, total`` for every rated movie."""
        return self.movies.select("item_id", "total")

    def scores(self) -> DataFrame:
        """Return unrounded ``user_id, item_id, score`` for every scored movie, including those already rated."""
        strategies = with_join_hint(
            self.movies.filter("readers > 0").select("item_id", "by_peers"),
            2 * self.n_movies,
        )
        cohort_ratings = self.profiles.select(*USER_ITEM, "rating").join(
            strategies, "item_id"
        )
        histories = self.interactions.selectExpr(
            "user_id as item_a", "item_id as item_b", "n_rows as n"
        )
        coratings = cohort_ratings.filter("by_peers").join(
            histories, expr("item_id = item_b")
        )
        peers = coratings.groupBy("user_id", col("item_a").alias("item_id")).agg(
            expr("sum(rating * n) as rating")
        )
        products = _sum_products(materialize(peers), histories)
        if self.n_rows_needed:
            remaining = cohort_ratings.filter("not by_peers").drop("by_peers")
            row_products = _sum_products(
                remaining, materialize(cooccurrence_rows(self.interactions, remaining))
            )
            products = (
                products.union(row_products)
                .groupBy(*USER_ITEM)
                .agg(F.sum("product").alias("product"))
            )
        with_totals = products.join(
            with_join_hint(self.totals, 2 * self.n_movies), "item_id"
        )
        return with_totals.selectExpr(*USER_ITEM, "product / total as score")


def _sum_products(weights: DataFrame, cells: DataFrame) -> DataFrame:
    terms = multiply(Workload.measure(weights, cells), cells, "rating")
    return (
        group_by_candidate(terms).agg(expr("sum(rating * n) as product")).drop("task")
    )
