"""Descriptive statistics of histories, movies, audiences and scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
)

from corate.functions.times import utc_quarter
from corate.operators.ranking import running_totals
from corate.operators.ratings import USER_ITEM, drop_null_ids
from corate.sources.scratch import materialize, materialize_with_metrics

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8 %.
SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4000


def history_length_histogram(interactions: DataFrame, matrix: DataFrame) -> DataFrame:
    """Count users, ratings, matrix pairs and scoring terms per history-length bucket.

    Each bucket covers ``[min_length, 2 * min_length)``, where ``min_length`` is a power of two.
    """
    row_widths = matrix.groupBy(col("item_a").alias("item_id")).agg(
        count("*").alias("width")
    )
    user_stats = (
        interactions.join(materialize(row_widths), "item_id")
        .groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("length"),
            expr("sum(n_rows * width)").alias("n_terms"),
        )
    )
    power_of_two = expr("shiftleft(1L, length(bin(length)) - 1)")
    histogram, metrics = materialize_with_metrics(
        user_stats.groupBy(power_of_two.alias("min_length")).agg(
            count("*").alias("n_users"),
            F.sum("length").alias("n_ratings"),
            expr("sum(length * length)").alias("n_pairs"),
            F.sum("n_terms").alias("n_terms"),
        ),
        all_pairs="sum(n_pairs)",
    )
    pair_share = (col("n_pairs") / lit(metrics["all_pairs"])).alias("pair_share")
    return histogram.select(
        "min_length", "n_users", "n_ratings", "n_pairs", pair_share, "n_terms"
    )


def rating_summary(
    ratings: DataFrame, movies: DataFrame, damping: float = 10
) -> DataFrame:
    """Compute counts, mean, exact median and ``damped_mean`` for each rated or catalogued movie.

    The damped mean is a Bayesian average: it adds ``damping`` ratings at the global mean, so that
    a movie with a single five-star rating does not rank first.
    """
    histogram, metrics = materialize_with_metrics(
        ratings.groupBy("item_id", "rating").count(),
        mean="sum(rating * count) / sum(count)",
    )
    rating_totals = histogram.groupBy("item_id").agg(
        F.sum("count").alias("n_ratings"), expr("sum(rating * count)").alias("stars")
    )
    raters_by_item = ratings.select(*USER_ITEM).distinct().groupBy("item_id")
    item_stats = rating_totals.join(
        raters_by_item.agg(count("*").alias("n_users")), "item_id"
    )
    item_stats = item_stats.join(_medians_from_histogram(histogram), "item_id")
    prior = damping * lit(metrics["mean"]).cast("double")
    return (
        movies.join(item_stats, "item_id", "full")
        .fillna(0, ["n_ratings", "n_users", "stars"])
        .select(
            "item_id",
            "title",
            "n_ratings",
            "n_users",
            try_divide("stars", "n_ratings").alias("mean_rating"),
            "median_rating",
            ((col("stars") + prior) / (col("n_ratings") + damping)).alias(
                "damped_mean"
            ),
        )
    )


def _medians_from_histogram(histogram: DataFrame) -> DataFrame:
    """Compute each movie's exact median from cumulative counts ordered by movie and rating."""
    cumulative = running_totals(histogram, ["item_id", "rating"], end=col("count"))
    cumulative = cumulative.withColumn("start", col("end") - col("count"))
    midpoints = cumulative.groupBy("item_id").agg(
        ((F.min("start") + F.max("end")) / 2).alias("middle")
    )
    return (
        cumulative.join(materialize(midpoints), "item_id")
        .filter(col("middle").between(col("start"), col("end")))
        .groupBy("item_id")
        .agg(avg("rating").alias("median_rating"))
    )


def audience_estimates(viewings: DataFrame) -> DataFrame:
    """Compute ``n_viewings`` and approximate ``n_viewers`` per movie and ``period`` (a quarter or ``all``).

    The quarterly sketches are merged for the all-time row, so the log is read once.
    """
    quarterly = materialize(
        drop_null_ids(viewings)
        .groupBy("item_id", utc_quarter("watched_at").alias("period"))
        .agg(
            count("*").alias("n_viewings"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )
    all_time = quarterly.groupBy("item_id", lit("all").alias("period")).agg(
        F.sum("n_viewings").alias("n_viewings"), hll_union_agg("users").alias("users")
    )
    n_viewers = least(hll_sketch_estimate("users"), col("n_viewings"))
    return (
        quarterly.unionByName(all_time).withColumn("n_viewers", n_viewers).drop("users")
    )


def score_percentiles(scores: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return one row per ``pct`` with the approximate score percentile as ``threshold``, and ``n_scores``."""
    estimates = percentile_approx(
        "score", [pct / 100 for pct in percents], PERCENTILE_ACCURACY
    )
    summary = scores.agg(estimates.alias("estimates"), count("*").alias("n_scores"))
    exploded = summary.select(
        "*", posexplode(lit(list(percents))).alias("position", "pct")
    )
    return exploded.select(
        "pct", get("estimates", col("position")).alias("threshold"), "n_scores"
    )
