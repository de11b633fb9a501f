"""Cleans and aggregates ratings into the input tables for the other operators."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    expr,
    lit,
    posexplode,
    repeat,
    struct,
)

from corate.functions.numbers import is_finite
from corate.functions.text import format_history_entry
from corate.functions.times import to_micros, micros_between
from corate.operators.packing import concat_entries_by_key
from corate.sources.scratch import counted, materialize

USER_ITEM = ["user_id", "item_id"]
MIN_STARS, MAX_STARS = 0.5, 5.0


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``item_id``."""
    return df.filter("user_id is not null and item_id is not null")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating, regardless of scale."""
    return drop_null_ids(ratings).filter(is_finite(col("rating")))


def star_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a rating between 0.5 and 5 stars."""
    return drop_null_ids(ratings).filter(col("rating").between(MIN_STARS, MAX_STARS))


def split_by_time(
    df: DataFrame, cutoff: datetime | Column, time_col: str = "rated_at"
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff``, including null timestamps, and rows at or after it."""
    at_or_after_cutoff = col(time_col) >= lit(cutoff)
    return df.filter(col(time_col).isNull() | ~at_or_after_cutoff), df.filter(
        at_or_after_cutoff
    )


def interactions(ratings: DataFrame) -> DataFrame:
    """Materialize one row per user and movie, with the row count ``n_rows`` and the summed ``rating``.

    Counts and unrounded scores are linear in both, so duplicates keep their full weight even though
    they are aggregated before the first shuffle.
    """
    aggregates = count("*").alias("n_rows"), F.sum("rating").alias("rating")
    return counted(ratings.groupBy(*USER_ITEM).agg(*aggregates))


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Materialize one row per user, movie and rating value, with the row count in ``copies``.

    Rounding is not linear, so only equal ratings can be aggregated for rounded scores.
    """
    return materialize(
        ratings.groupBy(*USER_ITEM, "rating").agg(count("*").alias("copies"))
    )


def collapse_to_interactions(rating_counts: DataFrame) -> DataFrame:
    """Materialize ``user_id, item_id, n_rows`` from ``distinct_ratings``, without rescanning the raw rows."""
    return materialize(
        rating_counts.groupBy(*USER_ITEM).agg(F.sum("copies").alias("n_rows"))
    )


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """Materialize the mean ``rating`` per user and movie."""
    return materialize(ratings.groupBy(*USER_ITEM).agg(avg("rating").alias("rating")))


def user_item_links(df: DataFrame) -> DataFrame:
    """Materialize the distinct user-movie pairs."""
    return materialize(df.select(*USER_ITEM).distinct())


def of_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` appears in ``users``."""
    return df.join(
        materialize(users.select("user_id").distinct()), "user_id", "left_semi"
    )


def decayed_interactions(ratings: DataFrame, half_life: timedelta) -> DataFrame:
    """Compute ``interactions`` with each rating halved for every ``half_life`` before its user's latest rating.

    Rows with a null timestamp are dropped.
    """
    grouped = ratings.filter("rated_at is not null").groupBy(*USER_ITEM, "rated_at")
    events = materialize(
        grouped.agg(expr("count(*) as n_rows"), expr("sum(rating) as rating"))
    )
    latest = materialize(
        events.groupBy("user_id").agg(F.max("rated_at").alias("latest"))
    )
    weight = F.pow(0.5, micros_between("rated_at", "latest") / to_micros(half_life))
    # Grouping by a struct does not rely on the join's partitioning, so Spark can split a skewed user.
    by_user_item = events.join(latest, "user_id").groupBy(
        struct(*USER_ITEM).alias("key")
    )
    sums = by_user_item.agg(
        F.sum("n_rows").alias("n_rows"), F.sum(weight * col("rating")).alias("rating")
    )
    return materialize(sums.select("key.*", "n_rows", "rating"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user and movie, with the original row count in ``n_rows``.

    Null timestamps are treated as oldest, and ties are broken by the higher rating.
    """
    deduplicated = ratings.groupBy(*USER_ITEM).agg(
        F.max(struct("rated_at", "rating")).alias("latest"), count("*").alias("n_rows")
    )
    return deduplicated.select(*USER_ITEM, "latest.rating", "latest.rated_at", "n_rows")


def user_histories(ratings: DataFrame) -> DataFrame:
    """Return each user's ``n_ratings`` and ``history``, formatted as ``item:rating,...`` in numeric order.

    Duplicates are preserved: they are shuffled as a count and expanded during formatting. ``ratings`` may be
    the output of ``distinct_ratings``. This is an export format; the matrix and scores never depend on it.
    """
    rating_counts = (
        ratings if "copies" in ratings.columns else distinct_ratings(ratings)
    )
    entry = format_history_entry(col("item_id"), col("rating"))
    duplicates = repeat(concat(lit(","), entry), expr("int(copies - 1)"))
    sort_cols = ["item_id", "rating"]
    text = concat(entry, duplicates)
    return concat_entries_by_key(
        rating_counts, "user_id", sort_cols, text, "history", n_ratings=col("copies")
    )


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode the ``entries`` array into one row per entry, with a 1-based ``entry_no``."""
    entries = histories.select("*", posexplode("entries").alias("position", "entry"))
    passthrough_cols = [name for name in histories.columns if name != "entries"]
    return entries.select(
        *passthrough_cols, (col("position") + 1).alias("entry_no"), "entry.*"
    )
