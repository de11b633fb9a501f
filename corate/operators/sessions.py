"""Sessionize viewings and count movie co-occurrences within sessions.

A shared account can make up a large part of the log, so no window spans all of a user's viewings.
Instead, viewings are grouped into short time buckets (``slot``). A user's viewings in one bucket
always belong to one session, so finding session boundaries needs only one row per user and
bucket: at most about 100,000 per year.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    struct,
    unix_micros,
    when,
)

from corate.functions.times import to_micros, micros_between, time_bucket
from corate.operators.matrix import CELL
from corate.operators.pairs import symmetrize, group_by_item_pair, tiled_pairs
from corate.operators.ratings import USER_ITEM, drop_null_ids
from corate.sources.scratch import materialize

SESSION_KEYS = ["user_id", "session"]
TIME_BUCKET = timedelta(minutes=5)


def recent_viewers(viewings: DataFrame, period: timedelta) -> DataFrame:
    """Return the ``user_id`` of each viewing at most ``period`` before the latest one in the log."""
    watched_micros = unix_micros("watched_at")
    latest_micros = viewings.agg(F.max(watched_micros)).first()[0] or 0
    return viewings.filter(watched_micros >= latest_micros - to_micros(period)).select(
        "user_id"
    )


def sessionize(viewings: DataFrame, gap: timedelta) -> DataFrame:
    """Deduplicate viewings and add a per-user ``session`` number and the ``previous_item`` in that session.

    Inactivity longer than ``gap`` starts a new session. Timestamp ties are broken by movie id.
    """
    deduplicated = drop_null_ids(viewings).select(*USER_ITEM, "watched_at").distinct()
    bucketed = materialize(
        deduplicated.withColumn(
            "slot", time_bucket("watched_at", min(TIME_BUCKET, gap))
        )
    )

    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_session = micros_between("before.watched_at", "first_at") <= to_micros(
        gap
    )
    bucket_sessions = (
        bucketed.groupBy("user_id", "slot")
        .agg(
            F.min("watched_at").alias("first_at"),
            F.max(struct("watched_at", "item_id")).alias("last"),
        )
        .withColumn("before", lag("last").over(user_window))
        .withColumn("carried_item", when(continues_session, col("before.item_id")))
        .withColumn("session", count_if(isnull("carried_item")).over(user_window))
        .select(*SESSION_KEYS, "slot", "carried_item")
    )

    bucket_window = Window.partitionBy("user_id", "slot").orderBy(
        "watched_at", "item_id"
    )
    previous_item = coalesce(lag("item_id").over(bucket_window), "carried_item")
    return bucketed.join(materialize(bucket_sessions), ["user_id", "slot"]).select(
        *SESSION_KEYS, "item_id", "watched_at", previous_item.alias("previous_item")
    )


def session_pairs(viewings: DataFrame, gap: timedelta) -> DataFrame:
    """Compute ``n_sessions``, ``n_users`` and ``n_next`` for ordered pairs of movies that share a session.

    ``n_next`` counts how often ``item_b`` directly follows ``item_a``.
    """
    sessions = materialize(sessionize(viewings, gap))
    session_items = materialize(sessions.select(*SESSION_KEYS, "item_id").distinct())
    pair_counts = (
        group_by_item_pair(tiled_pairs(session_items, SESSION_KEYS), "user_id")
        .count()
        .groupBy(*CELL)
        .agg(F.sum("count").alias("n_sessions"), count("*").alias("n_users"))
    )
    transition_counts = (
        sessions.filter("previous_item != item_id")
        .groupBy(col("previous_item").alias("item_a"), col("item_id").alias("item_b"))
        .agg(count("*").alias("n_next"))
    )
    return (
        symmetrize(pair_counts)
        .join(transition_counts, CELL, "left")
        .fillna(0, ["n_next"])
    )
