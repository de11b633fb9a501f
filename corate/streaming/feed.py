"""Materialized views over the rating change feed: histories, co-occurrence matrix and recommendations.

Changes can arrive arbitrarily late, so a watermark cannot bound the state. State is therefore kept
in the persisted table of current ratings rather than in executor memory. Each micro-batch merges its
changes into that table and then processes only the affected users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, isnotnull, isnull, lit, struct

from corate.operators.changes import valid_puts
from corate.operators.matrix import cooccurrence_delta, normalize_cooccurrence
from corate.operators.ratings import USER_ITEM, user_histories
from corate.operators.recommender import Recommender
from corate.operators.search import top_candidates
from corate.plans.matrix_store import MATRIX, apply_count_deltas
from corate.plans.rating_store import (
    apply_changes,
    quarantine_invalid,
    get_affected_histories,
)
from corate.sources.buckets import BucketedTable
from corate.sources.scratch import materialize
from corate.sources.store import Batch, Store, Table
from corate.streaming.runner import stream_to_store

HISTORIES = Table(
    "histories",
    "user_id bigint, n_items bigint, history string, last_changed_at timestamp",
    ("user_id",),
)
FRESH_LISTS = Table(
    "fresh_lists",
    "user_id bigint, entries array<struct<item_id: bigint, score: double, rank: int>>",
    ("user_id",),
)


def maintain_histories(
    changes: DataFrame, store: Store, interval: str | None = None
) -> None:
    """Maintain one history row per user with at least one active rating."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        quarantine_invalid(batch, batch_df)
        affected_histories = materialize(
            get_affected_histories(batch, apply_changes(batch, batch_df))
        )
        affected_users = affected_histories.groupBy("user_id").agg(
            F.max("rated_at").alias("last_changed_at")
        )
        active_ratings = affected_histories.filter("rating is not null").withColumn(
            "copies", lit(1)
        )
        histories = user_histories(active_ratings).withColumnRenamed(
            "n_ratings", "n_items"
        )
        batch.merge(
            HISTORIES,
            affected_users.join(histories, "user_id", "left"),
            delete=isnull("history"),
        )

    stream_to_store(changes, store, process_batch, interval)


def maintain_matrix(
    changes: DataFrame, store: Store, interval: str | None = None
) -> None:
    """Maintain the co-occurrence matrix of active ratings, deleting cells whose count drops to 0."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        quarantine_invalid(batch, batch_df)
        counts = get_affected_histories(batch, apply_changes(batch, batch_df)).select(
            *USER_ITEM,
            isnotnull("old_rating").cast("bigint").alias("before"),
            isnotnull("rating").cast("bigint").alias("after"),
        )
        deltas = cooccurrence_delta(materialize(counts.filter("before + after > 0")))
        apply_count_deltas(batch, MATRIX, materialize(deltas))

    stream_to_store(changes, store, process_batch, interval)


def maintain_recommendations(
    changes: DataFrame,
    store: Store,
    model: Recommender,
    k: int,
    interval: str | None = None,
) -> None:
    """Maintain each user's top ``k`` movies, scored from their ratings upserted since ``model`` was fit.

    Movies the user rated before or after the fit are excluded, and deletes are ignored. The model is
    bucketed once up front, so each micro-batch reads only the rows for its own users and movies.
    """
    bucketed_matrix = BucketedTable(
        normalize_cooccurrence(model.matrix, model.divisors()).drop("weight"), "item_a"
    )
    previously_rated = BucketedTable(model.profiles.select(*USER_ITEM), "user_id")

    def process_batch(batch: Batch, puts: DataFrame) -> None:
        applied_changes = apply_changes(batch, puts)
        affected_users = materialize(applied_changes.select("user_id").distinct())
        profiles = materialize(
            get_affected_histories(batch, applied_changes).select(*USER_ITEM, "rating")
        )
        seen = profiles.select(*USER_ITEM).union(
            previously_rated.matching(affected_users)
        )
        matrix_rows = materialize(
            bucketed_matrix.matching(profiles.selectExpr("item_id as item_a"))
        )
        totals = materialize(
            matrix_rows.selectExpr("item_b as item_id", "total").distinct()
        )
        recommendations = top_candidates(
            profiles, matrix_rows.drop("total"), k, totals=totals, seen=seen
        )
        entries = collect_list(struct("item_id", "score", "rank")).alias("entries")
        updates = affected_users.join(
            recommendations.groupBy("user_id").agg(entries), "user_id", "left"
        )
        batch.merge(FRESH_LISTS, updates, delete=isnull("entries"))

    stream_to_store(valid_puts(changes), store, process_batch, interval)


def read_fresh_lists(store: Store) -> DataFrame:
    """Read the lists written by ``maintain_recommendations``, exploded to one row per entry."""
    return store.read(FRESH_LISTS).select("user_id", inline("entries"))
