"""A stored table of current ratings, maintained from a change data capture (CDC) feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, when

from corate.operators.changes import (
    latest_changes,
    invalid_changes,
    filter_newer_than_stored,
)
from corate.operators.ratings import USER_ITEM, current_ratings, of_users, valid_ratings
from corate.sources.store import Batch, Store, Table
from corate.sources.tables import SCHEMAS

# A deleted rating is kept as a tombstone with a null rating. Rows from the initial load have no change_id.
CURRENT_RATINGS = Table(
    "current_ratings",
    "user_id bigint, item_id bigint, rating double, rated_at timestamp, change_id bigint",
    ("user_id", "item_id"),
)
INVALID_CHANGES = Table(
    "invalid_changes", f"{SCHEMAS['rating_changes']}, problem string", ("change_id",)
)


def start(store: Store, ratings: DataFrame) -> None:
    """Initialize the store with the latest rating per user and movie. No-op if already done."""
    if not store.has("start"):
        latest = current_ratings(valid_ratings(ratings))
        with store.batch("start") as batch:
            batch.replace(
                CURRENT_RATINGS,
                latest.withColumn("change_id", lit(None).cast("bigint")),
            )


def merge_change_feed(store: Store, changes: DataFrame) -> DataFrame:
    """Merge change feed records in a single batch, and return the changes that were applied."""
    with store.batch() as batch:
        quarantine_invalid(batch, changes)
        return apply_changes(batch, changes)


def quarantine_invalid(batch: Batch, changes: DataFrame) -> None:
    """Quarantine each invalid change once, with its rejection reason."""
    batch.merge(INVALID_CHANGES, invalid_changes(changes))


def apply_changes(batch: Batch, changes: DataFrame) -> DataFrame:
    """Merge and return the inserts, updates and deletes that are newer than the stored rows."""
    newer_changes = filter_newer_than_stored(
        latest_changes(changes), batch.store.read(CURRENT_RATINGS, near=changes)
    )
    return batch.merge(CURRENT_RATINGS, newer_changes)


def get_affected_histories(batch: Batch, applied: DataFrame) -> DataFrame:
    """Return all rows for the users in ``applied`` as of the end of the batch, with their ``old_rating``."""
    stored = of_users(
        batch.store.read(CURRENT_RATINGS, near=applied), applied
    ).withColumn("is_new", lit(False))
    combined = stored.unionByName(applied.withColumn("is_new", lit(True)))
    return combined.groupBy(*USER_ITEM).agg(
        max_by("rating", "is_new").alias("rating"),
        F.max("rated_at").alias("rated_at"),
        F.max(when(~col("is_new"), col("rating"))).alias("old_rating"),
    )


def read_active_ratings(store: Store) -> DataFrame:
    """Read the non-deleted ratings, with an ``origin`` column indicating initial load or change feed."""
    origin = when(isnull("change_id"), "stored").otherwise("feed")
    active_ratings = store.read(CURRENT_RATINGS).filter(isnotnull("rating"))
    return active_ratings.select(
        *USER_ITEM, "rating", "rated_at", origin.alias("origin")
    )
