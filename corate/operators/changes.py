"""Validation and last-write-wins deduplication of the rating change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from corate.functions.numbers import is_finite
from corate.operators.ratings import USER_ITEM


def change_rejection_reason() -> Column:
    """Return the reason a change is invalid, or null for a valid delete or a put with a finite rating."""
    has_rating = coalesce(is_finite(col("rating")), lit(False))
    return (
        when(isnull("user_id"), "no_user")
        .when(isnull("item_id"), "no_item")
        .when(col("op") == "delete", None)
        .when(col("op") == "put", when(~has_rating, "bad_rating"))
        .otherwise("unknown_op")
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the puts and deletes that pass validation."""
    return changes.filter(change_rejection_reason().isNull())


def valid_puts(changes: DataFrame) -> DataFrame:
    """Return the valid changes that upsert a rating."""
    return valid_changes(changes).filter(col("op") == "put")


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes, with the rejection reason in ``problem``."""
    return (
        changes.withColumn("problem", change_rejection_reason())
        .filter("problem is not null")
        .distinct()
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per user and movie, breaking ties by the higher ``change_id``.

    Each change is returned as a rating row: ``rated_at`` is the change timestamp, and ``rating`` is null
    for a delete. Storing this tombstone prevents an older, late-arriving put from restoring the rating.
    """
    rating = when(col("op") == "put", col("rating")).alias("rating")
    latest = F.max(struct(col("changed_at").alias("rated_at"), "change_id", rating))
    deduplicated = (
        valid_changes(changes).groupBy(*USER_ITEM).agg(latest.alias("latest"))
    )
    return deduplicated.select(*USER_ITEM, "latest.*")


def filter_newer_than_stored(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the deduplicated updates that have no stored row for their user and movie, or are newer than it.

    Nulls sort first, so on equal timestamps an update supersedes a stored row with no ``change_id``.
    A redelivered change has the same version as its stored row and is dropped.
    """
    version = struct("rated_at", "change_id")
    stored_versions = stored.join(updates, USER_ITEM, "left_semi").select(
        *USER_ITEM, version.alias("rival")
    )
    joined = updates.join(stored_versions, USER_ITEM, "left")
    return joined.filter(isnull("rival") | (version > col("rival"))).drop("rival")
