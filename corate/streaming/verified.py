"""Joins the rating and viewing streams to identify ratings from users who recently watched the movie.

A stream-stream outer join requires watermarks and drops late data. Both sides are persisted in the
store instead, so a late-arriving viewing updates the ratings it matches.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, timestamp_micros

from corate.functions.times import to_micros
from corate.operators.changes import valid_puts
from corate.operators.ratings import USER_ITEM, user_item_links, drop_null_ids
from corate.operators.verification import with_prior_viewings
from corate.sources.scratch import materialize_with_metrics
from corate.sources.store import Batch, Store, Table
from corate.streaming.runner import stream_to_store

# Maximum time between a viewing and a subsequent rating for that rating to count as verified.
LOOKBACK_PERIOD = timedelta(hours=72)

VIEWINGS = Table("viewings", "user_id bigint, item_id bigint, watched_at timestamp")
VERIFIED_RATINGS = Table(
    "verified_ratings",
    "change_id bigint, user_id bigint, item_id bigint, changed_at timestamp, "
    "n_viewings bigint, last_watched_at timestamp",
    ("change_id",),
    bucket_by="user_id",
)

_PUT_COLUMNS = ["change_id", *USER_ITEM, "changed_at"]


def maintain_verified_ratings(
    changes: DataFrame, viewings: DataFrame, store: Store, interval: str | None = None
) -> None:
    """Maintain one row per put, summarizing the distinct viewings in its lookback period."""
    events = valid_puts(changes).select(*_PUT_COLUMNS)
    events = events.unionByName(drop_null_ids(viewings), allowMissingColumns=True)
    stream_to_store(events, store, _upsert_verified_ratings, interval)


def _upsert_verified_ratings(batch: Batch, events: DataFrame) -> None:
    event_time = "unix_micros(coalesce(changed_at, watched_at))"
    events, time_range = materialize_with_metrics(
        events.distinct(), first=f"min({event_time})", last=f"max({event_time})"
    )
    if time_range["first"] is None:
        return
    affected_keys = user_item_links(events)

    def in_time_range(column: str, lookback_periods: int) -> Column:
        start = time_range["first"] - lookback_periods * to_micros(LOOKBACK_PERIOD)
        bounds = (
            timestamp_micros(lit(ts))
            for ts in (start, time_range["last"] + to_micros(LOOKBACK_PERIOD))
        )
        return col(column).between(*bounds)

    def read_existing(table: Table, predicate: Column) -> DataFrame:
        return (
            batch.store.read(table, near=affected_keys)
            .filter(predicate)
            .join(affected_keys, USER_ITEM, "left_semi")
        )

    new_viewings = batch.append(VIEWINGS, events.filter(isnull("change_id")))
    viewings = new_viewings.unionByName(
        read_existing(VIEWINGS, in_time_range("watched_at", 1))
    ).distinct()
    new_puts = events.filter(isnotnull("change_id")).select(*_PUT_COLUMNS)
    puts = new_puts.unionByName(
        read_existing(VERIFIED_RATINGS, in_time_range("changed_at", 0)).select(
            *_PUT_COLUMNS
        )
    ).distinct()
    batch.merge(VERIFIED_RATINGS, with_prior_viewings(puts, viewings, LOOKBACK_PERIOD))
