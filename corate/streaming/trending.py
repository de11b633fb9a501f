"""Ranks trending movies by rating count over sliding event-time windows.

Files may arrive out of order or be redelivered, so a watermark cannot bound Spark's state without
dropping rows. The query is therefore stateless. Changes already counted are persisted in the store
by day for deduplication, and each micro-batch reads only the affected days and windows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window

from corate.functions.times import to_micros, micros_between
from corate.operators.changes import valid_puts
from corate.operators.ranking import top_per_group
from corate.sources.scratch import materialize
from corate.sources.store import Batch, Store, Table
from corate.streaming.runner import stream_to_store

WINDOW, SLIDE = "24 hours", "6 hours"
# Ratings received more than this long after their event time are too stale to count as trending.
MAX_DELAY = timedelta(hours=1)

COUNTED_CHANGES = Table("counted_changes", "day bigint, change_id bigint")
WINDOW_COUNTS = Table(
    "window_counts",
    "window_start timestamp, item_id bigint, n_ratings bigint, rating_sum double",
    ("window_start", "item_id"),
)


def maintain_window_counts(
    changes: DataFrame, store: Store, interval: str | None = None
) -> None:
    """Maintain the count and rating sum of on-time puts per window and movie, counting each change once."""
    is_on_time = micros_between("changed_at", "received_at") <= to_micros(MAX_DELAY)
    day = expr(f"unix_micros(changed_at) div {to_micros(timedelta(days=1))}").alias(
        "day"
    )
    puts = (
        valid_puts(changes)
        .filter(is_on_time)
        .select(day, "change_id", "changed_at", "item_id", "rating")
    )
    stream_to_store(puts, store, _update_window_counts, interval)


def get_top_items_per_window(store: Store, k: int) -> DataFrame:
    """Return the ``k`` most rated movies per window, with their ``mean_rating`` and ``rank``."""
    counts = store.read(WINDOW_COUNTS).withColumn(
        "mean_rating", expr("rating_sum / n_ratings")
    )
    return top_per_group(
        counts.drop("rating_sum"), ["window_start"], "n_ratings", "item_id", k
    )


def _update_window_counts(batch: Batch, puts: DataFrame) -> None:
    keys = list(WINDOW_COUNTS.keys)
    new_puts = materialize(
        puts.distinct().join(
            batch.store.read(COUNTED_CHANGES, near=puts), "change_id", "left_anti"
        )
    )
    batch.append(COUNTED_CHANGES, new_puts)
    by_window = new_puts.groupBy(
        window("changed_at", WINDOW, SLIDE).start.alias("window_start"), "item_id"
    )
    deltas = materialize(
        by_window.agg(
            count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
        )
    )
    existing_counts = batch.store.read(WINDOW_COUNTS, near=deltas).join(
        deltas, keys, "left_semi"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("n_ratings", "rating_sum"))
    batch.merge(
        WINDOW_COUNTS,
        deltas.unionByName(existing_counts).groupBy(*keys).agg(*sum_exprs),
    )
