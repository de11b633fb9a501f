"""Count the viewings in a lookback period before each rating, without a range join."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from corate.functions.times import to_micros, time_bucket
from corate.operators.ratings import USER_ITEM

# Sort order for events with the same timestamp, which makes both ends of a period inclusive.
_OPENS, _VIEWING, _CLOSES = 0, 1, 2


def with_prior_viewings(
    upserts: DataFrame, viewings: DataFrame, period: timedelta
) -> DataFrame:
    """Add ``n_viewings`` and ``last_watched_at`` for the same user and movie in the preceding ``period``.

    ``upserts`` has one row per ``change_id``. A range join would multiply the many viewings of a
    shared account by its many ratings. Instead, time is split into buckets as long as the period, so
    each period spans the end of one bucket and the start of the next. Each upsert emits a marker in
    both, and running counts per bucket give the viewings after the start marker and before the end marker.
    """
    period_start = timestamp_micros(unix_micros("changed_at") - to_micros(period))
    markers = array(
        struct(period_start.alias("at"), lit(_OPENS).alias("kind")),
        struct(col("changed_at").alias("at"), lit(_CLOSES).alias("kind")),
    )
    viewing_events = viewings.select(
        *USER_ITEM,
        "watched_at",
        col("watched_at").alias("at"),
        lit(_VIEWING).alias("kind")
    )
    events = upserts.select("*", inline(markers)).unionByName(
        viewing_events, allowMissingColumns=True
    )

    bucket_window = Window.partitionBy(*USER_ITEM, "slot").orderBy("at", "kind")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.count("watched_at")
    latest = F.max("watched_at")
    is_end = col("kind") == _CLOSES
    period_stats = {
        "n": when(is_end, count.over(running_window)).otherwise(
            count.over(full_window) - count.over(running_window)
        ),
        "last": when(is_end, latest.over(running_window)).otherwise(
            latest.over(full_window)
        ),
    }
    return (
        events.withColumn("slot", time_bucket("at", period))
        .withColumns(period_stats)
        .filter(col("kind") != _VIEWING)
        .groupBy(*upserts.columns)
        .agg(
            F.sum("n").alias("n_viewings"),
            F.max(when(col("n") > 0, col("last"))).alias("last_watched_at"),
        )
    )
