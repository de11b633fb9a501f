"""Scores each first rating against the matrix as of just before it, for backtesting without data leakage.

No matrix snapshots are built. Each pair of a user's ratings is an *event* in both movies' matrix rows:
it increments a cell and the row total at the later timestamp and, if the later rating is a first rating,
queries their prior values. Events are shuffled once, by matrix row, and running sums answer all queries.
The row of a very popular movie is split into time periods, each initialized with the sums of earlier periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    unix_micros,
)

from corate.operators.pairs import tiled_pairs
from corate.operators.ratings import USER_ITEM
from corate.operators.skew import KeySplit, look_up, hash_bucket, with_join_hint, spread
from corate.sources.scratch import materialize

_PARTITION_KEYS = ["item_id", "period", "lane"]
# Cost of an event relative to a plain row, since each event is sorted twice within its task.
EVENT_WORK = 2


def scores_as_of(ratings: DataFrame) -> DataFrame:
    """Compute point-in-time scores per ``user_id, item_id, first_rated_at`` from all users' strictly earlier rows.

    The result has ``n_history`` (the user's earlier rows), ``n_sources`` (their earlier movies that share a rater
    with this one), the movie's ``total``, and the unrounded ``score``, which is null if there are no sources.
    Rows with a null timestamp are dropped.
    """
    pairs = tiled_pairs(
        _aggregate_rating_events(ratings), ["user_id"], member="turn", stored=True
    )
    # A first rating queries one cell per earlier rating by the same user, and its self-pair queries the total.
    events = pairs.withColumn(
        "source", expr("if(a.first and b.at < a.at, b, null)")
    ).selectExpr(
        "user_id",
        "a.item_id",
        "greatest(a.at, b.at) as at",
        "b.item_id as source_id",
        "a.n * b.n as amount",
        "if(a.first and b.first and a.item_id = b.item_id, 0, source.n) as n",
        "source.first",
        "source.rating",
    )
    split = KeySplit.measure(events, ["item_id"])
    if split.hot is None:
        keys, increment = ["item_id"], col("amount")
    else:
        events = _with_opening_sums(_split_hot_rows_by_time(events, split.hot))
        keys = _PARTITION_KEYS
        increment = expr("if(at is null and source_id is not null, 0, amount)")

    running_sums = spread(events, *keys, work=EVENT_WORK * split.n_rows).withColumns(
        {
            "value": _exclusive_running_sum(col("amount"), [*keys, "source_id"], "at"),
            "total": _exclusive_running_sum(increment, keys, "at"),
        }
    )
    aggregated = (
        running_sums.filter("n is not null")
        .groupBy(*keys, "user_id", "at")
        .agg(
            expr("sum(n) as n_history"),
            expr("count_if(first and value > 0) as n_sources"),
            expr("max(total) as total"),
            expr("sum(rating * value) as product"),
        )
    )
    time_expr = "timestamp_micros(at) as first_rated_at"
    score_expr = "if(n_sources > 0, product / total, null) as score"
    return aggregated.selectExpr(
        *USER_ITEM, time_expr, "n_history", "n_sources", "total", score_expr
    )


def _exclusive_running_sum(
    amount: Column, partition_cols: list[str], order_col: str
) -> Column:
    """Sum ``amount`` over strictly earlier rows of the window partition. Nulls in ``order_col`` sort first."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount).over(window), lit(0))


def _split_hot_rows_by_time(events: DataFrame, hot_items: DataFrame) -> DataFrame:
    """Add a time bucket ``period`` and a salt ``lane``, both null for movies not in ``hot_items``.

    Period boundaries are quantiles of each movie's event times. Each boundary is its own period, salted by
    user, because any number of events can share a timestamp and simultaneous events do not affect each other.
    """
    max_splits, n_values = hot_items.agg(F.max("shares"), F.sum("shares")).first()
    quantiles = percentile_approx(
        "at", [i / max_splits for i in range(1, max_splits)]
    ).alias("quantiles")
    bounds_expr = f"transform(sequence(1L, shares - 1), share -> quantiles[int(share * {max_splits} div shares) - 1]) as bounds"
    bounds = (
        events.join(hot_items, "item_id")
        .groupBy("item_id", "shares")
        .agg(quantiles)
        .selectExpr("item_id", bounds_expr)
    )
    rows = events.join(
        with_join_hint(materialize(bounds), n_values), "item_id", "left"
    ).withColumn("passed", lit(0))
    # Binary search for the number of boundaries before each event.
    for step in (2**power for power in reversed(range((max_splits - 1).bit_length()))):
        rows = rows.withColumn(
            "passed",
            expr(f"passed + if(get(bounds, passed + {step - 1}) < at, {step}, 0)"),
        )
    on_boundary = expr("if(bounds is null, null, int(get(bounds, passed) <=> at))")
    salt = on_boundary * hash_bucket(["user_id"], array_size("bounds") + 1)
    return rows.select(
        (2 * col("passed") + on_boundary).alias("period"),
        salt.alias("lane"),
        *events.columns,
    )


def _with_opening_sums(events: DataFrame) -> DataFrame:
    """Add null-timestamp rows carrying forward earlier periods' cell sums and, with a null source, row totals."""
    amount = F.sum("amount").alias("amount")
    cells = materialize(
        events.filter("period is not null")
        .groupBy(*_PARTITION_KEYS, "source_id")
        .agg(amount)
    )
    for sums, keys in (
        (cells, ["item_id", "source_id"]),
        (cells.groupBy(*_PARTITION_KEYS).agg(amount), ["item_id"]),
    ):
        opening_sums = sums.withColumn(
            "amount", _exclusive_running_sum(col("amount"), keys, "period")
        )
        events = events.unionByName(opening_sums, allowMissingColumns=True)
    return events


def _aggregate_rating_events(ratings: DataFrame) -> DataFrame:
    """Materialize one row per user, movie and timestamp, flagging each user-movie pair's earliest as ``first``."""
    grouped = ratings.filter("rated_at is not null").groupBy(
        *USER_ITEM, unix_micros("rated_at").alias("at")
    )
    events = materialize(
        grouped.agg(count("*").alias("n"), F.sum("rating").alias("rating"))
    )
    pair_stats = events.groupBy(*USER_ITEM).agg(
        F.min("at").alias("earliest"), count("*").alias("times")
    )
    with_earliest = look_up(
        events,
        materialize(pair_stats.filter("times > 1").drop("times")),
        USER_ITEM,
        ["at"],
        "left",
    )
    is_first_expr = "coalesce(at = earliest, true) as first"
    event_hash_expr = "hash(item_id, at) as turn"
    return materialize(
        with_earliest.selectExpr(*events.columns, is_first_expr, event_hash_expr)
    )
