"""Frequent itemset mining: sets of movies that many users have all rated."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, ceil, col, count

from corate.operators import skew
from corate.operators.pairs import tiled_pairs
from corate.operators.skew import fits_broadcast, hash_bucket, spread
from corate.sources.scratch import materialize, materialize_with_metrics, row_count

# Each prefix is salted into groups ("lanes") of about this many users, each pre-aggregated in one task.
USERS_PER_LANE = 2000


def frequent_itemsets(
    user_items: DataFrame, min_users: int, max_size: int
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` sorted ``items`` with support ``n_users`` of at least ``min_users``.

    Itemsets grow one movie at a time, as in Apriori. Each candidate combines two of a user's
    frequent itemsets that share a prefix (all but the last movie), so infrequent itemsets are never
    extended. MLlib's FP-growth has no size limit, so a single group of duplicate accounts would make
    it enumerate every subset of their history.
    """
    if max_size < 2:
        raise ValueError(f"max_size must be at least 2, not {max_size}")

    def find_frequent(
        occurrences: DataFrame, item_cols: list[str]
    ) -> tuple[DataFrame, int]:
        support_counts = occurrences.groupBy(*item_cols).agg(
            count("*").alias("n_users")
        )
        level, metrics = materialize_with_metrics(
            support_counts, keep=f"n_users >= {min_users}", n_rows="sum(n_users)"
        )
        return level, metrics["n_rows"] or 0

    prefix_cols: list[str] = []
    occurrences = user_items.select("user_id", "item_id", col("user_id").alias("lane"))
    level, n_rows = find_frequent(occurrences, ["item_id"])
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        frequent_occurrences = materialize(
            _filter_frequent_occurrences(occurrences, n_rows, level)
        )
        pairs = tiled_pairs(
            frequent_occurrences,
            [*prefix_cols, "lane", "user_id"],
            together=[*prefix_cols, "lane"],
        )
        salt = hash_bucket(["user_id"], ceil(col("a.n_users") / USERS_PER_LANE)).alias(
            "lane"
        )
        new_prefix_col = f"item_{size - 1}"
        occurrences = pairs.filter("a.item_id < b.item_id").select(
            "user_id",
            *prefix_cols,
            col("a.item_id").alias(new_prefix_col),
            "b.item_id",
            salt,
        )
        prefix_cols = [*prefix_cols, new_prefix_col]
        level, n_rows = find_frequent(occurrences, [*prefix_cols, "item_id"])
        itemsets_by_size.append(
            level.select(array(*prefix_cols, "item_id").alias("items"), "n_users")
        )
    return reduce(DataFrame.unionByName, itemsets_by_size)


def _filter_frequent_occurrences(
    occurrences: DataFrame, n_rows: int, level: DataFrame
) -> DataFrame:
    """Keep the occurrences of the materialized itemsets in ``level`` and add their ``n_users``.

    The most frequent itemsets are always few enough to broadcast. The rest have no hot keys and
    use a sort-merge join, with a partition count based on the ``n_rows`` occurrences.
    """
    item_cols = level.columns[:-1]
    n_cols = len(level.columns)
    if fits_broadcast(row_count(level) * n_cols):
        return occurrences.join(broadcast(level), item_cols)
    is_hot = col("n_users") * skew.BROADCAST_VALUES > n_rows * n_cols
    hot_itemsets = broadcast(level.filter(is_hot))
    cold_occurrences = spread(
        occurrences.join(hot_itemsets, item_cols, "left_anti"), *item_cols, work=n_rows
    )
    cold_itemsets = spread(level.filter(~is_hot), *item_cols, work=n_rows)
    return occurrences.join(hot_itemsets, item_cols).unionByName(
        cold_occurrences.join(cold_itemsets.hint("merge"), item_cols)
    )
