"""Mitigate data skew when one user or movie accounts for a large fraction of all rows.

Joins on potentially hot keys use ``look_up``, which does not rely on the session's skew settings.
For joins that fan out or run repeatedly, a ``KeySplit`` counts the keys once and splits the hot
ones into salt buckets.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from corate.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    row_count,
)

# Target number of rows per task, and therefore the size limit for one salt bucket of a key.
ROWS_PER_TASK = 2_000_000
# A large workload can scale the task count up to this multiple of spark.sql.shuffle.partitions.
MAX_TASK_FACTOR = 32
# Cap on the scaled task count. Beyond it, shuffle blocks become too numerous and too small.
MAX_RAISED_TASKS = 20_000
# A table is broadcast only if its counted size (rows x columns) is at most this many values.
BROADCAST_VALUES = 2_000_000
# Maximum length of the sequence that one row is exploded into at once.
PAGE_SIZE = 4096


def spread(
    rows: DataFrame, *keys: str, work: float, per_task: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` before a fan-out step that produces ``work`` rows in total.

    The partition count is explicit because adaptive query execution would base it on the small input.
    """
    return rows.repartition(task_count(rows.sparkSession, work, per_task), *keys)


def task_count(spark: SparkSession, work: float, per_task: int | None = None) -> int:
    """Return the number of tasks to use for ``work`` rows."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    max_tasks = max(
        shuffle_partitions, min(shuffle_partitions * MAX_TASK_FACTOR, MAX_RAISED_TASKS)
    )
    target_tasks = ceil(work / (per_task or ROWS_PER_TASK))
    return min(max(min_tasks, target_tasks), max_tasks)


def hash_bucket(columns: list[Column | str], n_buckets: Column | int) -> Column:
    """Return a row's zero-based hash bucket. It is deterministic, so task retries get the same result."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")


def fits_broadcast(n_values: int) -> bool:
    """Return whether a table of ``n_values`` numeric values is small enough to broadcast."""
    return n_values <= BROADCAST_VALUES


def with_join_hint(table: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint if the table is small, and a sort-merge join hint otherwise."""
    return broadcast(table) if fits_broadcast(n_values) else table.hint("merge")


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a numeric table and choose its join hint from its counted size.

    Use for joins with exploded rows, which Spark underestimates and might broadcast instead.
    """
    table, n_rows = materialize_with_count(rows)
    return with_join_hint(table, n_rows * len(table.columns))


@dataclass(frozen=True)
class KeySplit:
    """The number of salt buckets for each key of a table.

    ``hot`` lists the keys with more than one bucket and their bucket count (``shares``); it is None
    if there are no such keys. ``n_pairs`` is the sum over all keys of their squared row counts.
    """

    keys: list[str]
    hot: DataFrame | None
    n_keys: int
    n_rows: int = 0
    n_pairs: float = 0

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: list[str], capacity: int | None = None
    ) -> "KeySplit":
        """Count the rows per key and size each salt bucket for about ``capacity`` rows."""
        n_buckets = expr(f"int(ceil(count / {capacity or ROWS_PER_TASK}))")
        key_counts, metrics = materialize_with_metrics(
            rows.groupBy(*keys).count().withColumn("shares", n_buckets),
            keep="shares > 1",
            n_hot="count_if(shares > 1)",
            n_keys="count(*)",
            n_rows="coalesce(sum(count), 0)",
            n_pairs="coalesce(sum(pow(count, 2)), 0)",
        )
        return cls(keys, hot_keys(key_counts, keys, metrics.pop("n_hot")), **metrics)

    def with_shares(self, rows: DataFrame) -> DataFrame:
        """Add ``shares``, the number of salt buckets for each row's key."""
        if self.hot is None:
            return rows.withColumn("shares", lit(1))
        return rows.join(self.hot, self.keys, "left").fillna(1, ["shares"])

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        salt_by: list[str],
        work: float,
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner or left join, replicating ``other`` to each salt bucket of ``rows``."""
        join_keys = self.keys
        if self.hot is not None:
            join_keys = [*join_keys, "share"]
            all_salts = expr("explode(sequence(0, shares - 1))")
            rows = self.with_shares(rows).withColumn(
                "share", hash_bucket(salt_by, col("shares"))
            )
            other = (
                self.with_shares(other).withColumn("share", all_salts).drop("shares")
            )
        rows, other = (spread(side, *join_keys, work=work) for side in (rows, other))
        return rows.join(other.hint("merge"), join_keys, how).drop("share", "shares")

    def look_up(
        self,
        rows: DataFrame,
        table: DataFrame,
        salt_by: list[str],
        width: int = 1,
        how: str = "inner",
        n_values: int | None = None,
    ) -> DataFrame:
        """Join with a lookup table, using a broadcast if it is small and a salted join otherwise.

        ``table`` has ``width`` value columns and ``n_values`` rows, by default one per measured key.
        """
        if fits_broadcast(
            (self.n_keys if n_values is None else n_values) * (len(self.keys) + width)
        ):
            return rows.join(broadcast(table), self.keys, how)
        return self.join(rows, table, salt_by, self.n_rows, how)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join potentially skewed ``rows`` with a materialized lookup table of small values.

    The table is broadcast if its counted size allows. Otherwise the keys of ``rows`` are counted,
    and the hot ones are salted by hashing the ``salt_by`` columns.
    """
    if fits_broadcast(row_count(table) * len(table.columns)):
        return rows.join(broadcast(table), keys, how)
    split = KeySplit.measure(rows, keys)
    return split.join(rows, table, salt_by, split.n_rows, how)


def hot_keys(bucket_counts: DataFrame, keys: list[str], n_hot: int) -> DataFrame | None:
    """Build ``KeySplit.hot`` from materialized per-key bucket counts, ``n_hot`` of which exceed one."""
    if not n_hot:
        return None
    return with_join_hint(
        bucket_counts.filter("shares > 1").select(*keys, "shares"),
        n_hot * (len(keys) + 1),
    )


def explode_range(
    rows: DataFrame, limit: str, name: str, largest: int, keys: list[str]
) -> DataFrame:
    """Repeat each row with ``name`` running from 1 to its ``limit``, which is at most ``largest``.

    Long ranges are first split into pages, which are repartitioned by ``keys`` and page.
    """
    if largest <= PAGE_SIZE:
        return rows.selectExpr("*", f"explode(sequence(1, {limit})) as {name}")
    pages = rows.selectExpr("*", f"explode(sequence(1, {limit}, {PAGE_SIZE})) as page")
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    explode_expr = (
        f"explode(sequence(page, least(page + {PAGE_SIZE - 1}, {limit}))) as {name}"
    )
    return (
        pages.repartition(shuffle_partitions, *keys, "page")
        .selectExpr("*", explode_expr)
        .drop("page")
    )
