"""Partition rows by the task that multiplies them, and shuffle lookup data to each task only once.

Rows carry their partition id in the ``task`` column. Co-partitioned tables can be joined and
grouped without another shuffle, on any keys that include that column.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, pmod, when, xxhash64

from corate.operators.ranking import running_totals
from corate.operators.skew import KeySplit, hot_keys, look_up, hash_bucket
from corate.sources.scratch import counted, materialize_with_metrics

# Each anchor's rows are split into salt buckets, sized so that this many make up one task's work.
BUCKETS_PER_TASK = 3


@dataclass(frozen=True)
class Tasks:
    """A partitioning into ``count`` tasks, numbered from 0."""

    count: int

    def deal(self, rows: DataFrame, key: str, total_work: float) -> DataFrame:
        """Assign each row a ``task``, replacing its ``anchor`` and ``work`` columns.

        ``rows`` must be materialized and unique by ``key``. Rows with the same anchor tend to need
        the same lookup data, so they are co-located in as few tasks as their work allows.
        """
        n_buckets = ceil(
            F.sum("work") * (BUCKETS_PER_TASK * self.count / max(total_work, 1))
        )
        anchors = rows.groupBy("anchor").agg(
            least(n_buckets, lit(self.count)).cast("int").alias("shares")
        )
        anchors, metrics = materialize_with_metrics(
            anchors, keep="shares > 1", n_hot="count_if(shares > 1)", n_keys="count(*)"
        )
        split = KeySplit(
            ["anchor"],
            hot_keys(anchors, ["anchor"], metrics["n_hot"]),
            metrics["n_keys"],
        )
        task = (
            hash_bucket(["anchor"], self.count) + hash_bucket([key], col("shares"))
        ) % self.count
        return (
            split.with_shares(rows)
            .withColumn("task", task)
            .drop("anchor", "work", "shares")
        )

    def deal_in_order(
        self, rows: DataFrame, key: str, total_work: float, anchor_order: DataFrame
    ) -> DataFrame:
        """Assign tasks like ``deal``, but also co-locate related anchors.

        ``anchor_order`` has one row per ``anchor``. Anchors are sorted by its columns and range-partitioned
        into tasks of equal work. An anchor is split only if its work exceeds that of one task.
        """
        work_per_task = max(total_work / self.count, 1)
        anchors = (
            rows.groupBy("anchor")
            .agg(F.sum("work").alias("span"))
            .join(anchor_order.hint("merge"), "anchor")
        )
        ranges = counted(
            running_totals(anchors, anchor_order.columns, stop=col("span")).select(
                "anchor", "span", "stop"
            )
        )
        span = col("span")
        offset = when(span > work_per_task, pmod(xxhash64(key), span)).otherwise(
            span / 2
        )
        task = ((col("stop") - span + offset) / work_per_task).cast("int") % self.count
        assigned = look_up(rows, ranges, ["anchor"], [key]).withColumn("task", task)
        return assigned.drop("anchor", "work", "span", "stop")

    def send(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` using ``task`` as the partition id."""
        return rows.repartitionById(self.count, "task")

    def join(
        self, rows: DataFrame, other: DataFrame, keys: list[str], how: str = "inner"
    ) -> DataFrame:
        """Hash-join within each task without reshuffling ``rows``. ``other`` is the in-memory build side."""
        return rows.join(self.send(other).hint("shuffle_hash"), ["task", *keys], how)

    def look_up(
        self,
        rows: DataFrame,
        table: DataFrame,
        keys: list[str],
        how: str = "inner",
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Join with ``table`` without reshuffling ``rows``. Keys are deduplicated per task to avoid skew.

        ``rows`` is computed twice, unless ``wanted`` provides the keys that each task may need, or
        ``table`` already has a ``task`` column.
        """
        if "task" in table.columns:
            return self.join(rows, table, keys, how)
        lookup_keys = (
            (rows if wanted is None else wanted).select("task", *keys).distinct()
        )
        return self.join(rows, lookup_keys.join(table.hint("merge"), keys), keys, how)
