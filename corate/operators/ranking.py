"""Top-k lists and running totals that avoid shuffling a whole group or table into one partition."""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from corate.operators.skew import hash_bucket
from corate.sources.scratch import materialize


def top_per_group(
    rows: DataFrame, group: list[str], by: Column | str, tiebreaker: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with their ``rank``, by descending ``by`` and ascending ``tiebreaker``.

    Spark limits each input partition to ``k`` rows per group before the shuffle, which keeps skewed
    groups small. If ``k`` exceeds the threshold for that optimization, a salted pass does the same.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def keep_top_k(df: DataFrame, *keys: Column | str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(desc(by), tiebreaker)
        return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)

    conf = rows.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = keep_top_k(
            rows,
            *group,
            hash_bucket([tiebreaker], int(conf.get("spark.sql.shuffle.partitions"))),
        )
    return keep_top_k(rows, *group)


def running_totals(
    rows: DataFrame,
    order: list[Column | str],
    per: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add a running sum for each named integer amount, over the whole table or ``per`` group.

    The table is range-partitioned by group and sort order. Each partition is summed independently, and a
    group that starts in earlier partitions is offset by its total from those. Only one row per partition is
    collected to the driver. Ties in ``order`` are summed in arbitrary order, and group keys must not be null.
    """
    ranges = materialize(
        rows.repartitionByRange(*per, *order).withColumn("range", spark_partition_id())
    )
    sums = ranges.groupBy("range", *per).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    if per:
        sums = (
            sums.groupBy("range")
            .agg(F.max(struct(*per, *amounts)).alias("last"))
            .select("range", "last.*")
        )
    last_groups = {row["range"]: row.asDict() for row in sums.collect()}

    def advance_offset(acc: dict, partition_id: int) -> dict:
        last = last_groups.get(partition_id)
        continues_group = last and acc and all(acc[key] == last[key] for key in per)
        return (
            last | {name: acc[name] + last[name] for name in amounts}
            if continues_group
            else last or acc
        )

    offsets = list(
        accumulate(range(max(last_groups, default=0)), advance_offset, initial={})
    )
    offset = from_json(lit(json.dumps(offsets)), ArrayType(sums.schema))[col("range")]
    same_group = reduce(
        Column.__and__, (offset[key] == col(key) for key in per), lit(True)
    )
    window = Window.partitionBy("range", *per).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        name: coalesce(when(same_group, offset[name]), lit(0))
        + F.sum(amount).over(window)
        for name, amount in amounts.items()
    }
    return ranges.withColumns(totals).drop("range")


def number_rows(
    rows: DataFrame, order: list[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. The ``order`` keys must be unique."""
    return running_totals(rows, order, **{output_col: lit(1)})
