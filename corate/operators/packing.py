"""Concatenates each key's entries into one ordered string, for formats that need one line per key.

The output for a key has to end up in a single row. Long lists are sorted and formatted in chunks
across many tasks, so the final aggregation only concatenates preformatted strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    sort_array,
    spark_partition_id,
    struct,
)

from corate.operators.skew import KeySplit
from corate.sources.scratch import materialize

# Maximum number of entries to collect for one key before splitting its list into chunks.
MAX_COLLECTED = 20_000


def concat_entries_by_key(
    entries: DataFrame,
    key: str,
    order: list[str],
    text: Column,
    name: str,
    **counts: Column,
) -> DataFrame:
    """Per ``key``, join the entries' ``text`` with commas and sum each of ``counts``.

    ``entries`` must be materialized, and ``order`` must be unique within each key.
    """

    def concat_sorted(
        df: DataFrame, group_cols: list[str], order_cols: list[str]
    ) -> DataFrame:
        sorted_texts = sort_array(collect_list(struct(*order_cols, name)))[name]
        sums = (F.sum(count_col).alias(count_col) for count_col in counts)
        return df.groupBy(*group_cols).agg(
            *sums, array_join(sorted_texts, ",").alias(name)
        )

    formatted = entries.withColumns({name: text, **counts}).select(
        key, *order, name, *counts
    )
    if KeySplit.measure(entries, [key], MAX_COLLECTED).hot is None:
        return concat_sorted(formatted, [key], order)
    range_partitioned = formatted.repartitionByRange(key, *order).withColumn(
        "piece", spark_partition_id()
    )
    return concat_sorted(
        materialize(concat_sorted(range_partitioned, [key, "piece"], order)),
        [key],
        ["piece"],
    )
