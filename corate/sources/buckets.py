"""Parquet tables hash-partitioned on one column, so key lookups scan only the relevant files."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from corate.sources.files import plain_writer
from corate.sources.scratch import new_scratch_path

BUCKET = "_bucket"


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning of ``column`` into ``count`` buckets."""

    column: str
    count: int

    @property
    def sql(self) -> str:
        """The SQL expression that computes a row's bucket ID."""
        return f"int(pmod(xxhash64({self.column}), {self.count}))"

    def of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of ``rows``."""
        return [bucket for (bucket,) in rows.selectExpr(self.sql).distinct().collect()]

    def write(self, rows: DataFrame, path: str) -> DataFrame:
        """Write ``rows`` to a new folder partitioned by bucket and return them with the bucket column."""
        bucketed_rows = rows.withColumn(BUCKET, expr(self.sql))
        sorted_rows = bucketed_rows.hint("rebalance", BUCKET).sortWithinPartitions(
            BUCKET, self.column
        )
        plain_writer(sorted_rows).partitionBy(BUCKET).parquet(path)
        return rows.sparkSession.read.schema(bucketed_rows.schema).parquet(path)


class BucketedTable:
    """A scratch table bucketed by ``column`` for repeated lookups of small key sets."""

    def __init__(self, rows: DataFrame, column: str):
        spark = rows.sparkSession
        self.buckets = BucketSpec(column, spark.sparkContext.defaultParallelism)
        self._rows = self.buckets.write(rows, new_scratch_path(spark))

    def read(self, buckets: Iterable[int]) -> DataFrame:
        """Read the rows in the given buckets."""
        return self._rows.filter(col(BUCKET).isin(*buckets)).drop(BUCKET)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose bucketing key appears in the materialized table ``keys``."""
        return self.read(self.buckets.of(keys)).join(
            keys, self.buckets.column, "left_semi"
        )
