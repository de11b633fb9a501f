"""Deterministically shuffles rows into evenly sized shards, using only built-in Spark functions.

Rows are numbered in key order. A seeded permutation maps each row number to a position, whose
remainder and quotient give the shard and slot. The mapping is plain arithmetic in both directions,
so a row's position, or the row at a position, can be computed without reading any other row.
"""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from corate.operators.ranking import number_rows
from corate.operators.skew import look_up
from corate.sources.files import marking_writer
from corate.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers 0 to ``size - 1``.

    Uses a Feistel network over a nearly square grid covering the domain (Black and Rogaway, "Ciphers
    with arbitrary finite domains", 2002). Out-of-range results are permuted again (cycle walking).
    A walk never repeats an out-of-range value, which gives an exact bound on its length.
    """

    size: int
    seed: int = 0

    def forward(self, column: str) -> Column:
        """Apply the permutation to ``column``."""
        height, width = self._grid()
        round_sql = f"{height} * (v % {width}) + (v div {width} + {self._noise(f'v % {width}')}) % {height}"
        return self._walk(column, f"sequence(1, {FEISTEL_ROUNDS})", round_sql)

    def backward(self, column: str) -> Column:
        """Apply the inverse permutation to ``column``."""
        height, width = self._grid()
        round_sql = f"{width} * pmod(v % {height} - {self._noise(f'v div {height}')}, {height}) + v div {height}"
        return self._walk(column, f"sequence({FEISTEL_ROUNDS}, 1)", round_sql)

    def _grid(self) -> tuple[int, int]:
        height = isqrt(max(self.size - 1, 0)) + 1
        return height, max(self.size - 1, 0) // height + 1

    def _noise(self, half_block: str) -> str:
        return f"pmod(xxhash64({self.seed}L, r, {half_block}), {self._grid()[0]})"

    def _walk(self, column: str, round_numbers: str, round_sql: str) -> Column:
        def apply_rounds(value: str) -> str:
            return f"aggregate({round_numbers}, bigint({value}), (v, r) -> {round_sql})"

        height, width = self._grid()
        # The step count depends on the value, so constant folding cannot add a large array to the plan.
        steps_sql = f"array_repeat(0, if(landed < {self.size}, 0, {height * width - self.size}))"
        cycle_walk_sql = f"aggregate({steps_sql}, landed, (w, unused) -> if(w < {self.size}, w, {apply_rounds('w')}))"
        return expr(
            f"transform(array({apply_rounds(f'`{column}`')}), landed -> {cycle_walk_sql})[0]"
        )


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column that is contiguous from 0 within each shard.

    Shard sizes differ by at most one row. The result depends on the seed and the data, not on input
    order or partitioning. Rows with null or duplicate keys are numbered last, using their full
    content, so each also gets a slot. Existing ``shard`` and ``slot`` columns are replaced.
    Text passes through unchanged, and empty input produces an empty result.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    keyed_rows = df.drop("shard", "slot").select(
        col(key).alias("key"), struct("*").alias("row")
    )
    numbered, n_rows = _number(keyed_rows)
    permuted = numbered.select(
        "row", FeistelPermutation(n_rows, seed).forward("number").alias("position")
    )
    return permuted.selectExpr(
        "row.*",
        f"int(position % {n_shards}) as shard",
        f"position div {n_shards} as slot",
    )


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = 32_768
) -> DataFrame:
    """Write the output of ``assign_shards`` to ``path/shard=N`` and read it back.

    Each file holds a sorted, contiguous range of slots, so multiple tasks can write a shard in parallel.
    """
    partitioned = sharded.repartition("shard", expr(f"slot div {rows_per_file}"))
    writer = marking_writer(
        partitioned.sortWithinPartitions("shard", "slot")
    ).partitionBy("shard")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path, compression="zstd")
    return (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .to(sharded.schema.toNullable())
    )


def _number(keyed_rows: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``row`` with a zero-based ``number``, plus the row count. Sorts keys rather than full rows."""
    is_unique = "count = 1 and key is not null"
    keys, metrics = materialize_with_metrics(
        keyed_rows.groupBy("key").count(),
        keep=is_unique,
        n_rows="coalesce(sum(count), 0)",
    )
    numbered_keys, n_unique = materialize_with_count(
        number_rows(keys.select("key"), ["key"], "number")
    )
    keyed_rows = keyed_rows.withColumn("origin", spark_partition_id())
    numbered = look_up(keyed_rows, numbered_keys, ["key"], ["origin"]).selectExpr(
        "row", "number - 1 as number"
    )
    if n_unique < metrics["n_rows"]:
        unmatched = look_up(
            keyed_rows, numbered_keys, ["key"], ["origin"], "left_anti"
        ).select(
            "key",
            "row",
            xxhash64(to_json("row")).alias("content"),
            monotonically_increasing_id(),
        )
        unmatched = materialize(unmatched.toDF("key", "row", "content", "tie"))
        unmatched = number_rows(unmatched, ["key", "content", "tie"], "number")
        numbered = numbered.union(
            unmatched.selectExpr("row", f"number - 1 + {n_unique}")
        )
    return numbered, metrics["n_rows"]
