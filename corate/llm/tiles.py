"""Compares all probe-target pairs in each pool using bounded-size tiles, without creating a row per pair."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, sequence, when

from corate.functions.batches import Columns, map_batches, iter_groups
from corate.operators.skew import KeySplit, look_up, hash_bucket, spread
from corate.sources.scratch import materialize_with_metrics

# Average total weight of each side (probes or targets) of a tile.
TILE_SIZE = 1024
# Number of in-tile comparisons that cost as much as processing one ordinary row.
COMPARISONS_PER_ROW = 50

_TILE = ["pool", "probes", "targets"]


def map_tiles(
    members: DataFrame,
    values: DataFrame,
    tile_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    weight_sql: str = "1",
) -> DataFrame:
    """Apply ``tile_fn`` to each tile. Every probe-target pair in a pool appears in exactly one tile.

    ``members`` must be materialized with columns ``pool, node, wanted``, where ``wanted`` is positive
    for probes and 0 for targets. Each tile is sorted by ``node`` and has these columns plus those
    joined from ``values``. ``weight_sql`` is a SQL expression for a member's contribution to tile size.
    """
    sides = {"probes": col("wanted") > 0, "targets": col("wanted") == 0}
    weights = (
        F.sum(when(on_side, expr(weight_sql)).otherwise(0)).alias(f"n_{side}")
        for side, on_side in sides.items()
    )
    large_pools, metrics = materialize_with_metrics(
        members.groupBy("pool").agg(*weights),
        keep=f"greatest(n_probes, n_targets) > {TILE_SIZE}",
        work="sum(double(n_probes) * n_targets)",
    )
    split = KeySplit.measure(members, ["node"])
    df = look_up(members, large_pools, ["pool"], ["node"], "left")
    df = split.join(df, values, ["pool"], split.n_rows)
    for side, on_side in sides.items():
        n_blocks = expr(f"int(greatest(ceil(n_{side} / {TILE_SIZE}), 1))")
        blocks = when(on_side, array(hash_bucket(["node"], n_blocks))).otherwise(
            sequence(lit(0), n_blocks - 1)
        )
        df = df.withColumn(side, explode(blocks)).drop(f"n_{side}")
    tiles = spread(
        df, *_TILE, work=split.n_rows + (metrics["work"] or 0) / COMPARISONS_PER_ROW
    )
    sorted_tiles = tiles.sortWithinPartitions(*_TILE, "node")
    return map_batches(
        sorted_tiles, lambda batches: map(tile_fn, iter_groups(batches, _TILE)), schema
    )
