"""Generates pairs of members within each group, using tiles of bounded size.

A history of k movies contributes to k x k matrix cells. For a long history that is too much work for
one task, but no pair may be dropped. Each group is therefore hash-partitioned into blocks by member,
and each pair of blocks forms a tile that can be processed independently. A small group is a single tile.
Callers aggregate the pairs in the task that generates them, unless they select only a few.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    expr,
    size,
    transform,
    when,
    xxhash64,
)

from corate.operators.skew import KeySplit, hash_bucket, spread, task_count
from corate.sources.scratch import materialize

# Average number of members per block. A tile produces about BLOCK_SIZE ** 2 pairs.
BLOCK_SIZE = 512
# Only groups up to this size are co-located with similar groups. Larger ones would overload their task.
MAX_GATHERED_SIZE = 64

_TILE = ["tile_row", "tile_column"]


def tiled_pairs(
    entries: DataFrame,
    group: list[str],
    member: str = "item_id",
    *,
    left: str = "true",
    right: str = "true",
    together: list[str] | None = None,
    gathered: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Return all ordered pairs of entries within each group, including self-pairs.

    ``entries`` is scanned twice and must have one row per group and member. The result has the group
    columns and the structs ``a`` and ``b``, which hold the remaining columns of the two entries.
    The SQL predicates ``left`` and ``right`` filter the entries used as ``a`` and ``b`` respectively.
    Groups with equal values in the ``together`` columns are co-located, so their pairs aggregate locally.
    ``gathered`` also co-locates groups with similar members, at the cost of one more shuffle of the tiles.
    ``stored`` materializes the tiles, so the pairs can be read repeatedly without another shuffle.
    """
    split = KeySplit.measure(entries, group, BLOCK_SIZE)
    fields = ", ".join(name for name in entries.columns if name not in group)
    blocked = split.with_shares(entries).withColumn(
        "block", hash_bucket([member], col("shares"))
    )
    # Replicate each entry to the tiles in its block's row, then to the other tiles in its block's column.
    replicated = blocked.selectExpr(
        "*", "explode(sequence(0, 2 * shares - 2)) as step"
    ).selectExpr(
        "*",
        "if(step < shares, block, (block + step + 1) % shares) as tile_row",
        "if(step < shares, step, block) as tile_column",
    )
    tile_entries = replicated.selectExpr(
        *group,
        *_TILE,
        f"struct({fields}) as entry",
        f"tile_row = block and ({left}) as leads",
        f"tile_column = block and ({right}) as follows",
    )
    tiles = (
        spread(
            tile_entries.filter("leads or follows"),
            *(together or group),
            *_TILE,
            work=split.n_pairs,
        )
        .groupBy(*group, *_TILE)
        .agg(
            expr("collect_list(if(leads, entry, null)) as firsts"),
            expr("collect_list(if(follows, entry, null)) as seconds"),
        )
    )
    if gathered:
        tiles = _cluster_tiles_by_minhash(
            tiles, group, member, task_count(entries.sparkSession, split.n_pairs)
        )
    tiles = materialize(tiles) if stored else tiles
    left_exploded = tiles.selectExpr(*group, "explode(firsts) as a", "seconds")
    return left_exploded.selectExpr(*group, "a", "explode(seconds) as b")


def group_by_item_pair(
    pairs: DataFrame, *extra_keys: str, diagonal: bool = False
) -> GroupedData:
    """Group tiled pairs by movie pair, keeping ``item_a < item_b``, or ``<=`` if ``diagonal`` is set."""
    cells = pairs.selectExpr("*", "a.item_id as item_a", "b.item_id as item_b")
    upper_triangle = cells.filter("item_a <= item_b" if diagonal else "item_a < item_b")
    return upper_triangle.groupBy("item_a", "item_b", *extra_keys)


def symmetrize(upper_triangle: DataFrame) -> DataFrame:
    """Build the full symmetric table from one that holds each ``item_a, item_b`` pair in one order only."""
    doubled = upper_triangle.selectExpr("*", "explode(array(false, true)) as flipped")
    return doubled.filter("not flipped or item_a != item_b").selectExpr(
        "if(flipped, item_b, item_a) as item_a",
        "if(flipped, item_a, item_b) as item_b",
        *(name for name in upper_triangle.columns if name not in ("item_a", "item_b")),
    )


def _cluster_tiles_by_minhash(
    tiles: DataFrame, group: list[str], member: str, n_tasks: int
) -> DataFrame:
    """Range-partition tiles by the MinHash of their members, so similar tiles tend to be co-located."""
    sides = ("firsts", "seconds")
    fields = tiles.schema["firsts"].dataType.elementType.names
    arrays = (f"{side}.{name} as {side}_{name}" for side in sides for name in fields)
    members = col(f"firsts_{member}")
    tile_hash = xxhash64(*group, *_TILE)
    minhash = array_min(transform(members, lambda value: xxhash64(value)))
    # Large groups have low MinHash values. Rehashing keeps them from skewing the first partitions.
    partition_key = when(
        size(members) <= MAX_GATHERED_SIZE, xxhash64(minhash)
    ).otherwise(tile_hash)
    clustered = tiles.selectExpr(*group, *_TILE, *arrays).repartitionByRange(
        n_tasks, partition_key, tile_hash
    )
    zipped = (
        arrays_zip(*(col(f"{side}_{name}").alias(name) for name in fields)).alias(side)
        for side in sides
    )
    return clustered.select(*group, *zipped)
