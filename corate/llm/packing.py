"""Pack documents into training sequences, with a provable bound on the optimality gap.

Chunks are sorted by length and assigned round-robin to partitions of bounded size, each of which is
packed by best-fit decreasing. A partition whose sequence count equals its lower bound is optimal and
needs no repacking. The others are paired and repacked together until the sequence count stops falling.
"""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from corate.functions.batches import Batches, Columns, map_batches, iter_groups
from corate.llm.bins import best_fit_decreasing, lower_bound, repack
from corate.llm.selection import select_with_doc_key
from corate.llm.texts import sizes_to_offsets, slice_batches
from corate.llm.tokens import id_column, worker_encoder
from corate.operators.ranking import number_rows
from corate.operators.skew import spread
from corate.sources.scratch import materialize_with_metrics, release

# One row per partition. Each array has one element per chunk in that partition.
_PARTITION_SCHEMA = (
    "part long, n_sequences long, lower_bound long, room long, "
    "item array<long>, length array<long>, bin array<long>, offset array<long>"
)


def chunk_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and return ``doc_id, piece, start, length, ids`` for each chunk.

    Only documents longer than ``capacity`` tokens are split, into full chunks plus a remainder. A
    null or empty text produces one chunk containing only ``end_id``. Every row is encoded,
    regardless of its id.
    """

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        with worker_encoder(tokenizer) as encoder:
            for batch in slice_batches(batches):
                token_ids, doc_bounds = encoder.encode(batch["text"], end_id)
                n_chunks = -(-np.diff(doc_bounds) // capacity)
                row_idx = np.repeat(np.arange(len(batch)), n_chunks)
                chunk_idx = (
                    np.arange(len(row_idx)) - sizes_to_offsets(n_chunks)[row_idx]
                )
                chunk_bounds = np.append(
                    doc_bounds[row_idx] + chunk_idx * capacity, len(token_ids)
                )
                yield {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx,
                    "start": chunk_idx * capacity,
                    "length": np.diff(chunk_bounds),
                    "ids": id_column(token_ids, chunk_bounds),
                }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_with_doc_key(docs).drop("text_hash"), encode_batches, schema
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, partition_size: int = 16_384
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within that sequence to rows with ``doc_id, piece, length``.

    Three more columns bound the optimality gap: the chunk's partition (``part``) and that
    partition's ``n_sequences`` and ``lower_bound``. Existing columns with any of these names are
    replaced. Among chunks of equal length, the lower ``doc_id`` is packed first. Duplicate rows are
    all packed. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    added_cols = ["sequence_id", "offset", "part", "n_sequences", "lower_bound"]
    rows = chunks.drop(*added_cols).select(struct("*").alias("row"))
    rows, metrics = materialize_with_metrics(
        rows.withColumn("item", monotonically_increasing_id()),
        n_pieces="count(*)",
        n_fitting=f"count_if(row.length between 1 and {capacity})",
    )
    n_chunks = metrics["n_pieces"]
    if metrics["n_fitting"] < n_chunks:
        raise ValueError(f"every length must be between 1 and {capacity}")

    items = rows.select("item", "row.length", "row.doc_id", "row.piece")
    partitions, totals = _store(
        _pack_partitions(items, n_chunks, partition_size, capacity)
    )
    for iteration in count():
        if not totals["n_open"] or totals["n_partitions"] < 2:
            break
        prev_partitions = partitions
        prev_n_sequences = totals["n_sequences"]
        partitions, totals = _store(
            _repack_partition_pairs(
                prev_partitions, totals["n_open"], capacity, iteration
            )
        )
        release(prev_partitions)
        if totals["n_sequences"] == prev_n_sequences:
            break

    placements = partitions.selectExpr(
        *added_cols[2:], "inline(arrays_zip(item, bin, offset))"
    )
    placements = placements.withColumn(
        "sequence_id", expr("shiftleft(part, 32) + bin")
    ).select("item", *added_cols)
    return rows.join(placements.hint("merge"), "item").select("row.*", *added_cols)


def build_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, chunk ``lengths`` and concatenated token ``ids``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    grouped = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) as ids"
    )
    return grouped.selectExpr(
        "sequence_id",
        "parts.doc_id as doc_ids",
        "parts.length as lengths",
        concat_ids_expr,
    )


def _pack_partitions(
    items: DataFrame, n_chunks: int, partition_size: int, capacity: int
) -> DataFrame:
    """Partition and pack the chunks. Round-robin by length balances partition sizes and length distributions."""

    def pack_batches(batches: Batches) -> Iterator[Columns]:
        for batch in iter_groups(batches, ["part"]):
            lengths = batch["length"].to_numpy()
            bins = best_fit_decreasing(lengths, capacity)
            yield _build_partition_row(
                batch["part"][0].as_py(),
                batch["item"].to_numpy(),
                lengths,
                bins,
                capacity,
            )

    ranked = number_rows(items, [desc("length"), "doc_id", "piece", "item"], "rank")
    assigned = ranked.withColumn(
        "part", col("rank") % max(1, ceil(n_chunks / partition_size))
    )
    partitioned = spread(assigned, "part", work=n_chunks).sortWithinPartitions(
        "part", "rank"
    )
    return map_batches(
        partitioned.select("part", "item", "length"), pack_batches, _PARTITION_SCHEMA
    )


def _repack_partition_pairs(
    partitions: DataFrame, n_above_bound: int, capacity: int, seed: int
) -> DataFrame:
    """Pair up and repack the partitions that exceed their lower bound.

    If their count is odd, the remaining one is paired with the optimal partition that has the most
    unused capacity. One partition of each pair receives the fuller sequences, which tends to bring
    it to its lower bound. The other carries the unused capacity into the next iteration.
    """

    def repack_pairs(batches: Batches) -> Iterator[Columns]:
        for pair in iter_groups(batches, ["pair"]):
            items, lengths, bins = (
                pair[name].flatten().to_numpy() for name in ("item", "length", "bin")
            )
            sizes = pair["item"].value_lengths().to_numpy()
            bins = bins + np.repeat(
                sizes_to_offsets(pair["n_sequences"].to_numpy())[:-1], sizes
            )
            bins = repack(lengths, bins, capacity)
            owners = (sizes_to_offsets(np.bincount(bins)) * len(pair) // len(items))[
                bins
            ]
            for owner in np.unique(owners):
                mask = owners == owner
                yield _build_partition_row(
                    pair["part"][owner].as_py(),
                    items[mask],
                    lengths[mask],
                    bins[mask],
                    capacity,
                )

    is_optimal = expr("n_sequences = lower_bound")
    sort_key = when(is_optimal, -col("room")).otherwise(xxhash64(lit(seed), "part"))
    candidates = partitions.select(
        "part", is_optimal.alias("certified"), sort_key.alias("turn")
    )
    pairs = number_rows(candidates, ["certified", "turn", "part"], "place")
    pairs = pairs.selectExpr("part", "(place - 1) div 2 as pair").filter(
        2 * col("pair") < n_above_bound
    )
    paired = spread(
        partitions.join(pairs, "part"), "pair", work=n_above_bound, per_task=64
    )
    repacked = map_batches(
        paired.sortWithinPartitions("pair", "part"), repack_pairs, _PARTITION_SCHEMA
    )
    return repacked.unionByName(partitions.join(pairs, "part", "left_anti"))


def _build_partition_row(
    part: int, items: np.ndarray, lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> Columns:
    order = np.argsort(bins, kind="stable")
    _, bin_starts, bins = np.unique(bins[order], return_index=True, return_inverse=True)
    offsets = sizes_to_offsets(lengths[order])
    row = {
        "part": part,
        "n_sequences": len(bin_starts),
        "lower_bound": lower_bound(lengths, capacity),
        "room": len(bin_starts) * capacity - int(offsets[-1]),
        "item": items[order],
        "length": lengths[order].astype(np.int64),
        "bin": bins,
        "offset": offsets[:-1] - offsets[bin_starts][bins],
    }
    return {name: [value] for name, value in row.items()}


def _store(partitions: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    return materialize_with_metrics(
        partitions,
        n_partitions="count(*)",
        n_open="count_if(n_sequences > lower_bound)",
        n_sequences="sum(n_sequences)",
    )
