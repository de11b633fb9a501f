"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), backed by DataFrames.

Symbols are UTF-8 bytes, so the model needs no vocabulary and supports any script, and an n-gram of
up to seven symbols packs into a 64-bit key. The context is too short to cover the previous word, so
an immediately repeated word is encoded as a dedicated symbol. Training collapses runs of that symbol
into one, so that a few highly repetitive texts cannot bias the model towards such runs.

Counts stay distributed. For scoring, documents are hash-partitioned into blocks. Each block emits
one lookup per distinct n-gram, the lookups are joined with the count tables of every order, and the
resulting probabilities are shuffled back to the block.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    element_at,
    expr,
    least,
    lit,
    octet_length,
    shiftright,
    when,
)

from corate.functions.batches import Batches, Columns, map_batches
from corate.llm.texts import split_at_offsets, flatten, mix64, slice_batches
from corate.sources.scratch import materialize_with_metrics

# Special symbols for a repeated word and the start and end of a text. UTF-8 never uses these bytes.
REPEAT, BEGIN, END = 0xFD, 0xFE, 0xFF
# Every byte except BEGIN can be predicted.
N_SYMBOLS = 255
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Target bytes of text per block. Larger blocks need fewer lookups overall.
BLOCK_BYTES = 48 << 20
# Maximum number of blocks that share a single n-gram lookup.
BLOCKS_PER_QUESTION = 4096
# Number of partial counts a task buffers before aggregating and emitting them.
COUNTS_PER_FLUSH = 4_000_000
# Tables of n-grams up to this length have at most 65,536 rows and are broadcast.
BROADCAST_LENGTH = 2

_STUTTER = re.compile(bytes([REPEAT, REPEAT]) + b"+")


@dataclass(frozen=True)
class KneserNey:
    """Language model with a materialised ``gram, n`` table and three discounts per order, starting at 1.

    At the highest order, ``n`` is the occurrence count. At lower orders it is the continuation count
    (distinct preceding symbols), except at the start of a text, where only one predecessor is possible.
    """

    counts: list[DataFrame]
    discounts: list[tuple[float, ...]]

    @classmethod
    def fit(cls, texts: DataFrame, order: int = 5) -> "KneserNey":
        """Fit the model on the full ``text`` of every row. Empty input gives a uniform distribution."""
        if not 1 <= order <= 7:
            raise ValueError(f"the order must be between 1 and 7, not {order}")
        ngrams = map_batches(
            texts.select("text"),
            lambda batches: _count_ngrams(batches, order),
            "gram long, n long",
        )
        counts, discounts = [], []
        for length in range(order, 0, -1):
            metric_exprs = {f"n{k}": f"count_if(n = {k})" for k in range(1, 5)}
            table, metrics = materialize_with_metrics(
                ngrams.groupBy("gram").agg(F.sum("n").alias("n")), **metric_exprs
            )
            counts.insert(0, table)
            discounts.insert(
                0, _estimate_discounts([metrics[name] for name in metric_exprs])
            )
            suffix = _last(col("gram"), length - 1)
            is_text_start = shiftright(suffix, 8 * max(length - 2, 0)) == BEGIN
            ngrams = table.select(
                suffix.alias("gram"),
                when(is_text_start, col("n")).otherwise(1).alias("n"),
            )
        return cls(counts, discounts)

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add column ``p``, the probability of each ``gram``'s last symbol given the preceding symbols."""
        scored = ngrams.withColumn("p", lit(1 / N_SYMBOLS))
        for length, (counts, discounts) in enumerate(
            zip(self.counts, self.discounts, strict=True), 1
        ):
            discount = element_at(lit(list(discounts)), least("n", lit(3)).cast("int"))
            discounted = counts.select(
                col("gram").alias("key"), (col("n") - discount).alias("own")
            )
            contexts = counts.groupBy(shiftright("gram", 8).alias("context"))
            contexts = contexts.agg(
                F.sum("n").alias("total"), F.sum(discount).alias("spare")
            )
            join_key = _last(col("gram"), length)
            scored = (
                scored.withColumn("context", shiftright(join_key, 8))
                .join(_with_join_hint(contexts, length - 1), "context", "left")
                .withColumn("key", join_key)
                .join(_with_join_hint(discounted, length), "key", "left")
                .selectExpr(
                    *ngrams.columns,
                    "coalesce((coalesce(own, 0) + spare * p) / total, p) as p",
                )
            )
        return scored

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_symbols`` (including the end symbol) and per-symbol ``perplexity``.

        ``texts`` must have a ``text_hash`` column. All columns other than ``text`` are passed through.
        """
        order = len(self.counts)
        spark = texts.sparkSession
        n_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
        n_blocks = max(
            ceil(n_bytes / BLOCK_BYTES), spark.sparkContext.defaultParallelism
        )
        passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()

        def get_distinct_ngrams(block: pa.Table) -> pa.Table:
            ngrams = np.empty(0, np.int64)
            for chunk, _ in _iter_block_ngrams(block, order):
                ngrams = pd.unique(np.concatenate([ngrams, chunk]))
            return pa.table(
                {
                    "gram": np.sort(ngrams),
                    "block": pa.repeat(block["block"][0], len(ngrams)),
                }
            )

        def score_block(block: pa.Table, ngram_probs: pa.Table) -> pa.Table:
            index = pd.Index(ngram_probs["gram"].to_numpy())
            log_probs = ngram_probs["log_p"].to_numpy().astype(float)
            sizes, log_prob_sums = [], []
            for ngrams, offsets in _iter_block_ngrams(block, order):
                sizes.append(np.diff(offsets))
                log_prob_sums.append(
                    np.add.reduceat(log_probs[index.get_indexer(ngrams)], offsets[:-1])
                )
            n_symbols = np.concatenate(sizes)
            scored = block.drop_columns(["block", "symbols"]).append_column(
                "n_symbols", [n_symbols]
            )
            return scored.append_column(
                "perplexity", [np.exp(-np.concatenate(log_prob_sums) / n_symbols)]
            )

        # Both passes reuse this shuffle of the compressed texts.
        schema = f"{passthrough_ddl}, block int, symbols binary"
        blocks = map_batches(
            texts, lambda batches: _assign_blocks(batches, n_blocks), schema
        )
        blocks = blocks.repartition(4 * n_blocks, "block")
        block_ngrams = blocks.groupBy("block").applyInArrow(
            get_distinct_ngrams, "gram long, block int"
        )
        lookups = block_ngrams.groupBy("gram", expr(f"block div {BLOCKS_PER_QUESTION}"))
        lookups = lookups.agg(collect_list("block").alias("blocks")).select(
            "gram", "blocks"
        )
        ngram_probs = self.probabilities(lookups).selectExpr(
            "explode(blocks) as block", "gram", "float(ln(p)) as log_p"
        )
        cogrouped = blocks.groupBy("block").cogroup(
            ngram_probs.repartition(4 * n_blocks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            score_block, f"{passthrough_ddl}, n_symbols long, perplexity double"
        )


def _estimate_discounts(seen: list[int]) -> tuple[float, ...]:
    """Estimate discounts from the number of n-grams with a count of exactly 1, 2, 3 and 4."""
    if not all(seen):
        return FALLBACK_DISCOUNTS
    scale = seen[0] / (seen[0] + 2 * seen[1])
    estimates = tuple(k - (k + 1) * scale * seen[k] / seen[k - 1] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _last(gram: Column, length: int) -> Column:
    return gram.bitwiseAND(lit(256**length - 1).cast("long"))


def _with_join_hint(df: DataFrame, length: int) -> DataFrame:
    return broadcast(df) if length <= BROADCAST_LENGTH else df.hint("merge")


def _encode_symbols(texts: pa.Array) -> pa.Array:
    """Encode texts as bytes, replacing each immediate repeat of a space-prefixed word with ``REPEAT``."""
    data, text_offsets = flatten(texts)
    is_word_start = np.append(data == ord(" "), True)
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = split_at_offsets(data, word_offsets)
    first_word_indices = np.searchsorted(word_offsets, text_offsets)
    is_repeat = np.zeros(len(word_offsets), bool)
    is_repeat[1:-1] = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    is_repeat[first_word_indices] = False
    data, word_offsets = flatten(
        pc.if_else(is_repeat[:-1], pa.scalar(bytes([REPEAT]), words.type), words)
    )
    return split_at_offsets(data, word_offsets[first_word_indices])


def _extract_ngrams(symbols: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol (including ``END``) and the offsets delimiting each text."""
    prefix = bytes([BEGIN]) * (order - 1)
    suffix = bytes([END])
    data = bytes(7) + prefix + (suffix + prefix).join(symbols) + suffix
    # View the data as sliding 64-bit windows, one ending at each symbol.
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    is_predicted = np.ones(len(windows), bool)
    offsets = np.cumsum([0, *(len(text) + 1 for text in symbols)])
    prefix_starts = offsets[:-1] + len(prefix) * np.arange(len(symbols))
    is_predicted[prefix_starts[:, None] + np.arange(len(prefix))] = False
    return (windows & (256**order - 1))[is_predicted], offsets


def _count_ngrams(batches: Batches, order: int) -> Iterator[Columns]:
    partial_counts: list[pa.RecordBatch] = []

    def flush() -> Columns:
        totals = pa.Table.from_batches(partial_counts).group_by(
            "values", use_threads=False
        )
        totals = totals.aggregate([("counts", "sum")]).sort_by("values")
        partial_counts.clear()
        return {"gram": totals["values"], "n": totals["counts_sum"]}

    for batch in slice_batches(batches):
        symbols = [
            _STUTTER.sub(bytes([REPEAT]), text)
            for text in _encode_symbols(batch["text"]).to_pylist()
        ]
        ngrams, _ = _extract_ngrams(symbols, order)
        partial_counts.append(pa.RecordBatch.from_struct_array(pc.value_counts(ngrams)))
        if sum(map(len, partial_counts)) >= COUNTS_PER_FLUSH:
            yield flush()
    if partial_counts:
        yield flush()


def _assign_blocks(batches: Batches, n_blocks: int) -> Iterator[Columns]:
    """Encode and compress each text and assign it to a block by hash.

    The hash is salted with the partition id so that duplicate texts are also spread across blocks.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    partition_id = TaskContext.get().partitionId()
    for batch in slice_batches(batches):
        passthrough = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        block = (
            mix64(batch["text_hash"].to_numpy().view(np.uint64) + partition_id)
            % n_blocks
        )
        yield passthrough | {
            "block": block,
            "symbols": list(map(compress, _encode_symbols(batch["text"]).to_pylist())),
        }


def _iter_block_ngrams(
    block: pa.Table, order: int, chunk_size: int = 1 << 20
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``_extract_ngrams`` results for a block's texts in order, about ``chunk_size`` symbols at a time."""
    decompress = zstandard.ZstdDecompressor().decompress
    buffer, n_symbols = [], 0
    for compressed in block["symbols"]:
        buffer.append(decompress(compressed.as_py()))
        n_symbols += len(buffer[-1]) + 1
        if n_symbols >= chunk_size:
            yield _extract_ngrams(buffer, order)
            buffer, n_symbols = [], 0
    if buffer:
        yield _extract_ngrams(buffer, order)
