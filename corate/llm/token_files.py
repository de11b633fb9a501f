"""Stores token ids in raw binary shards, with an index for constant-time document lookup.

Directory layout:

* ``tokens-N.bin``: raw little-endian token ids, 16-bit if they fit and 32-bit otherwise.
  Reading the shards in filename order yields all documents sorted by ascending ``doc_id``.
* ``index-N.bin``: the index for one bucket of keys: the level sizes and blocks of a minimal perfect
  hash, followed by one ``RECORD`` per slot. Each record has a fingerprint to reject unknown keys.
* ``keys``: a Parquet table of ``doc_id, copy`` that lists the stored documents.
* ``manifest.json``, written last: the token id dtype and the global token offset of each shard.

Tasks read and write the files directly, so the folder must be on a file system accessible to PyArrow.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from hashlib import md5
from itertools import chain, pairwise
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    spark_partition_id,
    substring,
    unhex,
)

from corate.functions.batches import Batches, Columns, map_batches, iter_groups
from corate.llm.perfect_hash import BLOCK, DIGEST, MAX_LEVELS, PerfectHash
from corate.llm.selection import DOC_KEY_COLUMNS, select_with_doc_key
from corate.llm.texts import sizes_to_offsets, flatten, slice_batches
from corate.llm.tokens import id_column, vocabulary_size, worker_encoder
from corate.operators.skew import look_up
from corate.sources.files import make_folder, qualify_path, require_paths_absent
from corate.sources.scratch import materialize, materialize_with_count, scratch_scope

RECORD = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<i4")]
)
LEVEL_SIZE = np.dtype("<u4")
KEYS_PER_BUCKET = 1 << 18
# Reads of contiguous documents are coalesced, up to roughly this many token ids per read.
IDS_PER_READ = 1 << 21


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int
) -> "TokenFiles":
    """Tokenize every document, append ``end_id``, and write the result to a new folder at ``path``.

    A null or empty text is encoded as just ``end_id``. Null document ids sort first. Rows with a
    duplicate ``doc_id`` are all stored, and ``copy`` numbers them from 0 in an order determined by their text.
    """
    spark = docs.sparkSession
    require_paths_absent(spark, path)
    folder = qualify_path(spark, path)
    make_folder(spark, folder)
    id_type = "<u2" if max(vocabulary_size(tokenizer) - 1, end_id) < 1 << 16 else "<u4"

    with scratch_scope(spark):
        entries, n_entries = materialize_with_count(
            _write_shards(docs, folder, tokenizer, end_id, id_type)
        )
        shard_sizes = dict(entries.groupBy("shard").agg(F.sum("n_tokens")).collect())
        starts = sizes_to_offsets(
            [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=-1) + 1)
            ]
        )
        entries = _number_copies(entries)
        entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")
        n_buckets = max(
            ceil(n_entries / KEYS_PER_BUCKET), spark.sparkContext.defaultParallelism
        )
        bucket_sizes = _write_index(entries, folder, n_buckets)

    manifest = {
        "id_type": id_type,
        "shard_starts": starts.tolist(),
        "bucket_sizes": bucket_sizes,
    }
    with _open_atomic_output(folder, "manifest.json") as file:
        file.write(json.dumps(manifest).encode())
    return TokenFiles.open(folder)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a fully written folder of token files."""

    folder: str
    id_type: str
    shard_starts: list[int]
    bucket_sizes: list[int]

    @classmethod
    def open(cls, folder: str) -> "TokenFiles":
        """Load the manifest from ``folder``, given as a URI or absolute path."""
        with _open_input(folder, "manifest.json") as file:
            return cls(folder, **json.load(file))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Uses a few small reads and no Spark session."""
        digest = md5(
            ":".join(str(part) for part in (copy, doc_id) if part is not None).encode()
        ).digest()
        bucket = int.from_bytes(digest[:4]) % len(self.bucket_sizes)
        if not self.bucket_sizes[bucket]:
            return None
        with _open_input(self.folder, _index_name(bucket)) as file:
            levels = _read_levels(file)
            blocks = _FileBackedArray(file, file.tell(), BLOCK)
            records = _FileBackedArray(
                file, blocks.position + sum(levels) * BLOCK.itemsize, RECORD
            )
            _, matches = _look_up_records(
                PerfectHash(levels, blocks), records, np.frombuffer(digest, DIGEST)
            )
        return (
            self._read_ids(*matches[["shard", "offset", "n_tokens"]][0].item())
            if len(matches)
            else None
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return ``doc_id, copy`` for every stored document."""
        return spark.read.parquet(f"{self.folder}/keys")

    def read(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id, copy, start, n_tokens, ids`` for each row of ``keys`` that matches a stored document.

        ``start`` is the document's global token offset. If ``keys`` has no ``copy`` column, copy 0 is read.
        """
        copy = col("copy") if "copy" in keys.columns else lit(0)
        keys = keys.select(col("doc_id").cast("long"), copy.cast("long").alias("copy"))
        schema = "doc_id long, copy long, shard int, offset long, n_tokens long"
        locations = map_batches(
            _repartition_by_bucket(keys, len(self.bucket_sizes)), self._locate, schema
        )
        ordered = locations.repartition(
            len(self.shard_starts), "shard"
        ).sortWithinPartitions("shard", "offset")
        schema = "doc_id long, copy long, start long, n_tokens long, ids binary"
        return map_batches(ordered, self._fetch, schema)

    def _locate(self, batches: Batches) -> Iterator[Columns]:
        load_bucket = lru_cache(maxsize=1)(self._load_bucket)
        for keys in chain.from_iterable(
            iter_groups([batch], ["bucket"]) for batch in batches
        ):
            bucket = keys["bucket"][0].as_py()
            if self.bucket_sizes[bucket]:
                indices, matches = _look_up_records(
                    *load_bucket(bucket), _extract_digests(keys)
                )
                key_columns = {
                    name: keys[name].take(indices) for name in ("doc_id", "copy")
                }
                yield key_columns | {
                    name: matches[name] for name in ("shard", "offset", "n_tokens")
                }

    def _fetch(self, batches: Batches) -> Iterator[Columns]:
        shard_starts = np.array(self.shard_starts)
        for batch in filter(len, batches):
            shards, offsets, sizes = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            is_contiguous = (np.diff(shards) == 0) & (np.diff(offsets) == sizes[:-1])
            split_points = (
                np.flatnonzero(~is_contiguous | (np.diff(offsets // IDS_PER_READ) != 0))
                + 1
            )
            for first, end in pairwise([0, *split_points, len(batch)]):
                doc_offsets = sizes_to_offsets(sizes[first:end])
                ids = self._read_ids(shards[first], offsets[first], doc_offsets[-1])
                start = shard_starts[shards[first]] + offsets[first:end]
                columns = {
                    name: batch[name][first:end]
                    for name in ("doc_id", "copy", "n_tokens")
                }
                yield columns | {"start": start, "ids": id_column(ids, doc_offsets)}

    def _load_bucket(self, bucket: int) -> tuple[PerfectHash, np.ndarray]:
        with _open_input(self.folder, _index_name(bucket)) as file:
            levels = _read_levels(file)
            blocks = np.frombuffer(file.read(sum(levels) * BLOCK.itemsize), BLOCK)
            return PerfectHash(levels, blocks), np.frombuffer(file.read(), RECORD)

    def _read_ids(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with _open_input(self.folder, _shard_name(shard)) as file:
            return np.frombuffer(
                file.read_at(n_tokens * itemsize, offset * itemsize),
                self.id_type,
                n_tokens,
            )


@dataclass(frozen=True)
class _FileBackedArray:
    """A file-backed array that reads only the requested elements."""

    file: pa.NativeFile
    position: int
    dtype: np.dtype

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        itemsize = self.dtype.itemsize
        elements = (
            self.file.read_at(itemsize, self.position + index * itemsize)
            for index in indices
        )
        return np.frombuffer(b"".join(elements), self.dtype)


def _write_shards(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_type: str
) -> DataFrame:
    """Write one shard per range partition of document ids and return each document's location."""

    def write_shard(batches: Batches) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        n_rows = 0
        n_ids = 0
        with worker_encoder(tokenizer) as encoder, _open_atomic_output(
            folder, _shard_name(shard)
        ) as file:
            for batch in slice_batches(batches):
                ids, offsets = encoder.encode(batch["text"], end_id)
                file.write(ids.astype(id_type))
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard),
                    "row": n_rows + np.arange(len(batch)),
                    "offset": n_ids + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                n_rows, n_ids = n_rows + len(batch), n_ids + len(ids)

    # Break ties between identical rows by source partition to keep the range partitions balanced.
    keyed_docs = select_with_doc_key(docs, spark_partition_id().alias("origin"))
    ordered = keyed_docs.repartitionByRange(
        *DOC_KEY_COLUMNS, "origin"
    ).sortWithinPartitions(*DOC_KEY_COLUMNS)
    return map_batches(
        ordered,
        write_shard,
        "doc_id long, shard int, row long, offset long, n_tokens long",
    )


def _number_copies(entries: DataFrame) -> DataFrame:
    """Add the ``copy`` column. An id's rows are contiguous, so only its first row in each shard is needed."""
    runs = entries.groupBy("doc_id", "shard").agg(
        F.min("row").alias("first"), count("*").alias("n")
    )
    n_preceding = expr("sum(n) over (partition by doc_id order by shard) - n")
    duplicate_runs = runs.withColumn("before", n_preceding).filter(
        "before > 0 or n > 1"
    )
    join_key = concat_ws("", "doc_id").alias("key")
    shifts = materialize(
        duplicate_runs.select(join_key, "shard", expr("before - first as shift"))
    )
    joined = look_up(
        entries.select("*", join_key), shifts, ["key", "shard"], ["row"], "left"
    )
    return joined.selectExpr(
        "doc_id", "coalesce(row + shift, 0) as copy", "shard", "offset", "n_tokens"
    )


def _write_index(entries: DataFrame, folder: str, n_buckets: int) -> list[int]:
    """Write an index file for each non-empty bucket and return the key count of every bucket."""

    def write_buckets(batches: Batches) -> Iterator[Columns]:
        for keys in iter_groups(batches, ["bucket"]):
            bucket = keys["bucket"][0].as_py()
            digests = _extract_digests(keys)
            perfect_hash = PerfectHash.build(digests)
            records = np.zeros(len(keys), RECORD)
            slots = perfect_hash.slots(digests)
            records["fingerprint"][slots] = digests["fingerprint"]
            for name in ("shard", "offset", "n_tokens"):
                records[name][slots] = keys[name].to_numpy()
            levels = np.pad(
                perfect_hash.levels, (0, MAX_LEVELS - len(perfect_hash.levels))
            ).astype(LEVEL_SIZE)
            with _open_atomic_output(folder, _index_name(bucket)) as file:
                file.write(
                    levels.tobytes() + perfect_hash.blocks.tobytes() + records.tobytes()
                )
            yield {"bucket": [bucket], "n_keys": [len(keys)]}

    sizes = dict(
        map_batches(
            _repartition_by_bucket(entries, n_buckets),
            write_buckets,
            "bucket int, n_keys long",
        ).collect()
    )
    return [sizes.get(bucket, 0) for bucket in range(n_buckets)]


def _repartition_by_bucket(keys: DataFrame, n_buckets: int) -> DataFrame:
    digest = F.md5(concat_ws(":", "copy", "doc_id"))
    bucket = conv(substring(digest, 1, 8), 16, 10).cast("long") % n_buckets
    bucketed = keys.withColumns({"digest": unhex(digest), "bucket": bucket})
    return bucketed.repartition(n_buckets, "bucket").sortWithinPartitions("bucket")


def _extract_digests(keys: pa.RecordBatch) -> np.ndarray:
    return flatten(keys["digest"])[0].view(DIGEST)


def _look_up_records(
    perfect_hash: PerfectHash, records: np.ndarray, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the digests that match stored keys, and the matching records."""
    slots = perfect_hash.slots(digests)
    indices = np.flatnonzero(slots >= 0)
    candidates = records[slots[indices]]
    is_match = candidates["fingerprint"] == digests["fingerprint"][indices]
    return indices[is_match], candidates[is_match]


def _read_levels(file: pa.NativeFile) -> list[int]:
    return np.trim_zeros(
        np.frombuffer(file.read(MAX_LEVELS * LEVEL_SIZE.itemsize), LEVEL_SIZE)
    ).tolist()


def _shard_name(shard: int) -> str:
    return f"tokens-{shard:07d}.bin"


def _index_name(bucket: int) -> str:
    return f"index-{bucket:07d}.bin"


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    """Return the file system and path of a file, translating Hadoop's ``file:`` and ``s3a:`` schemes for PyArrow."""
    return FileSystem.from_uri(
        f"{folder.removeprefix('file:').replace('s3a://', 's3://')}/{name}"
    )


def _open_input(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_path(folder, name)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so duplicate or failed task attempts are safe."""
    fs, temp_path = _resolve_path(folder, f".{name}.{uuid4().hex}")
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, _resolve_path(folder, name)[1])
