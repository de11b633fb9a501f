"""Parquet tables updated atomically in named batches.

Each batch writes only its changes to a new folder::

    <store>/batches/<number>_<attempt>_<batch name>/<table>.full       full table snapshot
                                                   /<table>.changes    appended or merged rows
                                                   /<table>.since-<n>  compacted parts from batch n onward
                                                   /_COMMITTED

Each such *part* has a subfolder for every bucket in which it has rows. A batch reads only the
buckets of the affected keys, and compacts only those that have accumulated too many parts.

The commit marker is written last, and folders without it are ignored. As a result, readers never
see a partial batch, an interrupted batch leaves the previous state readable, and a replayed batch
is detected by its name. A store supports one writer at a time.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from corate.sources import files
from corate.sources.buckets import BUCKET, BucketSpec

# Compact a bucket once it exceeds this many parts, to limit read amplification.
MERGES_PER_REWRITE = 16

_MARKER = "_COMMITTED"
_LAYOUT = "_BUCKETS-"
_ALIVE = "_deleted is not true"


@dataclass(frozen=True)
class Table:
    """A table definition. Tables with ``keys`` support merges; tables without them support appends.

    Rows are bucketed by ``bucket_by``, which defaults to the first column. The keys must
    functionally determine that column.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    bucket_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names


class Store:
    """A view of the batches committed under ``path`` when opened, plus this instance's commits.

    The bucket count is fixed at creation to ``n_buckets``, which defaults to one per cluster core.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self.spark = spark
        self.path = path = files.qualify_path(spark, path)
        entries = files.glob(spark, f"{path}/batches/*/*")
        committed = {dirname(entry) for entry in entries if basename(entry) == _MARKER}
        self._batches = {
            basename(folder).split("_", 2)[2]: _number(folder) for folder in committed
        }
        self._parts: dict[str, list[int]] = {
            entry: [] for entry in entries if dirname(entry) in committed
        }
        for folder in files.glob(spark, f"{path}/batches/*/*/{BUCKET}=*"):
            self._parts.get(dirname(folder), []).append(_bucket(folder))
        self._abandoned = [
            entry for entry in entries if dirname(entry) not in committed
        ]
        self._own_parts: set[str] = set()
        bucket_counts = [
            int(part.rpartition("-")[2])
            for part in self._parts
            if _LAYOUT in basename(part)
        ]
        if committed and not bucket_counts:
            raise ValueError(
                f"{path} was written without buckets; load its data into a new store"
            )
        self.n_buckets = (
            bucket_counts[0]
            if bucket_counts
            else n_buckets or spark.sparkContext.defaultParallelism
        )

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return batch_name in self._batches

    def buckets(self, table: Table) -> BucketSpec:
        """Return the table's bucketing spec."""
        return BucketSpec(table.bucket_by or table.columns[0], self.n_buckets)

    def read(
        self, table: Table, as_of: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest table snapshot, or the one at batch ``as_of``, isolated from later batches.

        If the materialized DataFrame ``near`` is given, read only the buckets its rows hash to.
        """
        bucket_folders = self.live_folders(table, as_of)
        bucket_ids = (
            self.buckets(table).of(near)
            if bucket_folders and near is not None
            else bucket_folders
        )
        return _merge_bucket_deltas(
            self.spark,
            table,
            [bucket_folders[b] for b in bucket_ids if b in bucket_folders],
        )

    def live_folders(
        self, table: Table, as_of: str | None = None
    ) -> dict[int, list[str]]:
        """Map each bucket ID to its active data folders, oldest first."""
        max_batch = len(self._batches) if as_of is None else self._batches[as_of]
        bucket_folders: dict[int, list[str]] = defaultdict(list)
        for part in _filter_table_parts(self._parts, table):
            if _number(dirname(part)) > max_batch:
                break
            if part.endswith(".full"):
                bucket_folders.clear()
            for bucket in self._parts[part]:
                older_folders = [
                    f
                    for f in bucket_folders[bucket]
                    if _get_batch_number(f) < _get_first_batch_number(part)
                ]
                bucket_folders[bucket] = [*older_folders, f"{part}/{BUCKET}={bucket}"]
        return dict(bucket_folders)

    @contextmanager
    def batch(self, name: str | None = None) -> Iterator["Batch"]:
        """Open a batch and commit it if the block exits without an error.

        Idempotent writes can omit ``name``.
        """
        name = name or uuid4().hex
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(
                f"a batch name may hold letters, digits, '_', '.' and '-': {name!r}"
            )
        if self.has(name):
            raise ValueError(f"batch {name!r} is already in {self.path}")
        batch_number = len(self._batches)
        prefix = f"{self.path}/batches/{batch_number:010d}"
        batch = Batch(self, f"{prefix}_{uuid4().hex[:8]}_{name}", batch_number)
        yield batch
        if files.glob(self.spark, f"{prefix}_*/{_MARKER}"):
            raise RuntimeError(
                f"another writer changed {self.path}; open it again and retry"
            )
        if not batch_number:
            files.make_folder(self.spark, f"{batch.folder}/{_LAYOUT}{self.n_buckets}")
        files.touch(self.spark, f"{batch.folder}/{_MARKER}")
        self._batches[name] = batch_number
        self._parts |= batch.parts
        self._own_parts.update(batch.parts)

    def purge(self, table: Table) -> list[str]:
        """Delete the table's superseded parts that were written by this instance.

        Return the superseded and uncommitted parts left by earlier runs. The current snapshot
        does not reference them, and deleting them is left to the data owner.
        """
        parts = _filter_table_parts(self._parts, table)
        active_parts = {
            dirname(folder)
            for folders in self.live_folders(table).values()
            for folder in folders
        }
        # Retain the latest full snapshot even if empty, since it tells readers to ignore earlier parts.
        active_parts.update([part for part in parts if part.endswith(".full")][-1:])
        superseded = set(parts) - active_parts
        for part in superseded & self._own_parts:
            fs, hadoop_path = files.get_filesystem_and_path(self.spark, part)
            fs.delete(hadoop_path, True)
            del self._parts[part]
        return sorted(superseded - self._own_parts) + _filter_table_parts(
            self._abandoned, table
        )


class Batch:
    """An atomic set of writes, at most one per table. Each write returns the written rows."""

    def __init__(self, store: Store, folder: str, batch_number: int):
        self.store = store
        self.folder = folder
        self.parts: dict[str, list[int]] = {}
        self._number = batch_number

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``."""
        return self._write(table, "full", rows.select(*table.columns))

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table without keys."""
        return self._change(table, rows.select(*table.columns))

    def merge(
        self, table: Table, rows: DataFrame, delete: Column | None = None
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and delete the keys where ``delete`` is true."""
        is_deleted = lit(False) if delete is None else delete
        version = lit(self._number).alias("_batch")
        return self._change(
            table, rows.select(*table.columns, is_deleted.alias("_deleted"), version)
        )

    def _change(self, table: Table, rows: DataFrame) -> DataFrame:
        written_rows = self._write(table, "changes", rows)
        bucket_folders = self.store.live_folders(table)
        part = f"{self.folder}/{table.name}.changes"
        changed_buckets = (
            [*bucket_folders.get(b, []), f"{part}/{BUCKET}={b}"]
            for b in self.parts[part]
        )
        if buckets_to_compact := [
            folders for folders in changed_buckets if len(folders) > MERGES_PER_REWRITE
        ]:
            self._compact(table, buckets_to_compact)
        return written_rows

    def _compact(self, table: Table, buckets: list[list[str]]) -> None:
        """Compact at least the newer half of each bucket's parts.

        Older parts are included while they are no larger than all newer parts combined, so a
        large old part is rewritten only after an equal volume of changes has accumulated.
        """
        spark, batch_sizes = self.store.spark, Counter()
        folders = [folder for bucket in buckets for folder in bucket]
        for folder in folders:
            batch_sizes[_get_batch_number(folder)] += files.size(spark, folder)
        start_batch = min(
            _get_batch_number(bucket[(len(bucket) - 1) // 2]) for bucket in buckets
        )
        for older_batch in sorted(
            (number for number in batch_sizes if number < start_batch), reverse=True
        ):
            if batch_sizes[older_batch] > sum(
                size for number, size in batch_sizes.items() if number > older_batch
            ):
                break
            start_batch = older_batch
        while (
            min_covered_batch := min(
                _get_first_batch_number(dirname(f))
                for f in folders
                if _get_batch_number(f) >= start_batch
            )
        ) < start_batch:
            start_batch = min_covered_batch
        rows = _scan(
            spark,
            table,
            [folder for folder in folders if _get_batch_number(folder) >= start_batch],
        )
        if table.keys:
            # Retain tombstones as long as an older part may still contain the deleted row.
            rows = _get_latest_records(rows, table).filter(
                _ALIVE if start_batch <= min(batch_sizes) else "true"
            )
        self._write(
            table,
            f"since-{start_batch}",
            rows,
            [_bucket(bucket[0]) for bucket in buckets],
        )

    def _write(
        self,
        table: Table,
        kind: str,
        rows: DataFrame,
        required_buckets: Iterable[int] = (),
    ) -> DataFrame:
        spark = self.store.spark
        part = f"{self.folder}/{table.name}.{kind}"
        written_rows = self.store.buckets(table).write(rows, part)
        for bucket in required_buckets:
            files.make_folder(spark, f"{part}/{BUCKET}={bucket}")
        self.parts[part] = [
            _bucket(folder) for folder in files.glob(spark, f"{part}/{BUCKET}=*")
        ]
        return written_rows.select(*table.columns)


def _filter_table_parts(parts: Iterable[str], table: Table) -> list[str]:
    return [part for part in parts if basename(part).rpartition(".")[0] == table.name]


def _number(batch_folder: str) -> int:
    return int(basename(batch_folder).partition("_")[0])


def _get_batch_number(bucket_folder: str) -> int:
    return _number(dirname(dirname(bucket_folder)))


def _get_first_batch_number(part: str) -> int:
    """Return the number of the earliest batch covered by ``part``."""
    return int(part.rpartition(".")[2].partition("-")[2] or _number(dirname(part)))


def _bucket(bucket_folder: str) -> int:
    return int(bucket_folder.rpartition("=")[2])


def _scan(spark: SparkSession, table: Table, folders: list[str]) -> DataFrame:
    versioned_schema = f"{table.schema}, _deleted boolean, _batch int"
    rows = spark.read.schema(versioned_schema if table.keys else table.schema).parquet(
        *folders
    )
    return rows if folders else rows.limit(0)


def _get_latest_records(rows: DataFrame, table: Table) -> DataFrame:
    last_batch = F.max("_batch").over(Window.partitionBy(*table.keys))
    return rows.withColumn("_last", last_batch).filter("_batch <=> _last").drop("_last")


def _merge_bucket_deltas(
    spark: SparkSession, table: Table, buckets: list[list[str]]
) -> DataFrame:
    """Merge each bucket's deltas into its base (first) folder, which is the largest and is not shuffled."""
    base_folders = [bucket[0] for bucket in buckets]
    delta_folders = [f for bucket in buckets for f in bucket[1:]]
    if not table.keys:
        return _scan(spark, table, base_folders + delta_folders)
    rows = _scan(spark, table, base_folders)
    if delta_folders:
        changes = _scan(spark, table, delta_folders)
        latest_changes = (
            _get_latest_records(changes, table)
            if any(len(bucket) > 2 for bucket in buckets)
            else changes
        )
        rows = latest_changes.unionByName(
            rows.join(changes, list(table.keys), "left_anti")
        )
    return rows.filter(_ALIVE).select(*table.columns)
