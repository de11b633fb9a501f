"""Utilities for running NumPy and Arrow code on a partition's record batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, Any]

# Soft size limit for batches sent to Python workers. A batch includes the row that reaches the limit.
BATCH_BYTES = 2 << 20


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library to the ``PYTHONPATH`` of local workers. Remote workers need ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already configures it.

    Each batch is copied off-heap several times, in both the executor and its Python worker, and both
    retain much of that memory. By default, a batch of long texts takes tens of megabytes.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def configure_workers(spark: SparkSession) -> None:
    """Set the Python workers' import path and batch size, and default to the system allocator.

    Arrow's own allocator retains freed memory that NumPy cannot reuse, even after ``release_memory``.
    Use the same configuration for all steps, because an executor keeps separate workers per environment.
    """
    add_library_to_worker_path(spark)
    limit_arrow_batch_size(spark)
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks and count towards executor memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column names to lists or arrays."""
    configure_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate batches to at least ``min_rows`` rows each. The last may be smaller but is never empty."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def align_batches_to_groups(
    batches: Batches, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch so consecutive rows with equal numeric ``keys`` stay together. Each group must fit in memory."""
    last_group = None
    for batch in filter(len, batches):
        batch = batch if last_group is None else pa.concat_batches([last_group, batch])
        start = _group_starts(batch, keys)[-1]
        if start:
            yield batch[:start]
        last_group = batch[start:]
    if last_group is not None:
        yield last_group


def iter_groups(batches: Batches, keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal numeric ``keys``. Each must fit in memory."""
    for batch in align_batches_to_groups(batches, keys):
        yield from (
            batch[start:end]
            for start, end in pairwise([*_group_starts(batch, keys), len(batch)])
        )


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of arrays."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def top_k_per_row(
    scores: np.ndarray, mask: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of the top ``counts[i]`` scores in each row ``i``.

    Only entries where ``mask`` is true are considered. Ties go to the lower column index.
    """
    rows, columns = np.nonzero(mask)
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_indices = np.lexsort((-scores[rows, columns], rows))[rank < counts[rows]]
    return rows[top_indices], columns[top_indices]


def _group_starts(batch: pa.RecordBatch, keys: list[str]) -> list[int]:
    values = np.column_stack([batch[key].to_numpy() for key in keys])
    return [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()]
