"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A table that is read more than once, or whose lineage has to be cut, is written there as Parquet.
Unlike a cache it survives the loss of executors, and Spark plans later joins from its real size.
Each application works in a subfolder of its own, which is removed when the application ends.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from corate.sources.files import get_filesystem_and_path, plain_writer

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_folder_lock = Lock()
# Paths and cached row counts of this application's scratch tables.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = f"file:{tempfile.mkdtemp(prefix='corate-')}"
        fs, hadoop_path = get_filesystem_and_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique path in scratch space."""
    with _folder_lock:
        folder = _scope_folder.get() or _application_folder(
            spark, get_checkpoint_folder(spark)
        )
    return f"{folder}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    folder = new_scratch_path(spark, "scope")
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` once and return them as a scratch table."""
    return _store(rows, new_scratch_path(rows.sparkSession))


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _store(job(), path)


def materialize_with_metrics(
    rows: DataFrame, keep: str | None = None, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL aggregates over them in the same pass.

    The optional ``keep`` predicate filters the stored rows, but metrics still cover all input rows.
    """
    observation = Observation()
    aggregates = (F.expr(f"{expr} as {name}") for name, expr in metric_exprs.items())
    observed = rows.observe(
        observation, *aggregates, F.expr(f"count_if({keep or 'true'}) as n_stored")
    )
    table = materialize(observed if keep is None else observed.filter(keep))
    metrics = observation.get
    _row_counts[table] = metrics.pop("n_stored")
    return table, metrics


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    table = counted(rows)
    return table, row_count(table)


def counted(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and cache their count, so ``row_count`` needs no extra pass."""
    return materialize_with_metrics(rows)[0]


def row_count(table: DataFrame) -> int:
    """Return the row count of a materialized table, computing it at most once."""
    if table not in _row_counts:
        _row_counts[table] = table.count()
    return _row_counts[table]


def project_columns(table: DataFrame, *expressions: str) -> DataFrame:
    """Select ``expressions`` from a materialized table, propagating its cached ``row_count``."""
    projected = table.selectExpr(*expressions)
    _row_counts[projected] = row_count(table)
    return projected


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if path := _paths.pop(table, None):
            fs, hadoop_path = get_filesystem_and_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


def _store(rows: DataFrame, path: str) -> DataFrame:
    plain_writer(rows).parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _paths[table] = path
    return table


@cache
def _application_folder(spark: SparkSession, shared: str) -> str:
    folder = f"{shared}/corate-{uuid4().hex}"
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
