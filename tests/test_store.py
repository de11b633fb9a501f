"""Tests for atomic batches, merges and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from corate.sources import scratch
from corate.sources import store as store_module
from corate.sources.store import Store, Table
from tests.samples import create_df, collect_sorted

COUNTS = Table("counts", "key bigint, n bigint", ("key",))
LOG = Table("log", "key bigint, n bigint")


def merge(store: Store, rows: list[tuple], batch_name: str | None = None) -> None:
    with store.batch(batch_name) as batch:
        batch.merge(
            COUNTS, create_df(store.spark, rows, COUNTS.schema), delete=col("n") == 0
        )


def test_merges_insert_update_and_delete_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGES_PER_REWRITE", 3)
    expected = {}
    for rows in [
        [(1, 1), (2, 2)],
        [(1, 5), (3, 0)],
        [(2, 0)],
        [(4, 4)],
        [(2, 7), (1, 0)],
        [],
        [(4, 1)],
    ]:
        merge(Store(spark, str(tmp_path)), rows)
        expected |= dict(rows)
        store = Store(spark, str(tmp_path))
        assert collect_sorted(store.read(COUNTS)) == sorted(
            row for row in expected.items() if row[1]
        )
        assert all(len(folders) <= 3 for folders in store.live_folders(COUNTS).values())


def test_small_merges_keep_tombstones_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGES_PER_REWRITE", 2)
    store = Store(spark, str(tmp_path), n_buckets=1)
    merge(store, [(key, 1) for key in range(5000)])
    ((base_folder,),) = store.live_folders(COUNTS).values()
    for key in range(3):
        merge(store, [(key, 0)])
    reopened = Store(spark, str(tmp_path))
    assert reopened.n_buckets == 1 and reopened.live_folders(COUNTS)[0][:-1] == [
        base_folder
    ]
    assert collect_sorted(reopened.read(COUNTS)) == [(key, 1) for key in range(3, 5000)]


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGES_PER_REWRITE", 2)
    store = Store(spark, str(tmp_path))
    for day in range(5):
        with store.batch() as batch:
            batch.append(LOG, create_df(spark, [(1, 7), (day, day)], LOG.schema))
    store.purge(LOG)
    store = Store(spark, str(tmp_path))
    assert collect_sorted(store.read(LOG)) == sorted(
        [(1, 7)] * 5 + [(day, day) for day in range(5)]
    )
    assert all(len(folders) <= 2 for folders in store.live_folders(LOG).values())


def test_failed_batch_leaves_tables_unchanged_and_can_be_retried(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    merge(store, [(1, 1)])
    updates = create_df(spark, [(1, 9)], COUNTS.schema)
    with pytest.raises(OSError), store.batch("second") as batch:
        batch.replace(COUNTS, updates)
        batch.append(LOG, updates)
        raise OSError
    store = Store(spark, str(tmp_path))
    assert (collect_sorted(store.read(COUNTS)), collect_sorted(store.read(LOG))) == (
        [(1, 1)],
        [],
    )
    merge(store, [(1, 2)], "second")
    assert collect_sorted(Store(spark, str(tmp_path)).read(COUNTS)) == [(1, 2)]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    merge(store, [(1, 1)], "first_day")
    snapshot = store.read(COUNTS)
    with store.batch() as batch:
        batch.replace(COUNTS, create_df(spark, [(2, 2)], COUNTS.schema))
    assert (
        collect_sorted(snapshot)
        == collect_sorted(store.read(COUNTS, as_of="first_day"))
        == [(1, 1)]
    )
    assert collect_sorted(store.read(COUNTS)) == [(2, 2)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    merge(first_writer, [(1, 1)])
    with pytest.raises(RuntimeError, match="another writer"):
        merge(second_writer, [(1, 2)])


@pytest.mark.parametrize("name", ["taken", "../up", "a*"])
def test_duplicate_or_invalid_batch_names_are_rejected(spark, tmp_path, name):
    store = Store(spark, str(tmp_path))
    merge(store, [], "taken")
    with pytest.raises(ValueError):
        merge(store, [], name)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_file = get_first_file(scratch.materialize(spark.range(3)))
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    scratch_df = scratch.materialize(input_df)
    scratch_file, *_ = scratch_df.inputFiles()
    scratch.release(input_df, scratch_df)
    assert input_df.count() == 3 and not Path(urlparse(scratch_file).path).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_defaults_to_temporary_checkpoint_dir(spark):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert [scratch.get_checkpoint_folder(session)] == checkpoint_dirs
    assert Path(urlparse(checkpoint_dirs[0]).path).is_dir()
