"""Tests that jobs avoid redundant scans and recomputation without changing their results."""

import pytest

from corate.operators import skew
from corate.operators.product import Workload
from corate.sources import scratch, text
from tests.samples import (
    LARGEST_ID,
    RATINGS,
    SMALLEST_ID,
    create_df,
    read_text,
    collect_sorted,
)
from tests.test_recommender import CELL_SCHEMA, CELLS
from tests.test_scale import max_partition_fraction, get_executed_plan

RUN_SCHEMA = (
    "user_id bigint, item_id array<bigint>, title array<string>, score array<double>"
)


@pytest.fixture
def ordered(monkeypatch) -> list:
    """Capture the sorted DataFrame of lines passed to each text write."""
    original_writer = text.marking_writer
    written_dfs = []
    monkeypatch.setattr(
        text, "marking_writer", lambda df: written_dfs.append(df) or original_writer(df)
    )
    return written_dfs


@pytest.mark.parametrize("n_ranges", [1, 4])
def test_runs_are_sorted_without_range_partition_sampling(
    spark, tmp_path, settings, ordered, n_ranges
):
    settings("spark.sql.shuffle.partitions", n_ranges)
    users = [SMALLEST_ID, *range(-100, 100), LARGEST_ID - 1, LARGEST_ID]
    chunks = ([10], ["B"], [0.5]), ([8, 9], ["A", None], [1.0, 2.0])
    runs = [(user, *chunk) for user in reversed(users) for chunk in chunks]
    text.write_recommendations(
        spark.createDataFrame(runs, RUN_SCHEMA), f"{tmp_path}/out"
    )
    entries = ("A:1.0", "null:2.0", "B:0.5")
    assert read_text(tmp_path / "out") == [
        f"{user}\t{entry}" for user in users for entry in entries
    ]
    assert (
        "rangepartitioning" not in get_executed_plan(ordered[0])
        and max_partition_fraction(ordered[0]) < 1.1 / n_ranges
    )


def test_hot_user_runs_are_sorted_across_partitions(spark, tmp_path, settings, ordered):
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    runs = [(max(item, 400), [item], ["A"], [1.0]) for item in range(2000)]
    text.write_scores(spark.createDataFrame(runs, RUN_SCHEMA), f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == [
        f"{user}\t{item}:1.0" for user, (item,), *_ in runs
    ]
    assert max_partition_fraction(ordered[0]) < 0.1


def test_empty_input_writes_empty_output(spark, tmp_path):
    text.write_scores(spark.createDataFrame([], RUN_SCHEMA), f"{tmp_path}/out")
    assert (tmp_path / "out" / "_SUCCESS").exists() and not read_text(tmp_path / "out")


def test_null_user_id_sorts_first(spark, tmp_path):
    runs = [(user, [1], ["A"], [1.0]) for user in (*range(100), None)]
    text.write_scores(spark.createDataFrame(runs, RUN_SCHEMA), f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == [
        "",
        *(f"{user}\t1:1.0" for user in range(100)),
    ]


def test_workload_measure_scans_each_table_once(spark, monkeypatch):
    rows = [
        *RATINGS,
        (1, 10, 5.0),
        (1, None, 1.0),
        *((7, item, 2.0) for item in range(100, 120)),
    ]
    profiles = scratch.materialize(create_df(spark, [*rows, (None, 10, 1.0)]))
    matrix = scratch.materialize(create_df(spark, CELLS, CELL_SCHEMA))
    original_store, plans = scratch._store, []
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, path: plans.append(get_executed_plan(df))
        or original_store(df, path),
    )
    monkeypatch.setattr(skew, "BROADCAST_VALUES", 0)
    workload = Workload.measure(profiles, matrix)
    assert [plan.count("FileScan") for plan in plans] == [2]
    # Most of user 7's 21 movies have no matrix row.
    assert workload.owners.longest >= 21
    assert collect_sorted(workload.entries, *profiles.columns) == collect_sorted(
        create_df(spark, rows)
    )
