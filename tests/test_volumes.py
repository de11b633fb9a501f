"""Tests that the recommender's shuffle volume scales with table size, not task count."""

from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from corate import Recommender, recommend
from corate.operators import matrix, runs, skew
from corate.operators.pairs import tiled_pairs
from corate.operators.ratings import (
    distinct_ratings,
    collapse_to_interactions,
    interactions,
)
from corate.operators.scoring import score_steps
from corate.plans.chain import results_stage, run_chain
from corate.sources import scratch, text
from tests.samples import csv_lines, create_df, read_text, collect_sorted, write_text

N_CIRCLES, CIRCLE_SIZE = 30, 6


@pytest.fixture
def many_tasks(monkeypatch, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "BROADCAST_VALUES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)


def test_identical_histories_are_paired_in_same_partition(
    spark, many_tasks, monkeypatch
):
    clusters = [
        range(cluster * CIRCLE_SIZE, (cluster + 1) * CIRCLE_SIZE)
        for cluster in range(N_CIRCLES)
    ]
    rows = [
        (user, item, 3.0)
        for user in range(8 * N_CIRCLES)
        for item in clusters[user % N_CIRCLES]
    ]
    partial_cell_counts = []

    def tiled_pairs_spy(*args, **kwargs):
        pairs = tiled_pairs(*args, **kwargs)
        partial_cell_counts.append(
            len(
                set(
                    pairs.select(
                        spark_partition_id(), "a.item_id", "b.item_id"
                    ).collect()
                )
            )
        )
        return pairs

    monkeypatch.setattr(matrix, "tiled_pairs", tiled_pairs_spy)
    cells = collect_sorted(matrix.cooccurrence(interactions(create_df(spark, rows))))
    assert cells == [
        (a, b, 8) for cluster in clusters for a in cluster for b in cluster
    ]
    assert partial_cell_counts[0] < 1.5 * len(cells)


@pytest.fixture(scope="module")
def circle_ratings() -> list[tuple]:
    """Return ratings for disjoint movie clusters, with one user per movie pair in each cluster."""
    clusters = (
        range(cluster, N_CIRCLES * CIRCLE_SIZE, N_CIRCLES)
        for cluster in range(N_CIRCLES)
    )
    histories = (pair for cluster in clusters for pair in combinations(cluster, 2))
    return [
        (user, item, 1.0 + (user + item) % 5)
        for user, items in enumerate(histories)
        for item in items
    ]


def test_colocating_similar_users_limits_matrix_row_replication(
    spark, circle_ratings, many_tasks
):
    entries = Recommender.fit(create_df(spark, circle_ratings)).load.entries
    assert (
        entries.select("task", "item_id").distinct().count()
        < 1.2 * N_CIRCLES * CIRCLE_SIZE
    )
    assert collect_sorted(entries.groupBy("task").count()) == [
        (0, 300),
        (1, 300),
        (2, 300),
    ]


@pytest.fixture(scope="module")
def circle_files(circle_ratings, tmp_path_factory) -> tuple[str, str, str]:
    folder = tmp_path_factory.mktemp("circles")
    ratings = write_text(folder / "ratings.txt", csv_lines(circle_ratings))
    return (
        ratings,
        ratings,
        write_text(
            folder / "titles.txt", [f"{item},Movie {item}" for item in range(150)]
        ),
    )


@pytest.fixture
def sorted_rows(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame sorted for text output."""
    original, counts = text.order_by_key, []
    monkeypatch.setattr(
        text,
        "order_by_key",
        lambda df, *keys: counts.append(df.count()) or original(df, *keys),
    )
    return counts


def test_long_and_striped_lists_are_written_in_order(
    spark, many_tasks, monkeypatch, tmp_path
):
    monkeypatch.setattr(runs, "RUN_LENGTH", 7)
    rows = [(1, item, 3.0) for item in range(50)] + [(2, 9, 4.0)]
    ratings = write_text(tmp_path / "ratings.txt", csv_lines(rows))
    titles = write_text(
        tmp_path / "titles.txt", [f"{item},{item}" for item in range(50)]
    )
    run = run_chain(
        spark, ratings, ratings, titles, f"{tmp_path}/stages", f"{tmp_path}/results"
    )
    keys = {
        stage: [line.partition(":")[0] for line in read_text(folder)]
        for stage, folder in run.folders.items()
    }
    assert keys["scores"] == [
        f"{user}\t{item}" for user in (1, 2) for item in range(50)
    ]
    assert keys["results"] == [f"2\t{item}" for item in range(50) if item != 9]


def test_row_packing_parallelism_accounts_for_replication(
    spark, many_tasks, monkeypatch
):
    profiles = distinct_ratings(
        create_df(
            spark, [(user, item, 3.0) for user in range(300) for item in range(10)]
        )
    )
    cells = scratch.materialize(matrix.cooccurrence(collapse_to_interactions(profiles)))
    original_spread, work_by_keys = skew.spread, {}

    def spread_spy(df, *keys, work):
        work_by_keys[keys] = work
        return original_spread(df, *keys, work=work)

    monkeypatch.setattr(skew, "spread", spread_spy)
    steps = score_steps(profiles, cells).groupBy("step", "running_score").count()
    assert collect_sorted(steps) == [
        (step, step * 30 / 100, 3000) for step in range(1, 11)
    ]
    assert work_by_keys["item_id", "piece"] == 3 * cells.count()
