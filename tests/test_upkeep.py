"""Tests that stored tables stay correct when batches are split, replayed or interrupted."""

from pathlib import Path

import pytest

from corate import Recommender
from corate.plans import loads, matrix_store, rating_store, serving
from corate.queries import upkeep
from corate.sources.quarantine import MalformedLineError
from corate.sources.store import Store
from tests.comparison import assert_matches_sql
from tests.samples import (
    create_df,
    make_line_table,
    make_edge_case_changes,
    make_edge_case_ratings,
    collect_sorted,
)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the store to simulate a new job run."""
    return lambda: Store(spark, str(tmp_path))


def assert_store_matches_model(store: Store, rows: list[tuple]) -> None:
    model = Recommender.fit(create_df(store.spark, rows, "ratings"))
    assert collect_sorted(store.read(matrix_store.MATRIX)) == collect_sorted(
        model.matrix
    )
    assert collect_sorted(store.read(matrix_store.TOTALS)) == collect_sorted(
        model.divisors()
    )


def test_incremental_updates_match_full_rebuild(spark, reopen):
    rows = make_edge_case_ratings()
    first_batch, second_batch, third_batch = (
        create_df(spark, rows[part::3], "ratings") for part in range(3)
    )
    for _ in range(2):
        matrix_store.start(reopen(), first_batch)
        matrix_store.add_ratings(reopen(), second_batch, "second")
    matrix_store.add_ratings(reopen(), third_batch, "third")
    assert_store_matches_model(reopen(), rows)


def test_single_user_batch_reads_only_affected_buckets(spark, reopen, monkeypatch):
    rows = [(user, user, 4.0, None) for user in range(40)]
    matrix_store.start(reopen(), create_df(spark, rows, "ratings"))
    original_read, buckets_read = Store.read, {}

    def read_spy(store, table, **kwargs):
        df = original_read(store, table, **kwargs)
        buckets_read[table.name] = len(
            {Path(file).parent.name for file in df.inputFiles()}
        )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Store, "read", read_spy)
        matrix_store.add_ratings(
            reopen(), create_df(spark, rows[:1], "ratings"), "again"
        )
    assert buckets_read == {"ratings": 1, "matrix": 1, "totals": 1}
    assert len(reopen().live_folders(matrix_store.MATRIX)) == 4
    assert_store_matches_model(reopen(), rows + rows[:1])


def test_erase_users_removes_their_rows_from_disk(spark, reopen, tmp_path):
    rows, store = make_edge_case_ratings(), reopen()
    users_to_erase = create_df(spark, [(2,), (2,), (400,)], "user_id bigint")
    matrix_store.start(store, create_df(spark, rows, "ratings"))
    assert matrix_store.erase_users(store, users_to_erase) == []

    assert_store_matches_model(
        reopen(), [row for row in rows if row[0] not in (2, 400)]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/batches/*/ratings.*")
        .filter("user_id in (2, 400)")
        .isEmpty()
    )
    files_before_rerun = set(tmp_path.rglob("*"))
    matrix_store.erase_users(reopen(), users_to_erase)
    assert set(tmp_path.rglob("*")) == files_before_rerun


def test_erase_users_reports_stale_copies_from_earlier_runs_without_deleting_them(
    spark, reopen, tmp_path, caplog
):
    ratings = create_df(spark, [(1, 1, 1.0, None), (2, 1, 1.0, None)], "ratings")
    matrix_store.start(reopen(), ratings)
    with pytest.raises(OSError), reopen().batch() as failed_batch:
        failed_batch.append(matrix_store.RATINGS, ratings)
        raise OSError
    stale_paths = matrix_store.erase_users(
        reopen(), create_df(spark, [(2,)], "user_id bigint")
    )
    assert [
        collect_sorted(spark.read.parquet(path), "user_id") for path in stale_paths
    ] == [[(1,), (2,)]] * 2
    assert collect_sorted(reopen().read(matrix_store.RATINGS), "user_id") == [(1,)]
    (report,) = tmp_path.glob("still_to_delete/[!.]*.txt")
    assert report.read_text().splitlines() == stale_paths and report.name in caplog.text


def test_change_feed_merge_is_incremental_and_idempotent(spark, reopen, odd_dir):
    changes = make_edge_case_changes()
    rating_store.start(reopen(), create_df(spark, make_edge_case_ratings(), "ratings"))
    for part in range(3):
        rating_store.merge_change_feed(
            reopen(), create_df(spark, changes[part::3], "rating_changes")
        )
    assert rating_store.merge_change_feed(
        reopen(), create_df(spark, changes, "rating_changes")
    ).isEmpty()

    assert_matches_sql(
        rating_store.read_active_ratings(reopen()),
        upkeep.MERGE_RATING_CHANGES_SQL,
        odd_dir,
    )
    invalid_changes = collect_sorted(
        reopen().read(rating_store.INVALID_CHANGES), "change_id", "problem"
    )
    assert len(invalid_changes) == len(set(invalid_changes))
    assert {reason for _, reason in invalid_changes} == {
        "no_item",
        "bad_rating",
        "unknown_op",
    }


def test_refresh_lists_writes_only_changed_rows(spark, reopen):
    old_lists = create_df(
        spark, [(1, 10, 1), (1, 20, 2), (2, 10, 1)], serving.RANKED_LISTS.schema
    )
    new_lists = create_df(
        spark, [(1, 20, 1), (1, 30, 2), (2, 10, 1)], serving.RANKED_LISTS.schema
    )
    serving.store_lists(reopen(), old_lists)
    assert collect_sorted(serving.refresh_lists(reopen(), new_lists)) == [
        (1, 10, 1, None, "dropped"),
        (1, 20, 2, 1, "moved"),
        (1, 30, None, 2, "added"),
    ]
    assert collect_sorted(reopen().read(serving.RANKED_LISTS)) == collect_sorted(
        new_lists
    )
    assert serving.refresh_lists(reopen(), new_lists).isEmpty()


def test_upsert_titles_is_order_independent_and_idempotent(spark, reopen):
    lines = create_df(
        spark,
        make_line_table(["1,Old", "2,Kept", "1,", "1,Newer", "1,Newest", "2, "]),
        "title_lines",
    )
    for file_name in ("a.txt", "b.txt"):
        loads.upsert_titles(lines.filter(lines.file_name == file_name), reopen())
    catalog = loads.upsert_titles(lines, reopen())
    assert collect_sorted(catalog) == [
        (1, "Newest", 13, "a.txt"),
        (2, "Kept", 4, "b.txt"),
    ]
    assert collect_sorted(reopen().read(loads.REJECTED_TITLES), "line") == [
        ("1,",),
        ("2, ",),
    ]


def test_upsert_titles_writes_one_batch_per_file(spark, reopen, tmp_path):
    lines = create_df(
        spark, [(n, f"{n}.txt", f"1,Cut {n}") for n in range(13)], "title_lines"
    )
    assert collect_sorted(loads.upsert_titles(lines, reopen())) == [
        (1, "Cut 12", 12, "12.txt")
    ]
    assert len(list(tmp_path.glob("batches/*/catalog.changes"))) == 13


def test_upsert_titles_does_not_reread_catalog_per_file(spark, reopen, monkeypatch):
    store, tables_read = reopen(), []
    original_read = store.read
    monkeypatch.setattr(
        store,
        "read",
        lambda table, **kwargs: tables_read.append(table)
        or original_read(table, **kwargs),
    )
    lines = create_df(
        spark, [(n * 3 % 4, f"{n}.txt", f"1,Cut {n}") for n in range(4)], "title_lines"
    )
    assert collect_sorted(loads.upsert_titles(lines, store)) == [
        (1, "Cut 1", 3, "1.txt")
    ]
    assert tables_read == [loads.CATALOG] * 2


def test_strict_load_writes_nothing_on_malformed_input(spark, tmp_path):
    # The second line is intentionally malformed.
    lines = create_df(spark, make_line_table(["1,2,3", "1,two,3"]), "rating_lines")
    with pytest.raises(MalformedLineError, match="bad_item in a.txt: '1,two,3'"):
        loads.load_ratings(lines, f"{tmp_path}/ratings")
    assert not list(tmp_path.iterdir())
