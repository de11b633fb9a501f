"""Tests that streaming results match batch results despite out-of-order files and job failures."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from corate import cli
from corate.queries import streams
from corate.sources import files
from corate.sources.store import Store
from corate.sources.tables import SCHEMAS, stream_table
from corate.streaming import ingest, trending
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.samples import (
    create_arrow_table,
    make_timestamp,
    make_edge_case_tables,
    collect_sorted,
    write_text,
)

STREAMED_TABLES = ("rating_lines", "rating_changes", "watch_log")


def write_stream_file(data_dir, table_name: str, part: int, rows: list[tuple]) -> None:
    path = data_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, SCHEMAS[table_name]), path)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_ingest_rating_files,
        streams.stream_user_histories,
        streams.stream_cooccurrence,
        streams.stream_recommendations,
        streams.stream_trending_items,
        streams.stream_verified_ratings,
    ],
)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, query
):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    for table_name in STREAMED_TABLES:
        random.Random(5).shuffle(tables[table_name])
    write_stream_file(data_dir, "ratings", 0, tables["ratings"])
    commit = files.touch

    def fail_before_commit(spark, path):
        raise OSError("power cut")

    def fail_after_commit(spark, path):
        commit(spark, path)
        raise OSError("power cut")

    for part, failing_commit in enumerate([fail_after_commit, fail_before_commit]):
        for table_name in STREAMED_TABLES:
            write_stream_file(data_dir, table_name, part, tables[table_name][part::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(files, "touch", failing_commit)
            query(spark, str(data_dir), f"{tmp_path}/out")
    for table_name in STREAMED_TABLES:
        write_stream_file(data_dir, table_name, 2, tables[table_name][2::3])

    assert_matches_sql(
        query(spark, str(data_dir), f"{tmp_path}/out"),
        get_reference_sql(query),
        str(data_dir),
    )
    assert len(list(tmp_path.glob("out/store/batches/*/_COMMITTED"))) == 3


def test_text_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    command = ["ingest", f"{tmp_path}/inbox", f"{tmp_path}/store"]
    # The last line of the first file is intentionally malformed.
    write_text(tmp_path / "inbox" / "monday.txt", ["1,10,4", "1,10,4", "1,10"])
    cli.main(command)
    late_file = write_text(tmp_path / "inbox" / "tuesday.txt", ["2,10,0.5"])
    os.utime(late_file, (0, 0))
    cli.main(command)
    assert collect_sorted(
        ingest.build_file_report(Store(spark, f"{tmp_path}/store"))
    ) == [
        ("monday.txt", 2, 1, 1, 8.0),
        ("tuesday.txt", 1, 0, 1, 0.5),
    ]


def test_trending_items_include_late_events_without_spark_state_store(spark, tmp_path):
    def make_put_event(change_id: int, hours: int) -> tuple:
        return (
            change_id,
            1,
            10,
            "put",
            float(change_id),
            make_timestamp(hours),
            make_timestamp(hours),
        )

    for part, rows in enumerate(
        [
            [make_put_event(1, 0), make_put_event(2, 9000)],
            [make_put_event(1, 0), make_put_event(3, 160), make_put_event(4, 0)],
        ]
    ):
        write_stream_file(tmp_path, "rating_changes", part, rows)
        store = Store(spark, f"{tmp_path}/store")
        trending.maintain_window_counts(
            stream_table(spark, str(tmp_path), "rating_changes"), store
        )
    assert_matches_sql(
        trending.get_top_items_per_window(store, 10),
        streams.STREAM_TRENDING_ITEMS_SQL,
        str(tmp_path),
    )
    assert not (tmp_path / "store" / "progress" / "state").exists()
