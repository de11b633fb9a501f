"""Tests for text readers and writers against literal lines. The malformed lines are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException

from corate.operators.ratings import user_histories
from corate.plans.loads import read_numbered_lines
from corate.queries import loading, steps, text_formats
from corate.sources import text
from corate.sources.quarantine import MalformedLineError
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.samples import (
    create_df,
    make_line_table,
    read_text,
    collect_sorted,
    write_tables,
    write_text,
)


def test_read_ratings_ignores_padding_leading_zeros_and_extra_fields(spark, tmp_path):
    path = write_text(tmp_path / "r.txt", ["2 , 10 , 4.5", "2,20,3,extra", "4,010,1\r"])
    assert collect_sorted(text.read_ratings(spark, path)) == [
        (2, 10, 4.5),
        (2, 20, 3.0),
        (4, 10, 1.0),
    ]


@pytest.mark.parametrize(
    ("read", "line", "problem"),
    [
        (text.read_ratings, "", "blank"),
        (text.read_ratings, "3,10", "too_few_fields"),
        (text.read_ratings, "x,y,2", "bad_user"),
        (text.read_ratings, "3,20,NaN", "bad_rating"),
        (text.read_titles, "3, ", "empty_title"),
        (text.read_histories, "1\t10:5,20", "bad_entry"),
        (text.read_cooccurrence, "10:20\t1.5", "bad_count"),
        (text.read_scores, "1\t10:0,75", "bad_score"),
    ],
)
def test_reader_without_quarantine_reports_malformed_line_in_error(
    spark, tmp_path, read, line, problem
):
    with pytest.raises(MalformedLineError, match=f"{problem} in .*in.txt") as exc_info:
        read(spark, write_text(tmp_path / "in.txt", [line]))
    assert repr(line) in str(exc_info.value)


def test_quarantine_records_file_name_line_and_rejection_reason(spark, tmp_path):
    path = write_text(tmp_path / "r.txt", ["1,10,5", " 1;10;5"])
    assert collect_sorted(text.read_ratings(spark, path, f"{tmp_path}/bad")) == [
        (1, 10, 5.0)
    ]
    (row,) = spark.read.parquet(f"{tmp_path}/bad").collect()
    assert (row.file_name[-6:], row.line, row.problem) == (
        "/r.txt",
        " 1;10;5",
        "too_few_fields",
    )


def test_quarantine_numbers_lines_per_file(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 100)
    for name in "ab":
        write_text(
            tmp_path / "in" / name,
            [f"{name}{n}" if n % 25 == 1 else "1,10,5" for n in range(1, 61)],
        )
    text.read_ratings(spark, f"{tmp_path}/in", f"{tmp_path}/bad")
    expected = [(f"{name}{n}", n) for name in "ab" for n in (1, 26, 51)]
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/bad"), "line", "line_id")
        == expected
    )


def test_rejected_line_staged_from_table_is_traceable_to_source(spark, tmp_path):
    lines = [
        (7, "may.txt", "1,10,5"),
        (8, "june.txt", "1,10,5"),
        (9, "june.txt", "broken"),
    ]
    text_formats.read_ratings(
        spark, write_tables(tmp_path, rating_lines=lines), f"{tmp_path}/out"
    )
    (row,) = spark.read.parquet(f"{tmp_path}/out/rejected").collect()
    assert "0008/source=june.txt/" in row.file_name and row.line_id == 2


def test_query_logs_count_of_dropped_malformed_lines(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path, score_lines=make_line_table(["1\t10:2.5", "1\t10", ""])
    )
    assert collect_sorted(steps.filter_min_score(spark, data_dir)) == [(1, 10, 2.5)]
    assert "malformed lines left out: 2" in caplog.text


def test_reader_accepts_lf_crlf_and_cr_line_endings(spark, tmp_path):
    (tmp_path / "titles.txt").write_bytes(b"1,One\r2,Two\r\n3,Three\n4,Four")
    assert collect_sorted(text.read_titles(spark, str(tmp_path))) == [
        (1, "One"),
        (2, "Two"),
        (3, "Three"),
        (4, "Four"),
    ]


def test_matrix_is_read_from_all_part_files(spark, tmp_path):
    write_text(tmp_path / "part-0", ["10:20\t2"])
    write_text(tmp_path / "part-1", ["20:10\t2"])
    assert collect_sorted(text.read_cooccurrence(spark, str(tmp_path))) == [
        (10, 20, 2),
        (20, 10, 2),
    ]


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 200)
    lines = [f"{i % 3},Cut {99 - i}, the: end" for i in range(90)]
    write_text(tmp_path / "a.txt", lines[:20])
    write_text(tmp_path / "b.txt", lines[20:])
    assert collect_sorted(text.read_titles(spark, str(tmp_path))) == [
        (item, f"Cut {12 - item}, the: end") for item in range(3)
    ]
    numbered_lines = read_numbered_lines(spark, str(tmp_path), after=10)
    assert collect_sorted(numbered_lines, "line_id", "line") == list(
        enumerate(lines, start=11)
    )


def test_history_output_format(spark, tmp_path):
    ratings = create_df(
        spark, [(10, 20, 3.0), (10, 3, 0.5), (10, 3, 0.5), (9, 1, 4.25)]
    )
    text.write_histories(user_histories(ratings), f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == ["9\t1:4.25", "10\t3:0.5,3:0.5,20:3.0"]


def test_matrix_lines_are_in_numeric_order_across_part_files(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    cells = [(a, b, 1) for a in (-1, 9, 10, 100) for b in range(12)]
    matrix = create_df(spark, cells[::-1], "item_a bigint, item_b bigint, n bigint")
    text.write_cooccurrence(matrix, f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/part-*"))) > 1
    assert read_text(tmp_path / "out") == [f"{a}:{b}\t{n}" for a, b, n in cells]


def test_score_and_recommendation_output_formats(spark, tmp_path):
    rows = [(10, 40, None, 2.0), (3, 10, "Salt, Sand:\nStone", 1.29)]
    scores = create_df(
        spark, rows, "user_id bigint, item_id bigint, title string, score double"
    )
    text.write_scores(scores, f"{tmp_path}/scores")
    text.write_recommendations(scores, f"{tmp_path}/results")
    assert read_text(tmp_path / "scores") == ["3\t10:1.29", "10\t40:2.0"]
    assert read_text(tmp_path / "results") == [
        "3\tSalt, Sand: Stone:1.29",
        "10\tnull:2.0",
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        text.write_scores(scores, f"{tmp_path}/scores")


def test_scores_round_trip(spark, odd_dir, tmp_path):
    text_formats.write_scores(spark, odd_dir, str(tmp_path))
    reloaded_scores = text.read_scores(spark, f"{tmp_path}/scores").drop("line_id")
    assert_matches_sql(reloaded_scores, text_formats.READ_SCORES_SQL, odd_dir)


@pytest.mark.parametrize(
    ("query", "table", "sound_line"),
    [
        (loading.load_rating_files, "rating_lines", "12,34,4.5"),
        (text_formats.read_titles, "title_lines", "12345,A, b"),
        (loading.import_history_files, "history_lines", "12\t34:4.5,56:1"),
        (text_formats.read_cooccurrence, "matrix_lines", "12:34\t56"),
        (text_formats.read_scores, "score_lines", "12\t34:0.25"),
    ],
)
def test_fuzzed_line_parsing_matches_reference_sql(
    spark, tmp_path, query, table, sound_line
):
    rng = random.Random(7)
    replacements = [*"0179,:.+-eEdx \t\r\0\x7f\u00a0", "", "", "9" * 18]

    def mutate_line(line: str) -> str:
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(line) + 1)
            line = (
                line[:start]
                + rng.choice(replacements)
                + line[start + rng.randrange(3) :]
            )
        return line

    data_dir = write_tables(
        tmp_path,
        **{table: make_line_table([mutate_line(sound_line) for _ in range(5000)])},
    )
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
