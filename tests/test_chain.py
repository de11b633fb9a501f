"""Tests for the text pipeline and its CLI. The malformed input line is synthetic."""

from pathlib import Path

import pytest

from corate import Recommender, cli, run_chain
from corate.plans.chain import STAGES, ChangedInputError
from corate.sources import text
from corate.sources.quarantine import MalformedLineError
from tests.samples import (
    LARGEST_ID,
    RATINGS,
    SMALLEST_ID,
    TITLES,
    csv_lines,
    create_df,
    read_text,
    collect_sorted,
    write_text,
)

RESULT_LINES = [
    "1\tSalt, Sand and Stone:1.57",
    "1\tnull:1.33",
    "2\tnull:2.0",
    "3\tAmber Road:1.29",
    "4\tBlue Hour:1.12",
    "4\tSalt, Sand and Stone:1.0",
    "6\tAmber Road:0.14",
    "6\tBlue Hour:0.25",
    "6\tnull:0.17",
    "7\tAmber Road:0.43",
    "7\tBlue Hour:0.38",
    "7\tSalt, Sand and Stone:0.43",
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> tuple[str, str, str]:
    input_dir = tmp_path_factory.mktemp("inputs")
    ratings_path = write_text(
        input_dir / "ratings.txt", [*csv_lines(RATINGS), "user,movie,rating"]
    )
    return (
        ratings_path,
        ratings_path,
        write_text(input_dir / "titles.txt", csv_lines(TITLES)),
    )


@pytest.fixture(scope="module")
def whole_run(spark, inputs, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("whole")
    return run_chain(spark, *inputs, f"{run_dir}/stages", f"{run_dir}/results")


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_pipeline_writes_all_four_stage_outputs(whole_run):
    assert read_text(whole_run.folders["histories"])[0] == "1\t10:5.0,20:3.0"
    assert read_text(whole_run.folders["matrix"])[:2] == ["10:10\t3", "10:20\t2"]
    assert len(read_text(whole_run.folders["scores"])) == 25
    assert read_text(whole_run.folders["results"]) == RESULT_LINES


@pytest.mark.parametrize(
    "rows", [[*RATINGS, (1, 10, 5.0), (8, LARGEST_ID, -1.0), (8, SMALLEST_ID, 0.0)], []]
)
def test_pipeline_stores_upper_triangle_and_outputs_full_matrix(
    spark, inputs, tmp_path, rows
):
    ratings_path = write_text(tmp_path / "ratings.txt", [*csv_lines(rows), "", "1,,3"])
    run = run_chain(
        spark,
        ratings_path,
        *inputs[1:],
        f"{tmp_path}/stages",
        f"{tmp_path}/out",
        last_stage="matrix",
    )
    cells = collect_sorted(Recommender.fit(create_df(spark, rows)).matrix)
    assert collect_sorted(run.tables["matrix"]) == cells
    assert read_text(run.folders["matrix"]) == [f"{a}:{b}\t{n}" for a, b, n in cells]
    stored_df = spark.read.parquet(*run.tables["matrix"].inputFiles())
    assert collect_sorted(stored_df) == [(a, b, n) for a, b, n in cells if a <= b]


def test_running_stages_individually_matches_full_run(
    spark, inputs, whole_run, tmp_path
):
    ratings_path, seen_path, titles_path = inputs
    histories_dir, matrix_dir, scores_dir, results_dir = (
        f"{tmp_path}/{stage}" for stage in STAGES
    )
    cli.main(["histories", ratings_path, histories_dir])
    cli.main(["matrix", histories_dir, matrix_dir, "--strict"])
    cli.main(["scores", matrix_dir, ratings_path, scores_dir])
    cli.main(["results", seen_path, titles_path, scores_dir, results_dir])
    for stage in STAGES:
        assert read_text(tmp_path / stage) == read_text(whole_run.folders[stage])
    assert spark.read.parquet(f"{histories_dir}.rejected/ratings").count() == 1


def test_cli_options_with_separate_seen_file(spark, inputs, tmp_path):
    ratings_path, _, titles_path = inputs
    seen_path = write_text(tmp_path / "seen.txt", [*csv_lines(RATINGS), "2,40,1"])
    options = ["--unrounded", "--top", "1", "--min-score", "1.3"]
    cli.main(
        [
            "chain",
            ratings_path,
            seen_path,
            titles_path,
            f"{tmp_path}/stages",
            f"{tmp_path}/out",
            *options,
        ]
    )
    assert read_text(tmp_path / "out") == [f"1\tSalt, Sand and Stone:{11 / 7}"]


def test_fails_fast_when_output_exists(spark, inputs, tmp_path):
    (tmp_path / "results").mkdir()
    with pytest.raises(FileExistsError):
        run_chain(spark, *inputs, f"{tmp_path}/stages", f"{tmp_path}/results")
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(["histories", inputs[0], f"{tmp_path}/results"])
    assert list(tmp_path.rglob("*")) == [tmp_path / "results"]


def test_strict_mode_fails_on_malformed_line(spark, inputs, tmp_path):
    with pytest.raises(MalformedLineError, match="user,movie,rating"):
        run_chain(
            spark, *inputs, f"{tmp_path}/stages", f"{tmp_path}/results", strict=True
        )
    assert not list(tmp_path.iterdir())


def test_resumes_from_failed_stage(spark, inputs, whole_run, tmp_path, monkeypatch):
    def fail_after_partial_write(scores_df, path):
        write_text(Path(path, "part-00000"), ["1\t30:99.0"])
        raise OSError("disk full")

    paths = (*inputs, f"{tmp_path}/stages", f"{tmp_path}/results")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(text, "write_scores", fail_after_partial_write)
        run_chain(spark, *paths)
    assert not (tmp_path / "results").exists()
    completed_dirs = [
        tmp_path / "stages" / name
        for name in ("histories", "matrix", "rejected/ratings")
    ]
    mtimes_before = [get_file_mtimes(directory) for directory in completed_dirs]

    run = run_chain(spark, *paths, resume=True)

    assert collect_sorted(run.report(spark)) == [
        ("histories", True, 7),
        ("matrix", True, 17),
        ("results", False, 12),
        ("scores", False, 25),
    ]
    assert [get_file_mtimes(directory) for directory in completed_dirs] == mtimes_before
    for stage in STAGES:
        assert read_text(run.folders[stage]) == read_text(whole_run.folders[stage])
    (partial_output_dir,) = tmp_path.glob("stages/scores.stopped-*")
    assert read_text(partial_output_dir) == ["1\t30:99.0"]
    assert run_chain(spark, *paths, resume=True).tables == {}


def test_resume_rejects_changed_inputs_or_options(spark, inputs, tmp_path):
    ratings_path = write_text(tmp_path / "ratings.txt", csv_lines(RATINGS))
    paths = (ratings_path, *inputs[1:], f"{tmp_path}/stages", f"{tmp_path}/results")
    run_chain(spark, *paths, last_stage="scores")
    with pytest.raises(ChangedInputError, match="scores"):
        run_chain(spark, *paths, resume=True, rounded=False)
    write_text(tmp_path / "ratings.txt", csv_lines(RATINGS[1:]))
    with pytest.raises(ChangedInputError, match="histories"):
        run_chain(spark, *paths, resume=True)


def test_pipeline_scores_with_saved_matrix(spark, inputs, whole_run, tmp_path):
    # Item 10 has no diagonal cell here but must still be excluded for users who rated it.
    saved_matrix_path = write_text(tmp_path / "saved.txt", ["40:10\t1", "10:40\t8"])
    cli.main(
        [
            "chain",
            *inputs,
            f"{tmp_path}/stages",
            f"{tmp_path}/out",
            "--saved-matrix",
            saved_matrix_path,
        ]
    )
    assert read_text(tmp_path / "out") == [
        "1\tnull:40.0",
        "2\tnull:32.0",
        "3\tAmber Road:0.38",
        "7\tAmber Road:0.38",
    ]
    assert read_text(tmp_path / "stages" / "matrix") == read_text(
        whole_run.folders["matrix"]
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ([], ["Amber Road:3.0", "Amber Road:1.0", "Blue Hour:2.0"]),
        (["--top", "1"], ["Blue Hour:2.0"]),
        (["--min-score", "2"], ["Blue Hour:2.0"]),
    ],
)
def test_top_k_and_min_score_use_final_running_total(
    spark, inputs, tmp_path, options, expected
):
    scores_path = write_text(
        tmp_path / "scores.txt", ["9\t10:3.0", "9\t10:1.0", "9\t20:2.0"]
    )
    cli.main(["results", *inputs[1:], scores_path, f"{tmp_path}/out", *options])
    assert read_text(tmp_path / "out") == [f"9\t{entry}" for entry in expected]


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "latest_ratings: " in capsys.readouterr().out
    output_args = ["--output", f"{tmp_path}/out", "--result", f"{tmp_path}/result"]
    cli.main(["query", "latest_ratings", odd_dir, *output_args])
    written_rows = collect_sorted(spark.read.parquet(f"{tmp_path}/out/latest_ratings"))
    assert written_rows and written_rows == collect_sorted(
        spark.read.parquet(f"{tmp_path}/result")
    )
    with pytest.raises(SystemExit, match="no query is called"):
        cli.main(["query", "nothing", odd_dir])
