"""The four-stage pipeline from rating files to result files, run stage by stage or as a chain.

    histories   ratings                ->  user<TAB>item:rating,...
    matrix      histories              ->  a:b<TAB>count
    scores      matrix, ratings        ->  user<TAB>item:score
    results     scores, seen, titles   ->  user<TAB>title:score

Every entry point fails if its output folder already exists. Malformed input lines are quarantined
next to the output, or fail the job in ``strict`` mode. Each stage returns the typed rows it wrote.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from hashlib import sha256
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from corate.operators.lists import attach_titles, exclude_seen, filter_min_score, top_k
from corate.operators.matrix import (
    cooccurrence,
    history_cooccurrence,
    sum_duplicate_cells,
    join_matrices,
)
from corate.operators.pairs import symmetrize
from corate.operators.product import Workload
from corate.operators.ratings import (
    distinct_ratings,
    collapse_to_interactions,
    user_histories,
)
from corate.operators.runs import ScoreRuns
from corate.operators.scoring import partitioned_scores, score_terms
from corate.plans.concurrency import run_concurrently
from corate.sources import files, text
from corate.sources.scratch import materialize

STAGES = ("histories", "matrix", "scores", "results")
# Each completed stage of the chain has an empty marker file named with a hash of its inputs and options.
_RUN_FINGERPRINT_PREFIX = "_RECIPE-"


class ChangedInputError(ValueError):
    """A run cannot be resumed because its completed stages used different inputs or options."""


def histories_stage(
    spark: SparkSession, ratings: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Aggregate rating files into one history line per user."""
    quarantine_path = _prepare_stage_outputs(spark, output, strict)
    return _write_histories(
        text.read_ratings(spark, ratings, quarantine_path("ratings")), output
    )


def matrix_stage(
    spark: SparkSession, histories: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Build the movie co-occurrence matrix from history files."""
    quarantine_path = _prepare_stage_outputs(spark, output, strict)
    histories_df = text.read_histories(spark, histories, quarantine_path("histories"))
    return _write_matrix(history_cooccurrence(histories_df), output)


def scores_stage(
    spark: SparkSession,
    matrix: str,
    ratings: str,
    output: str,
    *,
    strict: bool = False,
    rounded: bool = True,
) -> DataFrame:
    """Compute scores by multiplying ratings by a saved matrix. Already rated movies are included."""
    quarantine_path = _prepare_stage_outputs(spark, output, strict)
    cells, profiles = run_concurrently(
        spark,
        lambda: text.read_cooccurrence(spark, matrix, quarantine_path("matrix")),
        lambda: distinct_ratings(
            text.read_ratings(spark, ratings, quarantine_path("ratings"))
        ),
    )
    return _write_scores(profiles, cells, output, rounded).rows().drop("rated")


def results_stage(
    spark: SparkSession,
    seen: str,
    titles: str,
    scores: str,
    output: str,
    *,
    strict: bool = False,
    min_score: float | None = None,
    k: int | None = None,
) -> DataFrame:
    """Exclude the movies in the ``seen`` rating files from saved scores, and attach titles.

    Each score line produces a result line. When filtering by ``min_score`` or ``k``, multiple lines
    for the same user and movie are treated as running totals, and only the last is used.
    """
    quarantine_path = _prepare_stage_outputs(spark, output, strict)
    read_scores = (
        text.read_scores if min_score is None and k is None else text.read_final_scores
    )
    scores_df, seen_df, titles_df = run_concurrently(
        spark,
        lambda: read_scores(spark, scores, quarantine_path("scores")),
        lambda: text.read_ratings(spark, seen, quarantine_path("seen")),
        lambda: text.read_titles(spark, titles, quarantine_path("titles")),
    )
    return _write_results(
        materialize(exclude_seen(scores_df, seen_df)), titles_df, output, min_score, k
    ).drop("line_id")


def extend_matrix(
    spark: SparkSession,
    matrix: str,
    histories: str,
    output: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add the co-occurrence counts from history files to a saved matrix, writing to a new folder.

    The returned cells also include the two component counts, ``n_saved`` and ``n_added``.
    """
    quarantine_path = _prepare_stage_outputs(spark, output, strict)
    cells, histories_df = run_concurrently(
        spark,
        lambda: text.read_cooccurrence(spark, matrix, quarantine_path("matrix")),
        lambda: text.read_histories(spark, histories, quarantine_path("histories")),
    )
    joined = join_matrices(
        n_saved=sum_duplicate_cells(cells), n_added=history_cooccurrence(histories_df)
    )
    return _write_matrix(
        joined.withColumn("n", col("n_saved") + col("n_added")), output
    )


@dataclass(frozen=True)
class ChainRunResult:
    """The result of one ``run_chain`` call. ``tables`` holds the typed rows of the stages it wrote."""

    folders: dict[str, str]
    tables: dict[str, DataFrame]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each ``stage`` with whether its output was ``reused`` and its line count, ``n_lines``."""
        counts = (
            spark.read.text(folder, lineSep="\n").select(
                lit(stage).alias("stage"),
                lit(stage not in self.tables).alias("reused"),
                count("*").alias("n_lines"),
            )
            for stage, folder in self.folders.items()
        )
        return reduce(DataFrame.unionByName, counts)


def run_chain(
    spark: SparkSession,
    ratings: str,
    seen: str,
    titles: str,
    stages: str,
    results: str,
    *,
    saved_matrix: str | None = None,
    strict: bool = False,
    resume: bool = False,
    last_stage: str = "results",
    rounded: bool = True,
    min_score: float | None = None,
    k: int | None = None,
) -> ChainRunResult:
    """Run the stages in order through ``last_stage``, stopping at the first failure.

    The first three stages and the quarantine are written under ``stages``. Within one call, typed
    DataFrames are passed between stages, so no text is parsed twice.

    With ``saved_matrix``, the new matrix is still written, but scoring uses the saved one.

    With ``resume``, an interrupted run continues from its first incomplete stage. Existing output
    for that stage and later ones is moved to a backup and never read. Raises ``ChangedInputError``
    if a completed stage used different input files or options.
    """
    selected_stages = STAGES[: STAGES.index(last_stage) + 1]
    folders = {
        stage: results if stage == "results" else f"{stages}/{stage}"
        for stage in selected_stages
    }
    quarantine_root = None if strict else f"{stages}/rejected"
    if not resume:
        files.require_paths_absent(spark, *folders.values(), quarantine_root)
    quarantine_path = _make_subfolder_resolver(quarantine_root)
    tables: dict[str, DataFrame] = {}

    @cache
    def get_ratings() -> DataFrame:
        return distinct_ratings(
            text.read_ratings(spark, ratings, quarantine_path("ratings"))
        )

    def get_stage_output(
        stage: str, reader: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        return tables[stage] if stage in tables else reader(spark, folders[stage])

    def get_matrix() -> DataFrame:
        if saved_matrix:
            return text.read_cooccurrence(
                spark, saved_matrix, quarantine_path("matrix")
            )
        return get_stage_output("matrix", text.read_cooccurrence)

    @cache
    def write_scores_once() -> ScoreRuns:
        return _write_scores(get_ratings(), get_matrix(), folders["scores"], rounded)

    def get_seen_ratings() -> DataFrame:
        return (
            get_ratings()
            if seen == ratings
            else text.read_ratings(spark, seen, quarantine_path("seen"))
        )

    def filter_unseen(runs: ScoreRuns) -> DataFrame:
        if seen == ratings and not saved_matrix:
            return runs.owned_rows().filter("not rated").drop("rated")
        return exclude_seen(
            runs.owned_rows().drop("rated"), get_seen_ratings(), runs.owners
        )

    def run_stage(stage: str, output: str) -> DataFrame:
        if stage == "histories":
            return _write_histories(get_ratings(), output)
        if stage == "matrix":
            return _write_matrix(
                cooccurrence(collapse_to_interactions(get_ratings())),
                output,
                symmetric=True,
            )
        if stage == "scores":
            return write_scores_once().rows()
        titles_df = text.read_titles(spark, titles, quarantine_path("titles"))
        if "scores" in tables:
            return _write_partitioned_results(
                filter_unseen(write_scores_once()),
                write_scores_once(),
                titles_df,
                output,
                min_score,
                k,
            )
        saved_scores = text.read_scores(spark, folders["scores"]).drop("line_id")
        return _write_results(
            exclude_seen(saved_scores, get_seen_ratings()),
            titles_df,
            output,
            min_score,
            k,
        )

    # Each stage's dependencies, in addition to those of its upstream stages.
    input_paths = {
        "histories": [ratings],
        "matrix": [],
        "scores": [saved_matrix],
        "results": [seen, titles],
    }
    options = {"scores": [rounded], "results": [min_score and float(min_score), k]}
    fingerprint = sha256()
    for stage, folder in folders.items():
        input_metadata = [
            files.list_file_metadata(spark, path) for path in input_paths[stage] if path
        ]
        fingerprint.update(json.dumps([input_metadata, options.get(stage)]).encode())
        marker = f"{_RUN_FINGERPRINT_PREFIX}{fingerprint.hexdigest()[:32]}"
        if tables or not _is_finished(spark, folder, marker):
            files.move_to_backup(spark, folder)
            tables[stage] = run_stage(stage, folder)
            files.touch(spark, f"{folder}/{marker}")
    return ChainRunResult(folders, tables)


def _is_finished(spark: SparkSession, folder: str, marker: str) -> bool:
    existing_markers = [
        basename(path)
        for path in files.glob(spark, f"{folder}/{_RUN_FINGERPRINT_PREFIX}*")
    ]
    finished = bool(existing_markers) and files.is_complete(spark, folder)
    if finished and existing_markers != [marker]:
        raise ChangedInputError(
            f"{folder} was made from other input files or with other options"
        )
    return finished


def _prepare_stage_outputs(
    spark: SparkSession, output: str, strict: bool
) -> Callable[[str], str | None]:
    """Check that a stage's output paths do not exist, and return a quarantine path resolver for its inputs."""
    quarantine_root = None if strict else f"{output.rstrip('/')}.rejected"
    files.require_paths_absent(spark, output, quarantine_root)
    return _make_subfolder_resolver(quarantine_root)


def _make_subfolder_resolver(folder: str | None) -> Callable[[str], str | None]:
    return lambda name: folder and f"{folder}/{name}"


def _write_histories(ratings: DataFrame, output: str) -> DataFrame:
    histories = materialize(user_histories(ratings))
    text.write_histories(histories, output)
    return histories


def _write_matrix(cells: DataFrame, output: str, symmetric: bool = False) -> DataFrame:
    """Write and return all cells. If ``symmetric``, materialize only the upper triangle and mirror it on read."""
    matrix = (
        symmetrize(materialize(cells.filter("item_a <= item_b")))
        if symmetric
        else materialize(cells)
    )
    text.write_cooccurrence(matrix, output)
    return matrix


def _write_scores(
    profiles: DataFrame, matrix: DataFrame, output: str, rounded: bool
) -> ScoreRuns:
    workload = Workload.measure(profiles, matrix)
    scores = ScoreRuns.store(
        partitioned_scores(score_terms(profiles, matrix, load=workload), rounded),
        workload.owners,
    )
    text.write_scores(scores.packed, output)
    return scores


def _write_partitioned_results(
    scores: DataFrame,
    runs: ScoreRuns,
    titles: DataFrame,
    output: str,
    min_score: float | None,
    k: int | None,
) -> DataFrame:
    """Like ``_write_results``, but filter scores and attach titles within the existing partitions of ``runs``."""
    if min_score is not None:
        scores = filter_min_score(scores, min_score)
    if k is not None:
        scores = top_k(scores, k, owners=runs.owners)
    results = ScoreRuns.store(attach_titles(scores, titles, load=runs), runs.owners)
    text.write_recommendations(results.packed, output)
    return results.rows()


def _write_results(
    scores: DataFrame,
    titles: DataFrame,
    output: str,
    min_score: float | None,
    k: int | None,
) -> DataFrame:
    if min_score is not None:
        scores = filter_min_score(scores, min_score)
    if k is not None:
        scores = materialize(top_k(scores, k))
    # The scores are already persisted and only gain a title, so avoid materializing the largest table again.
    results = attach_titles(scores, titles)
    text.write_recommendations(results, output)
    return results
