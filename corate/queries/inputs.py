"""Shared query helpers for reading inputs from a data folder and resolving output locations."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, shiftright

from corate.operators.ratings import valid_ratings, user_item_links
from corate.operators.recommender import Recommender
from corate.plans.concurrency import run_concurrently
from corate.sources import formats
from corate.sources.files import make_folder
from corate.sources.quarantine import split_valid_and_rejected
from corate.sources.scratch import new_scratch_path
from corate.sources.store import Store
from corate.sources.tables import read_table
from corate.sources.text import LineFeedFiles

LIST_LENGTH = 10
# Minimum score for a high-confidence recommendation.
MIN_SCORE = 2.0
# Evaluations train on ratings before this timestamp and test on the rest.
HOLDOUT_START = datetime(2024, 10, 1, tzinfo=UTC)

# Line ids within one exported text file differ only in this many low-order bits.
_SPLIT_OFFSET_BITS = 22
_PARSERS = {
    "rating_lines": formats.parse_ratings,
    "matrix_lines": formats.parse_cells,
    "score_lines": formats.parse_scores,
}


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the ratings table."""
    return valid_ratings(read_table(spark, data_dir, "ratings"))


def read_user_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct user-item pairs from the valid ratings."""
    return user_item_links(read_valid_ratings(spark, data_dir))


def build_recommender(spark: SparkSession, data_dir: str) -> Recommender:
    """Fit a recommender on the full ratings table."""
    return Recommender.fit(read_table(spark, data_dir, "ratings"))


def read_parsed_lines(
    spark: SparkSession, data_dir: str, name: str, *keep_columns: str
) -> DataFrame:
    """Parse a line table and return its valid rows, materialized. The number of malformed lines is logged.

    ``line_id`` and ``file_name`` are dropped unless listed in ``keep_columns``.
    """
    valid_df, _ = split_valid_and_rejected(
        _PARSERS[name](read_table(spark, data_dir, name)), strict=False
    )
    return valid_df.drop(*{"line_id", "file_name"}.difference(keep_columns))


def text_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export a line table as text files for a file-based job, preserving content and read order.

    Consecutive lines from one source form a file under ``from_line=<line_id>/source=<file_name>``,
    so a quarantined line can be traced back from its reported path and line number.
    """
    folder = new_scratch_path(spark, name)
    # Two windows share one shuffle only if they are partitioned by a column, not by an expression.
    window_spec = "(partition by stretch order by line_id)"
    lines = read_table(spark, data_dir, name).withColumn(
        "stretch", shiftright("line_id", _SPLIT_OFFSET_BITS)
    )
    lines = lines.selectExpr(
        "*",
        f"if(lag(file_name) over {window_spec} = file_name, null, line_id) as opens",
    )
    lines = lines.selectExpr(
        "line",
        "line_id",
        f"max(opens) over {window_spec} as first",
        "file_name as source",
    )
    # Paths sort lexicographically. To keep numeric order, zero-pad ids and use two's complement for negatives.
    from_line = expr(
        "if(first < 0, concat('-', hex(first)), lpad(first, 19, '0'))"
    ).alias("from_line")
    keyed_lines = lines.select(from_line, "source", "line_id", "line")
    sorted_lines = keyed_lines.sortWithinPartitions("from_line", "source", "line_id")
    sorted_lines.drop("line_id").write.partitionBy("from_line", "source").text(folder)
    # The glob pattern must match at least one path even if the table is empty.
    make_folder(spark, f"{folder}/from_line=none/source=none")
    return LineFeedFiles(f"{folder}/*/*")


def all_text_files(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Run ``text_files`` concurrently for several tables."""
    return run_concurrently(
        spark, *(partial(text_files, spark, data_dir, name) for name in names)
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, or else a scratch path that is cleaned up when the application ends."""
    return output or new_scratch_path(spark, "output")


def open_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store in a query's output folder."""
    return Store(spark, f"{resolve_output_folder(spark, output)}/store")
