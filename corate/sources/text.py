"""Readers and writers for the five line-based text formats.

Readers accept a file, directory or glob with LF, CRLF or CR line endings. They fail on malformed
lines unless a ``quarantine`` directory is given. Writers fail if the output directory exists. They
sort lines numerically across part files, which requires a sampling pass, so pass a materialized
table. Scores and recommendations are also accepted in the packed format of ``ScoreRuns``.
"""

from collections.abc import Callable
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    max_by,
    monotonically_increasing_id,
    replace,
    struct,
    zip_with,
)
from pyspark.sql.types import ArrayType

from corate.operators.lists import final_scores
from corate.sources import formats
from corate.sources.files import marking_writer
from corate.sources.quarantine import quarantine_malformed

# Sort keys that restore the input order of the rows from ``read_lines``.
READING_ORDER = ("file_name", "split_start", "line_id")

# Number of user_id quantiles per range partition. A user who fills a whole quantile is treated as a hot key.
_QUANTILES_PER_RANGE = 8
_RANGE = "_range"


class LineFeedFiles(str):
    """A path to files that use only LF as the line separator. CR is treated as ordinary data."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line. ``line_id`` is unique, and consecutive within each file split."""
    return spark.read.text(
        str(path), lineSep="\n" if isinstance(path, LineFeedFiles) else None
    ).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def read_ratings(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read ``user_id, item_id, rating``, one row per line. Duplicates are preserved."""
    parsed = formats.parse_ratings(read_lines(spark, path))
    return quarantine_malformed(parsed, quarantine).select(
        "user_id", "item_id", "rating"
    )


def read_titles(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read ``item_id, title``, keeping the last line per movie. Files are ordered by name."""
    parsed = formats.parse_titles(read_lines(spark, path))
    last_title = max_by("title", struct(*READING_ORDER))
    return (
        quarantine_malformed(parsed, quarantine)
        .groupBy("item_id")
        .agg(last_title.alias("title"))
    )


def read_histories(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read ``line_id, user_id`` and an ``entries`` array per line, without deduplicating users."""
    parsed = formats.parse_histories(read_lines(spark, path))
    return quarantine_malformed(parsed, quarantine).select(
        "line_id", "user_id", "entries"
    )


def read_cooccurrence(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read ``item_a, item_b, n``, one row per line. The matrix is loaded as is, without corrections."""
    parsed = formats.parse_cells(read_lines(spark, path))
    return quarantine_malformed(parsed, quarantine).select("item_a", "item_b", "n")


def read_scores(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read ``line_id, user_id, item_id, score``, one row per line."""
    parsed = formats.parse_scores(read_lines(spark, path))
    return quarantine_malformed(parsed, quarantine).select(
        "line_id", "user_id", "item_id", "score"
    )


def read_final_scores(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read ``user_id, item_id, score``, keeping the last running total per user and item in input order."""
    parsed = formats.parse_scores(read_lines(spark, path))
    return final_scores(quarantine_malformed(parsed, quarantine), *READING_ORDER).drop(
        "n_lines"
    )


def write_histories(histories: DataFrame, path: str) -> None:
    """Write one ``user<TAB>history`` line per row."""
    write_lines(histories, concat_ws("\t", "user_id", "history"), ["user_id"], path)


def write_cooccurrence(matrix: DataFrame, path: str) -> None:
    """Write one ``a:b<TAB>count`` line per matrix cell."""
    line = concat_ws("\t", concat_ws(":", "item_a", "item_b"), "n")
    write_lines(matrix, line, ["item_a", "item_b"], path)


def write_scores(scores: DataFrame, path: str) -> None:
    """Write one ``user<TAB>item:score`` line per score."""
    _write_score_lines(
        scores, "item_id", lambda item, score: concat_ws(":", item, score), path
    )


def write_recommendations(recommendations: DataFrame, path: str) -> None:
    """Write one ``user<TAB>title:score`` line per score, using the literal ``null`` for missing titles.

    Line breaks in titles, which can only come from a typed catalog table, are replaced with spaces.
    """

    def format_entry(title: Column, score: Column) -> Column:
        sanitized_title = replace(
            replace(title, lit("\r"), lit(" ")), lit("\n"), lit(" ")
        )
        return concat_ws(":", coalesce(sanitized_title, lit("null")), score)

    _write_score_lines(recommendations, "title", format_entry, path)


def write_lines(rows: DataFrame, line: Column, keys: list[str], path: str) -> None:
    """Write the ``line`` expression as text for each row, sorted by ``keys``."""
    marking_writer(order_by_key(rows, *keys).select(line)).text(path)


def order_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort globally, range partitioning on all keys so that a hot leading key spans several tasks.

    Rows parsed from text may have duplicate keys, so ``line_id`` is used as a tiebreaker if present.
    Sampling is skipped if the rows already have a range partition ID.
    """
    sort_cols = [*keys, "line_id"] if "line_id" in rows.columns else keys
    if _RANGE in rows.columns:
        return (
            rows.repartitionById(_get_shuffle_partitions(rows), _RANGE)
            .drop(_RANGE)
            .sortWithinPartitions(*sort_cols)
        )
    return rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _write_score_lines(
    rows: DataFrame,
    label_col: str,
    formatter: Callable[[Column, Column], Column],
    path: str,
) -> None:
    """Write score lines sorted by user and movie, rendering ``label_col`` and the score with ``formatter``."""
    if not isinstance(rows.select("item_id").schema[0].dataType, ArrayType):
        line = concat_ws("\t", "user_id", formatter(col(label_col), col("score")))
        return write_lines(rows, line, ["user_id", "item_id"], path)
    # Shuffle each run of scores as a single string, and only then prefix each line with the user ID.
    entries = array_join(zip_with(label_col, "score", formatter), "\n").alias("entries")
    score_runs = rows.select("user_id", col("item_id")[0].alias("item_id"), entries)
    user_prefix = concat("user_id", lit("\t"))
    lines = concat(
        user_prefix, replace("entries", lit("\n"), concat(lit("\n"), user_prefix))
    )
    return write_lines(
        _range_partition_by_user(score_runs), lines, ["user_id", "item_id"], path
    )


def _range_partition_by_user(rows: DataFrame) -> DataFrame:
    """Assign range partition IDs from ``user_id`` alone, since Spark's sampling would compute every column.

    If a user is a hot key, return the rows unchanged so that Spark's sampling can split that user.
    """
    # Import lazily so that Python workers, which also import this module, do not load MLlib.
    from pyspark.ml.feature import Bucketizer

    n_quantiles = _QUANTILES_PER_RANGE * _get_shuffle_partitions(rows)
    quantiles = rows.approxQuantile(
        "user_id", [i / n_quantiles for i in range(n_quantiles)], 0.1 / n_quantiles
    )
    if len(set(quantiles)) < n_quantiles:
        return rows
    bounds = quantiles[_QUANTILES_PER_RANGE::_QUANTILES_PER_RANGE]
    if not bounds:
        return rows.withColumn(_RANGE, lit(0))
    bucketed = Bucketizer(
        splits=[-inf, *bounds, inf], inputCol="user_id", outputCol=_RANGE
    ).transform(rows)
    return bucketed.withColumn(_RANGE, coalesce(col(_RANGE).cast("int"), lit(0)))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
