"""Quarantine malformed lines so that none are silently dropped."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from corate.sources.files import is_complete, move_to_backup
from corate.sources.scratch import materialize_with_metrics
from corate.sources.tables import write_table

REJECTED_SCHEMA = "line_id bigint, file_name string, line string, problem string"

_log = logging.getLogger(__name__)


class MalformedLineError(ValueError):
    """Raised when a line is malformed and no quarantine is configured."""


def quarantine_malformed(
    parsed: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Return the valid rows of ``parsed`` and write the rest to ``quarantine_path`` as Parquet.

    Completed quarantine output is left unchanged, so a resumed run reports each line once.
    Without a quarantine path, any malformed line raises ``MalformedLineError``.
    """
    spark = parsed.sparkSession
    valid, rejected = split_valid_and_rejected(parsed, strict=quarantine_path is None)
    if quarantine_path is not None and not is_complete(spark, quarantine_path):
        move_to_backup(spark, quarantine_path)
        write_table(rejected, quarantine_path)
    return valid


def split_valid_and_rejected(
    parsed: DataFrame, strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows and rejected lines, materializing the input so it is parsed only once.

    If ``strict``, raise ``MalformedLineError`` identifying a malformed line. For rejected lines
    read from a file, ``line_id`` is the 1-based line number within that file.
    """
    table, metrics = materialize_with_metrics(
        clear_valid_raw_text(parsed), n_rejected="count(problem)"
    )
    rejected = select_rejected_lines(table)
    if metrics["n_rejected"]:
        if "split_start" in table.columns:
            rejected = _add_file_line_numbers(table)
        if strict:
            row = rejected.first()
            raise MalformedLineError(
                f"{row.problem} in {row.file_name}: {row.line!r} (line {row.line_id})"
            )
        _log.warning("malformed lines left out: %d", metrics["n_rejected"])
    return select_valid_rows(table), rejected


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed fields of lines that parsed successfully."""
    return parsed.filter(col("problem").isNull()).drop("line", "problem")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return malformed lines with their source location and parse error."""
    return parsed.filter(col("problem").isNotNull()).select(
        "line_id", "file_name", "line", "problem"
    )


def clear_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Null out the raw text of valid lines, since it is only needed for error reporting."""
    return parsed.withColumn("line", when(col("problem").isNotNull(), col("line")))


def _add_file_line_numbers(lines: DataFrame) -> DataFrame:
    """Return rejected lines with per-file line numbers, accounting for preceding input splits."""
    split_keys = ["file_name", "split_start"]
    split_stats = lines.groupBy(*split_keys).agg(
        F.min("line_id").alias("first"), count("*").alias("n")
    )
    offsets = split_stats.selectExpr(
        *split_keys,
        "sum(n) over (partition by file_name order by split_start) - n - first as shift",
    )
    rejected = lines.filter("problem is not null").join(offsets, split_keys)
    return select_rejected_lines(
        rejected.withColumn("line_id", expr("line_id + shift + 1"))
    )
