"""Streaming ingestion of rating text files into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from corate.sources.formats import parse_ratings
from corate.sources.quarantine import (
    REJECTED_SCHEMA,
    select_rejected_lines,
    select_valid_rows,
    clear_valid_raw_text,
)
from corate.sources.store import Batch, Store, Table
from corate.sources.tables import stream_reader
from corate.streaming.runner import stream_to_store

LOADED_RATINGS = Table(
    "loaded_ratings",
    "line_id bigint, file_name string, user_id bigint, item_id bigint, rating double",
    bucket_by="user_id",
)
REJECTED_LINES = Table("rejected_lines", REJECTED_SCHEMA)


def watch_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from the text files that arrive in ``input_dir``. ``line_id`` is always null."""
    return (
        stream_reader(spark)
        .text(input_dir)
        .select(
            lit(None).cast("bigint").alias("line_id"),
            col("_metadata.file_name").alias("file_name"),
            col("value").alias("line"),
        )
    )


def ingest_ratings(lines: DataFrame, store: Store, interval: str | None = None) -> None:
    """Parse a stream of lines, appending valid rows to the ratings table and quarantining the rest."""

    def process_batch(batch: Batch, parsed: DataFrame) -> None:
        batch.append(LOADED_RATINGS, select_valid_rows(parsed))
        batch.append(REJECTED_LINES, select_rejected_lines(parsed))

    stream_to_store(
        clear_valid_raw_text(parse_ratings(lines)), store, process_batch, interval
    )


def build_file_report(store: Store) -> DataFrame:
    """Return per-file ingestion metrics: loaded and rejected lines, distinct users and the rating sum."""
    rejected = store.read(REJECTED_LINES).select("file_name", "problem")
    return (
        store.read(LOADED_RATINGS)
        .unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("rating").alias("n_loaded"),
            count("problem").alias("n_rejected"),
            count_distinct("user_id").alias("n_users"),
            coalesce(F.sum("rating"), lit(0.0)).alias("rating_sum"),
        )
    )
