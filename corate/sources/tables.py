"""Batch and streaming access to the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from corate.sources.files import marking_writer

LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp",
    "movies": "item_id bigint, title string",
    "rating_changes": (
        "change_id bigint, user_id bigint, item_id bigint, op string, rating double, "
        "changed_at timestamp, received_at timestamp"
    ),
    "watch_log": "user_id bigint, item_id bigint, watched_at timestamp",
    "closed_accounts": "user_id bigint, closed_at timestamp",
    "rating_lines": LINES_SCHEMA,
    "title_lines": LINES_SCHEMA,
    "history_lines": LINES_SCHEMA,
    "matrix_lines": LINES_SCHEMA,
    "score_lines": LINES_SCHEMA,
}

# Approximate micro-batch size per core when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader whose micro-batch size scales with cluster parallelism."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The default maxFileAge silently skips late-arriving files over a week older than the newest file.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    # Streaming a single file requires a glob. This pattern matches only the table path.
    return (
        stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}[.]parquet")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads it back."""
    marking_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
