"""File and folder utilities for any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which matches file listings and resolves on other nodes."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a small text file if it does not already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_file_metadata(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Recursively list the path, size and modification time of files under the matching paths."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    metadata = []
    for match in fs.globStatus(hadoop_path) or []:
        file_iterator = fs.listFiles(match.getPath(), True)
        while file_iterator.hasNext():
            status = file_iterator.next()
            metadata.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return sorted(metadata)


def require_paths_absent(spark: SparkSession, *paths: str | None) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in filter(None, paths):
        if exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")


def marking_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker, even on clusters that disable it."""
    return rows.write.option(_MARK_SUCCESS, "true")


def plain_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the ``_SUCCESS`` marker, for output that is never read mid-write."""
    return rows.write.option(_MARK_SUCCESS, "false")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker, meaning all write tasks committed."""
    return exists(spark, f"{folder}/_SUCCESS")


def move_to_backup(spark: SparkSession, folder: str) -> None:
    """Move an existing folder to a backup path for inspection, so the output can be rewritten."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    backup_path = hadoop_path.suffix(f".stopped-{uuid4().hex[:8]}")
    if fs.exists(hadoop_path) and not fs.rename(hadoop_path, backup_path):
        raise OSError(f"cannot set aside {folder}")
