"""Loads text lines into typed tables.

The jobs take a table of ``line_id, file_name, line``, where ``line_id`` is the read order;
``read_numbered_lines`` builds one from files. Malformed lines go to the ``quarantine`` folder. If none
is given, the load is strict and fails on a malformed line before writing any output.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from corate.operators.lists import final_scores
from corate.operators.ranking import number_rows
from corate.operators.ratings import USER_ITEM, explode_histories
from corate.operators.skew import look_up
from corate.sources import formats
from corate.sources.files import make_folder, require_paths_absent
from corate.sources.quarantine import (
    REJECTED_SCHEMA,
    quarantine_malformed,
    split_valid_and_rejected,
)
from corate.sources.scratch import materialize_with_count, new_scratch_path
from corate.sources.store import Store, Table
from corate.sources.tables import write_table
from corate.sources.text import READING_ORDER, read_lines

CATALOG = Table(
    "catalog",
    "item_id bigint, title string, line_id bigint, file_name string",
    ("item_id",),
)
REJECTED_TITLES = Table("rejected_titles", REJECTED_SCHEMA, ("line_id",))


def read_numbered_lines(spark: SparkSession, path: str, after: int = 0) -> DataFrame:
    """Read text files and number their lines in read order, starting at ``after + 1``."""
    numbered = number_rows(read_lines(spark, path), list(READING_ORDER), "number")
    return numbered.select(
        (col("number") + after).alias("line_id"), "file_name", "line"
    )


def load_ratings(
    lines: DataFrame, output: str, quarantine: str | None = None
) -> DataFrame:
    """Write ``line_id, user_id, item_id, rating`` for each rating line."""
    require_paths_absent(lines.sparkSession, output, quarantine)
    ratings = quarantine_malformed(formats.parse_ratings(lines), quarantine)
    return write_table(ratings.select("line_id", *USER_ITEM, "rating"), output)


def load_histories(
    lines: DataFrame, output: str, quarantine: str | None = None
) -> DataFrame:
    """Explode history lines and write one rating row per entry."""
    require_paths_absent(lines.sparkSession, output, quarantine)
    entries = explode_histories(
        quarantine_malformed(formats.parse_histories(lines), quarantine)
    )
    return write_table(
        entries.select("line_id", "entry_no", *USER_ITEM, "rating"), output
    )


def load_scores(
    lines: DataFrame, output: str, quarantine: str | None = None
) -> DataFrame:
    """Write the last ``score`` per user and movie, since earlier lines are running totals."""
    require_paths_absent(lines.sparkSession, output, quarantine)
    return write_table(
        final_scores(
            quarantine_malformed(formats.parse_scores(lines), quarantine), "line_id"
        ),
        output,
    )


def upsert_titles(lines: DataFrame, store: Store, strict: bool = False) -> DataFrame:
    """Upsert titles into the catalog, one batch per file, and return the catalog.

    A title only replaces one with a lower ``line_id``, so loads are idempotent and files can arrive
    in any order. For the same reason, rejected lines are merged into a quarantine table in the store.
    """
    titles, rejected = split_valid_and_rejected(formats.parse_titles(lines), strict)
    with store.batch() as batch:
        batch.merge(REJECTED_TITLES, rejected)
    for updates in _iter_title_updates_by_file(
        titles, store.read(CATALOG, near=titles)
    ):
        with store.batch() as batch:
            batch.merge(CATALOG, updates)
    return store.read(CATALOG)


def _iter_title_updates_by_file(
    titles: DataFrame, existing: DataFrame
) -> Iterator[DataFrame]:
    """For each file in name order, yield the titles that supersede those in ``existing`` and earlier files.

    Updates for all files are computed in one pass to avoid rereading the catalog for each file.
    """
    spark = titles.sparkSession
    staging_path = new_scratch_path(titles.sparkSession)
    file_ids, n_files = materialize_with_count(
        number_rows(titles.select("file_name").distinct(), ["file_name"], "file")
    )
    latest = titles.groupBy("file_name", "item_id").agg(
        F.max(struct("line_id", "title")).alias("last")
    )
    incoming = look_up(latest, file_ids, ["file_name"], ["item_id"]).select(
        "file", "item_id", "last.*", "file_name"
    )
    combined = incoming.unionByName(
        existing.selectExpr("0 as file", "item_id", "line_id"), allowMissingColumns=True
    )
    preceding_window = (
        Window.partitionBy("item_id")
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = combined.withColumn(
        "beaten", F.max("line_id").over(preceding_window) >= col("line_id")
    )
    updates = flagged.filter("file > 0 and beaten is not true").drop("beaten")
    updates.hint("rebalance", "file").write.partitionBy("file").parquet(staging_path)
    for file_id in range(1, n_files + 1):
        # A file with no updates still yields an empty batch, so its partition folder must exist.
        make_folder(spark, f"{staging_path}/file={file_id}")
        yield spark.read.schema(CATALOG.schema).parquet(
            f"{staging_path}/file={file_id}"
        )
