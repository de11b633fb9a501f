"""Incremental maintenance of a stored co-occurrence matrix as its ratings change.

Ratings, cells and row totals are updated in one batch, so they are always consistent. Each batch
generates pairs only from the affected users' histories, and writes only the cells that change.
"""

import logging
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from corate.operators.matrix import (
    CELL,
    cooccurrence,
    cooccurrence_delta,
    row_totals,
    join_matrices,
)
from corate.operators.ratings import USER_ITEM, interactions, of_users, valid_ratings
from corate.sources import files
from corate.sources.scratch import materialize, materialize_with_count
from corate.sources.store import Batch, Store, Table
from corate.sources.tables import SCHEMAS

RATINGS = Table("ratings", SCHEMAS["ratings"])
MATRIX = Table("matrix", "item_a bigint, item_b bigint, n bigint", ("item_a", "item_b"))
TOTALS = Table("totals", "item_id bigint, total bigint", ("item_id",))

_log = logging.getLogger(__name__)


def start(store: Store, ratings: DataFrame) -> None:
    """Initialize the store with the valid ratings, their matrix and its row totals. No-op if already done."""
    if not store.has("start"):
        with store.batch("start") as batch:
            stored_ratings = batch.replace(RATINGS, valid_ratings(ratings))
            matrix = batch.replace(MATRIX, cooccurrence(interactions(stored_ratings)))
            batch.replace(TOTALS, row_totals(matrix))


def add_ratings(store: Store, ratings: DataFrame, batch_name: str) -> None:
    """Append a batch of new ratings. No-op if ``batch_name`` has already been committed."""
    if store.has(batch_name):
        return
    with store.batch(batch_name) as batch:
        new_ratings = batch.append(RATINGS, valid_ratings(ratings))
        existing_ratings = of_users(store.read(RATINGS, near=new_ratings), new_ratings)
        counts = (
            existing_ratings.select(*USER_ITEM, lit(1).alias("stored"))
            .unionByName(new_ratings.select(*USER_ITEM, lit(0).alias("stored")))
            .groupBy(*USER_ITEM)
            .agg(F.sum("stored").alias("before"), count("*").alias("after"))
        )
        _update_matrix_and_totals(batch, cooccurrence_delta(materialize(counts)))


def erase_users(store: Store, users: DataFrame) -> list[str]:
    """Delete the ratings of ``users`` and subtract their contribution from the matrix.

    The ratings table is rewritten without them. Returns the folders from earlier runs that still hold
    old copies; erasure is complete only once the store's owner deletes them. These folders are also
    reported in the log and listed in a file under ``still_to_delete`` in the store.
    """
    user_ids = materialize(users.select("user_id").distinct())
    erased, n_erased = materialize_with_count(
        store.read(RATINGS, near=user_ids).join(user_ids, "user_id", "left_semi")
    )
    if n_erased:
        erased_counts = cooccurrence(interactions(erased))
        with store.batch() as batch:
            batch.replace(
                RATINGS, store.read(RATINGS).join(user_ids, "user_id", "left_anti")
            )
            _update_matrix_and_totals(
                batch, erased_counts.selectExpr(*CELL, "-n as change")
            )
    stale_paths = store.purge(RATINGS)
    if stale_paths:
        report_path = f"{store.path}/still_to_delete/{sha256(repr(stale_paths).encode()).hexdigest()[:16]}.txt"
        files.write_lines(store.spark, report_path, stale_paths)
        _log.warning(
            "erased users are still in %d folders of earlier runs, listed in %s",
            len(stale_paths),
            report_path,
        )
    return stale_paths


def get_matrix_changes(store: Store) -> DataFrame:
    """Return ``n_before`` and ``n_after`` for the cells that differ from the initial load."""
    joined = join_matrices(
        n_before=store.read(MATRIX, as_of="start"), n_after=store.read(MATRIX)
    )
    return joined.filter("n_before != n_after")


def apply_count_deltas(batch: Batch, table: Table, deltas: DataFrame) -> None:
    """Apply materialized deltas (keys and ``change``) to a count table, deleting rows that reach 0."""
    keys = list(table.keys)
    count_col = table.columns[-1]
    # The semi join lets a small batch select its matching rows without shuffling the table.
    affected = batch.store.read(table, near=deltas).join(deltas, keys, "left_semi")
    updated = deltas.join(affected, keys, "left").withColumn(
        count_col, expr(f"coalesce({count_col}, 0) + change")
    )
    batch.merge(table, updated, delete=col(count_col) == 0)


def _update_matrix_and_totals(batch: Batch, deltas: DataFrame) -> None:
    deltas = materialize(deltas)
    apply_count_deltas(batch, MATRIX, deltas)
    total_deltas = deltas.groupBy(col("item_a").alias("item_id")).agg(
        F.sum("change").alias("change")
    )
    apply_count_deltas(batch, TOTALS, materialize(total_deltas))
