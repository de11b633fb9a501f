"""The co-occurrence matrix, as rows of ``item_a, item_b, n``.

``n`` is the product of a user's row counts for the two movies, summed over all users. The matrix
is sparse and symmetric, and includes the diagonal.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, greatest, least, lit

from corate.operators.packing import concat_entries_by_key
from corate.operators.pairs import symmetrize, group_by_item_pair, tiled_pairs
from corate.operators.ranking import top_per_group
from corate.operators.ratings import explode_histories, of_users
from corate.operators.skew import look_up
from corate.sources.scratch import counted, materialize, project_columns

CELL = ["item_a", "item_b"]


def cooccurrence(interactions: DataFrame, group: str = "user_id") -> DataFrame:
    """Build the matrix from a materialized table of ``n_rows`` with one row per ``group`` and movie.

    Only the upper triangle is aggregated and shuffled, then mirrored. Similar histories are
    co-located, so few tasks emit a partial count for any one cell, regardless of the task count.
    """
    pairs = tiled_pairs(
        interactions.select(group, "item_id", "n_rows"), [group], gathered=True
    )
    cells = symmetrize(
        group_by_item_pair(pairs, diagonal=True).agg(
            expr("sum(a.n_rows * b.n_rows) as n")
        )
    )
    # Sorted cells compress better, in files and in later shuffles.
    return cells.sortWithinPartitions(*CELL)


def cooccurrence_rows(interactions: DataFrame, items: DataFrame) -> DataFrame:
    """Compute only the matrix rows for ``items``. Intended for a small number of movies."""
    requested_items = counted(items.selectExpr("item_id", "true as wanted").distinct())
    entries = look_up(
        interactions.select("user_id", "item_id", "n_rows"),
        requested_items,
        ["item_id"],
        ["user_id"],
        "left",
    )
    pairs = tiled_pairs(
        materialize(of_users(entries, entries.filter("wanted"))),
        ["user_id"],
        left="wanted is true",
    )
    cells = pairs.selectExpr(
        "a.item_id as item_a", "b.item_id as item_b", "a.n_rows * b.n_rows as n"
    )
    return sum_duplicate_cells(cells)


def history_cooccurrence(histories: DataFrame) -> DataFrame:
    """Build the matrix from packed histories. Each ``line_id`` counts separately, even for the same user."""
    by_line_and_item = explode_histories(histories).groupBy("line_id", "item_id")
    return cooccurrence(
        materialize(by_line_and_item.agg(count("*").alias("n_rows"))), "line_id"
    )


def count_common_raters(user_items: DataFrame) -> DataFrame:
    """Count the users who rated both movies as ``n_both``, for each pair with ``item_a < item_b``."""
    pairs = tiled_pairs(user_items.select("user_id", "item_id"), ["user_id"])
    return group_by_item_pair(pairs).agg(count("*").alias("n_both"))


def cooccurrence_delta(counts: DataFrame) -> DataFrame:
    """Compute the non-zero ``change`` of each cell when some users' row counts change.

    ``counts`` is a materialized table of ``user_id, item_id, before, after`` with those users' full
    histories. Two unchanged entries are never paired, so the cost scales with the size of the change.
    """
    entries = counts.withColumn("changed", col("before") != col("after"))
    pairs = tiled_pairs(entries, ["user_id"], left="changed")
    unique_pairs = pairs.filter("not b.changed or a.item_id <= b.item_id")
    upper_triangle = unique_pairs.groupBy(
        least("a.item_id", "b.item_id").alias("item_a"),
        greatest("a.item_id", "b.item_id").alias("item_b"),
    ).agg(expr("sum(a.after * b.after - a.before * b.before)").alias("change"))
    return symmetrize(upper_triangle.filter("change != 0"))


def row_totals(matrix: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``item_id, total``: the sum of each matrix row, used to normalize that movie's scores.

    ``extra_aggs`` are additional aggregates of each row, computed in the same pass.
    """
    return matrix.groupBy(col("item_a").alias("item_id")).agg(
        F.sum("n").alias("total"), *extra_aggs
    )


def history_lengths(interactions: DataFrame) -> DataFrame:
    """Count each user's rating rows and materialize the result as ``user_id, length``."""
    return counted(interactions.groupBy("user_id").agg(F.sum("n_rows").alias("length")))


def totals_without_matrix(interactions: DataFrame) -> DataFrame:
    """Compute ``item_id, total, diagonal`` in linear time: each row adds its user's history length."""
    return (
        look_up(interactions, history_lengths(interactions), ["user_id"], ["item_id"])
        .groupBy("item_id")
        .agg(
            expr("sum(n_rows * length)").alias("total"),
            expr("sum(n_rows * n_rows)").alias("diagonal"),
        )
    )


def normalize_cooccurrence(matrix: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the ``total`` of the candidate ``item_b`` and ``weight = n / total`` to each cell.

    Cells whose candidate has a missing or zero total cannot be normalized and are dropped.
    ``totals`` should be materialized. Skewed ``item_b`` keys are spread across tasks.
    """
    cells = look_up(
        matrix,
        project_columns(totals, "item_id as item_b", "total"),
        ["item_b"],
        ["item_a"],
    )
    return cells.filter("total != 0").selectExpr(
        *matrix.columns, "total", "n / total as weight"
    )


def neighbor_lists(matrix: DataFrame) -> DataFrame:
    """Format each row of a materialized matrix as ``n_neighbors`` and ``neighbors`` (``item:n,...``).

    This is an export format. Scoring packs rows into bounded-size chunks instead.
    """
    cells = matrix.withColumnRenamed("item_a", "item_id")
    entry = concat_ws(":", "item_b", "n")
    return concat_entries_by_key(
        cells, "item_id", ["item_b"], entry, "neighbors", n_neighbors=lit(1)
    )


def top_k_neighbors(matrix: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` largest off-diagonal cells of each row, with their ``rank``."""
    return top_per_group(
        matrix.filter("item_a != item_b"), ["item_a"], "n", "item_b", k
    )


def sum_duplicate_cells(cells: DataFrame) -> DataFrame:
    """Sum the counts of duplicate cells, such as those in a saved matrix."""
    return cells.groupBy(*CELL).agg(F.sum("n").alias("n"))


def join_matrices(**matrices: DataFrame) -> DataFrame:
    """Full outer join matrices with one row per cell. Each keyword names a count column, 0 if absent."""
    aliased = (
        matrix.select(*CELL, col("n").alias(name)) for name, matrix in matrices.items()
    )
    return reduce(lambda left, right: left.join(right, CELL, "full"), aliased).fillna(
        0, list(matrices)
    )
