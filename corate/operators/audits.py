"""Data quality checks on ratings, titles and saved matrices, to run before relying on a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    xxhash64,
)

from corate.functions.numbers import is_finite
from corate.functions.text import title_key
from corate.operators.matrix import CELL, sum_duplicate_cells, join_matrices
from corate.operators.ratings import MAX_STARS, MIN_STARS, USER_ITEM
from corate.sources.scratch import materialize


def check_rating_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per ``check_name`` with the count (``n_failed``) and fraction (``share``) of failing rows.

    All checks run in a single scan by aggregating per distinct row, then per key, then per movie.
    """
    has_rating = coalesce(is_finite(col("rating")), lit(False))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    distinct_rows = ratings.groupBy(*USER_ITEM, "rating", "rated_at").agg(
        F.count("*").alias("n_rows")
    )
    has_key = isnotnull("user_id") & isnotnull("item_id")
    per_key_counts = {
        "null_user": count_rows_where(isnull("user_id")),
        "null_item": count_rows_where(isnull("item_id")),
        "null_time": count_rows_where(isnull("rated_at")),
        "no_rating": count_rows_where(~has_rating),
        "out_of_range": count_rows_where(
            has_rating & ~col("rating").between(MIN_STARS, MAX_STARS)
        ),
        "repeated_row": F.sum("n_rows") - F.count("*"),
        "repeated_key": greatest(count_rows_where(has_key) - 1, lit(0)),
        "n_rows": F.sum("n_rows"),
    }
    sums = [F.sum(name).alias(name) for name in per_key_counts]
    totals = (
        distinct_rows.groupBy(*USER_ITEM)
        .agg(*(count.alias(name) for name, count in per_key_counts.items()))
        .groupBy("item_id")
        .agg(*sums)
        .join(movies.select("item_id", lit(True).alias("listed")), "item_id", "left")
        .agg(
            *sums,
            count_rows_where(isnotnull("item_id") & isnull("listed")).alias(
                "unknown_item"
            )
        )
    )
    checks = totals.fillna(0).unpivot("n_rows", None, "check_name", "n_failed")
    return checks.withColumn("share", try_divide("n_failed", "n_rows")).drop("n_rows")


def find_invalid_cells(saved: DataFrame) -> DataFrame:
    """Return ``item_a, item_b, problem, n`` for each error in a saved matrix, read as one row per file line."""
    cells = materialize(
        saved.groupBy(*CELL).agg(F.sum("n").alias("n"), F.count("*").alias("lines"))
    )
    transposed = cells.selectExpr(
        "item_b as item_a", "item_a as item_b", "n as mirror_n"
    )
    problems = array(
        when(col("lines") > 1, "repeated"),
        when(col("n") <= 0, "not_positive"),
        when(isnull("mirror_n"), "no_mirror"),
        when(col("n") != col("mirror_n"), "asymmetric"),
    )
    invalid_cells = (
        cells.join(transposed, CELL, "left")
        .select(*CELL, explode(problems).alias("problem"), "n")
        .filter(isnotnull("problem"))
    )
    missing_diagonal = (
        cells.selectExpr(
            "explode(array(item_a, item_b)) as item", "item_a = item_b as diagonal"
        )
        .groupBy("item")
        .agg(F.max("diagonal").alias("diagonal"))
        .filter("not diagonal")
        .selectExpr("item as item_a", "item as item_b", "'no_diagonal' as problem")
    )
    return invalid_cells.unionByName(missing_diagonal, allowMissingColumns=True)


def measure_row_drift(saved: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return each movie's saved and fresh row totals and the total variation ``distance`` between the rows.

    Rows are normalized to sum to 1, so uniform growth is not drift. Saved counts below 1 are ignored.
    """
    cells = materialize(
        join_matrices(saved=sum_duplicate_cells(saved.filter("n > 0")), fresh=fresh)
    )
    totals = cells.groupBy("item_a").agg(
        F.sum("saved").alias("saved_total"), F.sum("fresh").alias("fresh_total")
    )
    abs_diff = F.abs(
        try_divide("saved", "saved_total") - try_divide("fresh", "fresh_total")
    )
    return (
        cells.join(materialize(totals), "item_a")
        .groupBy(col("item_a").alias("item_id"), "saved_total", "fresh_total")
        .agg((F.sum(abs_diff) / 2).alias("distance"))
    )


def find_duplicate_titles(movies: DataFrame) -> DataFrame:
    """Return movies that share a normalized title, with their ``group_id`` and ``group_size``."""
    with_title = movies.filter(isnotnull("title"))
    with_key = materialize(
        with_title.withColumn("key", title_key(col("title")))
    ).filter("key != ''")
    groups = with_key.groupBy("key").agg(
        F.min("item_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return with_key.join(materialize(groups.filter("group_size > 1")), "key").drop(
        "key"
    )


def find_duplicate_profiles(entries: DataFrame, min_items: int) -> DataFrame:
    """Return users who rated at least ``min_items`` movies and have the same set of ratings as another user.

    ``entries`` is a materialized table of distinct ``user_id, item_id, rating``. Users are grouped by
    an order-independent fingerprint, which avoids collecting their histories. To handle hash collisions,
    each user is compared entry by entry with the group's first user, and mismatched users are regrouped.
    """
    fingerprints = (
        entries.groupBy(*USER_ITEM)
        .agg(F.count("*").alias("n_entries"), bit_xor(_entry_hash()).alias("hash"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_items"),
            F.sum("n_entries").alias("n_entries"),
            bit_xor("hash").alias("hash"),
        )
    )
    pending = materialize(fingerprints.filter(col("n_items") >= min_items))
    members = None
    while True:
        compared = materialize(_compare_with_first(pending, entries))
        matched = compared.filter("n_equal = n_entries").select(
            "user_id", "group_id", "n_items"
        )
        members = matched if members is None else members.unionByName(matched)
        pending = compared.filter("n_equal < n_entries").select(*pending.columns)
        if pending.isEmpty():
            break
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    groups = members.join(materialize(sizes.filter("group_size > 1")), "group_id")
    return groups.select("user_id", "group_id", "group_size", "n_items")


def _entry_hash() -> Column:
    return xxhash64("item_id", "rating")


def _compare_with_first(users: DataFrame, entries: DataFrame) -> DataFrame:
    """For users who share a fingerprint, count the entries that match those of the group's lowest user id."""
    fingerprint_cols = ["n_items", "n_entries", "hash"]
    groups = users.groupBy(*fingerprint_cols).agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("n")
    )
    groups = materialize(groups.filter("n > 1").drop("n"))
    reference_entries = entries.selectExpr(
        "user_id as group_id", "item_id", "rating", "true as found"
    )
    return (
        users.join(groups, fingerprint_cols)
        .join(entries, "user_id")
        .join(reference_entries, ["group_id", "item_id", "rating"], "left")
        .groupBy("user_id", "group_id", *fingerprint_cols)
        .agg(F.count("found").alias("n_equal"))
    )
