"""Serving tables for a front end: ranked lists, one-row-per-user lists, and a pruned model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
)

from corate.functions.text import format_id_list
from corate.operators.lists import diff_rankings, backfill_with_popular
from corate.operators.matrix import CELL, normalize_cooccurrence
from corate.operators.ratings import USER_ITEM
from corate.operators.recommender import Recommender
from corate.sources.scratch import materialize, materialize_with_count
from corate.sources.store import Store, Table
from corate.sources.tables import write_table

RANKED_LISTS = Table(
    "ranked_lists", "user_id bigint, item_id bigint, rank int", ("user_id", "item_id")
)
USER_LISTS = Table(
    "user_lists",
    "user_id bigint, item_ids string, n_personal int, n_popular int",
    ("user_id",),
)
PRUNED_MODEL_SCHEMA = "item_a bigint, item_b bigint, n bigint, total bigint"


def store_lists(store: Store, lists: DataFrame) -> None:
    """Overwrite the stored ranked lists with ``lists``."""
    with store.batch() as batch:
        batch.replace(RANKED_LISTS, lists)


def refresh_lists(store: Store, lists: DataFrame) -> DataFrame:
    """Update the stored ranked lists to match ``lists``, writing only changed rows, and return the changes."""
    changes, n_changes = materialize_with_count(
        diff_rankings(store.read(RANKED_LISTS), lists)
    )
    if n_changes:
        with store.batch() as batch:
            updates = changes.withColumnRenamed("new_rank", "rank")
            batch.merge(RANKED_LISTS, updates, delete=isnull("rank"))
    return changes


def publish_lists(
    store: Store, model: Recommender, users: DataFrame, k: int
) -> DataFrame:
    """Atomically overwrite the serving table with one row per user in ``users``, and return it.

    Lists shorter than ``k`` are backfilled with the most rated movies.
    """
    user_ids = materialize(
        users.select("user_id").filter(isnotnull("user_id")).distinct()
    )
    personalized = materialize(model.top_lists(k).select(*USER_ITEM, "rank"))
    popular = backfill_with_popular(user_ids, personalized, model.profiles, k)
    entries = personalized.withColumn("personal", lit(True)).unionByName(
        popular.withColumn("personal", lit(False))
    )
    ranked_item_ids = sort_array(collect_list(struct("rank", "item_id"))).item_id
    lists = entries.groupBy("user_id").agg(
        format_id_list(ranked_item_ids).alias("item_ids"),
        count_if("personal").cast("int").alias("n_personal"),
        count_if(~col("personal")).cast("int").alias("n_popular"),
    )
    user_lists = user_ids.join(lists, "user_id", "left").fillna(
        {"item_ids": "", "n_personal": 0, "n_popular": 0}
    )
    with store.batch() as batch:
        return batch.replace(USER_LISTS, user_lists)


def save_pruned_model(model: Recommender, n_neighbors: int, path: str) -> None:
    """Write the cells for each movie's top neighbors, with the totals of the unpruned matrix.

    Each movie's diagonal cell is also kept. It adds no new candidates, but stores the movie's total.
    """
    cells = normalize_cooccurrence(model.pruned_cells(n_neighbors), model.divisors())
    write_table(cells.select(*CELL, "n", "total"), path)


def load_pruned_model(
    spark: SparkSession, path: str, profiles: DataFrame
) -> Recommender:
    """Load a saved pruned model as a recommender that scores ``profiles``."""
    cells = spark.read.schema(PRUNED_MODEL_SCHEMA).parquet(path)
    totals = cells.filter("item_a = item_b").selectExpr("item_a as item_id", "total")
    return Recommender(profiles, cells.drop("total"), totals)
