"""Builds user-facing recommendation lists from scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from corate.operators.packing import concat_entries_by_key
from corate.operators.product import UserPartitioning, Workload
from corate.operators.ranking import number_rows, running_totals, top_per_group
from corate.operators.ratings import USER_ITEM, user_item_links, drop_null_ids
from corate.operators.runs import ScoreRuns
from corate.operators.skew import KeySplit, explode_range, fits_broadcast, look_up
from corate.operators.tasks import Tasks
from corate.sources.scratch import counted, materialize, materialize_with_metrics


def exclude_seen(
    scores: DataFrame, seen: DataFrame, owners: UserPartitioning | None = None
) -> DataFrame:
    """Drop the rows whose user-movie pair appears in ``seen``.

    If the scores are already partitioned by ``owners``, only ``seen`` is shuffled.
    """
    seen_pairs = user_item_links(seen)
    if owners:
        return owners.tasks.join(
            scores, owners.of_candidates(seen_pairs), USER_ITEM, "left_anti"
        )
    return scores.join(seen_pairs, USER_ITEM, "left_anti")


def attach_titles(
    df: DataFrame,
    titles: DataFrame,
    item_col: str = "item_id",
    title_col: str = "title",
    load: Workload | ScoreRuns | None = None,
    tasks: Tasks | None = None,
) -> DataFrame:
    """Left-join movie titles on ``item_col`` and insert ``title_col`` right after it.

    Scores still partitioned by the matrix product's ``load`` are joined in place. Short lists
    assigned to ``tasks`` are materialized first, so each task looks up only the titles it needs.
    """
    output_cols = list(df.columns)
    output_cols.insert(output_cols.index(item_col) + 1, title_col)
    title_lookup = titles.select(
        col("item_id").alias(item_col), col("title").alias(title_col)
    )
    title_lookup, metrics = materialize_with_metrics(
        title_lookup,
        n_values=f"2 * count(*) + coalesce(sum(octet_length({title_col})), 0) div 8",
    )
    if fits_broadcast(metrics["n_values"]):
        return df.join(broadcast(title_lookup), item_col, "left").select(*output_cols)
    if load and item_col == "item_id":
        return load.with_items(df, title_lookup, "left").select(*output_cols)
    df = materialize(df)
    if tasks:
        return tasks.look_up(
            tasks.send(df), title_lookup, [item_col], "left", wanted=df
        ).select(*output_cols)
    split = KeySplit.measure(df, [item_col])
    return split.join(df, title_lookup, df.columns, split.n_rows, "left").select(
        *output_cols
    )


def final_scores(running_scores: DataFrame, *order_cols: str) -> DataFrame:
    """Return the last running ``score`` by ``order_cols`` per user and movie, and the row count ``n_lines``."""
    last_score = max_by("score", struct(*order_cols)).alias("score")
    return running_scores.groupBy(*USER_ITEM).agg(
        last_score, count("*").alias("n_lines")
    )


def filter_min_score(scores: DataFrame, min_score: float) -> DataFrame:
    """Keep the rows with a score of at least ``min_score``."""
    return scores.filter(col("score") >= min_score)


def top_k(
    scores: DataFrame,
    k: int,
    by: Column | str = "score",
    owners: UserPartitioning | None = None,
) -> DataFrame:
    """Return each user's top ``k`` movies with their ``rank``. Ties go to the lower movie id.

    Scores already partitioned by ``owners`` are ranked in their existing partitions.
    """
    return top_per_group(
        scores, owners.per_user if owners else ["user_id"], by, "item_id", k
    )


def rank_scores(scores: DataFrame) -> DataFrame:
    """Add each movie's per-user ``rank``, for lists of any length. Ties go to the lower movie id."""
    ranked = running_totals(
        scores, [desc("score"), "item_id"], per=["user_id"], rank=lit(1)
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def seen_lists(ratings: DataFrame, viewings: DataFrame) -> DataFrame:
    """Return each user's rated or watched movies as sorted ``item_ids``, with ``n_items`` and ``n_rated``.

    This is an export format; ``exclude_seen`` works on flat rows.
    """
    rated = drop_null_ids(ratings).selectExpr(*USER_ITEM, "1 as rated")
    watched = drop_null_ids(viewings).selectExpr(*USER_ITEM, "0 as rated")
    seen = (
        rated.unionByName(watched)
        .groupBy(*USER_ITEM)
        .agg(F.max("rated").alias("rated"))
    )
    counts = {"n_items": lit(1), "n_rated": col("rated")}
    entry = col("item_id").cast("string")
    user_lists = concat_entries_by_key(
        materialize(seen), "user_id", ["item_id"], entry, "item_ids", **counts
    )
    return user_lists.select("user_id", "item_ids", *counts)


def backfill_with_popular(
    users: DataFrame, recommendations: DataFrame, user_items: DataFrame, k: int
) -> DataFrame:
    """Return ``user_id, item_id, rank`` for the most popular movies that pad each list to ``k``.

    Popularity is a movie's row count in ``user_items``. Movies already in a user's history or
    recommendations are excluded, so each user only needs the top ``k`` + history length movies.
    """
    user_stats = (
        users.select("user_id", lit("wanted").alias("kind"))
        .unionByName(recommendations.select("user_id", lit("listed").alias("kind")))
        .unionByName(user_items.select("user_id", lit("linked").alias("kind")))
        .groupBy("user_id")
        .agg(
            expr("max(kind = 'wanted')").alias("wanted"),
            expr("count_if(kind = 'listed')").alias("n_listed"),
            (expr("count_if(kind = 'linked')") + k).alias("depth"),
        )
    )
    users_to_backfill, metrics = materialize_with_metrics(
        user_stats.filter(col("wanted") & (col("n_listed") < k)), deepest="max(depth)"
    )
    max_depth = metrics["deepest"] or 0
    popular_items = number_rows(
        user_items.groupBy("item_id").count(), [desc("count"), "item_id"], "place"
    )
    popular_items = counted(popular_items.filter(col("place") <= max_depth))
    candidates = look_up(
        explode_range(users_to_backfill, "depth", "place", max_depth, ["user_id"]),
        popular_items,
        ["place"],
        ["user_id"],
    )
    excluded = user_items.select(*USER_ITEM).unionByName(
        recommendations.select(*USER_ITEM)
    )
    backfill = top_k(candidates.join(excluded, USER_ITEM, "left_anti"), k, by="count")
    rank = (col("n_listed") + col("rank")).cast("int")
    return backfill.filter(rank <= k).select(*USER_ITEM, rank.alias("rank"))


def diff_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries whose rank changed, with ``old_rank``, ``new_rank`` and ``change_kind``."""
    old_ranks = old.select(*USER_ITEM, col("rank").alias("old_rank"))
    new_ranks = new.select(*USER_ITEM, col("rank").alias("new_rank"))
    change_kind = when(isnull("old_rank"), "added").when(isnull("new_rank"), "dropped")
    return (
        old_ranks.join(new_ranks, USER_ITEM, "full")
        .filter("old_rank is distinct from new_rank")
        .withColumn("change_kind", change_kind.otherwise("moved"))
    )
