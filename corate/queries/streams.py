"""Streaming jobs that process all available input and then stop.

Rerunning with the same ``output`` resumes from the checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from corate.plans.matrix_store import MATRIX
from corate.queries import inputs
from corate.queries import sql_parts as sql
from corate.queries.inputs import LIST_LENGTH, open_store
from corate.sources.tables import stream_table
from corate.streaming import feed, ingest, trending, verified


def stream_ingest_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new rating lines exactly once and return per-file load statistics."""
    store = open_store(spark, output)
    ingest.ingest_ratings(stream_table(spark, data_dir, "rating_lines"), store)
    return ingest.build_file_report(store)


STREAM_INGEST_RATING_FILES_SQL = f"""
WITH {sql.RATING_LINES_CTE}
SELECT file_name, count(rating) AS n_loaded, count(*) - count(rating) AS n_rejected,
       count(DISTINCT user_id) AS n_users, coalesce(sum(rating), 0) AS rating_sum
FROM rating_lines LEFT JOIN rated USING (line_id) GROUP BY file_name
"""


def stream_user_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each user's rating history from the upserts and deletes in the change feed."""
    store = open_store(spark, output)
    feed.maintain_histories(stream_table(spark, data_dir, "rating_changes"), store)
    return store.read(feed.HISTORIES)


STREAM_USER_HISTORIES_SQL = f"""
WITH {sql.VALID_CHANGES_CTE}, decided AS (SELECT * FROM valid QUALIFY {sql.IS_LATEST_CHANGE})
SELECT user_id, count(*) FILTER (op = 'put') AS n_items,
       {sql.HISTORY_AGG_EXPR} FILTER (op = 'put') AS history, max(changed_at) AS last_changed_at
FROM decided GROUP BY user_id HAVING n_items > 0
"""


def stream_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the co-occurrence matrix of active ratings from the change feed."""
    store = open_store(spark, output)
    feed.maintain_matrix(stream_table(spark, data_dir, "rating_changes"), store)
    return store.read(MATRIX)


STREAM_COOCCURRENCE_SQL = f"""
WITH {sql.VALID_CHANGES_CTE}, live AS (SELECT * FROM valid QUALIFY {sql.IS_LATEST_CHANGE} AND op = 'put'),
{sql.build_matrix_cte("live")}
SELECT * FROM matrix
"""


def stream_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each user's top 10 items, scoring their latest feed ratings against a static matrix."""
    store = open_store(spark, output)
    changes = stream_table(spark, data_dir, "rating_changes")
    feed.maintain_recommendations(
        changes, store, inputs.build_recommender(spark, data_dir), LIST_LENGTH
    )
    return feed.read_fresh_lists(store)


STREAM_RECOMMENDATIONS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.VALID_CHANGES_CTE},
puts AS (SELECT * FROM valid WHERE op = 'put' QUALIFY {sql.IS_LATEST_CHANGE}),
{sql.build_matrix_cte("used")}, {sql.build_scores_cte("puts")}
SELECT * FROM (
    SELECT user_id, item_id, score,
           (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS rank
    FROM candidates ANTI JOIN used USING (user_id, item_id)
) WHERE rank <= 10
"""


def stream_trending_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 10 most-rated movies per 24-hour window, sliding every 6 hours."""
    store = open_store(spark, output)
    trending.maintain_window_counts(
        stream_table(spark, data_dir, "rating_changes"), store
    )
    return trending.get_top_items_per_window(store, LIST_LENGTH)


STREAM_TRENDING_ITEMS_SQL = f"""
WITH {sql.VALID_CHANGES_CTE},
counts AS (
    SELECT to_timestamp((floor(epoch(changed_at) / 21600) - back) * 21600) AS window_start, item_id,
           count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM valid, range(4) AS slides(back)
    WHERE op = 'put' AND received_at <= changed_at + INTERVAL 1 HOUR GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY n_ratings DESC, item_id))::INT AS rank
FROM counts QUALIFY rank <= 10
"""


def stream_verified_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each new rating, count the user's views of that movie in the preceding 72 hours."""
    store = open_store(spark, output)
    changes = stream_table(spark, data_dir, "rating_changes")
    verified.maintain_verified_ratings(
        changes, stream_table(spark, data_dir, "watch_log"), store
    )
    return store.read(verified.VERIFIED_RATINGS).drop("changed_at")


STREAM_VERIFIED_RATINGS_SQL = f"""
WITH {sql.VALID_CHANGES_CTE}
SELECT change_id, c.user_id, c.item_id, count(watched_at) AS n_viewings,
       max(watched_at) AS last_watched_at
FROM valid c LEFT JOIN (SELECT DISTINCT * FROM watch_log) w
    ON w.user_id = c.user_id AND w.item_id = c.item_id
    AND watched_at BETWEEN changed_at - INTERVAL 72 HOURS AND changed_at
WHERE op = 'put' GROUP BY ALL
"""
