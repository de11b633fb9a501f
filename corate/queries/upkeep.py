"""Table maintenance jobs: merges, incremental updates, user erasure and publishing."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from corate.operators.ratings import split_by_time
from corate.operators.recommender import Recommender
from corate.plans import matrix_store, rating_store, serving
from corate.queries import inputs
from corate.queries import sql_parts as sql
from corate.queries.inputs import LIST_LENGTH, open_store
from corate.sources.tables import read_table

NOVEMBER = datetime(2024, 11, 1, tzinfo=UTC)
DECEMBER = datetime(2024, 12, 1, tzinfo=UTC)

_CHANGED_CELLS = """
SELECT item_a, item_b, coalesce(earlier.n, 0) AS n_before, coalesce(later.n, 0) AS n_after
FROM earlier FULL JOIN later USING (item_a, item_b) WHERE n_before <> n_after
"""


def merge_rating_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the current ratings, merge in the change feed and return the active ratings."""
    store = open_store(spark, output)
    rating_store.start(store, read_table(spark, data_dir, "ratings"))
    rating_store.merge_change_feed(store, read_table(spark, data_dir, "rating_changes"))
    return rating_store.read_active_ratings(store)


MERGE_RATING_CHANGES_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.VALID_CHANGES_CTE},
stored AS (SELECT * FROM used QUALIFY {sql.IS_LATEST_RATING}),
decided AS (SELECT * FROM valid QUALIFY {sql.IS_LATEST_CHANGE}),
applied AS (
    SELECT decided.* FROM decided LEFT JOIN stored USING (user_id, item_id)
    WHERE rated_at IS NULL OR changed_at >= rated_at
)
SELECT *, 'stored' AS origin FROM stored ANTI JOIN applied USING (user_id, item_id)
UNION ALL SELECT user_id, item_id, rating, changed_at, 'feed' FROM applied WHERE op = 'put'
"""


def update_matrix_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the matrix through October 2024, apply two incremental batches and return changed cells."""
    store = open_store(spark, output)
    initial_ratings, new_ratings = split_by_time(
        read_table(spark, data_dir, "ratings"), NOVEMBER
    )
    matrix_store.start(store, initial_ratings)
    november_ratings, remaining_ratings = split_by_time(new_ratings, DECEMBER)
    matrix_store.add_ratings(store, november_ratings, "2024-11")
    matrix_store.add_ratings(store, remaining_ratings, "2024-12")
    return matrix_store.get_matrix_changes(store)


UPDATE_MATRIX_INCREMENTALLY_SQL = f"""
WITH {sql.VALID_RATINGS_CTE},
start AS (SELECT * FROM used WHERE rated_at IS NULL OR rated_at < TIMESTAMPTZ '2024-11-01 00:00:00+00'),
{sql.build_matrix_cte("start", "earlier")}, {sql.build_matrix_cte("used", "later")}
{_CHANGED_CELLS}
"""


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the ratings and matrix, erase closed accounts from both and return changed cells."""
    store = open_store(spark, output)
    matrix_store.start(store, read_table(spark, data_dir, "ratings"))
    matrix_store.erase_users(store, read_table(spark, data_dir, "closed_accounts"))
    return matrix_store.get_matrix_changes(store)


ERASE_CLOSED_ACCOUNTS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE},
remaining AS (SELECT * FROM used ANTI JOIN closed_accounts USING (user_id)),
{sql.build_matrix_cte("used", "earlier")}, {sql.build_matrix_cte("remaining", "later")}
{_CHANGED_CELLS}
"""


def refresh_top_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the top-10 lists as of 2024-12-01, refresh them from all ratings and return rank changes."""
    store = open_store(spark, output)
    ratings = read_table(spark, data_dir, "ratings")
    initial_ratings, _ = split_by_time(ratings, DECEMBER)
    serving.store_lists(store, Recommender.fit(initial_ratings).top_lists(LIST_LENGTH))
    return serving.refresh_lists(store, Recommender.fit(ratings).top_lists(LIST_LENGTH))


REFRESH_TOP_LISTS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE},
start AS (SELECT * FROM used WHERE rated_at IS NULL OR rated_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'),
earlier AS (WITH {sql.build_model_cte("start")} SELECT * FROM candidates WHERE rank <= 10),
later AS (WITH {sql.build_model_cte("used")} SELECT * FROM candidates WHERE rank <= 10)
SELECT user_id, item_id, earlier.rank AS old_rank, later.rank AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'dropped' ELSE 'moved' END
           AS change_kind
FROM earlier FULL JOIN later USING (user_id, item_id) WHERE old_rank IS DISTINCT FROM new_rank
"""


def publish_user_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish 10 movies per user with a rating or view: personalized first, then popular fallbacks."""
    raters = read_table(spark, data_dir, "ratings").select("user_id")
    users = raters.unionByName(
        read_table(spark, data_dir, "watch_log").select("user_id")
    )
    model = inputs.build_recommender(spark, data_dir)
    return serving.publish_lists(open_store(spark, output), model, users, LIST_LENGTH)


PUBLISH_USER_LISTS_SQL = f"""
WITH {sql.MODEL_CTE}, {sql.USER_ITEM_PAIRS_CTE},
known AS (
    SELECT user_id FROM (SELECT user_id FROM ratings UNION SELECT user_id FROM watch_log)
    WHERE user_id IS NOT NULL
),
listed AS (
    SELECT user_id, item_id, rank IS NOT NULL AS personal,
           row_number() OVER (PARTITION BY user_id ORDER BY rank NULLS LAST, n_users DESC, item_id)
               AS place
    FROM (SELECT * FROM known, audience) ANTI JOIN links USING (user_id, item_id)
    LEFT JOIN candidates USING (user_id, item_id)
    QUALIFY place <= 10
)
SELECT user_id, coalesce(string_agg(item_id, ',' ORDER BY place), '') AS item_ids,
       (count(*) FILTER (personal))::INT AS n_personal,
       (count(*) FILTER (NOT personal))::INT AS n_popular
FROM known LEFT JOIN listed USING (user_id) GROUP BY user_id
"""
