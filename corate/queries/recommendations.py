"""Recommendation queries over the ratings table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corate.functions.numbers import round_to_nine_decimals
from corate.operators import recommender
from corate.operators.audience import top_users_per_item
from corate.operators.lists import attach_titles, seen_lists
from corate.operators.ratings import decayed_interactions
from corate.operators.recommender import Recommender
from corate.operators.search import pruned_top_candidates
from corate.operators.sessions import recent_viewers
from corate.plans import serving
from corate.queries import inputs
from corate.queries import sql_parts as sql
from corate.queries.inputs import LIST_LENGTH, MIN_SCORE
from corate.sources.tables import read_table

ACTIVE_PERIOD = timedelta(days=7)
AUDIENCE_SIZE = 20
HALF_LIFE = timedelta(days=180)
KEPT_NEIGHBORS = 20
# Number of cells per matrix row scored up front. The rest are bounded and read only if they could affect the result.
EXACT_CELLS = 32


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored, unrated movies for each user, using the text pipeline's rounding."""
    movies = read_table(spark, data_dir, "movies")
    return recommender.recommend(
        read_table(spark, data_dir, "ratings"), movies, rounded=True
    )


RECOMMEND_SQL = f"""
WITH {sql.MODEL_CTE}
SELECT user_id, item_id, title, rounded AS score FROM candidates LEFT JOIN movies USING (item_id)
"""


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated movies by unrounded score, with titles."""
    movies = read_table(spark, data_dir, "movies")
    return recommender.recommend(
        read_table(spark, data_dir, "ratings"), movies, k=LIST_LENGTH
    )


RECOMMEND_TOP_K_SQL = f"""
WITH {sql.MODEL_CTE}
SELECT user_id, item_id, title, score, rank
FROM candidates LEFT JOIN movies USING (item_id) WHERE rank <= 10
"""


def recommend_min_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unrated movies with a rounded score of at least 2."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return recommender.recommend(ratings, movies, rounded=True, min_score=MIN_SCORE)


RECOMMEND_MIN_SCORE_SQL = f"{RECOMMEND_SQL} WHERE rounded >= 2"


def recommend_excluding_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unrounded scores, excluding movies in the user's watch log."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return recommender.recommend(
        ratings, movies, exclude=read_table(spark, data_dir, "watch_log")
    )


RECOMMEND_EXCLUDING_WATCHED_SQL = f"""
WITH {sql.MODEL_CTE}
SELECT user_id, item_id, title, score
FROM scores ANTI JOIN watch_log USING (user_id, item_id) LEFT JOIN movies USING (item_id)
"""


def recommend_for_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-10 recommendations for users active in the watch log's last week, using all users' ratings."""
    active_users = recent_viewers(
        read_table(spark, data_dir, "watch_log"), ACTIVE_PERIOD
    )
    return recommender.recommend(
        read_table(spark, data_dir, "ratings"), users=active_users, k=LIST_LENGTH
    )


RECOMMEND_FOR_ACTIVE_USERS_SQL = f"""
WITH {sql.MODEL_CTE},
active AS (
    SELECT user_id FROM watch_log QUALIFY watched_at >= max(watched_at) OVER () - INTERVAL 168 HOURS
)
SELECT user_id, item_id, score, rank FROM candidates SEMI JOIN active USING (user_id) WHERE rank <= 10
"""


def recommend_pruned_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a model pruned to 20 neighbors per movie and return its top-10 recommendations."""
    model = inputs.build_recommender(spark, data_dir)
    model_path = f"{inputs.resolve_output_folder(spark, output)}/model"
    serving.save_pruned_model(model, KEPT_NEIGHBORS, model_path)
    return serving.load_pruned_model(spark, model_path, model.profiles).top_lists(
        LIST_LENGTH
    )


RECOMMEND_PRUNED_MATRIX_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.build_matrix_cte("used")}, {sql.NEIGHBORS_CTE},
kept AS (SELECT * FROM neighbors WHERE place <= 20), {sql.build_scores_cte("used", "kept")}
SELECT user_id, item_id, score, rank FROM candidates WHERE rank <= 10
"""


def recommend_time_decayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-10 recommendations, decaying ratings with a 180-day half-life from each user's latest rating."""
    profiles = decayed_interactions(
        inputs.read_valid_ratings(spark, data_dir), HALF_LIFE
    )
    model = Recommender.of_interactions(profiles)
    return model.top_lists(LIST_LENGTH, by=round_to_nine_decimals(col("score")))


RECOMMEND_TIME_DECAYED_SQL = f"""
WITH {sql.VALID_RATINGS_CTE},
aged AS (
    SELECT *, (max(epoch_us(rated_at)) OVER (PARTITION BY user_id) - epoch_us(rated_at)) / 864e8 AS age
    FROM used WHERE rated_at IS NOT NULL
),
weighted AS (SELECT user_id, item_id, pow(0.5, age / 180) * rating AS rating FROM aged),
{sql.build_model_cte("weighted")}
SELECT * FROM (
    SELECT user_id, item_id, score,
           (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id))::INT AS rank
    FROM candidates
) WHERE rank <= 10
"""


def approx_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-10 recommendations from each matrix row's largest cells, reading the rest only as needed."""
    model = inputs.build_recommender(spark, data_dir)
    return pruned_top_candidates(model.profiles, model.matrix, LIST_LENGTH, EXACT_CELLS)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated movie that contributes most to each top-10 recommendation, with its score contribution."""
    model = inputs.build_recommender(spark, data_dir)
    recommendations = model.top_lists(LIST_LENGTH, with_task=True)
    explanations = model.explain(
        recommendations.select("user_id", "item_id", "rank", "score", "task")
    )
    return attach_titles(
        explanations, read_table(spark, data_dir, "movies"), "source_id", "source_title"
    )


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {sql.MODEL_CTE},
parts AS (
    SELECT user_id, item_id, source_id, sum(product) / max(total) AS contribution
    FROM terms GROUP BY ALL
)
SELECT user_id, c.item_id, rank, score, source_id, title AS source_title, contribution,
       count(*) OVER (PARTITION BY user_id, c.item_id) AS n_sources
FROM candidates c JOIN parts USING (user_id, item_id) LEFT JOIN movies ON movies.item_id = source_id
WHERE rank <= 10
QUALIFY row_number() OVER (PARTITION BY user_id, c.item_id ORDER BY contribution DESC, source_id) = 1
"""


def top_audience_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the 20 highest-scoring users who have not rated it."""
    model = inputs.build_recommender(spark, data_dir)
    return top_users_per_item(model.profiles, model.matrix, AUDIENCE_SIZE)


TOP_AUDIENCE_PER_ITEM_SQL = f"""
WITH {sql.MODEL_CTE}
SELECT * FROM (
    SELECT item_id, user_id, score,
           (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id))::INT AS rank
    FROM candidates
) WHERE rank <= 20
"""


def seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies each user has rated or watched, to be excluded from recommendations."""
    watch_log = read_table(spark, data_dir, "watch_log")
    return seen_lists(read_table(spark, data_dir, "ratings"), watch_log)


SEEN_ITEMS_SQL = """
WITH marks AS (
    SELECT user_id, item_id, 1 AS rated FROM ratings
    UNION ALL SELECT user_id, item_id, 0 FROM watch_log
),
seen AS (
    SELECT user_id, item_id, max(rated) AS rated FROM marks
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, string_agg(item_id, ',' ORDER BY item_id) AS item_ids, count(*) AS n_items,
       sum(rated)::BIGINT AS n_rated
FROM seen GROUP BY user_id
"""
