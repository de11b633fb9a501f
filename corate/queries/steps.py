"""Individual recommender steps for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from corate.operators import lists, matrix, ratings, scoring
from corate.queries import inputs
from corate.queries import sql_parts as sql
from corate.queries.inputs import LIST_LENGTH, MIN_SCORE, read_parsed_lines
from corate.sources.scratch import materialize
from corate.sources.tables import read_table

_SAVED_MODEL = f"{sql.RATING_LINES_CTE}, {sql.MATRIX_LINES_CTE}, {sql.build_scores_cte('rated', 'saved', 'saved')}"


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sorted history from the ratings table, including duplicates."""
    return ratings.user_histories(inputs.read_valid_ratings(spark, data_dir))


USER_HISTORIES_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, {sql.HISTORY_AGG_EXPR} AS history FROM used GROUP BY user_id
"""


def cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-occurrence matrix directly from rating lines, without intermediate history files."""
    return matrix.cooccurrence(
        ratings.interactions(read_parsed_lines(spark, data_dir, "rating_lines"))
    )


COOCCURRENCE_SQL = (
    f"WITH {sql.RATING_LINES_CTE}, {sql.build_matrix_cte('rated')} SELECT * FROM matrix"
)


def normalize_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized scoring weight for each line of the saved matrix."""
    saved_matrix = read_parsed_lines(spark, data_dir, "matrix_lines")
    return matrix.normalize_cooccurrence(
        saved_matrix, materialize(matrix.row_totals(saved_matrix))
    )


NORMALIZE_COOCCURRENCE_SQL = f"""
WITH {_SAVED_MODEL}
SELECT saved.*, total, n / total AS weight
FROM saved JOIN totals ON item_id = item_b WHERE total <> 0
"""


def score_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join distinct ratings to the saved matrix lines by movie and compute unrounded score terms."""
    profiles = ratings.distinct_ratings(
        read_parsed_lines(spark, data_dir, "rating_lines")
    )
    terms = scoring.score_terms(
        profiles, read_parsed_lines(spark, data_dir, "matrix_lines")
    )
    return terms.select(
        "user_id", "source_id", "item_id", "copies", "product", "total", "term"
    )


SCORE_TERMS_SQL = f"""
WITH {_SAVED_MODEL},
profiles AS (SELECT user_id, item_id AS source_id, rating, count(*) AS copies FROM rated GROUP BY ALL)
SELECT user_id, source_id, item_id, copies, rating * n AS product, total, product / total AS term
FROM profiles JOIN saved ON item_a = source_id JOIN totals ON item_id = item_b WHERE total <> 0
"""


def round_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the terms from ``score_terms`` to two decimals, as the text pipeline does before summing."""
    return scoring.round_terms(score_terms(spark, data_dir))


ROUND_TERMS_SQL = (
    f"SELECT * REPLACE (printf('%.2f', term)::DOUBLE AS term) FROM ({SCORE_TERMS_SQL})"
)


def sum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all unrounded scores from the ratings table, including those for already-rated movies."""
    model = inputs.build_recommender(spark, data_dir)
    return scoring.sum_scores(scoring.score_terms(model.profiles, model.matrix)).drop(
        "rated"
    )


SUM_SCORES_SQL = f"WITH {sql.MODEL_CTE} SELECT user_id, item_id, score FROM scores"


def running_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of rounded score terms per user and movie from the ratings table."""
    profiles = ratings.distinct_ratings(inputs.read_valid_ratings(spark, data_dir))
    return scoring.score_steps(
        profiles,
        materialize(matrix.cooccurrence(ratings.collapse_to_interactions(profiles))),
    )


RUNNING_SCORES_SQL = f"""
WITH {sql.MODEL_CTE}
SELECT user_id, item_id, (row_number() OVER steps)::INT AS step, source_id,
       rounded_term::DOUBLE AS term, (sum(rounded_term) OVER steps)::DOUBLE AS running_score
FROM terms
WINDOW steps AS (
    PARTITION BY user_id, item_id ORDER BY source_id, rounded_term ROWS UNBOUNDED PRECEDING
)
"""


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return saved scores that have no rating line for the same user and movie."""
    scores = read_parsed_lines(spark, data_dir, "score_lines")
    return lists.exclude_seen(
        scores, read_parsed_lines(spark, data_dir, "rating_lines")
    )


EXCLUDE_SEEN_SQL = f"""
WITH {sql.RATING_LINES_CTE}, {sql.SCORE_LINES_CTE}
SELECT user_id, item_id, score FROM saved_scores ANTI JOIN rated USING (user_id, item_id)
"""


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join saved scores with titles from the current movie catalog."""
    scores = read_parsed_lines(spark, data_dir, "score_lines")
    return lists.attach_titles(scores, read_table(spark, data_dir, "movies"))


ATTACH_TITLES_SQL = f"""
WITH {sql.SCORE_LINES_CTE}
SELECT user_id, item_id, title, score FROM saved_scores LEFT JOIN movies USING (item_id)
"""


def filter_min_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return saved scores of at least 2."""
    return lists.filter_min_score(
        read_parsed_lines(spark, data_dir, "score_lines"), MIN_SCORE
    )


FILTER_MIN_SCORE_SQL = f"""
WITH {sql.SCORE_LINES_CTE} SELECT user_id, item_id, score FROM saved_scores WHERE score >= 2
"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 movies by saved score, using the last running total for each movie."""
    scores = lists.final_scores(
        read_parsed_lines(spark, data_dir, "score_lines", "line_id"), "line_id"
    )
    return lists.top_k(scores.drop("n_lines"), LIST_LENGTH)


TOP_K_SQL = f"""
WITH {sql.SCORE_LINES_CTE},
best AS (SELECT user_id, item_id, arg_max(score, line_id) AS score FROM saved_scores GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS rank
FROM best QUALIFY rank <= 10
"""
