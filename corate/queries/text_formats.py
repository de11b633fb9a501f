"""Queries that parse the raw line tables and export the typed tables as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corate.functions.text import format_history
from corate.operators.ratings import user_histories
from corate.operators.recommender import recommend
from corate.queries import inputs
from corate.queries import sql_parts as sql
from corate.queries.inputs import LIST_LENGTH, resolve_output_folder, text_files
from corate.sources import text
from corate.sources.formats import parse_scores
from corate.sources.quarantine import quarantine_malformed
from corate.sources.scratch import materialize
from corate.sources.tables import read_table


def read_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read ratings from text files, quarantining malformed lines."""
    files = text_files(spark, data_dir, "rating_lines")
    return text.read_ratings(spark, files, _get_quarantine_path(spark, output))


READ_RATINGS_SQL = (
    f"WITH {sql.RATING_LINES_CTE} SELECT user_id, item_id, rating FROM rated"
)


def read_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the title files, keeping the last title for each movie."""
    files = text_files(spark, data_dir, "title_lines")
    return text.read_titles(spark, files, _get_quarantine_path(spark, output))


READ_TITLES_SQL = f"WITH {sql.TITLE_LINES_CTE} SELECT item_id, title FROM titles"


def read_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the history files and return each line's entries in canonical format."""
    files = text_files(spark, data_dir, "history_lines")
    histories = text.read_histories(spark, files, _get_quarantine_path(spark, output))
    return histories.select("user_id", format_history(col("entries")).alias("history"))


READ_HISTORIES_SQL = f"""
WITH {sql.HISTORY_LINES_CTE}
SELECT user_id, string_agg(item_id || ':' || rating, ',' ORDER BY entry_no) AS history
FROM entries GROUP BY line_id, user_id
"""


def read_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the saved co-occurrence matrix from text files, quarantining malformed lines."""
    files = text_files(spark, data_dir, "matrix_lines")
    return text.read_cooccurrence(spark, files, _get_quarantine_path(spark, output))


READ_COOCCURRENCE_SQL = f"WITH {sql.MATRIX_LINES_CTE} SELECT * FROM saved"


def read_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read scores from text files, quarantining malformed lines."""
    files = text_files(spark, data_dir, "score_lines")
    return text.read_scores(spark, files, _get_quarantine_path(spark, output)).drop(
        "line_id"
    )


READ_SCORES_SQL = (
    f"WITH {sql.SCORE_LINES_CTE} SELECT user_id, item_id, score FROM saved_scores"
)


def write_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ratings table as history files and return the written lines."""
    folder = f"{resolve_output_folder(spark, output)}/histories"
    text.write_histories(
        materialize(user_histories(inputs.read_valid_ratings(spark, data_dir))), folder
    )
    return _read_output_lines(spark, folder)


WRITE_HISTORIES_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}
SELECT user_id || chr(9) || {sql.HISTORY_AGG_EXPR} AS line FROM used GROUP BY user_id
"""


def write_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ratings' co-occurrence matrix as text and return the written lines."""
    folder = f"{resolve_output_folder(spark, output)}/matrix"
    text.write_cooccurrence(inputs.build_recommender(spark, data_dir).matrix, folder)
    return _read_output_lines(spark, folder)


WRITE_COOCCURRENCE_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.build_matrix_cte("used")}
SELECT item_a || ':' || item_b || chr(9) || n AS line FROM matrix
"""


def write_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the valid saved scores as sorted text files and return the written lines."""
    folder = f"{resolve_output_folder(spark, output)}/scores"
    parsed = parse_scores(read_table(spark, data_dir, "score_lines"))
    text.write_scores(
        quarantine_malformed(parsed, _get_quarantine_path(spark, output)), folder
    )
    return _read_output_lines(spark, folder)


def write_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each user's top 10 titles by rounded score as text and return the written lines."""
    folder = f"{resolve_output_folder(spark, output)}/results"
    movies = read_table(spark, data_dir, "movies")
    recommendations = recommend(
        inputs.read_valid_ratings(spark, data_dir), movies, rounded=True, k=LIST_LENGTH
    )
    text.write_recommendations(materialize(recommendations), folder)
    return _read_output_lines(spark, folder)


WRITE_RECOMMENDATIONS_SQL = rf"""
WITH {sql.MODEL_CTE}
SELECT user_id || chr(9) || coalesce(regexp_replace(title, '[\r\n]', ' ', 'g'), 'null')
       || ':' || rounded AS line
FROM candidates LEFT JOIN movies USING (item_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rounded DESC, item_id) <= 10
"""


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings in export order: by user, then movie."""
    return text.order_by_key(
        inputs.read_valid_ratings(spark, data_dir), "user_id", "item_id"
    )


ORDER_BY_KEY_SQL = (
    f"WITH {sql.VALID_RATINGS_CTE} SELECT * FROM used ORDER BY user_id, item_id"
)


def _get_quarantine_path(spark: SparkSession, output: str | None) -> str:
    return f"{resolve_output_folder(spark, output)}/rejected"


def _read_output_lines(spark: SparkSession, folder: str) -> DataFrame:
    return text.read_lines(spark, folder).select("line")
