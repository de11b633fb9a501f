"""Run the text pipeline and its individual stages on the files stored in the line tables."""

from pyspark.sql import DataFrame, SparkSession

from corate.operators.lists import rank_scores
from corate.plans import chain
from corate.queries import sql_parts as sql
from corate.queries.inputs import (
    LIST_LENGTH,
    MIN_SCORE,
    all_text_files,
    resolve_output_folder,
    text_files,
)


def recommend_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on rating and title files, returning rounded scores and titles for unrated movies."""
    output_dir = resolve_output_folder(spark, output)
    ratings_path, titles_path = all_text_files(
        spark, data_dir, "rating_lines", "title_lines"
    )
    run = chain.run_chain(
        spark,
        ratings_path,
        ratings_path,
        titles_path,
        f"{output_dir}/stages",
        f"{output_dir}/results",
    )
    return run.tables["results"]


RECOMMEND_END_TO_END_SQL = f"""
WITH {sql.RATING_LINES_CTE}, {sql.TITLE_LINES_CTE}, {sql.build_model_cte("rated")}
SELECT user_id, item_id, title, rounded AS score FROM candidates LEFT JOIN titles USING (item_id)
"""


def run_chain_with_saved_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline, writing a new matrix but scoring with the previously saved one."""
    output_dir = resolve_output_folder(spark, output)
    ratings_path, titles_path, matrix_path = all_text_files(
        spark, data_dir, "rating_lines", "title_lines", "matrix_lines"
    )
    paths = (
        ratings_path,
        ratings_path,
        titles_path,
        f"{output_dir}/stages",
        f"{output_dir}/results",
    )
    return chain.run_chain(spark, *paths, saved_matrix=matrix_path).tables["results"]


RUN_CHAIN_WITH_SAVED_MATRIX_SQL = f"""
WITH {sql.RATING_LINES_CTE}, {sql.TITLE_LINES_CTE}, {sql.MATRIX_LINES_CTE}, {sql.build_scores_cte("rated", "saved", "saved")}
SELECT user_id, item_id, title, rounded AS score FROM candidates LEFT JOIN titles USING (item_id)
"""


def group_ratings_by_user(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run stage 1 only: aggregate rating files into one sorted history per user."""
    ratings_path = text_files(spark, data_dir, "rating_lines")
    return chain.histories_stage(
        spark, ratings_path, f"{resolve_output_folder(spark, output)}/histories"
    )


GROUP_RATINGS_BY_USER_SQL = f"""
WITH {sql.RATING_LINES_CTE}
SELECT user_id, count(*) AS n_ratings, {sql.HISTORY_AGG_EXPR} AS history FROM rated GROUP BY user_id
"""


def build_cooccurrence_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run stage 2 only: count the movie pairs within each line of the history files."""
    histories_path = text_files(spark, data_dir, "history_lines")
    return chain.matrix_stage(
        spark, histories_path, f"{resolve_output_folder(spark, output)}/matrix"
    )


BUILD_COOCCURRENCE_MATRIX_SQL = f"""
WITH {sql.HISTORY_LINES_CTE}, {sql.build_matrix_cte("entries", group="line_id")}
SELECT * FROM matrix
"""


def score_with_saved_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run stage 3 only: compute rounded scores from rating files and the unmodified saved matrix."""
    matrix_path, ratings_path = all_text_files(
        spark, data_dir, "matrix_lines", "rating_lines"
    )
    return chain.scores_stage(
        spark,
        matrix_path,
        ratings_path,
        f"{resolve_output_folder(spark, output)}/scores",
    )


SCORE_WITH_SAVED_MATRIX_SQL = f"""
WITH {sql.RATING_LINES_CTE}, {sql.MATRIX_LINES_CTE}, {sql.build_scores_cte("rated", "saved", "saved")}
SELECT user_id, item_id, rounded AS score FROM scores
"""


def list_unseen_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run stage 4 only: filter the saved score lines to unseen movies and join their titles."""
    seen_path, titles_path, scores_path = all_text_files(
        spark, data_dir, "rating_lines", "title_lines", "score_lines"
    )
    return chain.results_stage(
        spark,
        seen_path,
        titles_path,
        scores_path,
        f"{resolve_output_folder(spark, output)}/results",
    )


LIST_UNSEEN_TITLES_SQL = f"""
WITH {sql.RATING_LINES_CTE}, {sql.TITLE_LINES_CTE}, {sql.SCORE_LINES_CTE}
SELECT user_id, item_id, title, score
FROM saved_scores ANTI JOIN rated USING (user_id, item_id) LEFT JOIN titles USING (item_id)
"""


def shortlist_final_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return two shortlists of unseen movies with titles, by final saved score: top 10 and score >= 2."""
    output_dir = resolve_output_folder(spark, output)
    paths = all_text_files(
        spark, data_dir, "rating_lines", "title_lines", "score_lines"
    )
    top_scores = chain.results_stage(spark, *paths, f"{output_dir}/top", k=LIST_LENGTH)
    filtered_scores = chain.results_stage(
        spark, *paths, f"{output_dir}/min_score", min_score=MIN_SCORE
    )
    # The threshold removes only lower scores, so ranking after filtering preserves each user's overall ranks.
    filtered_scores = rank_scores(filtered_scores).selectExpr(
        "'min_score' as shortlist", "*"
    )
    return top_scores.selectExpr("'top' as shortlist", "*").unionByName(filtered_scores)


SHORTLIST_FINAL_SCORES_SQL = f"""
WITH {sql.RATING_LINES_CTE}, {sql.TITLE_LINES_CTE}, {sql.SCORE_LINES_CTE},
final AS (SELECT user_id, item_id, arg_max(score, line_id) AS score FROM saved_scores GROUP BY ALL),
ranked AS (
    SELECT user_id, item_id, title, score,
           (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS rank
    FROM final ANTI JOIN rated USING (user_id, item_id) LEFT JOIN titles USING (item_id)
)
SELECT 'top' AS shortlist, * FROM ranked WHERE rank <= 10
UNION ALL SELECT 'min_score', * FROM ranked WHERE score >= 2
"""


def add_histories_to_saved_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add pair counts from archived histories to a saved matrix and write the result as a separate matrix."""
    matrix_path, histories_path = all_text_files(
        spark, data_dir, "matrix_lines", "history_lines"
    )
    return chain.extend_matrix(
        spark,
        matrix_path,
        histories_path,
        f"{resolve_output_folder(spark, output)}/matrix",
    )


ADD_HISTORIES_TO_SAVED_MATRIX_SQL = f"""
WITH {sql.MATRIX_LINES_CTE}, {sql.HISTORY_LINES_CTE}, {sql.build_matrix_cte("entries", group="line_id")},
summed AS (SELECT item_a, item_b, sum(n)::BIGINT AS n FROM saved GROUP BY ALL)
SELECT item_a, item_b, coalesce(summed.n, 0) AS n_saved, coalesce(matrix.n, 0) AS n_added,
       n_saved + n_added AS n
FROM summed FULL JOIN matrix USING (item_a, item_b)
"""
