"""Reports on data quality, duplicates, drift and summary statistics."""

from pyspark.sql import DataFrame, SparkSession

from corate.operators import audits, statistics
from corate.operators.matrix import cooccurrence
from corate.operators.ratings import (
    current_ratings,
    distinct_ratings,
    interactions,
    star_ratings,
)
from corate.queries import inputs
from corate.queries import sql_parts as sql
from corate.queries.inputs import resolve_output_folder, read_parsed_lines
from corate.sources.formats import parse_cells
from corate.sources.quarantine import quarantine_malformed
from corate.sources.tables import read_table, write_table

# Shorter histories are often identical by chance.
MIN_CLONED_ITEMS = 5
SCORE_PERCENTS = (10, 25, 50, 75, 90, 95, 99)


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating rows that are incomplete, out of range, duplicated or reference an unknown movie."""
    movies = read_table(spark, data_dir, "movies")
    return audits.check_rating_quality(read_table(spark, data_dir, "ratings"), movies)


RATINGS_QUALITY_REPORT_SQL = """
WITH keyed AS (SELECT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
counts AS (
    SELECT count(*) AS n_rows,
           count(*) - count(user_id) AS null_user,
           count(*) - count(r.item_id) AS null_item,
           count(*) - count(rated_at) AS null_time,
           count(*) - count(*) FILTER (isfinite(rating)) AS no_rating,
           count(*) FILTER (isfinite(rating) AND rating NOT BETWEEN 0.5 AND 5) AS out_of_range,
           count(r.item_id) - count(m.item_id) AS unknown_item,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
           (SELECT count(*) - count(DISTINCT (user_id, item_id)) FROM keyed) AS repeated_key
    FROM ratings r LEFT JOIN movies m ON m.item_id = r.item_id
)
SELECT check_name, n_failed, n_failed / nullif(n_rows, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_rows) INTO NAME check_name VALUE n_failed)
"""


def latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated table with the latest rating per user and movie."""
    latest = current_ratings(inputs.read_valid_ratings(spark, data_dir))
    return write_table(latest, f"{resolve_output_folder(spark, output)}/latest_ratings")


LATEST_RATINGS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}
SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS n_rows FROM used QUALIFY {sql.IS_LATEST_RATING}
"""


def audit_saved_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find duplicate, non-positive, asymmetric or missing cells in the saved matrix."""
    parsed = parse_cells(read_table(spark, data_dir, "matrix_lines"))
    return audits.find_invalid_cells(
        quarantine_malformed(parsed, f"{resolve_output_folder(spark, output)}/rejected")
    )


AUDIT_SAVED_MATRIX_SQL = f"""
WITH {sql.MATRIX_LINES_CTE},
cells AS (SELECT item_a, item_b, sum(n)::BIGINT AS n, count(*) AS n_lines FROM saved GROUP BY ALL),
mirrored AS (
    SELECT c.*, m.n AS mirror_n
    FROM cells c LEFT JOIN cells m ON m.item_a = c.item_b AND m.item_b = c.item_a
)
SELECT item_a, item_b, 'repeated' AS problem, n FROM cells WHERE n_lines > 1
UNION ALL SELECT item_a, item_b, 'not_positive', n FROM cells WHERE n <= 0
UNION ALL SELECT item_a, item_b, 'no_mirror', n FROM mirrored WHERE mirror_n IS NULL
UNION ALL SELECT item_a, item_b, 'asymmetric', n FROM mirrored WHERE mirror_n <> n
UNION ALL SELECT item_a, item_a, 'no_diagonal', NULL FROM (
    (SELECT item_a FROM cells UNION SELECT item_b FROM cells)
    EXCEPT SELECT item_a FROM cells WHERE item_a = item_b
)
"""


def matrix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-movie drift between the saved matrix and one rebuilt from the current rating files."""
    rebuilt_matrix = cooccurrence(
        interactions(read_parsed_lines(spark, data_dir, "rating_lines"))
    )
    return audits.measure_row_drift(
        read_parsed_lines(spark, data_dir, "matrix_lines"), rebuilt_matrix
    )


MATRIX_DRIFT_SQL = f"""
WITH {sql.MATRIX_LINES_CTE}, {sql.RATING_LINES_CTE}, {sql.build_matrix_cte("rated")},
summed AS (SELECT item_a, item_b, sum(n) AS n FROM saved WHERE n > 0 GROUP BY ALL),
cells AS (
    SELECT item_a AS item_id, coalesce(summed.n, 0) AS s, coalesce(matrix.n, 0) AS f,
           (sum(s) OVER (PARTITION BY item_a))::BIGINT AS saved_total,
           (sum(f) OVER (PARTITION BY item_a))::BIGINT AS fresh_total
    FROM summed FULL JOIN matrix USING (item_a, item_b)
)
SELECT item_id, saved_total, fresh_total,
       sum(abs(s / nullif(saved_total, 0) - f / nullif(fresh_total, 0))) / 2 AS distance
FROM cells GROUP BY item_id, saved_total, fresh_total
"""


def history_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the matrix-building and scoring workload by user history length."""
    model = inputs.build_recommender(spark, data_dir)
    return statistics.history_length_histogram(model.profiles, model.matrix)


HISTORY_LENGTH_PROFILE_SQL = f"""
WITH {sql.MODEL_CTE},
lengths AS (SELECT user_id, count(*) AS k FROM used GROUP BY ALL),
effort AS (SELECT user_id, count(*) AS user_terms FROM terms GROUP BY ALL)
SELECT (2 ** floor(log2(k)))::BIGINT AS min_length, count(*) AS n_users, sum(k)::BIGINT AS n_ratings,
       sum(k * k)::BIGINT AS n_pairs, sum(k * k) / sum(sum(k * k)) OVER () AS pair_share,
       sum(user_terms)::BIGINT AS n_terms
FROM lengths JOIN effort USING (user_id) GROUP BY min_length
"""


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's star rating count, mean and median, plus a damped mean for ranking."""
    ratings = star_ratings(read_table(spark, data_dir, "ratings"))
    return statistics.rating_summary(ratings, read_table(spark, data_dir, "movies"))


ITEM_RATING_SUMMARY_SQL = f"""
WITH {sql.STAR_RATINGS_CTE}
SELECT item_id, title, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, median(rating) AS median_rating,
       (coalesce(sum(rating), 0) + 10 * (SELECT avg(rating) FROM stars)) / (count(rating) + 10)
           AS damped_mean
FROM movies FULL JOIN stars USING (item_id) GROUP BY item_id, title
"""


def cloned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts with identical rating profiles of at least five movies."""
    return audits.find_duplicate_profiles(
        distinct_ratings(inputs.read_valid_ratings(spark, data_dir)), MIN_CLONED_ITEMS
    )


CLONED_ACCOUNTS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE},
profiles AS (
    SELECT user_id, list_sort(list(DISTINCT {{'item': item_id, 'rating': rating}})) AS profile,
           count(DISTINCT item_id) AS n_items
    FROM used GROUP BY user_id HAVING n_items >= 5
)
SELECT user_id, min(user_id) OVER alike AS group_id, count(*) OVER alike AS group_size, n_items
FROM profiles WINDOW alike AS (PARTITION BY profile) QUALIFY group_size > 1
"""


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with duplicate titles after case, whitespace and Unicode normalization."""
    return audits.find_duplicate_titles(read_table(spark, data_dir, "movies"))


AMBIGUOUS_TITLES_SQL = r"""
WITH keyed AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(title)), '[\pZ\t-\r\x85]+', ' ', 'g')) AS plain
    FROM movies
)
SELECT item_id, title, min(item_id) OVER alike AS group_id, count(*) OVER alike AS group_size
FROM keyed WHERE plain <> '' WINDOW alike AS (PARTITION BY plain) QUALIFY group_size > 1
"""


def approx_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's view count and approximate distinct viewer count, per quarter and overall."""
    return statistics.audience_estimates(read_table(spark, data_dir, "watch_log"))


def approx_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of all candidate scores to help choose a minimum score threshold."""
    return statistics.score_percentiles(
        inputs.build_recommender(spark, data_dir).candidates(), SCORE_PERCENTS
    )
