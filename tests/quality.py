"""Brute-force quality metrics for approximate and model-based queries."""

import numpy as np
from pyspark.sql import DataFrame

from corate.queries import sql_parts as sql
from tests.comparison import connect_duckdb


def _fetch_one_row(result_df: DataFrame, data_dir: str, query: str) -> dict:
    cursor = connect_duckdb(data_dir, result=result_df).execute(query)
    return dict(zip((column[0] for column in cursor.description), cursor.fetchall()[0]))


_MISRANKED_COUNT_SQL = """(
    SELECT count(*) FROM (
        SELECT 1 FROM result
        QUALIFY rank <> row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)
    )
)"""


def top_lists(result_df: DataFrame, data_dir: str) -> dict:
    """Measure recall@10 and score accuracy against the exact recommendations."""
    query = f"""
    WITH {sql.MODEL_CTE},
    exact AS (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY score DESC) AS place FROM candidates)
    SELECT count(*) FILTER (place <= 10) / (SELECT count(*) FROM exact WHERE rank <= 10) AS found,
           avg((abs(r.score - e.score) <= 0.1 * abs(e.score))::INT) AS close,
           count(*) - count(place) AS not_candidates, {_MISRANKED_COUNT_SQL} AS misranked, max(r.rank) AS longest
    FROM result r LEFT JOIN exact e USING (user_id, item_id)
    """
    return _fetch_one_row(result_df, data_dir, query)


def evaluate_similar_items(result_df: DataFrame, data_dir: str) -> dict:
    """Count the returned, expected and incorrect item pairs at a Jaccard threshold of 0.5."""
    query = f"""
    WITH {sql.VALID_RATINGS_CTE}, {sql.USER_ITEM_PAIRS_CTE},
    exact AS (
        SELECT item_a, item_b, n_both / (n_a + n_b - n_both) AS similarity
        FROM overlap WHERE item_a < item_b AND least(n_a, n_b) >= 5 AND similarity >= 0.5
    )
    SELECT (SELECT count(*) FROM result) AS n_found, (SELECT count(*) FROM exact) AS n_wanted,
           (SELECT count(*) FROM (FROM result EXCEPT ALL FROM exact)) AS wrong
    """
    return _fetch_one_row(result_df, data_dir, query)


def evaluate_similar_users(result_df: DataFrame, data_dir: str) -> dict:
    """Count the returned, expected and incorrect user pairs (Jaccard >= 0.5, up to five per user)."""
    query = f"""
    WITH {sql.VALID_RATINGS_CTE}, {sql.USER_ITEM_PAIRS_CTE},
    regulars AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM links QUALIFY n >= 8),
    exact AS (
        SELECT a.user_id, b.user_id AS neighbor_id, count(*) / (a.n + b.n - count(*)) AS similarity
        FROM regulars a JOIN regulars b USING (item_id) WHERE a.user_id <> b.user_id
        GROUP BY a.user_id, b.user_id, a.n, b.n HAVING similarity >= 0.5
    )
    SELECT (SELECT count(*) FROM result) AS n_found,
           (SELECT sum(n) FROM (SELECT least(count(*), 5) AS n FROM exact GROUP BY user_id)) AS n_wanted,
           (SELECT count(*) FROM (FROM result EXCEPT ALL FROM exact)) AS wrong,
           (SELECT max(n) FROM (SELECT count(*) AS n FROM result GROUP BY user_id)) AS longest
    """
    return _fetch_one_row(result_df, data_dir, query)


def evaluate_audience_estimates(result_df: DataFrame, data_dir: str) -> dict:
    """Count mismatches in the exact columns and measure the fraction of estimates within tolerance."""
    query = """
    WITH viewings AS (
        SELECT *, year(watched_at) || '-Q' || quarter(watched_at) AS quarter
        FROM watch_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    ),
    exact AS (
        SELECT item_id, coalesce(quarter, 'all') AS period, count(*) AS n_viewings,
               count(DISTINCT user_id) AS truth
        FROM viewings GROUP BY item_id, ROLLUP (quarter)
    )
    SELECT count(*) - count(truth + n_viewers) AS wrong,
           avg((abs(n_viewers - truth) <= greatest(2, 0.05 * truth))::INT) AS close
    FROM result FULL JOIN exact USING (item_id, period, n_viewings)
    """
    return _fetch_one_row(result_df, data_dir, query)


def evaluate_score_thresholds(result_df: DataFrame, data_dir: str) -> dict:
    """Measure the maximum percentile rank error as a fraction of all scores."""
    query = f"""
    WITH {sql.MODEL_CTE},
    errors AS (
        SELECT greatest(avg((score < threshold)::INT) - pct / 100,
                        pct / 100 - avg((score <= threshold)::INT)) AS error,
               count(*) = n_scores AS counted
        FROM result, candidates GROUP BY pct, threshold, n_scores
    )
    SELECT max(error) AS error, bool_and(counted) AS counted, count(*) AS n_rows FROM errors
    """
    return _fetch_one_row(result_df, data_dir, query)


def evaluate_rating_predictions(result_df: DataFrame, data_dir: str) -> dict:
    """Compute holdout RMSE for the model and an item-mean baseline, and count incorrect rows."""
    query = f"""
    WITH {sql.STAR_RATINGS_CTE},
    training AS (SELECT * FROM stars WHERE NOT {sql.IS_HOLDOUT}),
    means AS (SELECT item_id, avg(rating) AS mean FROM training GROUP BY ALL),
    exact AS (
        SELECT user_id, item_id, avg(rating) AS actual, mean,
               mean IS NOT NULL AND user_id IN (SELECT user_id FROM training) AS known
        FROM stars LEFT JOIN means USING (item_id) WHERE {sql.IS_HOLDOUT} GROUP BY user_id, item_id, mean
    )
    SELECT sqrt(avg((predicted - actual) ** 2) FILTER (known)) AS error,
           sqrt(avg((mean - actual) ** 2) FILTER (known)) AS baseline_error,
           count(*) FILTER (
               result.user_id IS NULL OR exact.user_id IS NULL
               OR NOT coalesce(predicted BETWEEN 0.5 AND 5, false)
               OR NOT known AND abs(predicted - (SELECT avg(rating) FROM training)) > 1e-9
           ) AS wrong
    FROM result FULL JOIN exact USING (user_id, item_id, actual, known)
    """
    return _fetch_one_row(result_df, data_dir, query)


def evaluate_viewing_lists(result_df: DataFrame, data_dir: str) -> dict:
    """Count users with a hit for the model and a popularity baseline, and check for malformed lists."""
    query = f"""
    WITH viewings AS (
        SELECT DISTINCT user_id, item_id, watched_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AS later
        FROM watch_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    ),
    training AS (SELECT user_id, item_id FROM viewings WHERE NOT later),
    viewers AS (SELECT user_id, count(*) AS n_watched FROM training GROUP BY ALL),
    targets AS (FROM viewings ANTI JOIN training USING (user_id, item_id) JOIN viewers USING (user_id)),
    chart AS (
        SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place
        FROM training GROUP BY item_id
    ),
    popular AS (
        FROM (FROM viewers JOIN chart ON place <= n_watched + 10)
        ANTI JOIN training USING (user_id, item_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place) <= 10
    ),
    lengths AS (SELECT user_id, count(DISTINCT item_id) AS n_listed FROM result GROUP BY ALL)
    SELECT (SELECT count(DISTINCT user_id) FROM result JOIN targets USING (user_id, item_id)) AS hits,
           (SELECT count(DISTINCT user_id) FROM popular JOIN targets USING (user_id, item_id))
               AS baseline_hits,
           (SELECT count(*) FROM result JOIN training USING (user_id, item_id)) AS watched,
           (SELECT count(*) FROM viewers FULL JOIN lengths USING (user_id)
            WHERE coalesce(n_listed, 0) <> least(10, (SELECT count(*) FROM chart) - n_watched))
               AS wrong_length,
           {_MISRANKED_COUNT_SQL} AS misranked
    """
    return _fetch_one_row(result_df, data_dir, query)


def evaluate_item_vectors(result_df: DataFrame, data_dir: str) -> dict:
    """Measure the fraction of items that share a rater with their nearest neighbor."""
    rows = result_df.orderBy("item_id").collect()
    vectors = np.array([row.vector for row in rows])
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    overlap_query = f"WITH {sql.VALID_RATINGS_CTE}, {sql.USER_ITEM_PAIRS_CTE} SELECT item_a, item_b, n_both FROM overlap"
    overlap_counts = {
        (a, b): n
        for a, b, n in connect_duckdb(data_dir).execute(overlap_query).fetchall()
    }
    nearest_neighbors = (rows[index] for index in similarities.argmax(axis=1))
    return {
        "co_rated": np.mean(
            [
                (a.item_id, b.item_id) in overlap_counts
                for a, b in zip(rows, nearest_neighbors)
            ]
        ),
        "length_error": np.abs(np.linalg.norm(vectors, axis=1) - 1).max(),
        "dimensions": vectors.shape[1],
        "right_movies": {row.item_id: row.n_users for row in rows}
        == {a: n for (a, b), n in overlap_counts.items() if a == b and n >= 5},
    }


def evaluate_segments(result_df: DataFrame, data_dir: str) -> dict:
    """Compute the ratio of within-segment to total variance and detect identical profiles split across segments."""
    query = f"""
    WITH {sql.VALID_RATINGS_CTE}, {sql.USER_ITEM_PAIRS_CTE},
    profiles AS (
        SELECT user_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS items
        FROM links GROUP BY ALL
    ),
    placed AS (FROM result UNION ALL SELECT user_id, n_items, -1 FROM result),
    sizes AS (SELECT segment, count(*) AS n FROM placed GROUP BY ALL),
    sums AS (
        SELECT segment, sum(1 / sqrt(n_items)) AS total
        FROM placed JOIN links USING (user_id) GROUP BY segment, item_id
    ),
    spreads AS (
        SELECT segment, n - sum(total * total) / n AS spread
        FROM sums JOIN sizes USING (segment) GROUP BY segment, n
    )
    SELECT sum(spread) FILTER (segment >= 0) / sum(spread) FILTER (segment < 0) AS spread,
           max(segment) AS highest,
           (SELECT count(*) - count(segment + len(items))
            FROM result FULL JOIN profiles USING (user_id, n_items)) AS wrong,
           (SELECT count(DISTINCT (items, segment)) - count(DISTINCT items)
            FROM result JOIN profiles USING (user_id)) AS split
    FROM spreads
    """
    return _fetch_one_row(result_df, data_dir, query)


def evaluate_reranking(result_df: DataFrame, data_dir: str) -> dict:
    """Compute ROC AUC for the predicted probability and the baseline score, and count incorrect rows."""

    def build_auc_sql(column: str) -> str:
        midrank_sql = f"rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2"
        return f"""(
            SELECT (avg(place) FILTER (rated_later) - (count(*) FILTER (rated_later) + 1) / 2)
                   / count(*) FILTER (NOT rated_later)
            FROM (SELECT rated_later, {midrank_sql} AS place FROM result)
        )"""

    query = f"""
    WITH {sql.VALID_RATINGS_CTE},
    training AS (SELECT * FROM used WHERE NOT {sql.IS_HOLDOUT}), {sql.build_model_cte("training")},
    later AS (SELECT DISTINCT user_id, item_id, true AS hit FROM used WHERE {sql.IS_HOLDOUT}),
    exact AS (
        SELECT user_id, item_id, score, coalesce(hit, false) AS rated_later, rank
        FROM candidates LEFT JOIN later USING (user_id, item_id) WHERE rank <= 20
    )
    SELECT {build_auc_sql("probability")} AS area, {build_auc_sql("score")} AS baseline_area,
           count(*) - count(rank) FILTER (probability BETWEEN 0 AND 1) AS wrong
    FROM result FULL JOIN exact USING (user_id, item_id, score, rated_later)
    """
    return _fetch_one_row(result_df, data_dir, query)
