"""Item-item and user-user similarity queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from corate.functions.text import format_id_list
from corate.operators import similarity
from corate.operators.itemsets import frequent_itemsets
from corate.operators.minhash import MinHashIndex
from corate.operators.ratings import mean_ratings
from corate.operators.sessions import session_pairs
from corate.queries import inputs
from corate.queries import sql_parts as sql
from corate.sources.tables import read_table

SESSION_GAP = timedelta(hours=6)
HEAVY_SHARE = 0.002
MIN_JACCARD = 0.5


def item_overlap_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity-normalized overlap metrics (Jaccard, cosine and lift) for each movie pair."""
    return similarity.overlap_measures(inputs.read_user_item_pairs(spark, data_dir))


ITEM_OVERLAP_SIMILARITY_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.USER_ITEM_PAIRS_CTE}
SELECT overlap.*, n_both / (n_a + n_b - n_both) AS jaccard, n_both / sqrt(n_a * n_b) AS cosine,
       n_both * n_all / (n_a * n_b) AS lift
FROM overlap, everyone WHERE item_a < item_b
"""


def significant_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs co-rated significantly more often than expected, using a log-likelihood ratio test."""
    return similarity.significant_pairs(inputs.read_user_item_pairs(spark, data_dir))


SIGNIFICANT_ITEM_PAIRS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.USER_ITEM_PAIRS_CTE},
cells AS (
    SELECT *, unnest([n_both, n_a - n_both, n_b - n_both, n_all - n_a - n_b + n_both]) AS seen,
           unnest([n_a, n_a, n_all - n_a, n_all - n_a]) AS row_total,
           unnest([n_b, n_all - n_b, n_b, n_all - n_b]) AS column_total
    FROM overlap, everyone WHERE item_a < item_b AND n_both * n_all > n_a * n_b
)
SELECT item_a, item_b, n_both, n_a * n_b / n_all AS expected,
       2 * sum(seen * ln(seen * n_all / (row_total * column_total))) AS llr
FROM cells WHERE seen > 0 GROUP BY ALL HAVING llr >= 10.83
"""


def item_adjusted_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positively or negatively correlated movie pairs, using ratings centered on each user's mean."""
    return similarity.adjusted_cosine(
        mean_ratings(inputs.read_valid_ratings(spark, data_dir))
    )


ITEM_ADJUSTED_COSINE_SQL = f"""
WITH {sql.VALID_RATINGS_CTE},
centred AS (
    SELECT user_id, item_id, avg(rating) - avg(avg(rating)) OVER (PARTITION BY user_id) AS d
    FROM used GROUP BY user_id, item_id
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_both,
       sum(a.d * b.d) / sqrt(sum(a.d * a.d) * sum(b.d * b.d)) AS similarity
FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL
HAVING n_both >= 3 AND least(sum(a.d * a.d), sum(b.d * b.d)) > 1e-9 AND round(abs(similarity), 9) >= 0.1
"""


def session_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movie pairs watched in the same session and how often the second directly followed the first."""
    return session_pairs(read_table(spark, data_dir, "watch_log"), SESSION_GAP)


SESSION_COOCCURRENCE_SQL = """
WITH paused AS (
    SELECT *, coalesce(watched_at > lag(watched_at) OVER by_time + INTERVAL 6 HOURS, true) AS starts,
           lag(item_id) OVER by_time AS previous_item
    FROM (SELECT DISTINCT * FROM watch_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
    WINDOW by_time AS (PARTITION BY user_id ORDER BY watched_at, item_id)
),
members AS (
    SELECT DISTINCT user_id, item_id,
           sum(starts::INT) OVER (PARTITION BY user_id ORDER BY watched_at, item_id) AS sitting
    FROM paused
),
successions AS (
    SELECT previous_item AS item_a, item_id AS item_b, count(*) AS n
    FROM paused WHERE NOT starts GROUP BY ALL
),
shared AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_sessions,
           count(DISTINCT user_id) AS n_users
    FROM members a JOIN members b USING (user_id, sitting) WHERE a.item_id <> b.item_id GROUP BY ALL
)
SELECT shared.*, coalesce(n, 0) AS n_next FROM shared LEFT JOIN successions USING (item_a, item_b)
"""


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four movies with a minimum support of 25 users."""
    itemsets = frequent_itemsets(
        inputs.read_user_item_pairs(spark, data_dir), min_users=25, max_size=4
    )
    return itemsets.select(
        format_id_list(col("items")).alias("item_ids"),
        size("items").alias("n_items"),
        "n_users",
    )


_LARGER_SETS = """
    SELECT user_id, list_append(items, item_id) AS items
    FROM {previous} JOIN links USING (user_id) WHERE item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY {previous}.items, item_id) >= 25
"""
FREQUENT_ITEM_SETS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.USER_ITEM_PAIRS_CTE},
state0 AS (SELECT user_id, [item_id] AS items FROM links),
{sql.build_iteration_ctes(_LARGER_SETS, 3)}
SELECT array_to_string(items, ',') AS item_ids, len(items)::INT AS n_items, count(*) AS n_users
FROM (FROM state1 UNION ALL FROM state2 UNION ALL FROM state3) GROUP BY items
"""


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs co-rated by at least 0.2% of users, counting only pairs of popular movies."""
    pairs = similarity.heavy_pairs(
        inputs.read_user_item_pairs(spark, data_dir), HEAVY_SHARE
    )
    return pairs.withColumnRenamed("n_both", "n_estimate")


APPROX_HEAVY_PAIRS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.USER_ITEM_PAIRS_CTE}
SELECT item_a, item_b, n_both AS n_estimate
FROM overlap, everyone WHERE item_a < item_b AND n_both >= n_all // 500
"""


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with at least five raters each whose rater sets have Jaccard similarity >= 0.5."""
    item_raters = inputs.read_user_item_pairs(spark, data_dir).selectExpr(
        "item_id as set_id", "user_id as member"
    )
    pairs = MinHashIndex(item_raters, min_size=5).similar_pairs(MIN_JACCARD)
    return pairs.toDF("item_a", "item_b", "similarity")


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five neighbors with Jaccard similarity >= 0.5 for each user with at least eight rated movies."""
    histories = inputs.read_user_item_pairs(spark, data_dir).selectExpr(
        "user_id as set_id", "item_id as member"
    )
    matches = MinHashIndex(histories, min_size=8).some_matches(MIN_JACCARD, k=5)
    return matches.toDF("user_id", "neighbor_id", "similarity")
