"""Graph analysis of the movies."""

from pyspark.sql import DataFrame, SparkSession

from corate.operators import graph
from corate.operators.ratings import interactions
from corate.queries import inputs
from corate.queries import sql_parts as sql


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movies linked by common raters. Recommendations never cross components."""
    return graph.components(inputs.read_user_item_pairs(spark, data_dir))


ITEM_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.VALID_RATINGS_CTE}, {sql.build_matrix_cte("used")},
reach(item_id, other) AS (
    SELECT item_id, item_id FROM used
    UNION SELECT item_b, other FROM reach JOIN matrix ON item_a = item_id WHERE other < item_b
),
placed AS (SELECT item_id, min(other) AS component_id FROM reach GROUP BY ALL),
islands AS (
    SELECT component_id, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users
    FROM placed JOIN used USING (item_id) GROUP BY ALL
)
SELECT item_id, component_id, n_items, n_users FROM placed JOIN islands USING (component_id)
"""


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's centrality with 15 iterations of PageRank, weighted by co-occurrence counts."""
    return graph.pagerank(interactions(inputs.read_valid_ratings(spark, data_dir)))


_PAGERANK_STEP = """
    SELECT item_b AS item_id,
           0.15 / (SELECT count(*) FROM totals) + 0.85 * sum(centrality * n / total) AS centrality
    FROM {previous} JOIN totals USING (item_id) JOIN matrix ON item_a = item_id GROUP BY item_b
"""
ITEM_PAGERANK_SQL = f"""
WITH {sql.MODEL_CTE},
state0 AS (SELECT item_id, 1 / count(*) OVER () AS centrality FROM totals),
{sql.build_iteration_ctes(_PAGERANK_STEP, 15)}
SELECT * FROM state15
"""


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of movies with a common audience, using 8 iterations of label propagation."""
    return graph.detect_communities(inputs.build_recommender(spark, data_dir).matrix)


_LABEL_STEP = """
    SELECT item_id, coalesce(first(votes.label ORDER BY weight DESC, votes.label), own.label) AS label
    FROM {previous} own LEFT JOIN (
        SELECT item_a, label, sum(n) AS weight
        FROM matrix JOIN {previous} ON item_id = item_b WHERE item_a <> item_b GROUP BY ALL
    ) votes ON item_a = item_id
    GROUP BY item_id, own.label
"""
ITEM_COMMUNITIES_SQL = f"""
WITH {sql.MODEL_CTE},
state0 AS (SELECT item_id, item_id AS label FROM totals),
{sql.build_iteration_ctes(_LABEL_STEP, 8)}
SELECT item_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size FROM state8
"""


def walk_related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's top 10 related movies by short random walks with restart. They need not share a rater."""
    return graph.related_by_random_walks(
        inputs.build_recommender(spark, data_dir).matrix
    )


_WALK_STEP = """
    SELECT item_id, related_id, sum(score) AS score FROM (
        SELECT item_id, item_b AS related_id, 0.7 * score * p AS score
        FROM {previous} JOIN moves ON item_a = related_id
        UNION ALL SELECT item_id, item_id, 0.3 FROM totals
    ) GROUP BY ALL
"""
WALK_RELATED_ITEMS_SQL = f"""
WITH {sql.MODEL_CTE}, {sql.NEIGHBORS_CTE},
moves AS (SELECT *, n / sum(n) OVER (PARTITION BY item_a) AS p FROM neighbors WHERE place <= 10),
state0 AS (SELECT item_id, item_id AS related_id, 1::DOUBLE AS score FROM totals),
{sql.build_iteration_ctes(_WALK_STEP, 4)}
SELECT *, (row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, related_id))::INT AS rank
FROM state4 WHERE item_id <> related_id QUALIFY rank <= 10
"""


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the user-movie graph, in which every user and movie has at least five ratings."""
    return graph.k_core(inputs.read_user_item_pairs(spark, data_dir))


DENSE_RATING_CORE_SQL = f"""
WITH RECURSIVE {sql.VALID_RATINGS_CTE}, {sql.USER_ITEM_PAIRS_CTE},
peeled(user_id, item_id, depth, user_items, item_users) AS (
    SELECT user_id, item_id, 0, count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)
    FROM links
    UNION ALL
    SELECT user_id, item_id, depth + 1,
           count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)
    FROM (SELECT *, min(least(user_items, item_users)) OVER () AS weakest FROM peeled)
    WHERE weakest < 5 AND least(user_items, item_users) >= 5
)
SELECT user_id, item_id, user_items, item_users FROM peeled
QUALIFY min(least(user_items, item_users)) OVER (PARTITION BY depth) >= 5
"""
