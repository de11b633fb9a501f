"""Offline evaluation of the recommender."""

from pyspark.sql import DataFrame, SparkSession

from corate.operators import evaluation
from corate.operators.matrix import cooccurrence
from corate.operators.ratings import (
    distinct_ratings,
    collapse_to_interactions,
    split_by_time,
)
from corate.operators.recommender import Recommender
from corate.operators.replay import scores_as_of
from corate.queries import inputs
from corate.queries import sql_parts as sql
from corate.queries.inputs import HOLDOUT_START, LIST_LENGTH
from corate.sources.scratch import materialize
from corate.sources.tables import read_table

CUTOFFS = (5, 10, 20)
NEIGHBOR_COUNTS = (5, 10, 20, 50)

_HOLDOUT = f"""{sql.VALID_RATINGS_CTE},
training AS (SELECT * FROM used WHERE NOT {sql.IS_HOLDOUT}),
later AS (SELECT DISTINCT user_id, item_id FROM used WHERE {sql.IS_HOLDOUT}),
{sql.build_model_cte("training")}"""


def evaluate_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG, holding out ratings from October 2024 onward."""
    training, holdout = split_by_time(
        inputs.read_valid_ratings(spark, data_dir), HOLDOUT_START
    )
    return evaluation.ranking_metrics(Recommender.fit(training), holdout, CUTOFFS)


EVALUATE_TOP_LISTS_SQL = f"""
WITH {_HOLDOUT},
targets AS (
    SELECT *, row_number() OVER (PARTITION BY user_id) AS ideal_rank
    FROM later ANTI JOIN training USING (user_id, item_id) WHERE user_id IN (SELECT user_id FROM training)
),
cutoffs AS (SELECT unnest([5, 10, 20]) AS k),
judged AS (
    SELECT k, user_id, count(*) AS n_targets, count(*) FILTER (rank <= k) AS hits,
           coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain,
           sum(1 / log2(ideal_rank + 1)) FILTER (ideal_rank <= k) AS ideal
    FROM targets LEFT JOIN candidates USING (user_id, item_id), cutoffs GROUP BY k, user_id
)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS mean_precision,
       avg(hits / n_targets) AS mean_recall, avg((hits > 0)::INT) AS hit_rate, avg(gain / ideal) AS ndcg
FROM cutoffs LEFT JOIN judged USING (k) GROUP BY k
"""


def evaluate_leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's most recently rated movie and return its rank among their candidates."""
    return evaluation.leave_last_out(inputs.read_valid_ratings(spark, data_dir))


EVALUATE_LEAVE_LAST_OUT_SQL = f"""
WITH {sql.VALID_RATINGS_CTE},
hidden AS (
    SELECT user_id, first(item_id ORDER BY rated_at DESC NULLS LAST, item_id DESC) AS item_id
    FROM used GROUP BY user_id HAVING count(DISTINCT used.item_id) > 1
),
remaining AS (SELECT * FROM used ANTI JOIN hidden USING (user_id, item_id)),
{sql.build_model_cte("remaining")}
SELECT user_id, h.item_id, count(c.item_id) AS n_candidates,
       max(rank) FILTER (c.item_id = h.item_id) AS rank
FROM hidden h LEFT JOIN candidates c USING (user_id) GROUP BY user_id, h.item_id
"""


def tune_neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size and holdout hits for 5, 10, 20 and 50 neighbors per movie."""
    training, holdout = split_by_time(
        inputs.read_valid_ratings(spark, data_dir), HOLDOUT_START
    )
    model = Recommender.fit(training)
    return evaluation.evaluate_neighbor_counts(
        model, holdout, NEIGHBOR_COUNTS, LIST_LENGTH
    )


TUNE_NEIGHBOR_COUNT_SQL = f"""
WITH {_HOLDOUT}, {sql.NEIGHBORS_CTE},
trials AS (SELECT unnest([5, 10, 20, 50]) AS n_neighbors),
kept AS (SELECT * FROM trials JOIN neighbors ON place <= n_neighbors),
scored AS (
    SELECT n_neighbors, user_id, item_b AS item_id, sum(rating * n) / max(total) AS score
    FROM training r JOIN kept ON item_a = r.item_id JOIN totals t ON t.item_id = item_b GROUP BY ALL
),
listed AS (
    SELECT * FROM scored ANTI JOIN training USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY n_neighbors, user_id ORDER BY score DESC, item_id) <= 10
),
hits AS (SELECT * FROM listed SEMI JOIN later USING (user_id, item_id))
SELECT n_neighbors,
       (SELECT count(*) FROM kept WHERE n_neighbors = t.n_neighbors) AS n_cells,
       (SELECT count(*) FROM listed WHERE n_neighbors = t.n_neighbors) AS n_listed,
       (SELECT count(*) FROM hits WHERE n_neighbors = t.n_neighbors) AS n_hits,
       (SELECT count(DISTINCT user_id) FROM hits WHERE n_neighbors = t.n_neighbors) AS n_users_hit
FROM trials t
"""


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each movie's exposure across all top-10 lists, including movies that are never recommended."""
    lists = inputs.build_recommender(spark, data_dir).top_lists(LIST_LENGTH)
    return evaluation.item_exposure(lists, read_table(spark, data_dir, "movies"))


CATALOG_EXPOSURE_SQL = f"""
WITH {sql.MODEL_CTE},
counts AS (
    SELECT item_id, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first
    FROM movies FULL JOIN (SELECT * FROM candidates WHERE rank <= 10) USING (item_id) GROUP BY item_id
)
SELECT *, row_number() OVER shown AS exposure_rank,
       sum(n_lists) OVER shown / nullif(sum(n_lists) OVER (), 0) AS cumulative_share
FROM counts WINDOW shown AS (ORDER BY n_lists DESC, item_id)
"""


def list_diversity_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intra-list diversity and novelty of each user's top-10 list."""
    model = inputs.build_recommender(spark, data_dir)
    return evaluation.diversity_and_novelty(
        model.top_lists(LIST_LENGTH), model.profiles
    )


LIST_DIVERSITY_NOVELTY_SQL = f"""
WITH {sql.MODEL_CTE}, {sql.USER_ITEM_PAIRS_CTE},
listed AS (SELECT * FROM candidates WHERE rank <= 10),
variety AS (
    SELECT a.user_id, avg(1 - coalesce(n_both / (n_a + n_b - n_both), 0)) AS diversity
    FROM listed a JOIN listed b ON a.user_id = b.user_id AND a.item_id < b.item_id
    LEFT JOIN overlap ON item_a = a.item_id AND item_b = b.item_id GROUP BY ALL
)
SELECT user_id, count(*)::INT AS n_listed, avg(log2(n_all / n_users)) AS novelty, diversity
FROM listed JOIN audience USING (item_id) LEFT JOIN variety USING (user_id), everyone GROUP BY ALL
"""


def rounding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the text pipeline's rounding of score terms affects each user's scores and top-10 list."""
    profiles = distinct_ratings(inputs.read_valid_ratings(spark, data_dir))
    matrix = materialize(cooccurrence(collapse_to_interactions(profiles)))
    return evaluation.rounding_effects(profiles, matrix, LIST_LENGTH)


ROUNDING_IMPACT_SQL = f"""
WITH {sql.MODEL_CTE},
twice AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rounded DESC, item_id) AS rounded_rank
    FROM candidates
)
SELECT user_id, count(*) AS n_candidates, count(*) FILTER (rounded = 0 AND score <> 0) AS n_zeroed,
       (count(*) FILTER (rank <= 10 AND rounded_rank <= 10))::INT AS n_shared,
       bool_or(rank = 1 AND rounded_rank = 1) AS same_first
FROM twice GROUP BY user_id
"""


def replay_scores_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time score at each user's first rating of a movie, using only earlier ratings."""
    return scores_as_of(inputs.read_valid_ratings(spark, data_dir))


REPLAY_SCORES_AS_OF_SQL = f"""
WITH {sql.VALID_RATINGS_CTE},
timed AS (SELECT * FROM used WHERE rated_at IS NOT NULL),
firsts AS (SELECT user_id, item_id, min(rated_at) AS first_rated_at FROM timed GROUP BY ALL),
pairs AS (
    SELECT a.item_id AS source_id, b.item_id, greatest(a.rated_at, b.rated_at) AS since, count(*) AS n
    FROM timed a JOIN timed b USING (user_id) GROUP BY ALL
),
cells AS (
    SELECT source_id, item_id, since, sum(n) OVER (PARTITION BY source_id, item_id ORDER BY since) AS n,
           sum(n) OVER (PARTITION BY item_id ORDER BY since) AS total
    FROM pairs
),
earlier AS (
    SELECT f.*, t.item_id AS source_id, t.rating
    FROM firsts f LEFT JOIN timed t ON t.user_id = f.user_id AND t.rated_at < first_rated_at
),
sums AS (
    SELECT user_id, e.item_id, first_rated_at, count(rating) AS n_history,
           count(DISTINCT c.source_id) AS n_sources, sum(rating * n) AS product
    FROM earlier e ASOF LEFT JOIN cells c
        ON c.source_id = e.source_id AND c.item_id = e.item_id AND first_rated_at > since
    GROUP BY ALL
)
SELECT s.* EXCLUDE (product), coalesce(c.total, 0)::BIGINT AS total, product / c.total AS score
FROM sums s ASOF LEFT JOIN cells c ON c.item_id = s.item_id AND first_rated_at > since
"""
