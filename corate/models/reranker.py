"""Estimates the probability that a user will rate a recommended movie.

Training uses a time-based split: candidates are generated as of one horizon before the latest
rating, and labeled by whether the user rated them after that cutoff.
"""

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from corate.functions.times import to_micros
from corate.operators.product import UserPartitioning
from corate.operators.ratings import USER_ITEM, split_by_time
from corate.operators.recommender import Recommender
from corate.sources.files import require_paths_absent
from corate.sources.scratch import materialize

HORIZON = timedelta(days=92)

FEATURES = {
    "log_score": "signum(score) * log1p(100 * abs(score))",
    "log_rank": "ln(rank)",
    "item_popularity": "ln(item_ratings)",
    "item_recent_popularity": "log1p(item_recent)",
    "user_activity": "ln(user_ratings)",
    "user_recent_activity": "log1p(user_recent)",
    "user_absence": "log1p(coalesce(user_absence, 10))",
}


def train_reranker(ratings: DataFrame, path: str, n_candidates: int) -> None:
    """Fit a logistic regression using only ``ratings`` and save it to ``path``."""
    require_paths_absent(ratings.sparkSession, path)
    cutoff_micros = _latest_rating_micros(ratings) - to_micros(HORIZON)
    past_ratings, future_ratings = split_by_time(
        ratings, timestamp_micros(lit(cutoff_micros))
    )
    candidates, partitioning = _build_candidate_features(
        past_ratings, n_candidates, cutoff_micros
    )
    labeled = mark_rated(candidates, future_ratings, partitioning)
    examples = labeled.select(
        *FEATURES, col("rated_later").cast("double").alias("label")
    )
    # Add one all-zero example per class so the fit is defined even if a class has no training examples.
    prior = ratings.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in FEATURES),
        col("id").cast("double").alias("label"),
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(
            maxIter=20, regParam=1e-5, tol=1e-4, probabilityCol="chances"
        ),
    ]
    Pipeline(stages=stages).fit(materialize(examples).unionByName(prior)).save(path)


def rerank(ratings: DataFrame, path: str, n_candidates: int) -> DataFrame:
    """Return ``user_id, item_id, score, probability`` for each user's top candidates by score."""
    candidates, _ = _build_candidate_features(
        ratings, n_candidates, _latest_rating_micros(ratings)
    )
    probability = vector_to_array(col("chances"))[1].alias("probability")
    return (
        PipelineModel.load(path)
        .transform(candidates)
        .select(*USER_ITEM, "score", probability)
    )


def mark_rated(
    candidates: DataFrame,
    future_ratings: DataFrame,
    partitioning: UserPartitioning | None = None,
) -> DataFrame:
    """Add ``rated_later``: whether ``future_ratings`` has a row for the user and movie.

    Pass the candidates' existing ``partitioning`` to avoid reshuffling them.
    """
    rated = future_ratings.select(*USER_ITEM, lit(True).alias("rated_later")).distinct()
    if partitioning:
        labeled = partitioning.tasks.join(
            candidates, partitioning.of_candidates(rated), USER_ITEM, "left"
        )
    else:
        labeled = candidates.join(rated, USER_ITEM, "left")
    return labeled.fillna(False, ["rated_later"])


def _latest_rating_micros(ratings: DataFrame) -> int:
    return ratings.agg(F.max(unix_micros("rated_at"))).first()[0] or 0


def _build_candidate_features(
    ratings: DataFrame, n_candidates: int, as_of: int
) -> tuple[DataFrame, UserPartitioning]:
    """Return the candidates with features computed at ``as_of`` (epoch microseconds), and their partitioning."""
    horizons_ago = (as_of - unix_micros("rated_at")) / to_micros(HORIZON)

    def aggregate_activity(entity: str) -> DataFrame:
        return materialize(
            ratings.groupBy(f"{entity}_id").agg(
                count("*").alias(f"{entity}_ratings"),
                count_if(horizons_ago <= 1).alias(f"{entity}_recent"),
                F.min(horizons_ago).alias(f"{entity}_absence"),
            )
        )

    model = Recommender.fit(ratings)
    partitioning = model.load.owners
    candidates = partitioning.with_users(
        model.owned_lists(n_candidates), aggregate_activity("user")
    )
    enriched = model.load.with_items(candidates, aggregate_activity("item"))
    return (
        enriched.withColumns({name: F.expr(expr) for name, expr in FEATURES.items()}),
        partitioning,
    )
