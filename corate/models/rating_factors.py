"""Rating prediction from user and item biases plus latent factors fitted to the residuals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from corate.functions.numbers import clamp
from corate.functions.vectors import dot
from corate.models.als import fit_factors
from corate.models.biases import fit_biases
from corate.operators.ratings import MAX_STARS, MIN_STARS, USER_ITEM, interactions
from corate.operators.skew import look_up
from corate.sources.files import require_paths_absent
from corate.sources.scratch import materialize
from corate.sources.tables import write_table


def train_rating_model(
    ratings: DataFrame,
    path: str,
    rank: int = 8,
    iterations: int = 4,
    regularization: float = 0.25,
) -> None:
    """Fit the model and write the ``users`` and ``items`` tables (bias and factor vector) and a ``summary``."""
    spark = ratings.sparkSession
    require_paths_absent(spark, path)
    observed = interactions(ratings)
    biases = fit_biases(observed, sweeps=3)
    mean = (MIN_STARS + MAX_STARS) / 2 if biases.mean is None else biases.mean
    users = biases.users.selectExpr("user_id", "bias as user_bias")
    items = biases.items.selectExpr("item_id", "bias as item_bias")
    residual_col = (expr("rating / n_rows - user_bias - item_bias") - mean).alias(
        "value"
    )
    residuals = look_up(
        look_up(observed, users, ["user_id"], ["item_id"]),
        items,
        ["item_id"],
        ["user_id"],
    )
    residuals = residuals.select(*USER_ITEM, residual_col)
    user_vectors, item_vectors = fit_factors(
        materialize(residuals), rank, iterations, regularization
    )

    write_table(
        users.join(user_vectors.toDF("user_id", "user_vector"), "user_id"),
        f"{path}/users",
    )
    write_table(
        items.join(item_vectors.toDF("item_id", "item_vector"), "item_id"),
        f"{path}/items",
    )
    summary = spark.range(1, numPartitions=1).select(
        lit(mean).alias("mean"), lit(rank).alias("rank")
    )
    write_table(summary, f"{path}/summary")


def predict_ratings(pairs: DataFrame, path: str) -> DataFrame:
    """Add ``known`` and ``predicted``, falling back to the global mean for an unknown user or movie."""
    read_parquet = pairs.sparkSession.read.parquet
    mean, rank = read_parquet(f"{path}/summary").first()
    offset = (
        col("user_bias") + col("item_bias") + dot("user_vector", "item_vector", rank)
    )
    predicted = clamp(mean + coalesce(offset, lit(0.0)), MIN_STARS, MAX_STARS)
    return (
        pairs.join(read_parquet(f"{path}/users"), "user_id", "left")
        .join(read_parquet(f"{path}/items"), "item_id", "left")
        .select(
            *pairs.columns,
            offset.isNotNull().alias("known"),
            predicted.alias("predicted"),
        )
    )
