"""Baseline rating predictor: the global mean plus a bias per user and per movie."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from corate.operators.iteration import RatingGraph, iterate
from corate.sources.scratch import materialize


@dataclass(frozen=True)
class Biases:
    """``users`` and ``items`` hold an id, ``n_ratings`` and ``bias``. ``mean`` is None if there are no ratings."""

    mean: float | None
    users: DataFrame
    items: DataFrame

    def as_table(self) -> DataFrame:
        """Union the user and item biases into one table of ``kind, entity_id, n_ratings, bias, global_mean``."""
        users = self.users.selectExpr(
            "'user' as kind", "user_id as entity_id", "n_ratings", "bias"
        )
        items = self.items.selectExpr(
            "'item' as kind", "item_id as entity_id", "n_ratings", "bias"
        )
        return users.unionByName(items).withColumn(
            "global_mean", lit(self.mean).cast("double")
        )


def fit_biases(interactions: DataFrame, sweeps: int = 10, damping: float = 5) -> Biases:
    """Fit movie and user biases alternately, each to the residuals of the other.

    ``damping`` is a pseudo-count of zero-bias ratings that shrinks biases with few ratings towards 0.
    """
    mean = interactions.agg(F.sum("rating") / F.sum("n_rows")).first()[0]
    graph = RatingGraph(interactions)
    residual = col("rating") - col("n_rows") * (lit(mean) + col("bias"))
    bias_aggs = (
        F.sum("n_rows").alias("n_ratings"),
        (F.sum(residual) / (F.sum("n_rows") + damping)).alias("bias"),
    )

    def update_item_biases(items: DataFrame) -> DataFrame:
        edges = graph.with_user_sums(
            items.drop("n_ratings"), off=residual, n=col("n_rows")
        )
        with_user_bias = edges.withColumn("bias", col("off") / (col("n") + damping))
        return with_user_bias.groupBy("item_id").agg(*bias_aggs)

    initial_biases = (
        interactions.withColumn("bias", lit(0.0)).groupBy("item_id").agg(*bias_aggs)
    )
    items = iterate(initial_biases, update_item_biases, sweeps - 1)
    users = graph.with_items(items.drop("n_ratings")).groupBy("user_id").agg(*bias_aggs)
    return Biases(mean, materialize(users), items)
