"""Item-based rating prediction from a user's rated movies, weighted by co-rater count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from corate.functions.numbers import clamp
from corate.operators.matrix import CELL
from corate.operators.pairs import group_by_item_pair, tiled_pairs
from corate.operators.ratings import MAX_STARS, MIN_STARS, USER_ITEM
from corate.operators.skew import look_up
from corate.sources.scratch import counted


def predict_from_neighbors(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``n_sources``, ``by_average`` and ``by_difference`` to each user-item pair in ``targets``.

    Both inputs should be materialized and have one row per user and movie. ``by_average`` is the
    weighted mean of the user's own ratings. ``by_difference`` is weighted Slope One: each rating is
    first adjusted by the co-raters' mean rating difference between the target and the rated movie.
    """
    deviations = group_by_item_pair(tiled_pairs(training, ["user_id"])).agg(
        count("*").alias("n"), expr("avg(b.rating - a.rating)").alias("lead_of_b")
    )
    combined = training.unionByName(
        targets.select(*USER_ITEM), allowMissingColumns=True
    )
    neighbors = tiled_pairs(
        combined, ["user_id"], left="rating is not null", right="rating is null"
    ).select(
        "user_id",
        "b.item_id",
        "a.rating",
        least("a.item_id", "b.item_id").alias("item_a"),
        greatest("a.item_id", "b.item_id").alias("item_b"),
    )
    adjusted_rating = expr("rating + if(item_id = item_b, lead_of_b, -lead_of_b)")
    predictions = (
        look_up(neighbors, counted(deviations), CELL, ["user_id"])
        .groupBy(*USER_ITEM)
        .agg(
            count("*").alias("n_sources"),
            expr("sum(rating * n) / sum(n)").alias("by_average"),
            clamp(
                F.sum(adjusted_rating * col("n")) / F.sum("n"), MIN_STARS, MAX_STARS
            ).alias("by_difference"),
        )
    )
    return targets.join(predictions, USER_ITEM, "left").fillna(0, ["n_sources"])
