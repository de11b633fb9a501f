"""The co-occurrence matrix of the ratings table and its derived views."""

from pyspark.sql import DataFrame, SparkSession

from corate.operators import matrix
from corate.operators.lists import attach_titles
from corate.operators.ratings import interactions
from corate.queries import inputs
from corate.queries import sql_parts as sql
from corate.sources.tables import read_table, write_table


def cooccurrence_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the co-occurrence matrix and write it as a Parquet table."""
    pair_counts = matrix.cooccurrence(
        interactions(inputs.read_valid_ratings(spark, data_dir))
    )
    return write_table(
        pair_counts, f"{inputs.resolve_output_folder(spark, output)}/matrix"
    )


COOCCURRENCE_COUNTS_SQL = f"WITH {sql.MODEL_CTE} SELECT * FROM matrix"


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's full matrix row as a single ``item:count`` list."""
    return matrix.neighbor_lists(inputs.build_recommender(spark, data_dir).matrix)


ITEM_NEIGHBORS_SQL = f"""
WITH {sql.MODEL_CTE}
SELECT item_a AS item_id, count(*) AS n_neighbors,
       string_agg(item_b || ':' || n, ',' ORDER BY item_b) AS neighbors
FROM matrix GROUP BY item_a
"""


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's row total and diagonal cell without building the matrix."""
    return matrix.totals_without_matrix(
        interactions(inputs.read_valid_ratings(spark, data_dir))
    )


ITEM_TOTALS_SQL = f"""
WITH {sql.MODEL_CTE}
SELECT item_id, total, n AS diagonal FROM totals JOIN matrix ON item_a = item_id AND item_b = item_id
"""


def normalized_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each cell by its candidate item's total, so each candidate's weights sum to 1."""
    model = inputs.build_recommender(spark, data_dir)
    return matrix.normalize_cooccurrence(model.matrix, model.divisors())


NORMALIZED_WEIGHTS_SQL = f"""
WITH {sql.MODEL_CTE}
SELECT matrix.*, total, n / total AS weight FROM matrix JOIN totals ON item_id = item_b
"""


def also_rated_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 co-rated movies to display on each movie's page."""
    pair_counts = matrix.cooccurrence(
        interactions(inputs.read_valid_ratings(spark, data_dir))
    )
    top_pairs = matrix.top_k_neighbors(pair_counts, inputs.LIST_LENGTH)
    neighbors = top_pairs.withColumnsRenamed(
        {"item_a": "item_id", "item_b": "neighbor_id"}
    )
    return attach_titles(
        neighbors,
        read_table(spark, data_dir, "movies"),
        "neighbor_id",
        "neighbor_title",
    )


ALSO_RATED_TOP_K_SQL = f"""
WITH {sql.MODEL_CTE}, {sql.NEIGHBORS_CTE}
SELECT item_a AS item_id, item_b AS neighbor_id, title AS neighbor_title, n, place AS rank
FROM neighbors LEFT JOIN movies ON movies.item_id = item_b WHERE place <= 10
"""
