"""Load raw line tables into typed tables and quarantine malformed records."""

from pyspark.sql import DataFrame, SparkSession

from corate.plans import loads
from corate.queries import sql_parts as sql
from corate.queries.inputs import open_store, resolve_output_folder
from corate.sources.quarantine import REJECTED_SCHEMA
from corate.sources.tables import read_table


def load_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load rating lines and return the parsed values or rejection reason for each line."""
    output_dir = resolve_output_folder(spark, output)
    lines = read_table(spark, data_dir, "rating_lines")
    loaded = loads.load_ratings(
        lines, f"{output_dir}/ratings", f"{output_dir}/rejected"
    )
    rejected = spark.read.schema(REJECTED_SCHEMA).parquet(f"{output_dir}/rejected")
    return loaded.unionByName(
        rejected.select("line_id", "problem"), allowMissingColumns=True
    )


LOAD_RATING_FILES_SQL = f"""
WITH {sql.RATING_LINES_CTE}
SELECT line_id, rated.user_id, rated.item_id, rated.rating,
       CASE WHEN {sql.trim_sql("line")} = '' THEN 'blank' WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN raw.user_id IS NULL THEN 'bad_user' WHEN raw.item_id IS NULL THEN 'bad_item'
            WHEN raw.rating IS NULL THEN 'bad_rating' END AS problem
FROM rating_fields raw LEFT JOIN rated USING (line_id)
"""


def upsert_title_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the title files into the catalog, keeping the last line for each movie."""
    return loads.upsert_titles(
        read_table(spark, data_dir, "title_lines"), open_store(spark, output)
    )


UPSERT_TITLE_CATALOG_SQL = f"WITH {sql.TITLE_LINES_CTE} SELECT * FROM titles"


def import_history_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode history lines into one rating row per entry."""
    output_dir = resolve_output_folder(spark, output)
    lines = read_table(spark, data_dir, "history_lines")
    return loads.load_histories(
        lines, f"{output_dir}/ratings", f"{output_dir}/rejected"
    )


IMPORT_HISTORY_FILES_SQL = f"WITH {sql.HISTORY_LINES_CTE} SELECT * FROM entries"


def load_final_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load score files containing running totals and keep the last score per user and movie."""
    output_dir = resolve_output_folder(spark, output)
    lines = read_table(spark, data_dir, "score_lines")
    return loads.load_scores(lines, f"{output_dir}/scores", f"{output_dir}/rejected")


LOAD_FINAL_SCORES_SQL = f"""
WITH {sql.SCORE_LINES_CTE}
SELECT user_id, item_id, arg_max(score, line_id) AS score, count(*) AS n_lines
FROM saved_scores GROUP BY ALL
"""
