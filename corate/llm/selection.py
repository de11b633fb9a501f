"""Filters documents by joining operator results back on the document key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from corate.operators.skew import materialize_lookup_table

DOC_KEY_COLUMNS = ["doc_id", "text_hash"]


def select_with_doc_key(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` (empty if null) and any extra columns."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id, text_hash`` key is not in ``rejected``."""
    return _join_on_doc_key(docs, rejected, "left_anti")


def keep_docs(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id, text_hash`` key is in ``selected``."""
    return _join_on_doc_key(docs, selected, "left_semi")


def _join_on_doc_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = materialize_lookup_table(keys.select(*DOC_KEY_COLUMNS))
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        xxhash64(docs["text"]) == keys["text_hash"]
    )
    return docs.join(keys, join_condition, how)
