"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import create_df

DOC_SCHEMA = "doc_id bigint, text string"
SYLLABLES = ["ta", "ke", "mi", "no", "ru", "sa", "le", "wo", "di", "pé"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score predicted kept count key row node n block item doc term position text_hash size rank range "
    "number start length offset part origin digest threshold trusted label_hash vector"
).split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_docs() -> list[tuple]:
    """Return rows covering nulls, empty and blank text, duplicate rows and IDs, Unicode and a very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (None, prose(4, 30)),
        (None, None),
        (5, prose(5, 30)),
        (5, prose(5, 30)),
        (5, prose(6, 30)),
        (-7, "Ünï 漢字 🙂 \u0000 İ x"),
        (8, prose(8, 60_000)),
    ]


def create_docs_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOC_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with extra columns to expose name collisions."""
    return with_conflicting_columns(create_df(spark, rows, schema).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
