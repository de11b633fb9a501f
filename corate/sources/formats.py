"""Parsers for the five line formats.

Each takes a DataFrame with a ``line`` column and adds the typed fields and a ``problem`` column,
which is null for valid lines. Fields are positional, surrounding whitespace and extra fields are
ignored, and headers and quoting are not supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    forall,
    get,
    lit,
    nullif,
    size,
    split,
    struct,
    transform,
    when,
)

from corate.functions.parsing import as_decimal, as_integer, trim


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user,item,rating`` into ``user_id``, ``item_id`` and ``rating``."""
    parsed = _split(lines, ",").withColumns(
        {
            "user_id": as_integer(get("fields", 0)),
            "item_id": as_integer(get("fields", 1)),
            "rating": as_decimal(get("fields", 2)),
        }
    )
    return _flag_parse_errors(
        parsed, 3, bad_user="user_id", bad_item="item_id", bad_rating="rating"
    )


def parse_titles(lines: DataFrame) -> DataFrame:
    """Parse ``item,title`` into ``item_id`` and ``title``, splitting on the first comma only."""
    parsed = _split(lines, ",", limit=2).withColumns(
        {
            "item_id": as_integer(get("fields", 0)),
            "title": nullif(trim(get("fields", 1)), lit("")),
        }
    )
    return _flag_parse_errors(parsed, 2, bad_item="item_id", empty_title="title")


def parse_histories(lines: DataFrame) -> DataFrame:
    """Parse ``user<TAB>item:rating,...`` into ``user_id`` and ``entries``.

    A single malformed entry invalidates the whole line.
    """

    def parse_entry(entry_fields: Column) -> Column:
        return struct(
            as_integer(get(entry_fields, 0)).alias("item_id"),
            as_decimal(get(entry_fields, 1)).alias("rating"),
        )

    raw_entries = transform(split(get("fields", 1), ","), lambda text: split(text, ":"))
    parsed = _split(lines, "\t").withColumns(
        {
            "user_id": as_integer(get("fields", 0)),
            "entries": transform(raw_entries, parse_entry),
        }
    )
    all_entries_valid = forall(
        "entries", lambda e: e.item_id.isNotNull() & e.rating.isNotNull()
    )
    validated = parsed.withColumn("entries", when(all_entries_valid, col("entries")))
    return _flag_parse_errors(validated, 2, bad_user="user_id", bad_entry="entries")


def parse_cells(lines: DataFrame) -> DataFrame:
    """Parse ``a:b<TAB>count`` into ``item_a``, ``item_b`` and ``n``."""
    item_pair = split(get("fields", 0), ":")
    parsed = _split(lines, "\t").withColumns(
        {
            "item_a": as_integer(get(item_pair, 0)),
            "item_b": as_integer(get(item_pair, 1)),
            "n": as_integer(get("fields", 1)),
        }
    )
    return _flag_parse_errors(
        parsed, 2, bad_first_item="item_a", bad_second_item="item_b", bad_count="n"
    )


def parse_scores(lines: DataFrame) -> DataFrame:
    """Parse ``user<TAB>item:score`` into ``user_id``, ``item_id`` and ``score``."""
    entry_fields = split(get("fields", 1), ":")
    parsed = _split(lines, "\t").withColumns(
        {
            "user_id": as_integer(get("fields", 0)),
            "item_id": as_integer(get(entry_fields, 0)),
            "score": as_decimal(get(entry_fields, 1)),
        }
    )
    return _flag_parse_errors(
        parsed, 2, bad_user="user_id", bad_item="item_id", bad_score="score"
    )


def _split(lines: DataFrame, separator: str, limit: int = -1) -> DataFrame:
    return lines.withColumn("fields", split(trim(col("line")), separator, limit))


def _flag_parse_errors(
    parsed: DataFrame, min_fields: int, **required_columns: str
) -> DataFrame:
    """Add a ``problem`` column with each line's first parse error.

    ``required_columns`` maps each error code to the column that triggers it when null.
    """
    field_count = size("fields")
    error_expr = when((field_count == 1) & (get("fields", 0) == ""), "blank")
    error_expr = error_expr.when(field_count < min_fields, "too_few_fields")
    for error_code, column in required_columns.items():
        error_expr = error_expr.when(col(column).isNull(), error_code)
    return parsed.withColumn("problem", error_expr).drop("fields")
