"""Expressions for formatting numbers and lists and normalising titles."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    overlay,
    pandas_udf,
    regexp_replace,
    repeat,
    rpad,
    substring_index,
    transform,
    trim,
    when,
)


def decimal_text(value: Column) -> Column:
    """Format a finite double in its shortest decimal form, with a digit on each side of the point.

    A cast gives that form, but uses scientific notation below 0.001 and at or above ten million.
    """
    text = value.cast("string")
    exponent = substring_index(text, "E", -1).cast("int")
    digits = regexp_replace(text, r"[-.]|0*E.*", "")
    sign = when(value < 0, "-").otherwise("")
    padded = rpad(digits, greatest(length(digits), exponent + 2), "0")
    small_text = concat(sign, lit("0."), repeat(lit("0"), -exponent - 1), digits)
    large_text = concat(sign, overlay(padded, lit("."), exponent + 2, 0))
    return (
        when(~text.contains("E"), text)
        .when(exponent < 0, small_text)
        .otherwise(large_text)
    )


def format_id_list(ids: Column) -> Column:
    """Format an array of ids as ``1,2,3``."""
    return array_join(ids.cast("array<string>"), ",")


def format_history_entry(item_id: Column, rating: Column) -> Column:
    """Format a rating history entry as ``item:rating``."""
    return concat_ws(":", item_id, decimal_text(rating))


def format_history(entries: Column) -> Column:
    """Format an array of ``(item_id, rating)`` structs as ``item:rating,item:rating``."""
    return array_join(
        transform(entries, lambda e: format_history_entry(e.item_id, e.rating)), ","
    )


def title_key(title: Column) -> Column:
    """Normalise a title for matching: apply Unicode NFC, lowercase, and collapse and trim whitespace."""

    # Spark has no built-in function for Unicode normalisation.
    @pandas_udf("string")
    def to_lowercase_nfc(titles: pd.Series) -> pd.Series:
        return titles.str.normalize("NFC").str.lower()

    return trim(regexp_replace(to_lowercase_nfc(title), r"\p{IsWhite_Space}+", " "))
