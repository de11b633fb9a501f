"""Strict parsers for delimited text fields. Invalid fields parse to null."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

from corate.functions.numbers import is_finite

# Padding is U+0000 to U+0020. A no-break space is not treated as padding.
_PADDING = "".join(map(chr, range(0x21)))
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def trim(text: Column) -> Column:
    """Remove spaces, tabs and control characters from both ends."""
    return btrim(text, lit(_PADDING))


def as_integer(field: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer; ``010`` parses to 10."""
    return when(_matches_with_padding(field, _INTEGER), field.try_cast("bigint"))


def as_decimal(field: Column) -> Column:
    """Parse a finite decimal number such as ``4``, ``4.``, ``.5`` or ``5.0E-4`` as a double."""
    value = field.try_cast("double")
    return when(_matches_with_padding(field, _DECIMAL) & is_finite(value), value)


def _matches_with_padding(field: Column, pattern: str) -> Column:
    """Check that the entire field matches ``pattern``, ignoring padding.

    Casts also ignore padding, but accept unwanted forms such as ``NaN`` and ``4d``.
    """
    return field.rlike(rf"\A[\x00-\x20]*{pattern}[\x00-\x20]*\z")
