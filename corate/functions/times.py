"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_from_unix_date,
    lit,
    pmod,
    quarter,
    unix_micros,
    year,
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def time_bucket(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``instant``, counted from the epoch."""
    epoch_micros = unix_micros(instant)
    bucket_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def utc_quarter(instant: Column | str) -> Column:
    """Return the UTC calendar quarter of a timestamp, formatted like ``2024-Q3``."""
    utc_date = date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))
    return concat_ws("-Q", year(utc_date), quarter(utc_date))
