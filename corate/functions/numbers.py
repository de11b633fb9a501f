"""Numeric expressions whose results do not depend on row order or locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, when


def is_finite(value: Column) -> Column:
    """Check that ``value`` is not NaN or infinite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def hundredths(value: Column) -> Column:
    """Convert ``value`` to whole hundredths, rounding half-even on its exact binary value.

    For example, 0.125 gives 12, 0.025 gives 3 and 0.075 gives 7. ``round`` and ``bround`` use the
    shortest decimal representation instead and get such cases wrong. The result is an
    integer-valued double, so sums are exact and order-independent.
    """
    scaled = value * 100
    nearest = rint(scaled)
    # The multiplication's rounding error only matters when the product is an exact tie. Recover
    # it using 100 = 64 + 32 + 4: every step below is exact in floating point.
    rounding_error = value * 64 - scaled + value * 32 + value * 4
    is_tie = F.abs(scaled - nearest) == 0.5
    return when(is_tie, rint(scaled + signum(rounding_error) * 0.5)).otherwise(nearest)


def from_hundredths(count: Column) -> Column:
    """Return the double nearest to ``count`` hundredths. Adding zero normalises -0.0 to 0.0."""
    return count / 100 + 0.0


def round_to_nine_decimals(value: Column) -> Column:
    """Round ``value`` to nine decimals to remove floating-point noise caused by summation order."""
    return rint(value * 1e9) / 1e9


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
