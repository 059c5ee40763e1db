"""Price and volume calculations. None of these functions raises on division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, when

# Up to this limit, volume * 20,001 fits in a bigint, which is much faster than decimal arithmetic.
_SMALL_INT_LIMIT = 2**48


def finite(value: Column) -> Column:
    """Replace NaN and infinity with null, since a single NaN would propagate through averages."""
    return when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(value > 0, value)


def true_range(high: Column, low: Column, previous_close: Column) -> Column:
    """Return the high-low range extended to the previous close, ignoring null terms."""
    return greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )


def simple_return(close: Column, previous_close: Column) -> Column:
    """Return the relative change between two closes, or null unless both are positive."""
    return positive_or_null(close) / positive_or_null(previous_close) - 1


def percent_share(part: Column, total: Column) -> Column:
    """Return one integer as a percentage of another, rounded half up to two decimal places.

    Rounding uses integer arithmetic wide enough for any volume, so exact ties always round away
    from zero. Returns null if the total is zero.
    """

    def divide_half_up(data_type: str) -> Column:
        abs_part, abs_total = (F.abs(value.cast(data_type)) for value in (part, total))
        divisor = when(total != 0, abs_total * 2)
        return call_function("div", abs_part * 20000 + abs_total, divisor)

    fits_bigint = part.between(-_SMALL_INT_LIMIT, _SMALL_INT_LIMIT) & total.between(
        -_SMALL_INT_LIMIT, _SMALL_INT_LIMIT
    )
    basis_points = when(fits_bigint, divide_half_up("bigint")).otherwise(
        divide_half_up("decimal(20, 0)")
    )
    return when((part < 0) != (total < 0), -basis_points).otherwise(basis_points) / 100
