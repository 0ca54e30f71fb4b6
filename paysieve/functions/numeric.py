"""Numeric expressions that handle nulls, non-finite values and division by zero without raising, even in ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Accept a column or a column name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Cast ``value`` to double, replacing NaN and infinity with null so they don't propagate through sums."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def whole_number(number: Column) -> Column:
    """Cast a double to int, returning null unless it is a whole number that fits in 32 bits."""
    truncated = number.try_cast("int")
    return F.when(truncated == number, truncated)


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(as_column(part) * 100.0, as_column(total))


def floor_divide(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division toward negative infinity, for assigning fixed-width buckets."""
    number = as_column(value).cast("bigint")
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving ``log1p`` transform, which maps 0 to 0."""
    return F.signum(value) * F.log1p(F.abs(value))


def decimal_exponent(positive: Column) -> Column:
    """Return the exponent of a positive double in scientific notation.

    ``log10`` rounds up for values just below a power of ten, so the input is compared with the nearest power.
    """
    exponent = F.rint(F.log10(positive)).cast("int")
    power = F.concat(F.lit("1e"), exponent.cast("string")).cast("double")
    return F.when(positive >= power, exponent).otherwise(exponent - 1)
