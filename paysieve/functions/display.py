"""Column expressions that format numbers for display. Nulls are preserved."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_text(value: Column) -> Column:
    """Format a count with thousands separators: ``12,345``."""
    return F.format_number(value, 0)


def money_text(value: Column) -> Column:
    """Format a dollar amount with two decimal places: ``$1234.50``."""
    return F.concat(F.lit("$"), _format_fixed_point(value, 2))


def percent_text(value: Column, decimals: int = 4) -> Column:
    """Format a percentage: ``1.2500%``."""
    return F.concat(_format_fixed_point(value, decimals), F.lit("%"))


def _format_fixed_point(value: Column, decimals: int) -> Column:
    """Format the exact binary value to ``decimals`` places (at most five), rounding half to even.

    ``format_number`` loses precision on large values and rounds some near-ties incorrectly, so it is only used as a
    fallback for values that overflow a bigint.
    """
    magnitude = F.abs(value)
    unit = Decimal(1).scaleb(-decimals)
    rounded = magnitude.try_cast("bigint") + _scale_and_round(
        magnitude % 1, 10**decimals
    ) * F.lit(unit)
    overflow_fallback = F.replace(
        F.format_number(magnitude, decimals), F.lit(","), F.lit("")
    )
    return F.concat(
        F.when(value < 0, "-").otherwise(""),
        F.coalesce(rounded.cast("string"), overflow_fallback),
    )


def _scale_and_round(fraction: Column, scale: int) -> Column:
    """Round ``fraction * scale`` half to even. High and low bits are scaled separately to keep both products exact."""
    low_bits = fraction % 2.0**-34
    scaled_high_bits = (fraction - low_bits) * scale
    truncated = scaled_high_bits.try_cast("int")
    midpoint_offset = (scaled_high_bits - truncated - 0.5) + low_bits * scale
    return truncated + F.when(midpoint_offset == 0, truncated % 2).otherwise(
        (midpoint_offset > 0).cast("int")
    )
