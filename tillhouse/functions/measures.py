"""Business measures and display formatting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import TOTAL

# Minimum order count for each customer segment.
SEGMENTS = {"One-time": 1, "Repeat": 2, "Loyal": 5}


def order_segment(orders: Column, segments: Mapping[str, int] = SEGMENTS) -> Column:
    """Return the highest segment the order count qualifies for, or null if there is none."""
    segments_desc = sorted(segments, key=segments.get, reverse=True)
    return F.coalesce(
        *[F.when(orders >= segments[name], name) for name in segments_desc]
    )


def is_repeat(orders: Column) -> Column:
    return orders > 1


def as_total(amount: Column) -> Column:
    """Cast a monetary sum to the exact type used by all reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Aggregate a monetary column into an exact sum."""
    return as_total(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null for a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def clip_upper(value: Column, upper: int) -> Column:
    """Cap a value at ``upper``. Unlike ``least``, this preserves nulls."""
    return F.when(value > upper, upper).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def format_count(count: Column) -> Column:
    return F.format_number(count, 0)


def format_pounds(amount: Column) -> Column:
    """Format as whole pounds with thousands separators, such as ``£1,234``. Rounds half to even."""
    return F.concat(F.lit("£"), F.format_number(F.bround(amount, 0), 0))


def format_percent(percentage: Column) -> Column:
    """Format a percentage to one decimal place, such as ``33.3%``. Rounds half to even."""
    return F.concat(F.format_number(F.bround(percentage, 1), 1), F.lit("%"))
