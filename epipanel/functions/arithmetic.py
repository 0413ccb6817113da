"""Rates and differences computed exactly and rounded once.

Rounding a floating-point quotient is unreliable at ties: 201 / 20000 is 1.005 percent, but the
nearest double is slightly smaller. These expressions round half away from zero in integer or
decimal arithmetic before converting to double. A null operand or a zero divisor returns null, even
in ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

PERCENT = 100
MILLION = 1_000_000

# One digit below Spark's maximum decimal precision, so that adding two values is lossless.
_WIDE_DECIMAL = "decimal(37,18)"
# Beyond this many significant digits, a double can't represent the places affected by rounding.
_DOUBLE_DIGITS = 17


def rounded_ratio(
    count: Column, base: Column, scale: int = 1, digits: int = 2
) -> Column:
    """Return ``count / base * scale`` for two integer columns, rounded to ``digits`` places.

    Uses 64-bit integer arithmetic where safe and falls back to slower decimal arithmetic otherwise.
    """
    count = count.cast("bigint")
    base = base.cast("bigint")
    factor = 2 * scale * 10**digits
    max_count = 2**62 // factor
    fits_bigint = count.between(-max_count, max_count) & base.between(1, 2**61)
    unscaled = integer_divide(F.abs(count) * factor + base, base * 2)
    decimal_result = rounded_quotient(count.cast("decimal(19,0)") * scale, base, digits)
    return when(fits_bigint, _sign(count) * unscaled / 10**digits).otherwise(
        decimal_result
    )


def rounded_quotient(dividend: Column, divisor: Column, digits: int = 2) -> Column:
    """Return a decimal column divided by an integer column, rounded to ``digits`` places."""
    estimate = try_divide(dividend.cast("double"), divisor)
    step = Decimal(1).scaleb(-digits)
    abs_divisor = F.abs(divisor.cast("decimal(19,0)"))
    half_step = (abs_divisor * lit(step / 2)).cast(f"decimal(20,{digits + 1})")
    unscaled = integer_divide(F.abs(dividend) + half_step, abs_divisor * lit(step))
    needs_rounding = F.abs(estimate) < 10.0 ** (_DOUBLE_DIGITS - digits)
    return when(needs_rounding, _sign(estimate) * unscaled / 10**digits).otherwise(
        estimate
    )


def rounded_per_capita(amount: Column, population: Column, digits: int = 2) -> Column:
    """Divide a double by an integer column and round, using the double's printed decimal value."""
    exact = rounded_quotient(amount.try_cast(_WIDE_DECIMAL), population, digits)
    return coalesce(exact, F.round(try_divide(amount, population), digits))


def rounded_difference(current: Column, previous: Column, digits: int = 2) -> Column:
    """Return the rounded difference of two doubles, using their printed decimal values."""
    exact = current.try_cast(_WIDE_DECIMAL) - previous.try_cast(_WIDE_DECIMAL)
    return coalesce(F.round(exact, digits).cast("double"), current - previous)


def per_million(count: Column, population: Column) -> Column:
    """Return ``count`` per million of ``population``, unrounded."""
    return try_divide(count.cast("double") * MILLION, population)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total <= 0``."""
    return when(total > 0, part.cast("double") * PERCENT / total)


def min_count_for_rate(rate_per_million: int, population: Column) -> Column:
    """Return the minimum count that reaches a rate, for exact threshold comparisons."""
    scaled = population.cast("decimal(19,0)") * rate_per_million
    return integer_divide(scaled + (MILLION - 1), lit(MILLION))


def clamp_non_negative(value: Column) -> Column:
    """Replace negative values with zero, preserving nulls."""
    return when(value < 0, 0).otherwise(value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a non-null value to the range ``[lower, upper]``."""
    return least(greatest(value, lit(lower)), lit(upper))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient truncated to a 64-bit integer."""
    return call_function("div", dividend, divisor)


def _sign(value: Column) -> Column:
    """Return -1 or 1 as an integer, which unlike ``signum`` can't produce a negative zero."""
    return when(value < 0, -1).otherwise(1)
