"""Numeric expressions that handle null, non-finite and malformed values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Cast the value to double, returning null if it is null, NaN or infinite."""
    number = as_column(value).cast("double")
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(number) < math.inf, number)


def finite_or(value: Column | str, fill_value: Column | float) -> Column:
    """Cast the value to double, returning `fill_value` if it is null, NaN or infinite."""
    return F.coalesce(finite(value), F.lit(fill_value))


def all_finite(*values: Column | str) -> Column:
    """Check that no value is null, NaN or infinite. Never returns null."""
    # Only a finite number gives 0 when multiplied by 0; anything else makes the sum null or NaN.
    return sum((as_column(value) * 0.0 for value in values), F.lit(0.0)).eqNullSafe(0.0)


def parse_plain_decimal(text: Column | str) -> Column:
    """Parse text like `12` or `-0.5` as a double. Padding, units, exponents and literals like `NaN` yield null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{PLAIN_DECIMAL}\z"), text.try_cast("double"))


def to_exact_bigint(value: Column | str) -> Column:
    """Cast a double to bigint, returning null if it has a fractional part or overflows 64 bits."""
    value = as_column(value)
    in_range = (value >= -(2.0**63)) & (value < 2.0**63)
    return F.when(in_range & (value == F.rint(value)), value.try_cast("bigint"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def format_percent(fraction: Column | str) -> Column:
    """Format a fraction as an integer percentage like `83%`, rounding half to even."""
    # Round before scaling, because 0.545 * 100 is no longer an exact tie in floating point.
    percent = F.rint(F.bround(fraction, 2) * 100).cast("bigint")
    return F.concat(percent.cast("string"), F.lit("%"))
