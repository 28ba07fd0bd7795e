"""Expressions for employment tenure strings like `< 1 year`, `7 years` or `10+ years`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.numbers import as_column

LONG_TENURE_YEARS = 5


def tenure_years(text: Column | str = "work_year") -> Column:
    """Parse tenure in years: 0 for a leading `<`, else the first ASCII digit sequence, or null if not a valid int."""
    text = as_column(text)
    return F.when(text.startswith("<"), 0).otherwise(
        F.regexp_extract(text, "[0-9]+", 0).try_cast("int")
    )


def is_long_tenure_numeric(
    text: Column | str = "work_year", over: int = LONG_TENURE_YEARS
) -> Column:
    """Check whether the parsed tenure exceeds `over` years. Never returns null."""
    return F.coalesce(tenure_years(text) > over, F.lit(False))


def is_long_tenure_lexicographic(
    text: Column | str = "work_year", over: int = LONG_TENURE_YEARS
) -> Column:
    """Apply the string comparison used by legacy listings, which excludes `10+ years` and includes `n/a`."""
    text = as_column(text)
    return text.isNotNull() & (text != "< 1 year") & (text > f"{over} years")


def strip_suffix(text: Column | str, length: int) -> Column:
    """Remove the last `length` characters. Text of that length or shorter becomes an empty string."""
    return F.left(text, F.length(text) - length)
