"""Fixed-width, half-open histogram buckets and their report labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.numbers import as_column, finite

# Principal is reported in 41 buckets of width 1,000. Out-of-range values share one label.
AMOUNT_WIDTH = 1000
AMOUNT_LIMIT = 41000
OTHER_BUCKET = "other"


def bucket_floor(value: Column | str, width: Column | float) -> Column:
    """Round the value down to a multiple of `width`, as a double. Non-finite values become null."""
    value = finite(value)
    # floor() returns a bigint, which would clip very large values.
    nearest_multiple = F.rint(value / width) * width
    return F.when(nearest_multiple > value, nearest_multiple - width).otherwise(
        nearest_multiple + 0.0
    )


def amount_bucket(amount: Column | str = "total_loan") -> Column:
    """Return the lower bound of the amount's reporting bucket, or null if it is out of range."""
    amount = as_column(amount)
    return F.when(
        (amount >= 0) & (amount < AMOUNT_LIMIT),
        F.floor(amount / AMOUNT_WIDTH) * AMOUNT_WIDTH,
    )


def bucket_label(lower: Column | str, width: int = AMOUNT_WIDTH) -> Column:
    """Format a bucket label like `[2000,3000)`, or `other` for a null bound."""
    lower = as_column(lower)
    return F.when(lower.isNull(), OTHER_BUCKET).otherwise(
        F.format_string("[%d,%d)", lower, lower + width)
    )


def parse_label_bounds(label: Column | str) -> tuple[Column, Column]:
    """Parse the lower and upper bounds from a label like `[2000,3000)`. Both are null for any other format."""
    pattern = r"\A\[(-?[0-9]+),(-?[0-9]+)\)\z"
    lower, upper = (
        F.regexp_extract(label, pattern, group).try_cast("bigint") for group in (1, 2)
    )
    return lower, upper


def format_histogram_line(label: Column | str, count: Column | str) -> Column:
    """A report line like `([2000,3000),17)`."""
    return F.format_string("(%s,%d)", label, count)


def parse_histogram_line(line: Column | str) -> tuple[Column, Column]:
    """Parse the label and count from a report line. The count is null if the line is malformed."""
    pattern = r"\A\((.+),([0-9]+)\)\z"
    return F.regexp_extract(line, pattern, 1), F.regexp_extract(
        line, pattern, 2
    ).try_cast("bigint")
