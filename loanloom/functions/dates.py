"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.numbers import as_column

SECONDS_PER_DAY = 24 * 60 * 60
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(?:-[0-9]{2}-[0-9]{2}|/[0-9]{1,2}/[0-9]{1,2})\z"


def parse_date(text: Column | str) -> Column:
    """Parse a date like `2021-07-01` or `2021/7/1`. Invalid dates and other formats become null."""
    text = as_column(text)
    return F.when(
        text.rlike(_DATE_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("date"),
    )


def month_label(date: Column | str) -> Column:
    """Format the date as year and month, like `2021-07`."""
    return F.substring_index(as_column(date).cast("string"), "-", 2)


def month_number(date: Column | str) -> Column:
    """Return a month index that increments by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
