"""Build portfolio reports from the string fields of raw records.

Summaries take pre-aggregated input, with the record count in `loans`. Listings take one row
per record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.buckets import (
    AMOUNT_WIDTH,
    amount_bucket,
    bucket_label,
    format_histogram_line,
)
from loanloom.functions.money import interest_due
from loanloom.functions.numbers import parse_plain_decimal
from loanloom.operators.distributions import count_by, with_band_position, with_share
from loanloom.operators.ordering import with_row_number
from loanloom.operators.portfolio import filter_long_tenure, filter_long_tenure_by_text
from loanloom.schema import PRICE_COLUMNS


def industry_ranking(counted: DataFrame) -> DataFrame:
    """Rank industries by descending record count, with report lines like `mining 17`."""
    label = F.coalesce("industry", F.lit(""))
    ranking = count_by(counted, "industry", weight="loans").withColumn(
        "report_line", F.concat_ws(" ", label, "loans")
    )
    return with_row_number(ranking, "report_position", [-F.col("loans"), label])


def amount_histogram(counted: DataFrame) -> DataFrame:
    """Records per band of principal, in numeric order, with lines like `([2000,3000),17)`."""
    bucket_counts = count_by(
        counted,
        amount_bucket(parse_plain_decimal("total_loan")).alias("bucket_lo"),
        weight="loans",
    )
    label = bucket_label("bucket_lo")
    histogram = bucket_counts.select(
        label.alias("bucket"),
        "bucket_lo",
        (F.col("bucket_lo") + AMOUNT_WIDTH).alias("bucket_hi"),
        "loans",
        format_histogram_line(label, "loans").alias("report_line"),
    )
    return with_band_position(histogram, "bucket_lo")


def employer_share(counted: DataFrame) -> DataFrame:
    """Compute each employer type's share of all records."""
    return with_share(count_by(counted, "employer_type", weight="loans"))


def tenure_status_share(counted: DataFrame, status: str = "censor_status") -> DataFrame:
    """Compute each status's share of the records of long-tenure borrowers."""
    return with_share(count_by(filter_long_tenure(counted), status, weight="loans"))


def interest_listing(records: DataFrame) -> DataFrame:
    """List the interest due on each record; null unless its amount, term and instalment are plain decimals."""
    parsed = records.withColumns(
        {name: parse_plain_decimal(name) for name in PRICE_COLUMNS}
    )
    return parsed.select("user_id", interest_due().alias("total_money"))


def long_tenure_listing(records: DataFrame) -> DataFrame:
    """List the borrower, review status and years of employment for each long-tenure record."""
    return filter_long_tenure(records).select("user_id", "censor_status", "years")


def text_rule_listing(records: DataFrame) -> DataFrame:
    """Build the legacy long-tenure listing: filter lexicographically and trim spaces and control characters."""
    trim_chars = F.lit("".join(map(chr, range(0x21))))
    columns = ("user_id", "censor_status", "years_text")
    return filter_long_tenure_by_text(records).select(
        *(F.btrim(name, trim_chars).alias(name) for name in columns)
    )
