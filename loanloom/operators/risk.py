"""Observed default rates across the loan book. Rows are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.buckets import AMOUNT_LIMIT, AMOUNT_WIDTH, amount_bucket
from loanloom.functions.dates import month_label, month_number, parse_date
from loanloom.functions.tenure import tenure_years
from loanloom.operators.distributions import count_by, stack_columns, with_share
from loanloom.schema import LABEL

TRAILING_MONTHS = 12


def _count_outcomes(loans: DataFrame, *keys: str) -> DataFrame:
    """Count `loans` per group and label. Aggregates derived from this result share a single scan."""
    return count_by(loans, *keys, LABEL)


def _compute_default_rates(outcome_counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate outcome counts into default rates. Derived keys are evaluated per distinct raw value, not per loan."""
    return (
        outcome_counts.groupBy(*keys)
        .agg(
            F.sum("loans").alias("loans"),
            F.sum(F.col("loans") * (F.col(LABEL) == 1).cast("int")).alias("defaults"),
        )
        .withColumn("default_rate", F.try_divide("defaults", "loans"))
    )


def rate_by_category(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the default rate for each category of each column, and its `lift` over the overall rate."""
    outcome_counts = _count_outcomes(
        stack_columns(loans, columns, "category", keep=[LABEL]),
        "column_name",
        "category",
    )
    # Each column counts every loan once, so this gives the overall default rate, in one row per column.
    overall = _compute_default_rates(outcome_counts, "column_name").select(
        "column_name", F.col("default_rate").alias("book_rate")
    )
    rates = _compute_default_rates(outcome_counts, "column_name", "category").join(
        F.broadcast(overall), "column_name", "left"
    )
    return rates.withColumn("lift", F.try_divide("default_rate", "book_rate")).drop(
        "book_rate"
    )


def information_values(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's information value (IV): how well its categories separate defaults from repaid loans.

    IV is the mean log odds of default over defaulted loans minus the same mean over repaid loans.
    Additive smoothing of 0.5 per category and class keeps the log odds finite.
    """
    outcome_counts = _count_outcomes(
        stack_columns(loans, columns, "category", keep=[LABEL]),
        "column_name",
        "category",
    )
    defaults = F.col("defaults") + 0.5
    repaid = F.col("loans") - F.col("defaults") + 0.5
    default_mean, repaid_mean = (
        F.sum(weight * F.log(defaults / repaid)) / F.sum(weight)
        for weight in (defaults, repaid)
    )
    return (
        _compute_default_rates(outcome_counts, "column_name", "category")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("categories"),
            (default_mean - repaid_mean).alias("information_value"),
        )
    )


def rate_by_amount_band(loans: DataFrame, by: str) -> DataFrame:
    """Compute the default rate per group and amount band, including empty bands."""
    banded = loans.withColumn("bucket_lo", amount_bucket()).filter(
        F.col("bucket_lo").isNotNull()
    )
    bands = F.sequence(
        F.lit(0).cast("bigint"), F.lit(AMOUNT_LIMIT - AMOUNT_WIDTH), F.lit(AMOUNT_WIDTH)
    )
    # Explode each count across all 41 bands and zero it in the 40 that don't match, so empty bands get a row.
    exploded = _count_outcomes(banded, by, "bucket_lo").withColumn(
        "band", F.explode(bands)
    )
    zero_filled = exploded.withColumn(
        "loans",
        F.when(F.col("band") == F.col("bucket_lo"), F.col("loans")).otherwise(0),
    )
    return _compute_default_rates(zero_filled, by, F.col("band").alias("bucket_lo"))


def rate_by_tenure(loans: DataFrame, status: str) -> DataFrame:
    """Compute the default rate per tenure and status, and each status's share of loans within that tenure."""
    outcome_counts = _count_outcomes(loans, "work_year", status)
    return with_share(
        _compute_default_rates(outcome_counts, tenure_years().alias("years"), status),
        within=["years"],
    )


def rate_by_vintage(loans: DataFrame, by: str) -> DataFrame:
    """Compute the default rate per group and issue month, along with the trailing 12-month rate."""
    month = F.trunc(parse_date("issue_date"), "month")
    trailing_window = (
        Window.partitionBy(by)
        .orderBy(month_number("month"))
        .rangeBetween(1 - TRAILING_MONTHS, 0)
    )
    trailing_rate = F.sum("defaults").over(trailing_window) / F.sum("loans").over(
        trailing_window
    )
    return _compute_default_rates(
        _count_outcomes(loans, by, "issue_date"), by, month.alias("month")
    ).select(
        by,
        month_label("month").alias("issue_month"),
        "loans",
        "defaults",
        "default_rate",
        F.when(F.col("month").isNotNull(), trailing_rate).alias("trailing_rate"),
    )
