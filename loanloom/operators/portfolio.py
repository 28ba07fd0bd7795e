"""Principal and interest aggregations, repayment schedules and employment tenure filters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import month_number, parse_date
from loanloom.functions.money import annuity, interest_due, money_sum
from loanloom.functions.numbers import all_finite, finite
from loanloom.functions.tenure import (
    LONG_TENURE_YEARS,
    is_long_tenure_lexicographic,
    strip_suffix,
    tenure_years,
)
from loanloom.operators.keys import deduplicate_loans
from loanloom.schema import LABEL, PRICE_COLUMNS


def filter_long_tenure(loans: DataFrame, over: int = LONG_TENURE_YEARS) -> DataFrame:
    """Keep rows with more than `over` years of employment, adding the parsed tenure as `years`."""
    return loans.withColumn("years", tenure_years()).filter(F.col("years") > over)


def filter_long_tenure_by_text(
    loans: DataFrame, over: int = LONG_TENURE_YEARS
) -> DataFrame:
    """Filter by the legacy listings' lexicographic tenure comparison and add their `years_text` column."""
    return loans.filter(is_long_tenure_lexicographic(over=over)).withColumn(
        "years_text", strip_suffix("work_year", len("years"))
    )


def get_priced_loans(loans: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated loans with a finite amount, term and instalment, adding `principal` and `total_money`."""
    priced = loans.filter(all_finite(*PRICE_COLUMNS))
    amounts = priced.withColumns(
        {"principal": F.col("total_loan"), "total_money": interest_due()}
    )
    return deduplicate_loans(amounts, *columns, "principal", "total_money")


def find_mispriced_loans(loans: DataFrame, tolerance: float) -> DataFrame:
    """Return deduplicated loans whose instalment deviates from the annuity payment beyond the relative `tolerance`.

    `total_money` is the interest due on the reported instalment, and `expected_money` that on the annuity payment.
    """
    expected = F.col("expected_payment")
    mispriced = (
        loans.withColumn("expected_payment", annuity())
        .filter(
            F.abs(finite("monthly_payment") - expected) > F.abs(expected) * tolerance
        )
        .withColumns(
            {
                "total_money": interest_due(),
                "expected_money": interest_due(payment=expected),
            }
        )
    )
    return deduplicate_loans(
        mispriced,
        "user_id",
        "monthly_payment",
        "expected_payment",
        "total_money",
        "expected_money",
    )


def _money_totals() -> list[Column]:
    return [money_sum(name).alias(name) for name in ("principal", "total_money")]


def borrower_totals(loans: DataFrame) -> DataFrame:
    """Count each borrower's loans and defaults, and sum the principal and interest of their priced loans."""
    principal = F.when(all_finite(*PRICE_COLUMNS), F.col("total_loan"))
    amounts = loans.withColumns({"principal": principal, "total_money": interest_due()})
    return (
        deduplicate_loans(amounts, "user_id", LABEL, "principal", "total_money")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("loans"),
            F.count("principal").alias("priced_loans"),
            F.count_if(F.col(LABEL) == 1).alias("defaults"),
            *_money_totals(),
        )
    )


def top_borrowers(loans: DataFrame, by: str, places: int) -> DataFrame:
    """Return the top `places` borrowers by interest due in each group, breaking ties by lowest `user_id`.

    Spark applies the limit within each task before shuffling by group, so no task receives an entire group.
    """
    rank_window = Window.partitionBy(by).orderBy(F.desc("total_money"), "user_id")
    return (
        get_priced_loans(loans, by, "user_id")
        .groupBy(by, "user_id")
        .agg(F.count("*").alias("loans"), money_sum("total_money").alias("total_money"))
        .select(
            by,
            F.row_number().over(rank_window).alias("place"),
            "user_id",
            "loans",
            "total_money",
        )
        .filter(F.col("place") <= places)
    )


def totals_by_grade_and_term(loans: DataFrame) -> DataFrame:
    """Roll up principal and interest by grade and term, with grade subtotals and a grand total."""
    term_totals = (
        get_priced_loans(loans, "class", "year_of_loan")
        .groupBy("class", "year_of_loan")
        .agg(F.count("*").alias("loans"), *_money_totals())
    )
    level = (
        F.when(F.grouping("class") == 1, "total")
        .when(F.grouping("year_of_loan") == 1, "class")
        .otherwise("term")
    )
    return (
        term_totals.rollup("class", "year_of_loan")
        .agg(level.alias("row_level"), F.sum("loans").alias("loans"), *_money_totals())
        .select(
            "row_level",
            *term_totals.columns,
            F.try_divide("total_money", "principal").alias("interest_per_unit"),
        )
    )


def is_schedulable() -> Column:
    """Check for a positive amount and instalment, an in-range rate and term, and a parseable issue date. Never null."""
    has_valid_pricing = (
        (finite("total_loan") > 0)
        & (finite("monthly_payment") > 0)
        & F.col("interest").between(0, 100)
    )
    return (
        has_valid_pricing
        & F.col("year_of_loan").between(1, 100)
        & parse_date("issue_date").isNotNull()
    ).eqNullSafe(True)


def repayments_by_month(loans: DataFrame) -> DataFrame:
    """Sum payments due, interest and closing balances by calendar month. Loans must satisfy `is_schedulable`.

    Each payment is the instalment, or the full amount owed if that is smaller or the term ends. The balance
    has a closed form, so months are computed as independent rows and partially aggregated before any shuffle.
    """
    principal = F.col("total_loan")
    instalment = F.col("monthly_payment")
    monthly_rate = F.col("interest") / 1200
    term_months = 12 * F.col("year_of_loan")
    elapsed = F.col("elapsed")
    opening_balance = F.col("opening")
    annuity_factor = F.when(monthly_rate == 0, elapsed).otherwise(
        F.expm1(elapsed * F.log1p(monthly_rate)) / monthly_rate
    )
    amount_owed = opening_balance + opening_balance * monthly_rate
    payment = F.when(elapsed == term_months - 1, amount_owed).otherwise(
        F.least(instalment, amount_owed)
    )
    monthly_totals = (
        loans.withColumn("issued", month_number(parse_date("issue_date")))
        .withColumn("elapsed", F.explode(F.sequence(F.lit(0), term_months - 1)))
        .withColumn(
            "opening",
            F.greatest(
                principal + (principal * monthly_rate - instalment) * annuity_factor,
                F.lit(0.0),
            ),
        )
        .groupBy((F.col("issued") + elapsed).alias("due_month"))
        .agg(
            F.count("*").alias("loans"),
            F.sum(payment).alias("payments_due"),
            F.sum(opening_balance * monthly_rate).alias("interest_due"),
            F.sum(amount_owed - payment).alias("balance"),
        )
    )
    return monthly_totals.withColumn(
        "due_month",
        F.expr("format_string('%04d-%02d', due_month div 12, due_month % 12 + 1)"),
    )
