"""Queries on interest and employment tenure across the loan book."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.tenure import (
    is_long_tenure_numeric,
    is_long_tenure_lexicographic,
    tenure_years,
)
from loanloom.jobs.tables import publish_repayment_calendar
from loanloom.operators import portfolio
from loanloom.operators.distributions import count_by
from loanloom.operators.reports import tenure_status_share
from loanloom.plans import sql_parts as sql
from loanloom.sources.storage import scratch_path
from loanloom.sources.tables import read_table


def borrower_interest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the principal and interest due for each borrower.

    Loans are deduplicated. The sums include only priced loans (those with a finite amount, term and
    instalment) and are null for borrowers who have none.
    """
    return portfolio.borrower_totals(read_table(spark, data_dir, "loans"))


BORROWER_INTEREST_TOTALS_SQL = f"""
    SELECT user_id, count(*) AS loans, count(money) AS priced_loans, count(*) FILTER (is_default = 1) AS defaults,
           (sum({sql.PRINCIPAL}) FILTER (money IS NOT NULL))::DOUBLE AS principal, sum(money)::DOUBLE AS total_money
    FROM (SELECT *, {sql.TOTAL_MONEY} AS money FROM {sql.BOOK}) GROUP BY user_id"""


def top_borrowers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten borrowers by interest due in each region.

    Each priced loan is counted once, in its own region, so a borrower can appear in several regions.
    """
    return portfolio.top_borrowers(
        read_table(spark, data_dir, "loans"), by="region", places=10
    )


TOP_BORROWERS_BY_REGION_SQL = f"""
    SELECT region, (row_number() OVER (PARTITION BY region ORDER BY sum(money) DESC, user_id))::INT AS place,
           user_id, count(*) AS loans, sum(money)::DOUBLE AS total_money
    FROM {sql.PRICED_BOOK} GROUP BY region, user_id QUALIFY place <= 10"""


def interest_by_grade_and_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up principal and interest due by grade and term, with subtotals and a grand total.

    Each priced loan is counted once. `row_level` is `term`, `class` or `total`, and distinguishes rollup
    rows from loans with a null grade.
    """
    return portfolio.totals_by_grade_and_term(read_table(spark, data_dir, "loans"))


INTEREST_BY_GRADE_AND_TERM_SQL = f"""
    SELECT CASE grouping(class, year_of_loan) WHEN 0 THEN 'term' WHEN 1 THEN 'class' ELSE 'total' END AS row_level,
           class, year_of_loan, count(*) AS loans, sum(amount)::DOUBLE AS principal, sum(money)::DOUBLE AS total_money,
           total_money / nullif(principal, 0) AS interest_per_unit
    FROM {sql.PRICED_BOOK} GROUP BY ROLLUP (class, year_of_loan) HAVING count(*) > 0"""


def instalment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose instalment differs by more than 1% from that implied by their amount, term and rate.

    Returns one row per mispriced loan, with the reported and expected instalment and interest due.
    """
    return portfolio.find_mispriced_loans(
        read_table(spark, data_dir, "loans"), tolerance=0.01
    )


INSTALMENT_AUDIT_SQL = f"""
    SELECT loan_id, user_id, monthly_payment, expected_payment, money::DOUBLE AS total_money,
           {sql.TOTAL_MONEY.replace("monthly_payment", "expected_payment")}::DOUBLE AS expected_money
    FROM (SELECT *, 12 * year_of_loan AS months, interest / 1200 AS rate,
                 round_even(total_loan * if(rate = 0, 1 / months, rate / (1 - pow(1 + rate, -months))) * 100, 0) / 100
                     AS expected_payment
          FROM {sql.PRICED_BOOK} WHERE year_of_loan > 0 AND interest >= 0 AND isfinite(interest))
    WHERE abs(monthly_payment - expected_payment) > abs(expected_payment) * 0.01"""


def repayment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the instalments due, their interest portion and the outstanding principal per calendar month.

    Each loan follows its contractual schedule from the month after issue to maturity, regardless of its
    actual outcome. Loans with invalid terms or no parseable issue date are excluded and counted in the run
    summary.
    """
    return publish_repayment_calendar(
        read_table(spark, data_dir, "loans"), scratch_path(spark, "repayment_calendar")
    )


def long_tenure_mortgage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mortgage status distribution for loan book rows with more than five years of employment."""
    counts = count_by(
        read_table(spark, data_dir, "loans"), "work_year", "house_loan_status"
    )
    return tenure_status_share(counts, status="house_loan_status")


LONG_TENURE_MORTGAGE_SHARE_SQL = f"""
    SELECT house_loan_status, count(*) AS loans, count(*) / sum(count(*)) OVER () AS share
    FROM loans WHERE {sql.TENURE_YEARS} > 5 GROUP BY house_loan_status"""


def long_tenure_text_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-tenure listing with the legacy lexicographic filter, to reconcile with old reports.

    The filter drops `10+ years` and keeps `n/a`. `years_text` is the tenure without its last five characters.
    """
    listing = portfolio.filter_long_tenure_by_text(read_table(spark, data_dir, "loans"))
    return listing.select("user_id", "censor_status", "years_text")


LONG_TENURE_TEXT_RULE_SQL = """
    SELECT user_id, censor_status, left(work_year, -5) AS years_text
    FROM loans WHERE work_year <> '< 1 year' AND work_year > '5 years'"""


def tenure_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each distinct tenure string is parsed and whether it passes the numeric and lexicographic filters.

    The values on which the filters disagree account for all differences between the legacy and current listings.
    """
    return count_by(read_table(spark, data_dir, "loans"), "work_year").withColumns(
        {
            "years": tenure_years(),
            "kept_by_number": is_long_tenure_numeric(),
            "kept_by_text": is_long_tenure_lexicographic(),
        }
    )


TENURE_TEXT_AUDIT_SQL = f"""
    SELECT *, {sql.TENURE_YEARS} AS years, coalesce(years > 5, false) AS kept_by_number,
           coalesce(work_year <> '< 1 year' AND work_year > '5 years', false) AS kept_by_text
    FROM (SELECT work_year, count(*) AS loans FROM loans GROUP BY work_year)"""
