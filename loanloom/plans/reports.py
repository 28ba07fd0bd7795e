"""Queries that publish portfolio reports from the archived raw lines of all deliveries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs import reports
from loanloom.plans import sql_parts as sql
from loanloom.schema import PRICE_COLUMNS
from loanloom.sources.storage import scratch_path, temporary_folder
from loanloom.sources.tables import read_table
from loanloom.sources.text import write_lines


@contextmanager
def _export_delivery_text(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Export the archived lines to temporary text files for the report jobs and yield their path."""
    with temporary_folder(spark) as temp_dir:
        write_lines(read_table(spark, data_dir, "loan_lines"), f"{temp_dir}/lines")
        yield f"{temp_dir}/lines"


def _publish_report(
    spark: SparkSession, data_dir: str, report: reports.Report
) -> DataFrame:
    with _export_delivery_text(spark, data_dir) as input_path:
        return reports.publish_report(
            spark, report, input_path, scratch_path(spark, report.name)
        )


def industry_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of delivered records per industry, in descending order.

    Returns each industry with its count, formatted report line and line number. Records with a null industry
    form their own group. Ties are broken by industry name in byte order.
    """
    return _publish_report(spark, data_dir, reports.INDUSTRY_RANKING)


INDUSTRY_RANKING_JOB_SQL = f"""
    SELECT industry, count(*) AS loans, coalesce(industry, '') || ' ' || count(*) AS report_line,
           row_number() OVER (ORDER BY count(*) DESC, industry NULLS FIRST) AS report_position
    FROM {sql.RECORDS} GROUP BY industry"""


def amount_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a histogram of delivered records by principal, with a bucket width of 1,000.

    Returns the non-empty buckets below 41,000 with their report lines. Missing, malformed and out-of-range
    amounts go into a final `other` bucket, so the counts sum to the total record count.
    """
    return _publish_report(spark, data_dir, reports.AMOUNT_HISTOGRAM)


_PLAIN_PRICES = sql.render_per_column(
    f"CASE WHEN regexp_full_match({{column}}, '{sql.DECIMAL_PATTERN}') THEN {{column}}::DOUBLE END AS {{column}}",
    PRICE_COLUMNS,
    ", ",
)
_PRICED_RECORDS = f"(SELECT user_id, {_PLAIN_PRICES} FROM {sql.RECORDS})"
AMOUNT_HISTOGRAM_JOB_SQL = f"""
    SELECT {sql.BUCKET} AS bucket, bucket_lo, bucket_lo + 1000 AS bucket_hi, loans,
           '(' || bucket || ',' || loans || ')' AS report_line,
           row_number() OVER (ORDER BY bucket_lo NULLS LAST) AS report_position
    FROM (SELECT {sql.BUCKET_LO} AS bucket_lo, count(*) AS loans FROM {_PRICED_RECORDS} GROUP BY 1)"""


def employer_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each employer type's share of the delivered records.

    Returns exact counts and fractions; the CSV file stores the fractions as 32-bit floats.
    """
    return _publish_report(spark, data_dir, reports.EMPLOYER_SHARE)


EMPLOYER_SHARE_JOB_SQL = f"""
    SELECT employer_type, count(*) AS loans, count(*) / sum(count(*)) OVER () AS share
    FROM {sql.RECORDS} GROUP BY employer_type"""


def interest_due_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the total interest due for each delivered record.

    Results are not aggregated by borrower. Records whose amount, term or instalment is not a plain decimal
    number are kept, with null interest.
    """
    return _publish_report(spark, data_dir, reports.INTEREST_DUE)


INTEREST_DUE_JOB_SQL = (
    f"SELECT user_id, {sql.TOTAL_MONEY}::DOUBLE AS total_money FROM {_PRICED_RECORDS}"
)


def long_tenure_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the borrowers with more than five years of employment, one row per delivered record.

    Tenure is parsed as a number, so `10+ years` qualifies and `n/a` does not.
    """
    return _publish_report(spark, data_dir, reports.LONG_TENURE)


LONG_TENURE_LISTING_JOB_SQL = f"SELECT user_id, censor_status, {sql.TENURE_YEARS} AS years FROM {sql.RECORDS} WHERE years > 5"


def long_tenure_text_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the legacy long-tenure listing from delivered records, to reproduce old reports.

    Tenure is compared lexicographically, which drops `10+ years` and keeps `n/a`. `years_text` is the tenure
    without its last five characters. Values are trimmed, and resulting empty strings remain distinct from nulls.
    """
    return _publish_report(spark, data_dir, reports.LONG_TENURE_TEXT_RULE)


_TRIMMED = (
    r"regexp_replace({column}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS {column}"
)
LONG_TENURE_TEXT_RULE_JOB_SQL = f"""
    SELECT {sql.render_per_column(_TRIMMED, ["user_id", "censor_status", "years_text"], ", ")}
    FROM (SELECT *, left(work_year, -5) AS years_text FROM {sql.RECORDS})
    WHERE work_year <> '< 1 year' AND work_year > '5 years'"""


def tenure_status_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review status distribution for borrowers with more than five years of employment.

    This aggregates the long-tenure listing, so it counts records rather than distinct borrowers.
    """
    return _publish_report(spark, data_dir, reports.TENURE_STATUS_SHARE)


TENURE_STATUS_SHARE_JOB_SQL = f"""
    SELECT censor_status, count(*) AS loans, count(*) / sum(count(*)) OVER () AS share
    FROM ({LONG_TENURE_LISTING_JOB_SQL}) GROUP BY censor_status"""


def portfolio_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the histogram, employer, interest and tenure reports in one resumable run.

    Returns one row per report, with the input record count and the row count of its output directory.
    """
    with _export_delivery_text(spark, data_dir) as input_path:
        return reports.publish_portfolio(
            spark, input_path, scratch_path(spark, "portfolio_reports")
        )


PORTFOLIO_REPORTS_RUN_SQL = f"""
    SELECT report, (SELECT count(*) FROM {sql.RECORDS}) AS records, rows_written FROM (
        SELECT 'amount_histogram_job' AS report, count(*) AS rows_written FROM ({AMOUNT_HISTOGRAM_JOB_SQL})
        UNION ALL SELECT 'employer_share_job', count(*) FROM ({EMPLOYER_SHARE_JOB_SQL})
        UNION ALL SELECT 'interest_due_job', count(*) FROM ({INTEREST_DUE_JOB_SQL})
        UNION ALL SELECT 'long_tenure_listing_job', count(*) FROM ({LONG_TENURE_LISTING_JOB_SQL}))"""
