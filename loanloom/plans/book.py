"""Loan book queries: export, ad hoc SQL, data quality profiling and value distributions."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.tables import export_csv
from loanloom.operators import profiling
from loanloom.operators.distributions import (
    compute_amount_shares,
    compute_histograms,
    compare_shares_to_book,
    rank_categories,
)
from loanloom.operators.keys import deduplicate_loans, deduplicate
from loanloom.plans import sql_parts as sql
from loanloom.schema import LOAN_TYPES, SEGMENT_COLUMNS, TEXT, TEXT_FEATURES
from loanloom.sources.storage import scratch_path
from loanloom.sources.tables import read_table, run_sql

HISTOGRAM_WIDTHS = {
    "total_loan": 1000,
    "recircle_b": 1000,
    "monthly_payment": 50,
    "scoring_low": 10,
    "debt_loan_ratio": 5,
    "interest": 1,
}

# The minimum ids of ten hash buckets are distinct, so their maximum is an upper bound on the preview's ids.
# Computing it scans one column with minimal shuffle, and only the few rows within it are then read in full.
PREVIEW_STATEMENT = """
    WITH firsts AS (SELECT min(loan_id) AS id FROM loan_book GROUP BY pmod(hash(loan_id), 1000) ORDER BY id LIMIT 10)
    SELECT DISTINCT * FROM loan_book
    WHERE loan_id <= (SELECT if(count(*) = 10, max(id), 9223372036854775807) FROM firsts)
    ORDER BY loan_id LIMIT 10"""


def loans_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loan book to CSV and read the exported files back.

    The round trip is lossless, except that CSV does not distinguish empty strings from nulls.
    """
    return export_csv(
        read_table(spark, data_dir, "loans"), scratch_path(spark, "loans_csv")
    )


LOANS_CSV_EXPORT_SQL = f"""
    SELECT * REPLACE ({sql.render_per_column("nullif({column}, '') AS {column}", TEXT_FEATURES, ", ")}) FROM loans"""


def sql_view_preview(
    spark: SparkSession, data_dir: str, statement: str = PREVIEW_STATEMENT
) -> DataFrame:
    """Run SQL against the `loan_book` view; by default, return the ten loans with the smallest ids."""
    return run_sql(spark, statement, loan_book=read_table(spark, data_dir, "loans"))


SQL_VIEW_PREVIEW_SQL = f"SELECT * FROM {sql.BOOK} ORDER BY loan_id LIMIT 10"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan book's row count, column count and schema."""
    return profiling.table_shape(read_table(spark, data_dir, "loans"))


TABLE_SHAPE_SQL = """
    SELECT (SELECT count(*) FROM loans) AS row_count, count(*)::INT AS column_count,
           string_agg(name || ' ' || replace(replace(lower(type), 'varchar', 'string'), 'integer', 'int'),
                      ', ' ORDER BY cid) AS table_schema
    FROM pragma_table_info('loans')"""


def loan_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each loan book column: data type, null count, distinct count, min, max and mean.

    All statistics are exact and include duplicate rows. NaN and infinite values are counted separately and
    excluded from the distinct count, min, max and mean.
    """
    return profiling.profile_columns(read_table(spark, data_dir, "loans"))


LOAN_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_position, '{data_type.simpleString()}' AS data_type,
           count(*) AS total_rows, count(*) - count(v) AS null_rows,
           count(*) FILTER (NOT isfinite(x)) AS non_finite_rows,
           count(DISTINCT v) FILTER (coalesce(isfinite(x), true)) AS distinct_values,
           min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
           avg(x) FILTER (isfinite(x)) AS mean_value
    FROM (SELECT "{name}" AS v, {"NULL" if data_type == TEXT else "v"}::DOUBLE AS x FROM loans)"""
    for position, (name, data_type) in enumerate(LOAN_TYPES.items())
)


def category_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of every text column by loan count, with their shares.

    Duplicate rows are included. Ties share a rank and leave a gap after it, as in SQL `rank()`.
    """
    return rank_categories(read_table(spark, data_dir, "loans"), TEXT_FEATURES)


CATEGORY_RANKINGS_SQL = f"""
    SELECT column_name, category, count(*) AS loans, count(*) / (SELECT count(*) FROM loans) AS share,
           rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS loans_rank
    FROM {sql.CATEGORY_VALUES} GROUP BY column_name, category"""


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fixed-width histograms of the main amounts, rates and scores over their full range.

    Empty buckets are omitted. Missing values go in a bucket with null bounds, so that each column's counts
    sum to the loan book's row count.
    """
    return compute_histograms(read_table(spark, data_dir, "loans"), HISTOGRAM_WIDTHS)


NUMERIC_HISTOGRAMS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, bucket_lo, bucket_lo + {width} AS bucket_hi, count(*) AS loans
    FROM (SELECT CASE WHEN isfinite({name}) THEN floor({name} / {width}) * {width} END AS bucket_lo FROM loans)
    GROUP BY bucket_lo""" for name, width in HISTOGRAM_WIDTHS.items())


def application_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions between new submissions and the loan book, and flag unseen categories.

    Loans and submissions are deduplicated. A model cannot distinguish an unseen category from a missing
    one, so a growing share of them is a reason to retrain.
    """
    book = deduplicate_loans(read_table(spark, data_dir, "loans"), *SEGMENT_COLUMNS)
    submissions = deduplicate(
        read_table(spark, data_dir, "loan_applications"),
        ["submission_id"],
        *SEGMENT_COLUMNS,
    )
    return profiling.compute_category_drift(book, submissions, SEGMENT_COLUMNS)


APPLICATION_CATEGORY_DRIFT_SQL = sql.render_per_column(
    f"""
    SELECT '{{name}}' AS column_name, category,
           count(*) FILTER (in_book) AS book_loans, count(*) FILTER (NOT in_book) AS submissions,
           book_loans / nullif((SELECT count(DISTINCT loan_id) FROM loans), 0) AS book_share,
           submissions / nullif((SELECT count(DISTINCT submission_id) FROM loan_applications), 0) AS submission_share,
           category IS NOT NULL AND book_loans = 0 AS unseen
    FROM (SELECT {{column}} AS category, true AS in_book FROM {sql.BOOK}
          UNION ALL SELECT {{column}}, false FROM {sql.SUBMISSIONS})
    GROUP BY category""",
    SEGMENT_COLUMNS,
)


def amount_histogram_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of loan amounts per industry, with cumulative shares.

    Only rows in the 41 reporting buckets are counted. Duplicate rows are included.
    """
    return compute_amount_shares(read_table(spark, data_dir, "loans"), by="industry")


AMOUNT_HISTOGRAM_BY_INDUSTRY_SQL = f"""
    SELECT *, loans / sum(loans) OVER whole AS share,
           sum(loans) OVER (PARTITION BY industry ORDER BY bucket_lo) / sum(loans) OVER whole AS cumulative_share
    FROM (SELECT industry, {sql.BUCKET_LO} AS bucket_lo, count(*) AS loans FROM loans GROUP BY ALL)
    WHERE bucket_lo IS NOT NULL WINDOW whole AS (PARTITION BY industry)"""


def employer_share_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each industry's employer type distribution with that of the whole loan book.

    A `lift` above 1 means the employer type is more common in the industry than overall. Duplicate rows
    are included.
    """
    return compare_shares_to_book(
        read_table(spark, data_dir, "loans"), by="industry", of="employer_type"
    )


EMPLOYER_SHARE_BY_INDUSTRY_SQL = """
    SELECT *, loans / sum(loans) OVER (PARTITION BY industry) AS share,
           sum(loans) OVER (PARTITION BY employer_type) / sum(loans) OVER () AS book_share, share / book_share AS lift
    FROM (SELECT industry, employer_type, count(*) AS loans FROM loans GROUP BY ALL)"""
