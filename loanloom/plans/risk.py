"""Default rates by segment of the loan book. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import risk
from loanloom.plans import sql_parts as sql
from loanloom.schema import SEGMENT_COLUMNS
from loanloom.sources.tables import read_table

_RATE = "count(is_default) AS loans, count(*) FILTER (is_default = 1) AS defaults, avg(is_default) AS default_rate"


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by each segment column, such as grade, industry, employer type and tenure.

    `lift` is the category's default rate divided by the overall rate. Small categories are not filtered out.
    """
    return risk.rate_by_category(read_table(spark, data_dir, "loans"), SEGMENT_COLUMNS)


DEFAULT_RATE_BY_CATEGORY_SQL = sql.render_per_column(
    f"""
    SELECT '{{name}}' AS column_name, {{column}} AS category, {_RATE},
           default_rate / nullif((SELECT avg(is_default) FROM loans), 0) AS lift
    FROM loans GROUP BY category""",
    SEGMENT_COLUMNS,
)


def default_rate_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by term and loan amount bucket, including empty buckets.

    Every term has all 41 buckets; empty buckets have a null rate. Out-of-range amounts are excluded.
    """
    return risk.rate_by_amount_band(
        read_table(spark, data_dir, "loans"), by="year_of_loan"
    )


DEFAULT_RATE_BY_AMOUNT_BAND_SQL = f"""
    WITH banded AS (SELECT year_of_loan, {sql.BUCKET_LO} AS bucket_lo, is_default FROM loans WHERE bucket_lo >= 0)
    SELECT year_of_loan, bucket_lo, {_RATE}
    FROM (SELECT * FROM banded UNION ALL
          SELECT year_of_loan, unnest(range(0, 41000, 1000)), NULL FROM (SELECT DISTINCT year_of_loan FROM banded))
    GROUP BY year_of_loan, bucket_lo"""


def default_rate_by_tenure_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and default rate of each review status by employment tenure.

    Tenure strings that parse to the same number of years are grouped together; unparseable ones have null years.
    """
    return risk.rate_by_tenure(
        read_table(spark, data_dir, "loans"), status="censor_status"
    )


DEFAULT_RATE_BY_TENURE_STATUS_SQL = f"""
    SELECT years, censor_status, {_RATE}, count(*) / sum(count(*)) OVER (PARTITION BY years) AS share
    FROM (SELECT *, {sql.TENURE_YEARS} AS years FROM loans) GROUP BY years, censor_status"""


def default_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by grade and issue month, with a trailing twelve-month rate.

    The trailing window spans calendar months, including months with no loans. Loans with an unparseable date
    are grouped under a null month, which has a null trailing rate.
    """
    return risk.rate_by_vintage(read_table(spark, data_dir, "loans"), by="class")


DEFAULT_RATE_BY_VINTAGE_SQL = f"""
    WITH dated AS (
        SELECT class, is_default,
               CASE WHEN regexp_full_match(issue_date, '[0-9]{{4}}(-[0-9]{{2}}-[0-9]{{2}}|/[0-9][0-9]?/[0-9][0-9]?)')
                         AND issue_date >= '0001' THEN date_trunc('month', TRY_CAST(issue_date AS DATE)) END AS issued
        FROM loans)
    SELECT class, strftime(issued, '%Y-%m') AS issue_month, {_RATE},
           CASE WHEN issued IS NOT NULL THEN sum(sum(is_default)) OVER past / sum(count(*)) OVER past END
               AS trailing_rate
    FROM dated GROUP BY class, issued
    WINDOW past AS (PARTITION BY class ORDER BY issued RANGE BETWEEN INTERVAL 11 MONTHS PRECEDING AND CURRENT ROW)"""
