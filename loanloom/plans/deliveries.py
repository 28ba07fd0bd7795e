"""Ingestion of delivered files: validation, completeness checks, raw text audits and the loan book upsert."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.book import LoanBook
from loanloom.jobs.tables import ingest_lines
from loanloom.operators import deliveries
from loanloom.operators.distributions import count_by
from loanloom.operators.records import rejected_lines
from loanloom.plans import sql_parts as sql
from loanloom.schema import LOAN_COLUMNS
from loanloom.sources.storage import scratch_path
from loanloom.sources.tables import read_table


def _read_delivery_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "loan_lines"), read_table(
        spark, data_dir, "loan_files"
    )


def loan_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid delivered lines into a typed table and quarantine invalid ones.

    Every valid line becomes a row with its file id and line number. Loans are not deduplicated.
    """
    return ingest_lines(
        read_table(spark, data_dir, "loan_lines"), scratch_path(spark, "ingest")
    )


LOAN_INGEST_SQL = f"SELECT * FROM {sql.VALID_LOANS}"


def loan_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail validation, with the rejection reason and the invalid column.

    The reason is `shape` if the line does not parse into 42 CSV fields, and `value` if a field violates its
    column's rule; the first invalid column is reported. Header lines are not treated as rejects.
    """
    return rejected_lines(read_table(spark, data_dir, "loan_lines"))


LOAN_LINE_REJECTS_SQL = f"""
    SELECT file_id, line_no, 'value' AS reason, {sql.BAD_COLUMN} AS bad_column, line
    FROM {sql.RECORDS} JOIN loan_lines USING (file_id, line_no) WHERE bad_column IS NOT NULL
    UNION ALL
    SELECT file_id, line_no, 'shape', NULL, line
    FROM loan_lines ANTI JOIN {sql.PARSED_LINES} USING (file_id, line_no)"""


def delivery_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the received size of each file copy with the size reported by the sender.

    Returns one row per logged or received copy, with its missing line and byte counts. The status is
    `complete`, `mismatch`, `unchecked` (no size reported) or `unlisted` (not in the delivery log).
    """
    return deliveries.check_completeness(*_read_delivery_tables(spark, data_dir))


_RECEIVED = "(SELECT file_id, count(*) AS lines, sum(strlen(line) + 1)::BIGINT AS bytes FROM loan_lines GROUP BY 1)"
DELIVERY_COMPLETENESS_CHECK_SQL = f"""
    SELECT file_id, file_name, coalesce(lines, 0) AS received_lines, coalesce(bytes, 0) AS received_bytes,
           sent_lines - received_lines AS missing_lines, sent_bytes - received_bytes AS missing_bytes,
           CASE WHEN file_name IS NULL THEN 'unlisted'
                WHEN sent_lines IS NULL AND sent_bytes IS NULL THEN 'unchecked'
                WHEN missing_lines <> 0 OR missing_bytes <> 0 THEN 'mismatch' ELSE 'complete' END AS status
    FROM {_RECEIVED} FULL JOIN loan_files USING (file_id)"""


def industry_recount_after_recopy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per industry using one copy of each file, and count superseded copies separately.

    A truncated file that was redelivered would otherwise be double-counted. The copy with the most bytes
    is treated as current.
    """
    return deliveries.recount_current_copies(
        *_read_delivery_tables(spark, data_dir), "industry"
    )


INDUSTRY_RECOUNT_AFTER_RECOPY_SQL = f"""
    WITH copies AS (
        SELECT file_id, row_number() OVER (
            PARTITION BY file_name ORDER BY coalesce(bytes, 0) DESC, delivered_at DESC, file_id DESC) AS place
        FROM loan_files LEFT JOIN {_RECEIVED} USING (file_id))
    SELECT industry, count(*) FILTER (coalesce(place, 1) = 1) AS loans, count(*) FILTER (place > 1) AS superseded_loans
    FROM {sql.RECORDS} LEFT JOIN copies USING (file_id) GROUP BY industry"""


def loan_book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loan book, upsert the latest delivered record for each loan, and return the result.

    A valid line from a logged file inserts or fully replaces its loan. The latest export takes precedence;
    ties go to the higher file id, then the later line. `source_file_id` identifies each row's source file.
    """
    book = LoanBook(spark, scratch_path(spark, "loan_book"))
    book.create(read_table(spark, data_dir, "loans"))
    book.merge(*_read_delivery_tables(spark, data_dir))
    return book.read()


LOAN_BOOK_UPSERT_SQL = f"""
    WITH winners AS (
        SELECT delivered.* EXCLUDE (file_id, line_no), file_id AS source_file_id
        FROM {sql.VALID_LOANS} AS delivered JOIN loan_files USING (file_id)
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY exported_at DESC, file_id DESC, line_no DESC) = 1)
    SELECT * FROM winners UNION ALL SELECT *, NULL FROM {sql.BOOK} ANTI JOIN winners USING (loan_id)"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's type and count the values that prevent a numeric type.

    Fields are classified as empty, integer, decimal or text. A single text value makes its column a string,
    so a low text count suggests dirty data rather than a true text column.
    """
    return deliveries.infer_column_types(read_table(spark, data_dir, "loan_lines"))


CSV_TYPE_INFERENCE_SQL = f"WITH records AS MATERIALIZED {sql.RECORDS} " + sql.render_per_column(
    r"""
    SELECT '{name}' AS column_name, {place} AS column_position, count(*) - count({column}) AS null_values,
           count(*) FILTER (regexp_full_match({column}, '-?[0-9]+')) AS integer_values,
           count(*) FILTER (regexp_full_match({column}, '-?[0-9]+\.[0-9]+|NaN|-?Inf')) AS decimal_values,
           count({column}) - integer_values - decimal_values AS text_values,
           CASE WHEN text_values > 0 OR count({column}) = 0 THEN 'string'
                WHEN decimal_values > 0 OR count(TRY_CAST({column} AS BIGINT)) < integer_values THEN 'double'
                WHEN count(TRY_CAST({column} AS INT)) < integer_values THEN 'bigint' ELSE 'int' END AS inferred_type
    FROM records""",
    LOAN_COLUMNS,
)


def line_field_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values by field position to detect malformed data and shifted columns.

    Every line is split on every comma, ignoring quotes, so that parsing does not repair or mask errors.
    """
    fields = deliveries.explode_fields(read_table(spark, data_dir, "loan_lines"))
    return count_by(fields, "field_position", "field_value", name="occurrences")


LINE_FIELD_VALUE_COUNTS_SQL = """
    SELECT field_position::INT AS field_position, field_value, count(*) AS occurrences
    FROM (SELECT unnest(range(len(pieces))) AS field_position, unnest(pieces) AS field_value
          FROM (SELECT string_split(line, ',') AS pieces FROM loan_lines))
    GROUP BY ALL"""


def industry_token_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines where a parser that skips empty fields would misread the industry.

    Returns the field at the industry position alongside the token that such a parser would read.
    """
    return deliveries.find_token_shifts(
        read_table(spark, data_dir, "loan_lines"), LOAN_COLUMNS.index("industry")
    )


INDUSTRY_TOKEN_SHIFT_AUDIT_SQL = """
    SELECT file_id, line_no, pieces[11] AS field_value, [piece FOR piece IN pieces IF piece <> ''][11] AS token_value
    FROM (SELECT *, string_split(line, ',') AS pieces FROM loan_lines)
    WHERE field_value IS DISTINCT FROM token_value"""
