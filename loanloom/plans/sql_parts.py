"""Pieces of DuckDB SQL that the statements beside the queries share."""

from collections.abc import Iterable

from loanloom.schema import (
    BIGINT,
    DOUBLE,
    INT,
    LABEL,
    LOAN_COLUMNS,
    LOAN_TYPES,
    TEXT,
    TEXT_FEATURES,
)


def render_per_column(
    template: str, columns: Iterable[str], separator: str = " UNION ALL "
) -> str:
    """Repeat a template, filling in each column's `{name}`, its quoted `{column}` and its `{place}`."""
    return separator.join(
        template.format(name=name, column=f'"{name}"', place=i)
        for i, name in enumerate(columns)
    )


def all_finite(columns: Iterable[str]) -> str:
    return (
        "coalesce("
        + render_per_column("isfinite({column}::DOUBLE)", columns, " AND ")
        + ", false)"
    )


def _field_is_valid_sql(name: str) -> str:
    column, kind = f'"{name}"', LOAN_TYPES[name]
    integer = f"regexp_full_match({column}, '-?[0-9]+') AND TRY_CAST({column} AS {kind.simpleString()}) IS NOT NULL"
    double = f"regexp_full_match({column}, '{DECIMAL_PATTERN}') AND coalesce(isfinite(TRY_CAST({column} AS DOUBLE)), false)"
    by_type = {BIGINT: integer, INT: integer, DOUBLE: double, TEXT: "true"}
    test = f"{column} IN ('0', '1')" if name == LABEL else by_type[kind]
    return f"CASE WHEN {column} IS NULL THEN {name not in ('loan_id', 'user_id', LABEL)} ELSE {test} END"


DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
_UNQUOTED_FIELD = """CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END"""

PARSED_LINES = f"""(
    SELECT file_id, line_no, {render_per_column("fields[{place} + 1] AS {column}", LOAN_COLUMNS, ", ")}
    FROM (SELECT *, [nullif({_UNQUOTED_FIELD}, '') FOR f IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)] AS fields
          FROM loan_lines WHERE regexp_full_match(line, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{41}}')))"""
RECORDS = f"(SELECT * FROM {PARSED_LINES} WHERE industry IS DISTINCT FROM 'industry')"
BAD_COLUMN = (
    "CASE "
    + " ".join(
        f"WHEN NOT {_field_is_valid_sql(name)} THEN '{name}'" for name in LOAN_COLUMNS
    )
    + " END"
)
_TYPED_COLUMNS = ", ".join(
    f'TRY_CAST("{name}" AS {kind.simpleString()}) AS "{name}"'
    for name, kind in LOAN_TYPES.items()
)
VALID_LOANS = f"(SELECT file_id, line_no, {_TYPED_COLUMNS} FROM (SELECT * FROM {PARSED_LINES} WHERE {BAD_COLUMN} IS NULL))"

BOOK = "(SELECT DISTINCT * FROM loans)"
SUBMISSIONS = "(SELECT DISTINCT * FROM loan_applications)"

TENURE_YEARS = "CASE WHEN work_year LIKE '<%' THEN 0 ELSE TRY_CAST(regexp_extract(work_year, '[0-9]+') AS INT) END"
# Ranges rule out NaN by name: Parquet statistics omit it, and DuckDB skips a test that they seem to settle.
IN_BUCKET_RANGE = "isfinite(total_loan) AND total_loan >= 0 AND total_loan < 41000"
VALID_SCORE = "isfinite(probability[2]) AND probability[2] BETWEEN 0 AND 1"
BUCKET_LO = (
    f"CASE WHEN {IN_BUCKET_RANGE} THEN floor(total_loan / 1000)::BIGINT * 1000 END"
)
BUCKET = "coalesce('[' || bucket_lo || ',' || (bucket_lo + 1000) || ')', 'other')"
PRINCIPAL = "TRY_CAST(total_loan AS DECIMAL(28, 8))"
TOTAL_MONEY = f"""round(
    TRY_CAST(year_of_loan AS DECIMAL(10, 4)) * TRY_CAST(monthly_payment AS DECIMAL(24, 8)) * 12 - {PRINCIPAL}, 2)"""
PRICED_BOOK = f"(SELECT *, {PRINCIPAL} AS amount, {TOTAL_MONEY} AS money FROM {BOOK} WHERE money IS NOT NULL)"

CATEGORY_VALUES = (
    "("
    + render_per_column(
        "SELECT '{name}' AS column_name, {column} AS category FROM loans", TEXT_FEATURES
    )
    + ")"
)

LABELED_PREDICTIONS = f"(SELECT *, probability[2] AS score FROM loan_scores WHERE {VALID_SCORE} AND is_default IN (0, 1))"
DISTINCT_PREDICTIONS = f"(SELECT DISTINCT model_name, loan_id, score, is_default FROM {LABELED_PREDICTIONS})"
CONFUSION_COUNTS = """
    count(*) FILTER (score > 0.5 AND is_default = 1) AS tp, count(*) FILTER (score > 0.5 AND is_default = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND is_default = 1) AS fn, count(*) FILTER (score <= 0.5 AND is_default = 0) AS tn"""
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
AUC_PERCENT = "round_even(round(100 * auc, 12), 0)::INT || '%'"


def rank_sum_auc(scored: str, by: str) -> str:
    """Class sizes, confusion counts and the AUC from the mean ranks of the defaults."""
    return f"""(
    SELECT {by}, {CONFUSION_COUNTS}, tp + fn AS positives, fp + tn AS negatives,
           (sum(place * is_default) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS place FROM {scored})
    GROUP BY {by})"""
