"""Validate raw CSV lines and parse them into typed loan rows.

A *record* is a non-header line with 42 well-formed fields; reports count records regardless of their
field values. A *valid* line has 42 well-formed fields, non-empty IDs, a label of 0 or 1 and numbers that
fit their column types; only valid lines are loaded into typed tables. The raw text is in the `line` column.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.delimited import (
    CSV_FIELD,
    csv_contents,
    csv_field,
    csv_has_fields,
    csv_row,
)
from loanloom.functions.numbers import PLAIN_DECIMAL, as_column
from loanloom.schema import (
    BIGINT,
    DOUBLE,
    INT,
    LABEL,
    LOAN_COLUMNS,
    LOAN_SCHEMA,
    LOAN_TYPES,
    TEXT,
)

REQUIRED_COLUMNS = ("loan_id", "user_id", LABEL)
REJECT_COLUMNS = ("reason", "bad_column", "line")
STATUSES = VALID, HEADER, QUARANTINED = "valid", "header", "quarantined"
# Number of digits before the decimal point in the largest double.
_DOUBLE_DIGITS = 309


def _digit_range_pattern(limit: int) -> str:
    """Build a regex for 0 to `limit`, matching shorter numbers, smaller numbers of equal length, and `limit` itself."""
    digits = str(limit)
    below_limit_patterns = [
        f"{digits[:position]}[0-{int(digit) - 1}][0-9]{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    ]
    return (
        "0*(?:"
        + "|".join([f"[0-9]{{1,{len(digits) - 1}}}", *below_limit_patterns, digits])
        + ")"
    )


def _integer_pattern(bits: int) -> str:
    # The atomic group prevents backtracking into these alternatives when the match fails later in the line.
    return f"(?>(?:{_digit_range_pattern(2 ** (bits - 1) - 1)}|-{_digit_range_pattern(2 ** (bits - 1))})(?![0-9]))"


def _field_pattern(column: str) -> str:
    if LOAN_TYPES[column] == TEXT:
        return CSV_FIELD
    patterns_by_type = {
        BIGINT: _integer_pattern(64),
        INT: _integer_pattern(32),
        DOUBLE: PLAIN_DECIMAL,
    }
    pattern = "[01]" if column == LABEL else patterns_by_type[LOAN_TYPES[column]]
    return (
        f'(?:{pattern}|"{pattern}")'
        if column in REQUIRED_COLUMNS
        else f'(?:{pattern}|"{pattern}"|""|)'
    )


_FIELD_PATTERNS = [_field_pattern(column) for column in LOAN_COLUMNS]
_VALID_LINE_PATTERN = r"\A" + ",".join(_FIELD_PATTERNS) + r"\z"
# Matches the longest prefix of valid fields, each with its trailing comma.
_VALID_PREFIX_PATTERN = (
    r"\A"
    + "".join(f"(?:{field}," for field in _FIELD_PATTERNS)
    + ")?" * len(_FIELD_PATTERNS)
)


def extract_field(column: str, line: Column | str = "line") -> Column:
    """Extract a loan column from a record as a string; null if the field is empty."""
    return csv_field(as_column(line), LOAN_COLUMNS.index(column))


def has_loan_field_count() -> Column:
    return csv_has_fields(F.col("line"), len(LOAN_COLUMNS))


def _has_header_marker() -> Column:
    # Detect headers by the `industry` field, since the first field may be preceded by a byte order mark.
    return F.when(
        F.col("line").contains("industry"),
        extract_field("industry").eqNullSafe("industry"),
    ).otherwise(False)


def is_header() -> Column:
    return _has_header_marker() & has_loan_field_count()


def is_record() -> Column:
    return has_loan_field_count() & ~_has_header_marker()


def _first_overflow_position() -> Column:
    """Return the 1-based position of the first field that overflows its double column, or null if none does."""
    line = F.col("line")
    double_mask = F.lit([LOAN_TYPES[column] == DOUBLE for column in LOAN_COLUMNS])
    overflow_mask = F.zip_with(
        csv_contents(line),
        double_mask,
        lambda field, is_double: is_double
        & (F.abs(field.try_cast("double")) == math.inf),
    )
    may_overflow = (F.octet_length(line) > _DOUBLE_DIGITS) & line.rlike(
        f"[0-9]{{{_DOUBLE_DIGITS}}}"
    )
    return F.when(
        may_overflow & F.array_contains(overflow_mask, True),
        F.array_position(overflow_mask, True).cast("int"),
    )


def is_valid() -> Column:
    return (
        F.col("line").rlike(_VALID_LINE_PATTERN) & _first_overflow_position().isNull()
    )


def parse_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract the given columns from every record as strings."""
    return lines.filter(is_record()).select(
        *(extract_field(name).alias(name) for name in columns)
    )


def flag_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `is_record` and the given columns (null for non-records) without dropping any lines."""
    record = F.when(F.col("is_record"), F.col("line"))
    return lines.withColumn("is_record", is_record()).withColumns(
        {name: extract_field(name, record) for name in columns}
    )


def _first_invalid_column() -> Column:
    """Return the first column that fails validation in an invalid line with the expected field count."""
    first_mismatch_position = F.size(
        csv_contents(F.regexp_extract("line", _VALID_PREFIX_PATTERN, 0))
    )
    return F.element_at(
        F.lit(list(LOAN_COLUMNS)),
        F.least(first_mismatch_position, _first_overflow_position()),
    )


def _reject_reason() -> Column:
    """Return the reason an invalid line is excluded from typed tables."""
    return (
        F.when(~has_loan_field_count(), "shape")
        .when(_has_header_marker(), HEADER)
        .otherwise("value")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid non-header lines with a `reason` of `shape` or `value`; `bad_column` is set for `value`."""
    reason = F.col("reason")
    return (
        lines.filter(~is_valid() & ~is_header())
        .withColumn("reason", _reject_reason())
        .select(
            *_lineage_columns(lines),
            reason,
            F.when(reason == "value", _first_invalid_column()).alias("bad_column"),
            "line",
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and assign its `status` in a single pass.

    `valid` lines populate the 42 typed columns, `quarantined` lines the columns of `rejected_lines`, and
    `header` lines neither.
    """
    validation_result = F.col("verdict")
    is_rejected = ~validation_result.isin(VALID, HEADER)
    return (
        lines.withColumn(
            "verdict", F.when(is_valid(), VALID).otherwise(_reject_reason())
        )
        .withColumns(
            {
                "loan": F.when(
                    validation_result == VALID, csv_row(F.col("line"), LOAN_SCHEMA)
                ),
                "reason": F.when(is_rejected, validation_result),
                "bad_column": F.when(
                    validation_result == "value", _first_invalid_column()
                ),
                "line": F.when(is_rejected, F.col("line")),
                "status": F.when(is_rejected, QUARANTINED).otherwise(validation_result),
            }
        )
        .select(*_lineage_columns(lines), "loan.*", *REJECT_COLUMNS, "status")
    )


def _lineage_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "line"]
