"""A simple, unoptimized reference CSV parser used to verify the Spark parsing expressions."""

import csv
import math
import re

from loanloom.schema import BIGINT, DOUBLE, LABEL, LOAN_COLUMNS, LOAN_TYPES, TEXT


def fields_of(line):
    """Split a CSV line into fields, or return None if they do not round-trip with their original quoting."""
    fields = next(csv.reader([line])) or [""]
    remaining = line + ","
    for value in fields:
        quoted = remaining.startswith('"')
        serialized = '"' + value.replace('"', '""') + '",' if quoted else value + ","
        if not remaining.startswith(serialized) or ('"' in value and not quoted):
            return None
        remaining = remaining.removeprefix(serialized)
    return None if remaining else fields


def _parse_field(column, text):
    data_type = LOAN_TYPES[column]
    if not text and column not in ("loan_id", "user_id", LABEL):
        return None
    if data_type == TEXT:
        return text
    if (
        data_type == DOUBLE
        and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    limit = 2**63 if data_type == BIGINT else 2**31
    if (
        re.fullmatch("[01]" if column == LABEL else "-?[0-9]+", text)
        and -limit <= int(text) < limit
    ):
        return int(text)
    raise ValueError(column)


def validate_line(line):
    """Return the line's status, its rejection reason and column (if any), and its 42 typed values."""
    fields = fields_of(line)
    null_values = [None] * len(LOAN_COLUMNS)
    if fields is None or len(fields) != len(LOAN_COLUMNS):
        return "quarantined", "shape", None, *null_values
    try:
        return "valid", None, None, *map(_parse_field, LOAN_COLUMNS, fields)
    except ValueError as error:
        if fields[LOAN_COLUMNS.index("industry")] == "industry":
            return "header", None, None, *null_values
        return "quarantined", "value", str(error), *null_values
