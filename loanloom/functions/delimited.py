"""Field extraction from comma-separated lines.

Spark's CSV reader repairs bad quoting and pads short lines, so it cannot distinguish valid lines from
malformed ones. The `csv_*` functions follow RFC 4180 strictly. Lines without quotes, the common case,
take a fast path that uses byte search instead of a regular expression.

The `raw_*` functions split on every comma and treat quotes as ordinary characters.
Positions are zero-based.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNQUOTED_FIELD = r'[^,"]*+'
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
CSV_FIELD = rf'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_CAPTURED_FIELD = rf'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?'


def _unescape_quotes(text: Column) -> Column:
    return F.replace(text, F.lit('""'), F.lit('"'))


def csv_has_fields(line: Column, num_fields: int) -> Column:
    """Check that the line has exactly `num_fields` well-formed fields. Requires `num_fields` >= 2."""
    matches_pattern = line.rlike(
        rf"\A{CSV_FIELD}(?:,{CSV_FIELD}){{{num_fields - 1}}}\z"
    )
    # The count matches if the first num_fields - 1 fields, a comma and the last field add up to the line length.
    prefix_len, last_len = (
        F.octet_length(F.substring_index(line, ",", count))
        for count in (num_fields - 1, -1)
    )
    return F.when(line.contains('"'), matches_pattern).otherwise(
        prefix_len + 1 + last_len == F.octet_length(line)
    )


def csv_field(line: Column, position: int) -> Column:
    """Extract and unquote one field, or return null if it is empty. The line must be well-formed and contain it."""
    quoted = F.regexp_extract(
        line, rf"\A(?:{CSV_FIELD},){{{position}}}{_CAPTURED_FIELD}", 1
    )
    unquoted = F.substring_index(F.substring_index(line, ",", position + 1), ",", -1)
    return F.nullif(
        F.when(line.contains('"'), _unescape_quotes(quoted)).otherwise(unquoted),
        F.lit(""),
    )


def csv_contents(line: Column) -> Column:
    """Extract all fields of a well-formed line, stripping outer quotes but leaving inner quotes escaped."""
    quoted = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{_CAPTURED_FIELD},"), 1
    )
    return F.when(line.contains('"'), quoted).otherwise(raw_fields(line))


def csv_row(line: Column, schema: StructType) -> Column:
    """Parse a well-formed line that matches the schema into a struct. Empty fields become null."""
    # from_csv treats U+FFFF as the end of the line unless it is quoted.
    all_quoted = F.concat(
        F.lit('"'), F.array_join(csv_contents(line), '","'), F.lit('"')
    )
    safe_line = F.when(line.contains("\uffff"), all_quoted).otherwise(line)
    return F.from_csv(safe_line, schema.simpleString(), {"escape": '"'})


def raw_fields(line: Column) -> Column:
    """Split the line on commas, keeping empty and trailing fields."""
    return F.split(line, ",", -1)


def raw_field(line: Column, position: int) -> Column:
    """Return the field at `position`, counting empty fields, or null if out of range."""
    return F.get(F.split(line, ",", position + 2), position)


def raw_token(line: Column, position: int) -> Column:
    """Return the token at `position`, skipping empty fields like a tokenizer, or null if out of range."""
    return F.get(F.array_remove(raw_fields(line), ""), position)
