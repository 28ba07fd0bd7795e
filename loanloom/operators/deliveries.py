"""Completeness checks and raw text profiling for delivered files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.delimited import csv_contents, raw_field, raw_fields, raw_token
from loanloom.functions.numbers import PLAIN_DECIMAL
from loanloom.operators.distributions import count_by
from loanloom.operators.keys import get_latest_per_key
from loanloom.operators.records import flag_records, is_record
from loanloom.schema import LOAN_COLUMNS
from loanloom.sources.storage import materialize, temporary_table
from loanloom.sources.tables import literal_table

# Field kinds, ordered from the narrowest to the widest data type they require.
_EMPTY, _INT, _BIGINT, _HUGE_INTEGER, _DECIMAL, _TEXT = range(6)
_TYPE_FOR_WIDEST_KIND = ["string", "int", "bigint", "double", "double", "string"]


def _received_size_aggregates() -> list[Column]:
    """Return line count and byte count aggregates, counting one byte per line ending."""
    return [
        F.count("*").alias("received_lines"),
        F.sum(F.octet_length("line") + 1).alias("received_bytes"),
    ]


def check_completeness(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the received line and byte counts of each file copy with those declared by its sender."""
    file_sizes = (
        lines.groupBy("file_id")
        .agg(*_received_size_aggregates())
        .join(files.withColumn("listed", F.lit(True)), "file_id", "full")
        .fillna(0, ["received_lines", "received_bytes"])
    )
    missing_lines = F.col("sent_lines") - F.col("received_lines")
    missing_bytes = F.col("sent_bytes") - F.col("received_bytes")
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(missing_lines.isNull() & missing_bytes.isNull(), "unchecked")
        .when((missing_lines != 0) | (missing_bytes != 0), "mismatch")
        .otherwise("complete")
    )
    return file_sizes.select(
        "file_id",
        "file_name",
        "received_lines",
        "received_bytes",
        missing_lines.alias("missing_lines"),
        missing_bytes.alias("missing_bytes"),
        status.alias("status"),
    )


def recount_current_copies(
    lines: DataFrame, files: DataFrame, column: str
) -> DataFrame:
    """Count records per value of `column`, separately for current and superseded file copies.

    The largest copy per file name is current, with ties broken by latest delivery; an unlisted copy is always
    current. Lines are scanned once and aggregated per file before the join, so a large file does not cause skew.
    """
    file_counts = (
        flag_records(lines, [column])
        .groupBy("file_id", "is_record", column)
        .agg(*_received_size_aggregates())
    )
    with temporary_table(file_counts) as counts:
        return materialize(_recount(counts, files, column))


def _recount(counts: DataFrame, files: DataFrame, column: str) -> DataFrame:
    file_sizes = count_by(
        counts, "file_id", weight="received_bytes", name="received_bytes"
    )
    copies = files.select("file_id", "file_name", "delivered_at").join(
        file_sizes, "file_id"
    )
    current_copies = get_latest_per_key(
        copies, ["file_name"], ["received_bytes", "delivered_at", "file_id"]
    )
    superseded = files.join(current_copies, "file_id", "left_anti").select(
        "file_id", F.lit(True).alias("superseded")
    )
    is_superseded = F.col("superseded").isNotNull()
    line_count = F.col("received_lines")
    return (
        counts.filter("is_record")
        .join(superseded, "file_id", "left")
        .groupBy(column)
        .agg(
            F.sum(F.when(is_superseded, 0).otherwise(line_count)).alias("loans"),
            F.sum(F.when(is_superseded, line_count).otherwise(0)).alias(
                "superseded_loans"
            ),
        )
    )


def _classify_field(text: Column) -> Column:
    # Check ranges on a decimal, because every cast that overflows incurs the cost of an exception.
    number = text.try_cast("decimal(38,0)")
    long_integer_kind = (
        F.when(number.between(-(2**31), 2**31 - 1), _INT)
        .when(number.between(-(2**63), 2**63 - 1), _BIGINT)
        .otherwise(_HUGE_INTEGER)
    )
    integer_kind = F.when(F.octet_length(text) < 10, _INT).otherwise(long_integer_kind)
    return (
        F.when(text == "", _EMPTY)
        .when(
            text.contains("."),
            F.when(text.rlike(rf"\A{PLAIN_DECIMAL}\z"), _DECIMAL).otherwise(_TEXT),
        )
        .when(text.rlike(r"\A-?[0-9]++\z"), integer_kind)
        .when(text.isin("NaN", "Inf", "-Inf"), _DECIMAL)
        .otherwise(_TEXT)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count each record column's values by kind and infer a data type that fits them all."""
    kind = F.col("kind")
    predicates = {
        "null_values": kind == _EMPTY,
        "integer_values": kind.between(_INT, _HUGE_INTEGER),
        "decimal_values": kind == _DECIMAL,
        "text_values": kind == _TEXT,
    }
    kind_counts = (
        lines.filter(is_record())
        .select(
            F.posexplode_outer(csv_contents(F.col("line"))).alias(
                "column_position", "text"
            )
        )
        .select("column_position", _classify_field(F.col("text")).alias("kind"))
        .groupBy("column_position")
        .agg(
            *(
                F.count_if(predicate).alias(name)
                for name, predicate in predicates.items()
            ),
            F.max(kind).alias("widest"),
        )
    )
    columns = literal_table(
        lines.sparkSession,
        enumerate(LOAN_COLUMNS),
        "column_position int, column_name string",
    )
    inferred_type = F.get(F.lit(_TYPE_FOR_WIDEST_KIND), "widest")
    return (
        columns.join(kind_counts, "column_position", "left")
        .fillna(0)
        .select(
            "column_name",
            "column_position",
            *predicates,
            inferred_type.alias("inferred_type"),
        )
    )


def explode_fields(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per raw comma-separated field, with its zero-based position."""
    return lines.select(
        F.posexplode(raw_fields(F.col("line"))).alias("field_position", "field_value")
    )


def find_token_shifts(lines: DataFrame, position: int) -> DataFrame:
    """Find the lines where a parser that skips empty fields reads a different value at `position`."""
    line = F.col("line")
    # The parsers can only disagree if a field up to that position is empty, so other lines need not be split.
    leading_fields = F.concat(
        F.lit(","), F.substring_index(line, ",", position + 1), F.lit(",")
    )
    return (
        lines.filter(leading_fields.contains(",,"))
        .withColumns(
            {
                "field_value": raw_field(line, position),
                "token_value": raw_token(line, position),
            }
        )
        .filter(~F.col("field_value").eqNullSafe(F.col("token_value")))
        .drop("line")
    )
