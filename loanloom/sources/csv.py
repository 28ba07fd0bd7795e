"""Read and write UTF-8 CSV files with RFC 4180 quoting.

All values round-trip, except that empty strings are read back as null. With `empty_text` set on both
write and read, an empty string is written as `""` and stays distinct from null, which is an empty field.
"""

import math
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FEWEST_ROWS_PER_FILE = 10_000
MOST_ROWS_PER_FILE = 500_000


def _write(
    df: DataFrame, path: str, header: bool, rows_per_file: int, empty_text: bool
) -> None:
    # Readers strip a byte order mark (BOM) at the start of a line. Making it the comment character forces quoting.
    writer = df.write.options(
        **DIALECT, comment="\ufeff", maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, header=header, emptyValue='""' if empty_text else "", lineSep="\n")


def write_csv(
    df: DataFrame, path: str, one_part: bool = False, empty_text: bool = False
) -> None:
    """Write headerless CSV files to a new directory.

    With `one_part` the rows are still computed in parallel, but a single task writes them all.
    """
    _write(
        df.repartition(1) if one_part else df,
        path,
        header=False,
        rows_per_file=0,
        empty_text=empty_text,
    )


def estimate_rows_per_file(df: DataFrame) -> int:
    """Estimate `rows_per_file` for `write_csv_table` without scanning the materialized table.

    Each input split is written to its own files, and Spark creates roughly one split per core or more unless
    the table is small. Small files are therefore only needed when the splits leave most cores idle.
    """
    is_small = (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )
    return FEWEST_ROWS_PER_FILE if is_small else MOST_ROWS_PER_FILE


def write_csv_table(
    df: DataFrame, path: str, empty_text: bool = False, rows_per_file: int | None = None
) -> int:
    """Write a materialized table to a new directory of CSV files with headers, and return its row count.

    Multiline CSV files are not splittable, so the output is divided into enough small files to give every
    core one to read. Sizing them requires counting the rows first; pass `rows_per_file` to scan the table
    only once.
    """
    if rows_per_file is not None:
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        _write(
            observed_df,
            path,
            header=True,
            rows_per_file=rows_per_file,
            empty_text=empty_text,
        )
        return observation.get["rows"]
    row_count = df.count()
    rows_per_core = math.ceil(
        row_count / df.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = min(max(rows_per_core, FEWEST_ROWS_PER_FILE), MOST_ROWS_PER_FILE)
    _write(df, path, header=True, rows_per_file=rows_per_file, empty_text=empty_text)
    return row_count


def _build_reader(
    spark: SparkSession, header: bool, line_breaks: bool, empty_text: bool
) -> DataFrameReader:
    # The parser maps empty fields to the null marker. A marker that never occurs in the data preserves `""`.
    null_marker = uuid.uuid4().hex if empty_text else ""
    return spark.read.options(
        **DIALECT,
        mode="FAILFAST",
        header=header,
        enforceSchema=not header,
        multiLine=line_breaks,
        nullValue=null_marker,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = False,
    line_breaks: bool = True,
    empty_text: bool = False,
) -> DataFrame:
    """Read CSV columns by position; without a schema or header they are strings named `_c0`, ...

    The read fails if a row or header does not match the schema. Pass `line_breaks=False` to make large
    files splittable when rows end in a bare LF and no field contains one.
    """
    return _build_reader(spark, header, line_breaks, empty_text).csv(
        path, schema, lineSep=None if line_breaks else "\n"
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    keep_as_text: Collection[str] = (),
    line_breaks: bool = False,
    empty_text: bool = False,
) -> DataFrame:
    """Read CSV files with a header, inferring the schema from all rows. Large files are split across tasks.

    Columns in `keep_as_text` are read verbatim as strings, even if they look like dates or numbers. Set
    `line_breaks` if quoted fields may span lines; each file is then read by a single task.
    """
    inferred_schema = (
        _build_reader(spark, True, line_breaks, empty_text)
        .csv(path, inferSchema=True)
        .schema
    )
    fields = [
        StructField(f.name, StringType()) if f.name in keep_as_text else f
        for f in inferred_schema
    ]
    return _build_reader(spark, True, line_breaks, empty_text).csv(
        path, StructType(fields)
    )
