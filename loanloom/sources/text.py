"""Read and write text files, including single-file reports."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.sources import storage


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text into a `line` column. Lines end in LF or CRLF; a lone CR is not a line separator."""
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return spark.read.text(path, lineSep="\n").select(line.alias("line"))


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the `line` column to a new directory of text files. A trailing CR is preserved by appending CRLF."""
    line = F.col("line")
    lines_df.select(
        F.when(line.endswith("\r"), F.concat(line, F.lit("\r"))).otherwise(line)
    ).write.text(path)


@contextmanager
def single_file(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory for a single-partition write, then rename its part file to `path`."""
    with storage.temporary_folder(
        spark, inside=storage.qualify_path(spark, path).rpartition("/")[0]
    ) as temp_dir:
        yield f"{temp_dir}/parts"
        (part_file,) = (
            name
            for name in storage.list_names(spark, f"{temp_dir}/parts")
            if name.startswith("part-")
        )
        storage.rename(spark, f"{temp_dir}/parts/{part_file}", path)


def write_report_file(
    df: DataFrame, line_col: Column | str, order_by: Column | str, path: str
) -> None:
    """Write a materialized summary to the single text file `path`, one line per row, sorted by `order_by`."""
    with single_file(df.sparkSession, path) as staging_dir:
        df.coalesce(1).sortWithinPartitions(order_by).select(line_col).write.option(
            "maxRecordsPerFile", 0
        ).text(staging_dir)
