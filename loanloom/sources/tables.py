"""Read the lender's Parquet tables with their declared schemas."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in `TABLE_SCHEMAS` from the file or directory `<name>.parquet`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as one per feature, with a size known to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluated(summary_df: DataFrame) -> DataFrame:
    """Eagerly collect a small summary into a local DataFrame, truncating its lineage."""
    return literal_table(
        summary_df.sparkSession, summary_df.collect(), summary_df.schema
    )


def run_sql(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view of that name and run the query."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
