"""Read and write Parquet directories bucketed and sorted by a key, to avoid a shuffle when grouping by it.

Spark only supports bucketing for catalog tables, so a directory is temporarily registered as an external
table while it is written or opened. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.sources import storage

LAYOUT_FILE = "_buckets.json"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"loanloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, key_columns: Sequence[str], num_buckets: int
) -> None:
    """Write to a new bucketed directory. Input already partitioned to match produces one file per bucket."""
    spark = df.sparkSession
    with _temporary_table_name(spark) as table_name:
        writer = df.write.bucketBy(num_buckets, *key_columns).sortBy(*key_columns)
        writer.saveAsTable(
            table_name, "parquet", path=storage.qualify_path(spark, path)
        )
    storage.write_json(spark, f"{path}/{LAYOUT_FILE}", {"buckets": num_buckets})


def read_bucket_count(spark: SparkSession, path: str) -> int:
    return storage.read_json(spark, f"{path}/{LAYOUT_FILE}")["buckets"]


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType | str, key_columns: Sequence[str]
) -> DataFrame:
    schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
    bucket_ddl = f"CLUSTERED BY ({', '.join(f'`{name}`' for name in key_columns)}) INTO {read_bucket_count(spark, path)} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        statement = f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_ddl} LOCATION {{path}}"
        spark.sql(statement, path=storage.qualify_path(spark, path))
        return spark.table(table_name)
