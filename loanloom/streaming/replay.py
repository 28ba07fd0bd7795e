"""Replay a stored table through a streaming job in arrival order, as in a backfill."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.operators.ordering import assign_batch
from loanloom.sources import storage
from loanloom.streaming.base import StreamJob

DEFAULT_DELIVERIES = 3
# A backlog of more files than this is split across multiple micro-batches.
MAX_FILES_PER_TRIGGER = 10_000


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .parquet(path, recursiveFileLookup=True)
    )


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_col: Column,
    num_batches: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay `df` in batches ordered by the numeric `arrival_col`, and return the job's final result.

    The job stops after each batch and resumes from its checkpoint for the next, as in scheduled
    runs. The stream has the full schema of `df`, but only the job's `inputs` are copied.
    """
    spark = df.sparkSession
    with storage.temporary_folder(spark) as temp_dir:
        batched_df = df.select(
            *job.inputs, assign_batch(df, arrival_col, num_batches).alias("delivery")
        )
        batched_df.write.partitionBy("delivery").parquet(f"{temp_dir}/outbox")
        storage.make_folder(spark, f"{temp_dir}/inbox")
        stream_df = read_parquet_stream(spark, f"{temp_dir}/inbox", df.schema)
        for batch_index in range(num_batches):
            if storage.exists(spark, f"{temp_dir}/outbox/delivery={batch_index}"):
                storage.rename(
                    spark,
                    f"{temp_dir}/outbox/delivery={batch_index}",
                    f"{temp_dir}/inbox/{batch_index}",
                )
                job.catch_up(stream_df)
    return job.result()
