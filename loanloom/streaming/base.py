"""Shared support for streaming jobs: checkpointing, per-batch commits and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.session import unless_chosen
from loanloom.sources import storage
from loanloom.sources.commits import FOLD_AFTER_BATCHES, BatchLog, KeyedLog

# Keep per-submission state off-heap in RocksDB, and checkpoint only each batch's changelog.
# Row count tracking is disabled because it costs an extra lookup on every write.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _batch_nonce(spark: SparkSession) -> Column:
    """Return a random value shared by all rows of a batch, as Spark evaluates a scalar subquery once per batch.

    Uses JVM reflection because, inside a subquery, `uuid` and `rand` would reuse their seed across batches.
    """
    return (
        spark.range(1)
        .select(F.xxhash64(F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))))
        .scalar()
    )


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears. Requires update output mode.

    There is no watermark, because duplicates can arrive arbitrarily late. Streaming `dropDuplicates` would
    send all duplicates of a key to one task; an aggregation combines them before the shuffle. The state
    holds each key's minimum and maximum batch nonce, which are equal only in its first batch.
    No timestamps are used, so a stalled or reset clock cannot affect the result.
    """
    first_values = [
        F.first(name).alias(name) for name in stream_df.columns if name != key_col
    ]
    is_new = F.min("_batch") == F.max("_batch")
    tagged_df = stream_df.withColumn("_batch", _batch_nonce(stream_df.sparkSession))
    return (
        tagged_df.groupBy(key_col)
        .agg(is_new.alias("_is_new"), *first_values)
        .filter("_is_new")
        .select(*stream_df.columns)
    )


class StreamJob(ABC):
    """An exactly-once streaming query that keeps its checkpoint and output in one directory.

    Each batch is committed under its batch ID. Commits are idempotent: when Spark replays the last batch
    after a restart, nothing is written if its commit exists. Old commits are compacted into segments.

    Subclasses declare their input columns in `inputs` and their stored columns in `schema`.
    """

    inputs: tuple[str, ...]
    schema: str
    output_mode = "update"
    settings: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, path: str, fold_after: int = FOLD_AFTER_BATCHES
    ):
        self.spark = spark
        self.path = path
        self.log = self._open_log(fold_after)
        self.commits = self.log.changes

    def _open_log(self, fold_after: int) -> BatchLog:
        return BatchLog(self.spark, self.path, self.schema, fold_after)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    def write(self, batch_df: DataFrame, batch_id: int, staging_dir: str) -> None:
        """Write one batch's output to the staging directory of its commit."""
        batch_df.write.parquet(f"{staging_dir}/rows")

    def result(self) -> DataFrame:
        """Return the output committed so far."""
        return self.log.rows()

    def tidy(self, batch_id: int) -> None:
        """Compact the log to bound the number of directories."""
        self.log.fold()

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.commits:
            # The state store advances only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.commits.commit(batch_id) as staging_dir:
            self.write(batch_df, batch_id, staging_dir)
        self.tidy(batch_id)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger `interval`, it stops after processing all available data."""
        checkpoint_dir = f"{self.path}/checkpoint"
        if not storage.exists(self.spark, checkpoint_dir) and self.commits.numbers():
            raise FileNotFoundError(
                f"without {checkpoint_dir}, new batches would be taken for repeats of stored ones"
            )
        writer = (
            self.transform(stream_df.select(*self.inputs))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(self.commit)
        )
        with unless_chosen(self.spark, self.settings):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, and raise if a batch fails."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class KeyedStreamJob(StreamJob):
    """A streaming job that upserts each batch's rows by key."""

    key: tuple[str, ...]
    version: tuple[str, ...] = ("batch_id",)
    log: KeyedLog

    def _open_log(self, fold_after: int) -> KeyedLog:
        return KeyedLog(
            self.spark, self.path, self.schema, self.key, self.version, fold_after
        )

    def result(self) -> DataFrame:
        return self.log.read().drop("batch_id")
