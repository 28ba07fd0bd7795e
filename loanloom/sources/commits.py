"""Parquet tables updated batch by batch using immutable files.

Each batch is committed atomically as a numbered directory, so readers never see a partial batch and
the table stays readable after a crash at any point. Assumes a single writer at a time.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.operators.keys import can_broadcast, filter_by_keys, get_latest_per_key
from loanloom.sources import storage
from loanloom.sources.buckets import read_bucket_count, read_bucketed, write_bucketed
from loanloom.sources.tables import literal_table

FOLD_AFTER_BATCHES = 20
SEGMENT_LEVELS = 4
# Lookups of up to this many keys use an IN filter; larger ones use a min/max range filter.
LISTED_KEYS = 2_000


def _read_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else literal_table(spark, [], schema)
    )


class Commits:
    """A directory of numbered batches, each containing one or more named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._publisher = storage.Publisher(spark)

    def numbers(self) -> list[int]:
        return storage.list_numbered_entries(self.spark, self.root)

    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{batch_id:08d}"

    def __contains__(self, batch_id: int) -> bool:
        return storage.exists(self.spark, self.path(batch_id))

    def commit(self, batch_id: int) -> AbstractContextManager[str]:
        """Yield a staging directory for the batch's tables and commit it atomically on success."""
        return self._publisher.publishing(self.path(batch_id))

    def retire(self, before: int) -> None:
        """Delete batches with an ID below `before`, but only those committed by this instance."""
        self._publisher.withdraw(lambda path: int(path.rpartition("/")[2]) < before)

    def read(
        self,
        table_name: str,
        schema: StructType | str,
        batch_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read one table from the given batches, or from all batches by default."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        return _read_paths(
            self.spark,
            [f"{self.path(batch_id)}/{table_name}" for batch_id in batch_ids],
            schema,
        )

    def read_latest(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.read(table_name, schema, self.numbers()[-1:])


class BatchLog:
    """A log of each micro-batch's `rows` table, with tiered compaction to bound the directory count.

    `fold` compacts every `fold_after` batches in `changes` into a segment, every `fold_after` segments into a
    larger one, and so on, which keeps write amplification low. A segment takes the ID of its last batch.
    Compacted inputs are no longer read, but are kept until the next compaction so in-flight readers can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        fold_after: int = FOLD_AFTER_BATCHES,
    ):
        self.spark = spark
        self.schema = schema
        self.fold_after = fold_after
        self.changes = Commits(spark, f"{root}/changes")
        self._levels = [
            self.changes,
            *(
                Commits(spark, f"{root}/segments/{n + 1}")
                for n in range(SEGMENT_LEVELS)
            ),
        ]

    def _live(self) -> dict[Commits, list[int]]:
        max_covered_id, live_ids = -1, {}
        for level in reversed(self._levels):
            live_ids[level] = [
                batch_id for batch_id in level.numbers() if batch_id > max_covered_id
            ]
            max_covered_id = max([max_covered_id, *live_ids[level]])
        return live_ids

    def rows(self) -> DataFrame:
        paths = [
            f"{level.path(batch_id)}/rows"
            for level, batch_ids in self._live().items()
            for batch_id in batch_ids
        ]
        return _read_paths(self.spark, paths, self.schema)

    def _segment(self, rows: DataFrame) -> DataFrame:
        return rows

    def fold(self) -> None:
        for level, next_level in zip(self._levels, self._levels[1:]):
            batch_ids = self._live()[level]
            if len(batch_ids) < self.fold_after:
                return
            with next_level.commit(batch_ids[-1]) as staging_dir:
                self._segment(level.read("rows", self.schema, batch_ids)).write.parquet(
                    f"{staging_dir}/rows"
                )
            level.retire(before=batch_ids[0])


class KeyedLog(BatchLog):
    """An upsert log in which the highest version of each key is current. Segments are sorted by key."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        version: Sequence[str],
        fold_after: int = FOLD_AFTER_BATCHES,
    ):
        super().__init__(spark, root, schema, fold_after)
        self.key, self.version = list(key), list(version)

    def _segment(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self.key, self.version).orderBy(*self.key)

    def read(self) -> DataFrame:
        return get_latest_per_key(self.rows(), self.key, self.version)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose first key column matches a value in `keys_df`.

        Predicate pushdown lets the scan skip files and pages that contain none of the values.
        """
        key_col, keys_df = F.col(self.key[0]), keys_df.select(self.key[0])
        key_values = [
            value for (value,) in keys_df.distinct().limit(LISTED_KEYS + 1).collect()
        ]
        if len(key_values) <= LISTED_KEYS:
            in_list = key_col.isin([value for value in key_values if value is not None])
            matched_df = self.rows().filter(
                in_list | key_col.isNull() if None in key_values else in_list
            )
        else:
            in_range = (
                key_col.between(*keys_df.agg(F.min(key_col), F.max(key_col)).first())
                | key_col.isNull()
            )
            keys_df = (
                F.broadcast(keys_df) if can_broadcast(keys_df) else keys_df.distinct()
            )
            matched_df = filter_by_keys(self.rows().filter(in_range), keys_df)
        return get_latest_per_key(matched_df, self.key, self.version)


class KeyedTable:
    """A large merge-on-read table that keeps the row with the highest version for each key.

    Each batch writes only its own rows, as the `rows` table of a commit in `changes`. `compact` merges
    them into a plain table under `snapshots`, after which earlier rows are no longer read. Snapshots
    are bucketed by key, so a merge shuffles only the changes and never the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        version: Sequence[str],
    ):
        self.changes = Commits(spark, f"{root}/changes")
        self.snapshots = Commits(spark, f"{root}/snapshots")
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.version = list(version)

    def _live(self) -> tuple[str, list[int]]:
        """Return the latest snapshot's data path and the IDs of the batches committed after it."""
        snapshot_id = self.snapshots.numbers()[-1]
        return f"{self.snapshots.path(snapshot_id)}/rows", [
            n for n in self.changes.numbers() if n > snapshot_id
        ]

    def create(self, rows: DataFrame, buckets: int) -> None:
        """Write the initial snapshot from rows with unique keys. The bucket count cannot change later."""
        with self.snapshots.commit(0) as staging_dir:
            write_bucketed(
                rows.repartition(buckets, *self.key),
                f"{staging_dir}/rows",
                self.key,
                buckets,
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        path, pending_ids = self._live()
        snapshot_df = read_bucketed(self.spark, path, self.schema, self.key)
        if not pending_ids:
            return snapshot_df
        changes_df = get_latest_per_key(
            self.changes.read("rows", self.schema, pending_ids), self.key, self.version
        )
        # A union of co-partitioned DataFrames preserves their partitioning.
        combined_df = snapshot_df.unionByName(
            changes_df.repartition(read_bucket_count(self.spark, path), *self.key)
        )
        return get_latest_per_key(combined_df, self.key, self.version)

    def compact(self) -> None:
        """Merge any pending batches into a new snapshot and expire snapshots older than the previous one."""
        path, pending_ids = self._live()
        if pending_ids:
            with self.snapshots.commit(pending_ids[-1]) as staging_dir:
                write_bucketed(
                    self.read(),
                    f"{staging_dir}/rows",
                    self.key,
                    read_bucket_count(self.spark, path),
                )
            self.snapshots.retire(before=self.snapshots.numbers()[-2])
