"""Shared DataFrame utilities for corpus operators: temporary columns, materialization and skew-safe joins."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from loanloom.session import unless_chosen
from loanloom.sources import storage

BROADCAST_BYTES = 16 * 1024 * 1024
ROW_OVERHEAD_BYTES = 48
# Join keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 50_000
# Only the most frequent keys need salting: every other key has less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000
# Shuffle files are not needed after materialization, but Spark would otherwise keep them until garbage collection.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
TEXT_BATCH_BYTES = 4 * 1024 * 1024

Materializer = Callable[[DataFrame], DataFrame]


def get_stashed_names(df: DataFrame) -> list[str]:
    """Return the internal names that `stash_columns` assigns to the columns of `df`."""
    return [f"_own{i}" for i in range(len(df.columns))]


def stash_columns(
    df: DataFrame, without: str | None = None, **temp_cols: Column | str
) -> DataFrame:
    """Add temporary columns and rename the originals to avoid name collisions, optionally dropping `without`."""
    retained_df = df.drop(without) if without else df
    original_cols = (
        F.col(f"`{name.replace('`', '``')}`") for name in retained_df.columns
    )
    return df.select(*original_cols, *temp_cols.values()).toDF(
        *get_stashed_names(retained_df), *temp_cols
    )


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, *output_cols: str
) -> DataFrame:
    """Restore the columns of `original_df` and append `output_cols`, which replace any columns of the same name."""
    name_pairs = zip(get_stashed_names(original_df), original_df.columns, strict=True)
    return stashed_df.select(
        *(
            F.col(stashed).alias(name)
            for stashed, name in name_pairs
            if name.lower() not in output_cols
        ),
        *output_cols,
    )


def row_digest(original_df: DataFrame) -> Column:
    """Hash the stashed columns of `original_df`, regardless of their data types."""
    return F.xxhash64(
        F.lit(0),
        *(F.col(name).cast("string") for name in get_stashed_names(original_df)),
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in the shared checkpoint directory, and clean up on exit."""
    counter = itertools.count()

    def materialize(df: DataFrame) -> DataFrame:
        with unless_chosen(spark, FREE_SHUFFLES):
            return storage.materialize(df, f"{temp_dir}/{next(counter)}")

    with storage.temporary_folder(spark) as temp_dir:
        yield materialize


def limit_text_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size for text sent to Python workers, unless the session already configures it.

    The JVM and the Python worker both hold several off-heap copies of each batch. The setting must persist
    after this call because Spark only reads it at execution time.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(TEXT_BATCH_BYTES))


def block_number(num_blocks: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed block index in [0, `num_blocks`)."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_blocks)).cast("int")


def sample_by_hash(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Sample at most `rows` rows by hashing the unique `key`, so the result is independent of partitioning.

    Rows are pre-filtered because a limit alone would collect that many rows from every partition into one task.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    return (
        df.filter(normalized_hash * df.count() < 2 * rows + 100)
        .orderBy(normalized_hash, key)
        .limit(rows)
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    payload_bytes = F.lit(0)
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_bytes = F.array_size(value).cast("bigint") * 8
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0).cast("bigint"),
            lambda total, item: total + _estimate_bytes(item, kind.elementType),
        )
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df`, including nested values, is within the broadcast threshold."""
    row_bytes = (
        sum(_estimate_bytes(F.col(field.name), field.dataType) for field in df.schema)
        + ROW_OVERHEAD_BYTES
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) without a shuffle. `keys_df` must be small enough to broadcast."""
    broadcast_df = F.broadcast(keys_df)
    return rows.join(broadcast_df, broadcast_df.columns, "left_semi"), rows.join(
        broadcast_df, broadcast_df.columns, "left_anti"
    )


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed `rows` to a materialized lookup table that has few rows per join key.

    The lookup is broadcast if it is small enough. Otherwise each hot key is salted by hashing `spread_by`,
    with a salt count proportional to its row count, and only the lookup rows for hot keys are replicated.
    The hash includes the input partition ID, which is stable across task retries, so rows with the same
    `spread_by` value are also distributed.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    salt_counts_df = rows.groupBy(key).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).cast("int").alias("_salts")
    )
    hot_keys_df = F.broadcast(
        storage.materialize(
            salt_counts_df.filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(HOT_KEYS)
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salt = block_number(num_salts, spread_by, F.spark_partition_id())
    salted_df = (
        rows.join(hot_keys_df, key, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.drop("_salts").hint("merge"), [key, "_salt"], how
    ).drop("_salt")
