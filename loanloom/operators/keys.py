"""Deduplication and joins by key.

Deduplication and latest-row selection are both aggregations. Each task partially aggregates its own rows
first, so even a heavily duplicated key sends only one row per task into the shuffle.
"""

from collections.abc import Callable, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loanloom.session import unless_chosen

BROADCAST_BYTES = 32 * 1024 * 1024
# Per-row size in a broadcast hash table, excluding string data.
ROW_OVERHEAD_BYTES = 48
SALTS = 32
NARROW_COLUMNS = 10
# Size of the duplicate-key Bloom filter in 64-bit words. A million duplicate keys give a 6% false positive rate.
FILTER_WORDS = 2**18
# With fewer than two bits per duplicate key, the false positive rate is too high.
MOST_FILTERED_KEYS = FILTER_WORDS * 64 // 2


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    row = F.struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(agg_func(row).alias("_row"))
        .select(*key, "_row.*")
        .select(*df.columns)
    )


def _split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates and rows with a known unique key, using a fixed-size Bloom filter.

    If most keys are duplicated, or the duplicates exceed the filter's capacity, all rows are returned as candidates.
    """
    word_index = F.pmod(F.xxhash64(*key), F.lit(FILTER_WORDS))
    bit_index = F.pmod(F.hash(*key), F.lit(64))
    bitmask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    counts = df.groupBy(*key).agg(F.count("*").alias("_copies"))
    by_word = counts.groupBy(F.when(F.col("_copies") > 1, word_index).alias("_word"))
    # Key-only rows compress so well that AQE's size-based coalescing would put too many in each partition.
    with unless_chosen(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        word_stats = by_word.agg(
            F.bit_or(bitmask).alias("_bits"), F.count("*").alias("_keys")
        ).toArrow()
    bloom_filter = word_stats.drop_null()
    num_duplicate_keys, num_keys = (
        pc.sum(table["_keys"], min_count=0).as_py()
        for table in (bloom_filter, word_stats)
    )
    if num_duplicate_keys > min(num_keys / 2, MOST_FILTERED_KEYS):
        return df, df.limit(0)

    joined = df.join(
        F.broadcast(df.sparkSession.createDataFrame(bloom_filter)),
        word_index == F.col("_word"),
        "left",
    )
    is_candidate = F.getbit("_bits", bit_index).eqNullSafe(1)
    return joined.filter(is_candidate).select(*df.columns), joined.filter(
        ~is_candidate
    ).select(*df.columns)


def deduplicate(
    df: DataFrame, key: Sequence[str], *columns: str, few_repeated: bool = False
) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates.

    Pass the required `columns` to keep the others out of the shuffle. `dropDuplicates` maintains one
    aggregate per column, which suits a few numeric columns; wider rows are packed into a single struct.

    With `few_repeated`, keys are counted eagerly and only duplicate candidates are shuffled. The result is the
    same regardless of the number of duplicates. This takes three scans, so it suits a wide materialized table with
    mostly unique keys, unless the next step needs the rows shuffled by key anyway.
    """
    projected = df.select(*key, *columns) if columns else df
    if few_repeated:
        candidates, unique_rows = _split_duplicate_candidates(projected, key)
        return unique_rows.unionByName(deduplicate(candidates, key))
    value_types = [
        field.dataType for field in projected.schema if field.name not in key
    ]
    if len(value_types) <= NARROW_COLUMNS and all(
        isinstance(dtype, NumericType) for dtype in value_types
    ):
        return projected.dropDuplicates(list(key))
    return _select_row_per_key(projected, key, F.first)


def deduplicate_with_counts(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Like `deduplicate`, but also add each key's original row count as `copies`."""
    deduplicated = df.groupBy(key).agg(
        F.first(F.struct(*columns)).alias("_row"), F.count("*").alias("copies")
    )
    return deduplicated.select(key, "_row.*", "copies")


def deduplicate_loans(
    loans: DataFrame, *columns: str, few_repeated: bool = False
) -> DataFrame:
    """Deduplicate by `loan_id`, keeping the given columns, or all columns if none are given."""
    return deduplicate(loans, ["loan_id"], *columns, few_repeated=few_repeated)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by the `version` columns with nulls first."""
    return _select_row_per_key(df, key, lambda row: F.max_by(row, F.struct(*version)))


def filter_by_keys(df: DataFrame, keys: DataFrame, keep: bool = True) -> DataFrame:
    """Filter with a null-safe semi join on all columns of `keys`, or an anti join if `keep` is false."""
    renamed_keys = keys.toDF(*(f"_{name}" for name in keys.columns))
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys.columns
    ]
    return df.join(renamed_keys, join_conditions, "left_semi" if keep else "left_anti")


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a table of numeric and string columns fits within the broadcast size limit."""
    string_bytes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    total_bytes = df.agg(F.sum(sum(string_bytes, F.lit(ROW_OVERHEAD_BYTES)))).first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES


def replicate_with_salts(lookup: DataFrame) -> DataFrame:
    """Replicate each row for every `_salt` value that `salt` can produce, and hint a sort-merge join.

    Spark's size estimate ignores the replication, so without the hint it might broadcast the entire result.
    """
    return lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    ).hint("merge")


def salt(spread_by: str) -> Column:
    return F.pmod(F.hash(spread_by), F.lit(SALTS))


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key onto a DataFrame whose join key may be skewed.

    The lookup is broadcast if its measured size is small enough. Otherwise the join is salted by `spread_by`.
    """
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, "left")
    return (
        df.withColumn("_salt", salt(spread_by))
        .join(replicate_with_salts(lookup), [key, "_salt"], "left")
        .drop("_salt")
    )
