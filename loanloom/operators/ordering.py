"""Running totals that scale to groups of any size.

A window partitioned by group sorts each group in one task. To avoid that, the sort keys are first
range-partitioned into slices. Windows run within each slice, offset by the total of the preceding
slices. Slice boundaries affect only load balancing, never the results.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384
# Oversampling factor: using only every nth sampled key as a boundary evens out slice sizes.
KEYS_PER_SLICE = 4
# Any string prefix is a valid boundary, so keys are truncated to keep the boundary list small.
MAX_BOUNDARY_CHARS = 64


def range_slice_id(df: DataFrame, order: Sequence[Column]) -> Column:
    """Return an expression for each row's range slice ID in ascending `order`, which must contain no nulls.

    Boundaries are a pseudo-random sample of the distinct keys of `df`: the key with the lowest hash in each
    hash bucket. Sampling takes one pass over the key columns, however skewed or duplicated the keys are.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    key_cols = [column.alias(f"part{i}") for i, column in enumerate(order)]
    keys = df.select(*key_cols)
    string_cols = [name for name, dtype in keys.dtypes if dtype == "string"]
    keys = keys.withColumns(
        {name: F.left(name, F.lit(MAX_BOUNDARY_CHARS)) for name in string_cols}
    )
    key_hash = F.xxhash64(*keys.columns)
    hash_bucket = F.pmod(key_hash, F.lit(slices * KEYS_PER_SLICE))
    sampled_keys = keys.groupBy(hash_bucket).agg(
        *(F.min_by(name, key_hash).alias(name) for name in keys.columns)
    )
    boundary_rows = sorted(sampled_keys.select(*keys.columns).collect())[
        KEYS_PER_SLICE::KEYS_PER_SLICE
    ]
    # Comparing scalars is several times cheaper than comparing single-field structs.
    sort_key = F.struct(*key_cols) if len(key_cols) > 1 else order[0]
    boundary_values = [
        row.asDict() if len(key_cols) > 1 else row[0] for row in boundary_rows
    ]
    boundaries = F.from_json(
        F.lit(json.dumps(boundary_values)),
        ArrayType(df.select(sort_key).schema[0].dataType),
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range((slices - 1).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), bisect)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value_cols: Sequence[str],
    slices: Column | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<name>` and the group total `total_<name>` for each value column.

    `order` is ascending and must be unique within a group. To avoid an extra evaluation of `df`, pass
    `slices` built by `range_slice_id` from a table that is cheaper to read.
    """
    slices = range_slice_id(df, order) if slices is None else slices
    # Use one struct as both the window and join key, so they share a shuffle and the join is null-safe.
    sliced = df.withColumn("_slice", F.struct(*by, slices.alias("number")))

    group_window = Window.partitionBy(*(f"_slice.{name}" for name in by))
    preceding_window = group_window.orderBy("_slice.number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy("_slice")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            "_slice",
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"running_{name}"
                )
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )

    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        sliced.join(offsets, "_slice", "left")
        .withColumns(running_totals)
        .drop("_slice")
    )


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[Column]
) -> DataFrame:
    """Add a global 1-based row number to a DataFrame of any size. `order` is ascending and must be unique."""
    numbered = with_running_totals(df.withColumn("rows", F.lit(1)), [], order, ["rows"])
    return numbered.select(*df.columns, F.col("running_rows").alias(output_col))


def assign_batch(df: DataFrame, arrival: Column, num_batches: int) -> Column:
    """Return a 0-based batch ID expression that splits rows into roughly equal batches by a numeric `arrival`."""
    if num_batches < 1:
        raise ValueError(f"at least one batch is needed, not {num_batches}")
    probabilities = [batch / num_batches for batch in range(1, num_batches)]
    boundaries = (
        df.select(arrival.alias("arrival")).approxQuantile(
            "arrival", probabilities, 0.01
        )
        if probabilities
        else []
    )
    return sum(
        (F.when(arrival > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
