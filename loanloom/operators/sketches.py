"""Single-pass approximate aggregations that shuffle only fixed-size sketches.

Sketches are merged in two stages, by merge bucket and then by group, so that no single task has to
merge a sketch from every task of a large scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loanloom.functions.numbers import finite, to_exact_bigint
from loanloom.operators.distributions import stack_columns
from loanloom.operators.metrics import evaluate_score_counts
from loanloom.schema import LABEL
from loanloom.sources.tables import literal_table

MERGE_BUCKETS = 256
# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
KLL_SIZE = 8192
# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Tracking this many values overestimates a count by at most 0.1% of the row count.
MAX_TRACKED_VALUES = 3000


def _group_by_merge_bucket(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        *keys, "_lane"
    )


def estimate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Estimate quantiles per group and `column_name` using KLL sketches.

    `rows` is the exact count of finite values, and `estimates` holds one quantile per probability.
    A column with no finite values in a group produces no row.
    """
    partial_sketches = _group_by_merge_bucket(df, *by).agg(
        *(
            F.kll_sketch_agg_double(finite(name), KLL_SIZE).alias(name)
            for name in columns
        )
    )
    merged_sketches = (
        stack_columns(partial_sketches, columns, "sketch", keep=by)
        .groupBy(*by, "column_name")
        .agg(F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
        .withColumn("rows", F.kll_sketch_get_n_double("sketch"))
    )
    ranks = F.expr(
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )
    estimates = F.kll_sketch_get_quantile_double("sketch", ranks).alias("estimates")
    return merged_sketches.filter(F.col("rows") > 0).select(
        *by, "column_name", "rows", estimates
    )


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each column's finite values; estimates are null if it has none."""
    quantiles = estimate_quantiles(
        df, [], columns, [percent / 100 for percent in percents]
    )
    requested_percentiles = literal_table(
        df.sparkSession,
        [
            (name, percent, index)
            for name in columns
            for index, percent in enumerate(percents)
        ],
        "column_name string, percent int, place int",
    )
    return requested_percentiles.join(quantiles, "column_name", "left").select(
        "column_name",
        "percent",
        F.coalesce("rows", F.lit(0)).alias("finite_rows"),
        F.get("estimates", "place").alias("estimate"),
    )


def approximate_auc(
    predictions: DataFrame, by: Sequence[str], num_quantiles: int = 1000
) -> DataFrame:
    """Estimate the AUC from evenly spaced quantiles of each class's scores, with exact class counts.

    Quantiles adapt to the score distribution, so the error is bounded by 1 / `num_quantiles` plus the
    error of the two sketches.
    """
    class_quantiles = estimate_quantiles(
        predictions,
        [*by, LABEL],
        ["score"],
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)],
    )
    weight = F.col("rows") / num_quantiles
    score_counts = (
        class_quantiles.withColumn("score", F.explode("estimates"))
        .groupBy(*by, "score")
        .agg(
            F.sum(weight * F.col(LABEL)).alias("positives"),
            F.sum(weight * (1 - F.col(LABEL))).alias("negatives"),
        )
    )
    class_counts = [
        F.rint(name).cast("bigint").alias(name) for name in ("positives", "negatives")
    ]
    return evaluate_score_counts(score_counts, by, slices=F.lit(0)).select(
        *by, *class_counts, F.round("auc", 9).alias("auc")
    )


def estimate_distinct_borrowers(loans: DataFrame, outer: str, inner: str) -> DataFrame:
    """Roll up row counts and approximate distinct borrower counts by `outer` and `inner`.

    Subtotals and the grand total union the group sketches, so a borrower in several groups is counted once.
    """
    rollup_level = (
        F.when(F.grouping(outer) == 1, "total")
        .when(F.grouping(inner) == 1, outer)
        .otherwise(inner)
    )
    return (
        _group_by_merge_bucket(loans, outer, inner)
        .agg(
            F.count("*").alias("loans"),
            F.hll_sketch_agg("user_id", HLL_PRECISION).alias("sketch"),
        )
        .rollup(outer, inner)
        .agg(
            rollup_level.alias("row_level"),
            F.sum("loans").alias("loans"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("borrowers"),
        )
        .select("row_level", outer, inner, "loans", "borrowers")
    )


def find_frequent_codes(
    df: DataFrame, columns: Sequence[str], share_threshold: float = 0.01
) -> DataFrame:
    """Find the integer values in each column that occur in more than `share_threshold` of the rows.

    The sketch never underestimates a count, so there are no false negatives. Values just below the
    threshold may be included.
    """
    code_columns = [
        (
            F.col(name)
            if isinstance(df.schema[name].dataType, IntegralType)
            else to_exact_bigint(name)
        )
        .cast("bigint")
        .alias(name)
        for name in columns
    ]
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})")
    return (
        _group_by_merge_bucket(
            stack_columns(df.select(*code_columns), columns, "code"), "column_name"
        )
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(code, {MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name",
            "rows",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_VALUES})")),
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") > F.col("rows") * share_threshold)
        )
        .select(
            "column_name",
            F.col("item").alias("code"),
            F.col("count").alias("estimated_loans"),
        )
    )
