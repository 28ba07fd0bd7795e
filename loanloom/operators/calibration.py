"""Isotonic calibration: fit the best non-decreasing mapping from a model's scores to observed outcomes.

The pool adjacent violators algorithm merges adjacent scores whose default rates are out of order. The result
is independent of merge order, so score ranges are pooled in parallel and then merged in a second pass.
The pools of a range have distinct fractions as rates, so n loans produce at most about n ** (2 / 3) pools.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from loanloom.operators.keys import join_lookup
from loanloom.operators.metrics import count_labels_by_score
from loanloom.operators.ordering import range_slice_id
from loanloom.schema import LABEL

# Number of equal-width buckets of [0, 1] used to equi-join scores to segments of the calibration curve.
CELLS = 1024


def _pool_adjacent_violators(groups: GroupedData) -> DataFrame:
    def merge_pools(counts: pa.Table) -> pa.Table:
        counts, pools = counts.sort_by("low"), []
        rows = zip(
            *(counts[name].to_pylist() for name in ("low", "high", "defaults", "loans"))
        )
        for low, high, defaults, loans in rows:
            while pools and pools[-1][2] * loans >= defaults * pools[-1][3]:
                low, _, prev_defaults, prev_loans = pools.pop()
                defaults = defaults + prev_defaults
                loans = loans + prev_loans
            pools.append((low, high, defaults, loans))
        columns = [counts["model_name"][: len(pools)], *map(list, zip(*pools))]
        return pa.table(columns, ["model_name", "low", "high", "defaults", "loans"])

    return groups.applyInArrow(
        merge_pools,
        "model_name string, low double, high double, defaults bigint, loans bigint",
    )


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Fit calibration pools per `model_name`: score ranges from `low` to `high`, with `defaults` and `loans` counts."""
    labelled = scored.filter(F.col(LABEL).isin(0, 1))
    counts = count_labels_by_score(labelled, ["model_name"]).withColumn(
        "slice", range_slice_id(labelled, [F.col("score")])
    )
    counts = counts.selectExpr(
        "*",
        "score AS low",
        "score AS high",
        "positives AS defaults",
        "positives + negatives AS loans",
    )
    return _pool_adjacent_violators(
        _pool_adjacent_violators(counts.groupBy("model_name", "slice")).groupBy(
            "model_name"
        )
    )


def calibrate(scored: DataFrame, pools: DataFrame) -> DataFrame:
    """Add `calibrated_score` for scores in [0, 1] using stored pools; null for a model with no pools.

    A score within a pool gets that pool's default rate. The rate is linearly interpolated between pools and clamped at both ends.
    """
    window = Window.partitionBy("model_name").orderBy("low")
    rate = F.col("defaults") / F.col("loans")
    segments = pools.select(
        "model_name",
        F.when(F.row_number().over(window) > 1, F.col("low"))
        .otherwise(0.0)
        .alias("_start"),
        F.col("high").alias("_bend"),
        F.lead("low", default=2.0).over(window).alias("_end"),
        rate.alias("_rate"),
        F.coalesce(F.lead(rate).over(window) - rate, F.lit(0.0)).alias("_rise"),
    )
    buckets = F.sequence(
        F.floor(F.col("_start") * CELLS), F.floor(F.least("_end", F.lit(1.0)) * CELLS)
    )
    segments = segments.withColumn("_cell", F.explode(buckets)).withColumn(
        "_cell", F.concat_ws(":", "_cell", "model_name")
    )

    score, start, knot, end = (
        F.col(name) for name in ("score", "_start", "_bend", "_end")
    )
    bucketed = scored.withColumn(
        "_cell", F.concat_ws(":", F.floor(score * CELLS), "model_name")
    )
    calibrated_score = F.col("_rate") + F.col("_rise") * F.greatest(
        score - knot, F.lit(0.0)
    ) / (end - knot)
    return (
        join_lookup(bucketed, segments.drop("model_name"), "_cell", spread_by="loan_id")
        .filter(start.isNull() | (start <= score) & (score < end))
        .select(*scored.columns, calibrated_score.alias("calibrated_score"))
    )
