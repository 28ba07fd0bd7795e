"""Mix data sources according to target weights, with a cap on epochs per source.

Target sizes are allocated by water-filling: sources that would exceed the epoch limit are capped, and
the excess is redistributed to the others by weight. Each document is then included once per full epoch of
its source, and a seeded sample of documents fills the remaining partial epoch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.frames import (
    Materializer,
    skew_safe_join,
    stash_columns,
    restore_columns,
    workspace,
)
from loanloom.operators.ordering import with_running_totals, with_row_number
from loanloom.sources import storage

# The high bits of the sampling hash partition each source into slices that are summed in parallel.
SLICE_BITS = 12


def assign_cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    with storage.temporary_table(
        docs_df.select(F.col(source).alias("source")).distinct()
    ) as sources_df:
        ranked_df = with_row_number(
            sources_df,
            "rank",
            [F.col("source").isNull(), F.coalesce("source", F.lit(""))],
        )
        weight = F.lit([float(value) for value in weight_cycle])[
            ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
        ]
        return storage.materialize(ranked_df.select("source", weight.alias("weight")))


def _solve_water_filling(sources_df: DataFrame, budget: float) -> float:
    """Return the allocation per unit of `weight` that exhausts the budget without any source exceeding its `cap`.

    Each iteration caps the sources saturated at the current level and redistributes the remaining budget
    among the others. The level never decreases, and has converged when no additional source is capped.
    """
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * level
        num_capped, capped_size, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(level, (budget - (capped_size or 0.0)) / uncapped_weight)
        prev_num_capped = num_capped


def _compute_partial_epochs(
    hashed_df: DataFrame, targets_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Determine which documents fill each source's partial epoch.

    Documents are selected in order of their sampling hash (`draw`) while they fit, up to `last_draw`.
    `closing_draw` identifies the additional document, if any, that brings the total closest to the target.
    """
    sample_hash = F.col("draw")
    size = F.col("size")
    gap = F.col("gap")
    partial_df = skew_safe_join(
        hashed_df,
        targets_df.filter("fraction > 0").select("group", "fraction"),
        "group",
        sample_hash,
        how="inner",
    )
    running_totals_df = with_running_totals(
        partial_df,
        ["group"],
        [sample_hash],
        ["size"],
        slices=F.shiftright(sample_hash, 64 - SLICE_BITS),
    )
    within_target = F.col("running_size") <= F.col("fraction")
    shortfall = F.max("fraction") - F.sum(F.when(within_target, size).otherwise(0))
    cutoffs_df = materialize(
        running_totals_df.groupBy("group").agg(
            F.max(F.when(within_target, sample_hash)).alias("last_draw"),
            shortfall.alias("gap"),
        )
    )

    remaining_df = skew_safe_join(
        hashed_df, cutoffs_df, "group", sample_hash, how="inner"
    ).filter("last_draw IS NULL OR draw > last_draw")
    best_fit_hash = F.min_by(
        sample_hash, F.struct(F.abs(size - gap), sample_hash)
    ).alias("closing_draw")
    return cutoffs_df.join(
        remaining_df.filter(size < 2 * gap).groupBy("group").agg(best_fit_hash),
        "group",
        "left",
    )


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Add each document's number of `copies` in the mix, along with its source's `source_size` and `target`.

    `weights_df` has `source` and `weight` columns, and `budget` is a multiple of the total size. Each source's
    sampled size is within half a document of its target, and no document is included more than `max_epochs`
    times. If the budget exceeds the combined caps, all sources are sampled up to their cap. Sampling order
    depends only on `seed` and `key`.

    Null is treated as a separate source. Sources without a positive weight are excluded; if a source has several
    weights, the largest is used. Null and negative sizes count as 0. Rows with duplicate keys, including null,
    are all counted and sampled together. Empty input returns an empty DataFrame. Input columns with the same
    names as the three output columns are replaced.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and at least one epoch must be allowed"
        )
    stashed_df = stash_columns(
        docs_df,
        group=F.struct(F.col(source).alias("source")),
        draw=F.xxhash64(F.lit(seed), key),
        size=F.greatest(F.col(size).cast("bigint"), F.lit(0)),
    )
    valid_weights_df = weights_df.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights_df = valid_weights_df.groupBy(F.struct("source").alias("group")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    with workspace(docs_df.sparkSession) as materialize:
        hashed_df = materialize(
            stashed_df.groupBy("group", "draw").agg(F.sum("size").alias("size"))
        )
        sources_df = (
            hashed_df.groupBy("group")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights_df, "group", "left")
        )
        sources_df = materialize(
            sources_df.fillna({"weight": 0.0}).withColumn(
                "cap", F.col("source_size") * float(max_epochs)
            )
        )
        level = _solve_water_filling(
            sources_df, budget * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
        )
        targets_df = (
            sources_df.withColumn("target", F.least("cap", F.col("weight") * level))
            .withColumn(
                "epochs",
                F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
            )
            .withColumn(
                "fraction", F.col("target") - F.col("epochs") * F.col("source_size")
            )
        )
        plan_df = storage.materialize(
            targets_df.join(
                _compute_partial_epochs(hashed_df, targets_df, materialize),
                "group",
                "left",
            )
        )
    copies = F.col("epochs") + F.when(
        F.expr("draw <= last_draw OR draw = closing_draw"), 1
    ).otherwise(0)
    mixed_df = skew_safe_join(
        stashed_df, plan_df, "group", spread_by="draw"
    ).withColumn("copies", copies.cast("int"))
    return restore_columns(mixed_df, docs_df, "source_size", "target", "copies")


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `epoch` column."""
    return mixed_df.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
