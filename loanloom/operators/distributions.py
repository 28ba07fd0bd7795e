"""Counts, shares, ranks and histograms.

Null is always treated as its own group. Shares and ranks are derived from the counts, whose shuffle Spark
reuses, so the source rows are scanned once and no step assumes low cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.buckets import (
    OTHER_BUCKET,
    amount_bucket,
    bucket_floor,
    bucket_label,
    parse_label_bounds,
    parse_histogram_line,
)


def count_by(
    df: DataFrame, *keys: Column | str, weight: str | None = None, name: str = "loans"
) -> DataFrame:
    """Count the rows in each group, or sum `weight` if the rows are pre-aggregated counts."""
    return df.groupBy(*keys).agg(
        (F.sum(weight) if weight else F.count("*")).alias(name)
    )


def stack_columns(
    df: DataFrame, columns: Sequence[str], value_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value_col`, so all of them can be processed in one scan."""
    # Without the aliases Spark cannot tell that two uses of the result are the same, and scans twice.
    return df.unpivot(
        [F.col(name).alias(name) for name in keep],
        list(columns),
        "column_name",
        value_col,
    )


def with_total(
    counts: DataFrame, name: str, within: Sequence[str] = (), count: str = "loans"
) -> DataFrame:
    """Add the sum of `count` over the row's group, or over all rows."""
    if not within:
        return counts.withColumn(name, counts.agg(F.sum(count)).scalar())
    keyed = counts.withColumn("_group", F.struct(*within))
    totals = keyed.groupBy("_group").agg(F.sum(count).alias(name))
    return keyed.join(totals, "_group", "left").drop("_group")


def with_share(
    counts: DataFrame,
    within: Sequence[str] = (),
    count: str = "loans",
    name: str = "share",
) -> DataFrame:
    """Add each count as a fraction of its group total, or of the grand total; null if that total is 0."""
    return with_total(counts, name, within, count).withColumn(
        name, F.try_divide(count, name)
    )


def with_rank(
    counts: DataFrame, within: Sequence[str] = (), count: str = "loans"
) -> DataFrame:
    """Add `<count>_rank`: 1 plus the number of rows in the group with a higher count.

    The window runs over the distinct counts, and n loans can produce at most sqrt(2n) of those.
    """
    keyed = counts.withColumn("_tier", F.struct(*within, count))
    higher_counts_window = (
        Window.partitionBy(*(f"_tier.{name}" for name in within))
        .orderBy(F.desc(f"_tier.{count}"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = 1 + F.coalesce(F.sum("tied").over(higher_counts_window), F.lit(0))
    ranks = count_by(keyed, "_tier", name="tied").select(
        "_tier", rank.alias(f"{count}_rank")
    )
    return keyed.join(ranks, "_tier", "left").drop("_tier")


def with_band_position(histogram: DataFrame, lower_bound: str) -> DataFrame:
    """Add a 1-based `report_position` to a report's small set of bands: lowest first, `other` last."""
    window = Window.orderBy(F.asc_nulls_last(lower_bound))
    return histogram.withColumn(
        "report_position", F.row_number().over(window).cast("bigint")
    )


def rank_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, share and rank of each value in each column."""
    counts = count_by(stack_columns(df, columns, "category"), "column_name", "category")
    return with_rank(with_share(counts, ["column_name"]), ["column_name"])


def compare_shares_to_book(df: DataFrame, by: str, of: str) -> DataFrame:
    """Compute each value's `share` within each group, its overall `book_share`, and their ratio as `lift`."""
    counts = count_by(df, by, of)
    return (
        with_share(counts, [by])
        .transform(with_total, "value_loans", [of])
        .withColumn(
            "book_share", F.col("value_loans") / counts.agg(F.sum("loans")).scalar()
        )
        .select(
            *counts.columns,
            "share",
            "book_share",
            (F.col("share") / F.col("book_share")).alias("lift"),
        )
    )


def compute_amount_shares(loans: DataFrame, by: str) -> DataFrame:
    """Compute the share and cumulative share of each non-empty amount band within its group."""
    banded = loans.withColumn("bucket_lo", amount_bucket()).dropna(subset="bucket_lo")
    # Window partitions stay small: a group has at most 41 bands.
    window = Window.partitionBy(by)
    total = F.sum("loans").over(window)
    running_total = F.sum("loans").over(window.orderBy("bucket_lo"))
    shares = {
        "share": F.col("loans") / total,
        "cumulative_share": running_total / total,
    }
    return count_by(banded, by, "bucket_lo").withColumns(shares)


def compute_histograms(df: DataFrame, widths: Mapping[str, float]) -> DataFrame:
    """Count the rows in each non-empty bucket of each column. Non-finite values share a bucket with null bounds."""
    bucketed = df.select(
        *(bucket_floor(name, width).alias(name) for name, width in widths.items())
    )
    width = F.map_from_arrays(F.lit(list(widths)), F.lit(list(widths.values())))[
        F.col("column_name")
    ]
    return count_by(
        stack_columns(bucketed, list(widths), "bucket_lo"), "column_name", "bucket_lo"
    ).select(
        "column_name",
        "bucket_lo",
        (F.col("bucket_lo") + width).alias("bucket_hi"),
        "loans",
    )


def merge_histogram_reports(lines: DataFrame, width: int) -> DataFrame:
    """Merge the `line`s of published histogram reports into bands of `width`.

    `other` buckets form a separate band. The query fails if a line cannot be parsed or its bucket spans two
    bands, because any way of counting it would give wrong totals.
    """
    label, count = parse_histogram_line("line")
    lower, upper = parse_label_bounds(label)
    band_lo = lower - F.pmod(lower, F.lit(width))
    is_mergeable = count.isNotNull() & (
        (label == OTHER_BUCKET) | (upper <= band_lo + width)
    )
    merge_error = F.raise_error(
        F.concat(F.lit("cannot merge the report line "), "line")
    )
    bands = (
        lines.filter(F.col("line") != "")
        .groupBy(band_lo.alias("band_lo"))
        .agg(
            F.count("*").alias("report_lines"),
            F.sum(F.when(is_mergeable, count).otherwise(merge_error)).alias("loans"),
        )
        .select(
            "band_lo",
            bucket_label("band_lo", width).alias("band"),
            "report_lines",
            "loans",
        )
    )
    return with_band_position(bands, "band_lo")
