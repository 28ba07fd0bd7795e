"""Downstream jobs that aggregate the output of other jobs without reading the source loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.distributions import merge_histogram_reports, with_rank
from loanloom.sources.sequencefile import read_counts
from loanloom.sources.storage import materialize, temporary_table
from loanloom.sources.text import read_lines


def rank_partial_counts(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Sum the `(key, count)` pairs in SequenceFiles by key and rank the totals. Ties share a rank."""
    pairs = read_counts(spark, path, key, "loans")
    with temporary_table(
        pairs.groupBy(key).agg(
            F.count("*").alias("pairs"), F.sum("loans").alias("loans")
        )
    ) as totals:
        return materialize(with_rank(totals))


def merge_published_histograms(
    spark: SparkSession, path: str, bucket_width: int
) -> DataFrame:
    """Merge all histogram reports matching a path or glob into one histogram with the given bucket width."""
    return merge_histogram_reports(read_lines(spark, path), bucket_width)
