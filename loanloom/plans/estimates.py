"""Low-cost, single-pass approximate queries with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import sketches
from loanloom.operators.predictions import BY_MODEL, filter_labeled_predictions
from loanloom.schema import NUMERIC_FEATURES
from loanloom.sources.tables import read_table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
CODE_COLUMNS = ("user_id", "title", "post_code")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002, without sorting its scores.

    The estimate uses 1,000 score quantiles per class. Class counts are exact.
    """
    return sketches.approximate_auc(
        filter_labeled_predictions(read_table(spark, data_dir, "loan_scores")), BY_MODEL
    )


def numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of every numeric feature, with a rank error within 0.1%.

    Each estimate is a value that occurs in the column. Missing values are excluded.
    """
    return sketches.estimate_percentiles(
        read_table(spark, data_dir, "loans"), NUMERIC_FEATURES, PERCENTS
    )


def distinct_borrowers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrowers per industry and region, with rollup totals.

    Row counts are exact and borrower counts have a standard error below 1%. `row_level` is `region`,
    `industry` or `total`, and a borrower in several groups is counted once in their total.
    """
    return sketches.estimate_distinct_borrowers(
        read_table(spark, data_dir, "loans"), outer="industry", inner="region"
    )


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the borrowers, titles and postal codes that each occur in more than 1% of loan book rows.

    There are no false negatives. Counts may be overestimated by up to 0.1% of the row count.
    """
    return sketches.find_frequent_codes(
        read_table(spark, data_dir, "loans"), CODE_COLUMNS
    )
