"""Queries over the prediction log of deployed models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.money import money_sum
from loanloom.functions.numbers import finite_or
from loanloom.functions.scores import default_probability, predicts_default
from loanloom.operators.keys import deduplicate_loans, deduplicate
from loanloom.operators.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    with_confusion_ratios,
)
from loanloom.operators.portfolio import get_priced_loans
from loanloom.schema import LABEL

BY_MODEL = ("model_name",)
PREDICTION_KEY = ("model_name", "loan_id")


def filter_labeled_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions that can be evaluated: those with a `score` in [0, 1] and a label of 0 or 1."""
    return predictions.withColumn("score", default_probability()).filter(
        F.col("score").isNotNull() & F.col(LABEL).isin(0, 1)
    )


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Return the score and label of labeled predictions, deduplicated by model and loan."""
    return deduplicate(
        filter_labeled_predictions(predictions), PREDICTION_KEY, "score", LABEL
    )


def get_valid_scores(predictions: DataFrame) -> DataFrame:
    """Return predictions with a `score` in [0, 1], regardless of label, deduplicated by model and loan."""
    scored = predictions.withColumn("score", default_probability()).dropna(
        subset="score"
    )
    return deduplicate(scored, PREDICTION_KEY, LABEL, "score")


def get_flagged_loans(predictions: DataFrame) -> DataFrame:
    """Return loans predicted to default, regardless of label, deduplicated by model and loan."""
    flagged = predictions.withColumn("score", default_probability()).filter(
        predicts_default()
    )
    return deduplicate(flagged, PREDICTION_KEY, "user_id", "score", LABEL)


def confusion_by_model(predictions: DataFrame) -> DataFrame:
    """Compute each model's confusion counts and ratios, and count rows skipped for an invalid score or label."""
    is_flagged = predicts_default(default_probability())
    counts = predictions.groupBy(*BY_MODEL).agg(
        F.count("*").alias("logged"), *confusion_counts(is_flagged)
    )
    skipped = F.col("logged") - sum(F.col(name) for name in CONFUSION_COLUMNS)
    return with_confusion_ratios(
        counts.select(*BY_MODEL, skipped.alias("skipped"), *CONFUSION_COLUMNS)
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """Compare the flags and correctness of each pair of models on the labeled loans that both have scored.

    Loans are first counted by prediction pattern, an array with one small struct per model. Model pairs
    are then generated once per distinct pattern rather than once per loan.
    """
    is_flagged = predicts_default()
    model_result = F.struct(
        "model_name",
        is_flagged.alias("flags"),
        (is_flagged == (F.col(LABEL) == 1)).alias("right"),
    )
    pattern_counts = (
        filter_labeled_predictions(predictions)
        .groupBy("loan_id")
        .agg(F.sort_array(F.collect_set(model_result)).alias("verdicts"))
        .groupBy("verdicts")
        .count()
    )
    remaining_models = F.slice("verdicts", F.col("place") + 2, F.size("verdicts"))
    pairs = pattern_counts.select(
        "*", F.posexplode("verdicts").alias("place", "a")
    ).withColumn("b", F.explode(remaining_models))
    a_flagged, b_flagged, a_correct, b_correct = (
        F.col(name) for name in ("a.flags", "b.flags", "a.right", "b.right")
    )
    conditions = {
        "shared_loans": F.lit(True),
        "both_flag": a_flagged & b_flagged,
        "only_a_flags": a_flagged & ~b_flagged,
        "only_b_flags": b_flagged & ~a_flagged,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": b_correct & ~a_correct,
    }
    return pairs.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        *(
            F.sum(F.col("count") * condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        )
    )


def value_at_cutoffs(
    predictions: DataFrame, loans: DataFrame, cutoff_percents: Sequence[int]
) -> DataFrame:
    """Compute each model's approvals, interest earned and defaulted principal when approving scores up to each cutoff.

    Loans are pre-aggregated by the lowest cutoff that approves them, so only those few aggregate rows
    are exploded across all cutoffs.
    """
    cutoffs = sorted(cutoff_percents)
    min_approval_cutoff = F.coalesce(
        *(F.when(F.col("score") <= percent / 100, percent) for percent in cutoffs)
    )
    band_totals = (
        deduplicate_predictions(predictions)
        .join(get_priced_loans(loans), "loan_id")
        .groupBy(*BY_MODEL, min_approval_cutoff.alias("strictest"), LABEL)
        .agg(
            F.count("*").alias("loans"),
            *(money_sum(name).alias(name) for name in ("principal", "total_money"))
        )
    )
    is_approved = F.col("strictest") <= F.col("cutoff_percent")
    is_default = F.col(LABEL) == 1
    return (
        band_totals.withColumn("cutoff_percent", F.explode(F.lit(cutoffs)))
        .groupBy(*BY_MODEL, "cutoff_percent")
        .agg(
            F.sum(F.when(is_approved, F.col("loans"))).alias("approved"),
            F.sum(F.when(is_approved & is_default, F.col("loans"))).alias(
                "approved_defaults"
            ),
            money_sum(F.when(is_approved & ~is_default, F.col("total_money"))).alias(
                "interest_earned"
            ),
            money_sum(F.when(is_approved & is_default, F.col("principal"))).alias(
                "principal_defaulted"
            ),
        )
        .fillna(0)
    )


def expected_defaults(predictions: DataFrame, loans: DataFrame, by: str) -> DataFrame:
    """Compare expected (score-weighted) and actual defaulted principal per model and group of priced loans."""
    principal = F.col("principal")
    return (
        deduplicate_predictions(predictions)
        .join(get_priced_loans(loans, by), "loan_id")
        .groupBy(*BY_MODEL, by)
        .agg(
            F.count("*").alias("loans"),
            money_sum(principal).alias("principal"),
            F.sum(principal * F.col("score")).alias("principal_expected"),
            money_sum(principal * F.col(LABEL)).alias("principal_defaulted"),
        )
    )


def get_flagged_borrowers(predictions: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each model's borrowers with a flagged loan, along with their total loan count and principal."""
    amounts = loans.withColumn("principal", finite_or("total_loan", 0.0))
    # Filter null keys up front: the join would add this filter to only one use of `book`, preventing shuffle reuse.
    book = deduplicate_loans(
        amounts.filter(F.col("loan_id").isNotNull()), "user_id", "principal"
    )
    flagged_totals = (
        get_flagged_loans(predictions)
        .select(*PREDICTION_KEY, "score")
        .join(book, "loan_id")
        .groupBy(*BY_MODEL, "user_id")
        .agg(
            F.count("*").alias("flagged_loans"),
            F.max("score").alias("top_score"),
            money_sum("principal").alias("flagged_principal"),
        )
    )
    book_totals = book.groupBy("user_id").agg(
        F.count("*").alias("book_loans"), money_sum("principal").alias("book_principal")
    )
    return flagged_totals.join(book_totals, "user_id").select(
        *flagged_totals.columns, "book_loans", "book_principal"
    )
