"""Queries for training and comparing loan default models and making application decisions."""

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.numbers import format_percent
from loanloom.jobs import training
from loanloom.jobs.book import LoanBook
from loanloom.jobs.decisions import Search, decide_applications, train_model
from loanloom.jobs.refresh import ModelRegistry, refresh_model
from loanloom.models.experiments import (
    eliminate_features,
    compute_permutation_importances,
)
from loanloom.models.explanation import explain_scores
from loanloom.models.forest import (
    FULL_FOREST,
    NUMERIC_FOREST,
    TRIAL_FOREST,
    Forest,
    ForestSpec,
    modelling_table,
    load_spec,
)
from loanloom.operators.features import TRAIN, drop_incomplete, assign_split
from loanloom.operators.keys import deduplicate_loans, deduplicate
from loanloom.operators.metrics import compute_mllib_auc
from loanloom.plans import sql_parts as sql
from loanloom.schema import CORE_FEATURES, LABEL, NUMERIC_FEATURES
from loanloom.sources.csv import write_csv_table
from loanloom.sources.storage import scratch_path, temporary_folder
from loanloom.sources.tables import literal_table, read_table

BACKTEST_FROM = datetime.date(2025, 1, 1)


def _read_complete_loans(
    spark: SparkSession, data_dir: str, features: tuple[str, ...] = CORE_FEATURES
) -> DataFrame:
    return drop_incomplete(read_table(spark, data_dir, "loans"), features)


def _evaluate_on_export(
    spark: SparkSession, data_dir: str, spec: ForestSpec
) -> DataFrame:
    with temporary_folder(spark) as temp_dir:
        write_csv_table(
            read_table(spark, data_dir, "loans"), f"{temp_dir}/loans", empty_text=True
        )
        output_dir = scratch_path(spark, "forest_evaluation")
        return training.evaluate_forest(
            spark,
            f"{temp_dir}/loans",
            spec,
            output_dir,
            line_breaks=True,
            empty_text=True,
        )


def default_forest_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the deep random forest on 26 numeric features from a CSV export of the loan book.

    Returns one row per complete loan with its train/test assignment; test loans also have a score and a
    prediction. Metrics and feature importances are logged and stored in the run summary.
    """
    return _evaluate_on_export(spark, data_dir, NUMERIC_FOREST)


def default_forest_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the shallow random forest on all 39 features from a CSV export of the loan book.

    The eight string features, including dates, are encoded as unordered categories fitted on the training
    set. The output has the same schema as `default_forest_numeric_job`.
    """
    return _evaluate_on_export(spark, data_dir, FULL_FOREST)


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by their importance in the loan default random forest.

    Importance is the share of the decrease in Gini impurity on the training set, or 0 for an unused feature.
    """
    train_loans = _read_complete_loans(spark, data_dir).filter(assign_split() == TRAIN)
    with modelling_table(train_loans, CORE_FEATURES) as table:
        importances = Forest.train(
            table, NUMERIC_FOREST, allow_empty=True
        ).importances()
    rows = [
        (name, CORE_FEATURES.index(name), value, rank)
        for rank, (name, value) in enumerate(importances.items(), 1)
    ]
    return literal_table(
        spark, rows, "feature string, slot int, importance double, importance_rank int"
    )


def forest_permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance as the drop in test AUC when its values are permuted.

    A drop near 0 means the model does not need the feature, possibly because another makes it redundant.
    """
    with modelling_table(_read_complete_loans(spark, data_dir), CORE_FEATURES) as table:
        return compute_permutation_importances(table, TRIAL_FOREST)


def application_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the loan default model, then load it to make a decision on each application.

    Only the latest submission is used. It is declined if its score is above 0.5 and approved otherwise. A
    submission with a missing feature is not scored and is referred for review.
    """
    output_dir = scratch_path(spark, "application_decisions")
    train_model(
        read_table(spark, data_dir, "loans"),
        NUMERIC_FOREST,
        f"{output_dir}/model",
        allow_empty=True,
    )
    applications = read_table(spark, data_dir, "loan_applications")
    return decide_applications(
        applications, f"{output_dir}/model", f"{output_dir}/decisions"
    )


def application_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the loan default model, then compute feature contributions for each complete submission.

    The base score and the contributions sum to the score. `main_reason` is the feature that increases the
    score most, and can be given to the applicant as the explanation.
    """
    model_path = scratch_path(spark, "explained_model")
    train_model(
        read_table(spark, data_dir, "loans"),
        NUMERIC_FOREST,
        model_path,
        allow_empty=True,
    )
    applications = read_table(spark, data_dir, "loan_applications")
    submissions = deduplicate(
        applications, ["submission_id"], "loan_id", *CORE_FEATURES
    )
    return explain_scores(submissions, model_path).drop(*CORE_FEATURES)


def model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into the loan book, retrain the model, and promote it only if it performs better.

    The old and new models are compared on a quarter of the newly delivered loans, held out from both.
    Returns every complete loan in the merged book with its split assignment, both scores and the promotion
    decision.
    """
    output_dir = scratch_path(spark, "model_refresh")
    book = LoanBook(spark, f"{output_dir}/book")
    registry = ModelRegistry(spark, f"{output_dir}/models")
    book.create(read_table(spark, data_dir, "loans"))
    lines, files = (
        read_table(spark, data_dir, name) for name in ("loan_lines", "loan_files")
    )
    return refresh_model(
        book, lines, files, registry, NUMERIC_FOREST, f"{output_dir}/comparison"
    )


def forest_tuning_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tree count, depth and decision threshold for F1 using three-fold cross-validation.

    Returns one row per parameter combination, with confusion counts from out-of-fold predictions on all
    complete loans. `chosen` flags the single best combination.
    """
    with modelling_table(_read_complete_loans(spark, data_dir), CORE_FEATURES) as table:
        return Search().run(table, NUMERIC_FOREST)


def tuned_decisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest for F1, save it with its parameters, and use it to make application decisions.

    Uses the same search as `forest_tuning_f1` and the same rules as `application_decisions`, but with the
    tuned threshold. Every row includes the saved tree count, depth and threshold. The model summary records
    the F1 of every combination tried.
    """
    output_dir = scratch_path(spark, "tuned_decisions")
    train_model(
        read_table(spark, data_dir, "loans"),
        NUMERIC_FOREST,
        f"{output_dir}/model",
        Search(),
        allow_empty=True,
    )
    applications = read_table(spark, data_dir, "loan_applications")
    spec = load_spec(spark, f"{output_dir}/model")
    best_params = {
        "trees": spec.trees,
        "max_depth": spec.depth,
        "cutoff_percent": round(100 * spec.cutoff),
    }
    param_columns = [F.lit(value).alias(name) for name, value in best_params.items()]
    decisions = decide_applications(
        applications, f"{output_dir}/model", f"{output_dir}/decisions"
    )
    return decisions.select(
        "loan_id",
        "submission_id",
        "user_id",
        "complete",
        *param_columns,
        "score",
        "decision",
    )


def forest_preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the same held-out loans with the 26-feature and 39-feature random forests.

    Only loans that both models can score are included. The run summary contains the metrics for both.
    """
    specs = {"score_numeric": NUMERIC_FOREST, "score_full": FULL_FOREST}
    loans = _read_complete_loans(spark, data_dir, NUMERIC_FEATURES)
    return training.compare_forests(
        loans, specs, scratch_path(spark, "preset_comparison")
    ).drop("complete")


def forest_balanced_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out loans using random forests trained with and without balanced class weights.

    Balancing detects more defaults but declines more good loans; the run summary shows the trade-off.
    """
    specs = {
        "score_plain": TRIAL_FOREST,
        "score_balanced": replace(TRIAL_FOREST, balanced=True),
    }
    loans = _read_complete_loans(spark, data_dir)
    return training.compare_forests(
        loans, specs, scratch_path(spark, "class_weights")
    ).drop("complete")


def missing_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out loans with one random forest that drops incomplete loans and one that imputes means.

    The means are computed on the training set. Both models are evaluated on the complete test loans, and the
    run summary also reports the share of test loans that each can score.
    """
    specs = {
        "score_drop": TRIAL_FOREST,
        "score_mean": replace(TRIAL_FOREST, missing="mean"),
    }
    loans = read_table(spark, data_dir, "loans")
    return training.compare_forests(
        loans, specs, scratch_path(spark, "missing_policies")
    )


def forest_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination and report the effect of each step on AUC.

    Each of four rounds drops the five least important features. Returns one row per step, with its features
    in descending order of importance. All steps use the same train/test split.
    """
    with modelling_table(_read_complete_loans(spark, data_dir), CORE_FEATURES) as table:
        return eliminate_features(table, TRIAL_FOREST, steps=5, drop_per_step=5)


def forest_out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score loans issued from 2025 onwards with a random forest trained only on earlier loans.

    A random split would hide drift over time. The run summary reports AUC, mean score and default rate by
    month.
    """
    loans = read_table(spark, data_dir, "loans")
    return training.backtest_forest(
        loans, TRIAL_FOREST, BACKTEST_FROM, scratch_path(spark, "backtest")
    )


def default_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression baseline to convergence and use it to score the loan book.

    The model is trained on all complete loans and scores them in-sample. The run summary contains the
    coefficients, which apply to standardised features.
    """
    return training.fit_baseline(
        read_table(spark, data_dir, "loans"),
        CORE_FEATURES,
        scratch_path(spark, "baseline"),
    )


def interest_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline AUC with MLlib's evaluator, using the lender's existing interest rate as the score."""
    rates = deduplicate_loans(
        _read_complete_loans(spark, data_dir, ("interest",)), LABEL, "interest"
    )
    auc_df = literal_table(
        spark, [(compute_mllib_auc(rates, "interest"),)], "auc double"
    )
    return auc_df.withColumn("auc_percent", format_percent("auc"))


_RATES = f"(SELECT 'rate' AS model, interest AS score, is_default FROM {sql.BOOK} WHERE isfinite(interest))"
INTEREST_RATE_BASELINE_SQL = f"""
    SELECT auc, {sql.AUC_PERCENT} AS auc_percent
    FROM (SELECT max(auc) AS auc FROM {sql.rank_sum_auc(_RATES, "model")})"""
