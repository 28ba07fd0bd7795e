"""Evaluation of deployed models from their prediction log.

A labeled prediction is a row with a score in [0, 1] and a known outcome. Unless stated otherwise,
queries use all labeled predictions, including duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.numbers import format_percent
from loanloom.jobs.tables import recalibrate
from loanloom.operators import metrics, predictions
from loanloom.operators.keys import deduplicate_loans
from loanloom.operators.predictions import BY_MODEL
from loanloom.plans import sql_parts as sql
from loanloom.sources.storage import scratch_path
from loanloom.sources.tables import read_table

CUTOFF_PERCENTS = range(5, 101, 5)


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_scores")


def _read_labeled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.filter_labeled_predictions(_read_prediction_log(spark, data_dir))


def predicted_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans and borrowers that each model predicts will default.

    A loan is listed once per model that scores it above 0.5, whether or not its outcome is known.
    """
    return predictions.get_flagged_loans(_read_prediction_log(spark, data_dir))


PREDICTED_DEFAULTERS_SQL = f"""
    SELECT DISTINCT model_name, loan_id, user_id, probability[2] AS score, is_default
    FROM loan_scores WHERE {sql.VALID_SCORE} AND score > 0.5"""


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall, F1 and accuracy.

    Every log row is counted; those without a valid score or a label are reported as `skipped`.
    """
    return predictions.confusion_by_model(_read_prediction_log(spark, data_dir))


CONFUSION_METRICS_SQL = f"""
    SELECT model_name, logged - tp - fp - fn - tn AS skipped, tp, fp, fn, tn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
           {sql.F1} AS f1_score, (tp + tn) / nullif(logged - skipped, 0) AS accuracy_score
    FROM (SELECT model_name, count(*) AS logged, {sql.CONFUSION_COUNTS}
          FROM (SELECT *, if({sql.VALID_SCORE}, probability[2], NULL) AS score FROM loan_scores)
          GROUP BY model_name)"""


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, also formatted as a whole percentage.

    AUC is the probability that a defaulted loan scores higher than a repaid one, with ties weighted 0.5.
    It is null if a model's labels contain only one class.
    """
    return metrics.evaluate(
        _read_labeled_predictions(spark, data_dir), BY_MODEL
    ).select(
        *BY_MODEL,
        "positives",
        "negatives",
        "auc",
        format_percent("auc").alias("auc_percent"),
    )


ROC_AUC_EXACT_SQL = f"""
    SELECT model_name, positives, negatives, auc, {sql.AUC_PERCENT} AS auc_percent
    FROM {sql.rank_sum_auc(sql.LABELED_PREDICTIONS, "model_name")}"""


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves.

    Each distinct score is used as a threshold, flagging all scores at or above it.
    """
    return metrics.compute_curve_points(
        _read_labeled_predictions(spark, data_dir), BY_MODEL
    )


_CURVE = f"""(
    SELECT DISTINCT model_name, score AS threshold,
           (sum(is_default) OVER above)::BIGINT AS tp, (sum(1 - is_default) OVER above)::BIGINT AS fp,
           (sum(is_default) OVER model)::BIGINT - tp AS fn, (sum(1 - is_default) OVER model)::BIGINT - fp AS tn
    FROM {sql.LABELED_PREDICTIONS}
    WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC))"""
THRESHOLD_CURVE_SQL = f"""
    SELECT model_name, threshold, tp, fp, tp / (tp + fp) AS precision_score,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
           coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate
    FROM {_CURVE}"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1, and report the F1 at the default 0.5 as well.

    Scores at or above the threshold are flagged. Ties in F1 go to the highest threshold.
    """
    return metrics.find_best_f1(_read_labeled_predictions(spark, data_dir), BY_MODEL)


BEST_F1_THRESHOLD_SQL = f"""
    SELECT model_name, threshold, tp, fp, fn, {sql.F1} AS f1_score, f1_at_half
    FROM {_CURVE} JOIN (SELECT model_name, f1_score AS f1_at_half FROM ({CONFUSION_METRICS_SQL})) USING (model_name)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, threshold DESC) = 1"""


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Brier score, log loss, Kolmogorov-Smirnov statistic and average precision.

    The first two evaluate the scores as probabilities (lower is better); the last two evaluate their
    ranking (higher is better).
    """
    return metrics.score_quality(_read_labeled_predictions(spark, data_dir), BY_MODEL)


SCORE_QUALITY_SQL = f"""
    SELECT j.model_name, avg((score - is_default) ** 2) AS brier_score,
           avg(-ln(greatest(if(is_default = 1, score, 1 - score), 1e-15))) AS log_loss,
           max(abs(tp / nullif(tp + fn, 0) - fp / nullif(fp + tn, 0))) AS ks_statistic,
           avg(tp / (tp + fp)) FILTER (is_default = 1) AS average_precision
    FROM {sql.LABELED_PREDICTIONS} j JOIN {_CURVE} c ON j.model_name = c.model_name AND score = threshold GROUP BY j.model_name"""


def score_decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates per score decile, with the cumulative capture rate.

    Decile 1 holds a model's riskiest 10% of loans. Predictions are deduplicated, and loan ids break score ties.
    """
    return metrics.score_deciles(
        predictions.deduplicate_predictions(_read_prediction_log(spark, data_dir)),
        BY_MODEL,
    )


SCORE_DECILE_REPORT_SQL = f"""
    SELECT model_name, decile, count(*) AS loans, sum(is_default)::BIGINT AS defaults,
           avg(score) AS mean_score, avg(is_default) AS default_rate,
           sum(sum(is_default)) OVER (PARTITION BY model_name ORDER BY decile)
               / nullif(sum(sum(is_default)) OVER (PARTITION BY model_name), 0) AS captured_share
    FROM (SELECT *, (1 + 10 * (row_number() OVER (PARTITION BY model_name ORDER BY score DESC, loan_id) - 1)
                         // count(*) OVER (PARTITION BY model_name))::INT AS decile
          FROM {sql.DISTINCT_PREDICTIONS})
    GROUP BY model_name, decile"""


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to observed default rates, so a cutoff means the same risk across models.

    An isotonic regression is fitted on each model's deduplicated labeled predictions and saved for future
    scores. Unlabeled loans are calibrated too, unless their model has no labeled predictions.
    """
    return recalibrate(
        predictions.get_valid_scores(_read_prediction_log(spark, data_dir)),
        scratch_path(spark, "calibration"),
    )


def metrics_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, F1 and AUC per industry.

    A model that performs well overall can still underperform in one industry. Labels come from the
    prediction log, and loans missing from the loan book are grouped under a null industry.
    """
    labeled_predictions = _read_labeled_predictions(spark, data_dir)
    group_columns = [*BY_MODEL, "industry"]
    industries = deduplicate_loans(read_table(spark, data_dir, "loans"), "industry")
    segment_metrics = metrics.evaluate_segments(
        labeled_predictions, industries, group_columns
    )
    return segment_metrics.select(
        *group_columns, *metrics.CONFUSION_COLUMNS, "f1_score", "auc"
    )


_WITH_INDUSTRY = f"(SELECT * FROM {sql.LABELED_PREDICTIONS} LEFT JOIN (SELECT loan_id, industry FROM {sql.BOOK}) USING (loan_id))"
METRICS_BY_INDUSTRY_SQL = f"""
    SELECT model_name, industry, tp, fp, fn, tn, {sql.F1} AS f1_score, auc
    FROM {sql.rank_sum_auc(_WITH_INDUSTRY, "model_name, industry")}"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans that two models classify differently, and how often each model is correct.

    Returns one row per model pair, computed over the distinct loans scored by both.
    """
    return predictions.compare_models(_read_prediction_log(spark, data_dir))


MODEL_DISAGREEMENT_SQL = f"""
    WITH verdicts AS (SELECT *, score > 0.5 AS flags, flags = (is_default = 1) AS correct FROM {sql.DISTINCT_PREDICTIONS})
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_loans,
           count(*) FILTER (a.flags AND b.flags) AS both_flag,
           count(*) FILTER (a.flags > b.flags) AS only_a_flags, count(*) FILTER (b.flags > a.flags) AS only_b_flags,
           count(*) FILTER (a.correct > b.correct) AS only_a_right,
           count(*) FILTER (b.correct > a.correct) AS only_b_right
    FROM verdicts a JOIN verdicts b ON a.loan_id = b.loan_id AND a.model_name < b.model_name GROUP BY ALL"""


def approval_cutoff_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare interest earned with defaulted principal for each model and approval cutoff.

    Cutoffs run from 5% to 100% in steps of 5; scores at or below the cutoff are approved. Only deduplicated,
    priced loans in the loan book are included, and only repaid loans earn interest.
    """
    return predictions.value_at_cutoffs(
        _read_prediction_log(spark, data_dir),
        read_table(spark, data_dir, "loans"),
        CUTOFF_PERCENTS,
    )


APPROVAL_CUTOFF_VALUE_SQL = f"""
    WITH offers AS (
        SELECT *, unnest(range(5, 101, 5))::INT AS cutoff_percent
        FROM {sql.DISTINCT_PREDICTIONS} JOIN (SELECT loan_id, amount, money FROM {sql.PRICED_BOOK}) USING (loan_id))
    SELECT model_name, cutoff_percent, count(*) FILTER (passes) AS approved,
           count(*) FILTER (passes AND is_default = 1) AS approved_defaults,
           coalesce(sum(money) FILTER (passes AND is_default = 0), 0)::DOUBLE AS interest_earned,
           coalesce(sum(amount) FILTER (passes AND is_default = 1), 0)::DOUBLE AS principal_defaulted
    FROM (SELECT *, score <= cutoff_percent / 100 AS passes FROM offers) GROUP BY model_name, cutoff_percent"""


def expected_defaults_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual defaulted principal per model and loan grade.

    A loan's expected loss is its score times its principal. Only deduplicated, priced loans in the loan
    book are included.
    """
    return predictions.expected_defaults(
        _read_prediction_log(spark, data_dir),
        read_table(spark, data_dir, "loans"),
        by="class",
    )


EXPECTED_DEFAULTS_BY_GRADE_SQL = f"""
    SELECT model_name, class, count(*) AS loans, sum(amount)::DOUBLE AS principal,
           sum(amount::DOUBLE * score) AS principal_expected, sum(amount * is_default)::DOUBLE AS principal_defaulted
    FROM {sql.DISTINCT_PREDICTIONS} JOIN (SELECT loan_id, class, amount FROM {sql.PRICED_BOOK}) USING (loan_id)
    GROUP BY model_name, class"""


def borrower_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borrowers that each model predicts will default, with their total principal.

    A borrower is listed if the model flags at least one of their loans. Borrower ids come from the loan
    book; loans missing from it are ignored.
    """
    return predictions.get_flagged_borrowers(
        _read_prediction_log(spark, data_dir), read_table(spark, data_dir, "loans")
    )


BORROWER_WATCHLIST_SQL = f"""
    WITH book AS (
        SELECT loan_id, user_id, coalesce({sql.PRINCIPAL}, 0) AS amount,
               count(*) OVER borrower AS book_loans, (sum(amount) OVER borrower)::DOUBLE AS book_principal
        FROM {sql.BOOK} WINDOW borrower AS (PARTITION BY user_id))
    SELECT model_name, book.user_id, count(*) AS flagged_loans, max(score) AS top_score,
           sum(amount)::DOUBLE AS flagged_principal, book_loans, book_principal
    FROM ({PREDICTED_DEFAULTERS_SQL}) JOIN book USING (loan_id) GROUP BY ALL"""
