"""Binary classification metrics for a default `score`, with defaults as the positive class.

Inputs must have a non-null `score` and an `is_default` of 0 or 1; rows are not deduplicated. Rows are
aggregated to label counts per distinct score before sorting, and the sort is split into range slices,
so neither a large group nor a heavily tied score skews a single task.
"""

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.numbers import finite, ratio_or_zero
from loanloom.functions.scores import DEFAULT_CUTOFF, predicts_default
from loanloom.operators.distributions import count_by, stack_columns
from loanloom.operators.ordering import with_running_totals, range_slice_id
from loanloom.schema import LABEL
from loanloom.sources.storage import materialize, temporary_table
from loanloom.sources.tables import evaluated, literal_table

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
# Probabilities are clipped to this minimum so that log loss stays finite for a fully confident wrong prediction.
LEAST_CHANCE = 1e-15


def confusion_counts(is_flagged: Column) -> list[Column]:
    """Return the `tp`, `fp`, `fn` and `tn` aggregates, ignoring null flags and labels other than 0 or 1."""
    is_default = F.col(LABEL) == 1
    is_repaid = F.col(LABEL) == 0
    conditions = (
        is_flagged & is_default,
        is_flagged & is_repaid,
        ~is_flagged & is_default,
        ~is_flagged & is_repaid,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def with_confusion_ratios(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 (0 if undefined) and accuracy (null if undefined)."""
    tp, fp, fn, tn = (F.col(name) for name in CONFUSION_COLUMNS)
    return counts.withColumns(
        {
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "f1_score": _f1(tp, fp, fn),
            "accuracy_score": F.try_divide(tp + tn, tp + fp + fn + tn),
        }
    )


def count_labels_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct score."""
    return scored.groupBy(*by, "score").agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )


def evaluate_score_counts(
    score_counts: DataFrame,
    by: Sequence[str],
    slices: Column,
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute class sizes, confusion counts and ratios, and exact `auc` per group from per-score label counts.

    AUC is derived from the Mann-Whitney U statistic (`wins`): each positive counts 1 per lower-scored negative
    and 0.5 per tie. Pairs are counted within each slice first, then against the negatives of all lower slices.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    prediction = predicts_default(cutoff=cutoff).cast("int")
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("positives", "negatives", "tp", "fp", "wins")
    ]

    def count_negatives_below(partition_cols: Sequence[str], order_col: str) -> Column:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        # Cast to double because the pair count overflows 64 bits long before the row count does.
        return (F.sum(negatives).over(running_window) - negatives).cast("double")

    return (
        score_counts.withColumns(
            {
                "_slice": slices,
                "tp": positives * prediction,
                "fp": negatives * prediction,
            }
        )
        .withColumn(
            "wins",
            positives
            * (count_negatives_below([*by, "_slice"], "score") + negatives / 2),
        )
        .groupBy(*by, "_slice")
        .agg(*sums)
        .withColumn(
            "wins", F.col("wins") + positives * count_negatives_below(by, "_slice")
        )
        .groupBy(*by)
        .agg(*sums)
        .withColumns({"fn": positives - F.col("tp"), "tn": negatives - F.col("fp")})
        .transform(with_confusion_ratios)
        .withColumn("auc", F.try_divide("wins", positives.cast("double") * negatives))
        .drop("wins")
    )


def evaluate(
    scored: DataFrame, by: Sequence[str] = (), cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute classification metrics over all rows of each group; `auc` is null if a class is absent."""
    return evaluate_score_counts(
        count_labels_by_score(scored, by),
        by,
        range_slice_id(scored, [F.col("score")]),
        cutoff,
    )


def evaluate_segments(
    scored: DataFrame, segments: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the `evaluate` metrics with some `by` columns joined from `segments` (one row per `loan_id`).

    Duplicate loans are aggregated before the join so that a heavily duplicated loan does not become a hot key.
    """
    scored_keys = [name for name in by if name in scored.columns]
    loan_counts = count_labels_by_score(scored, [*scored_keys, "loan_id"]).join(
        segments, "loan_id", "left"
    )
    score_counts = loan_counts.groupBy(*by, "score").agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives"))
    )
    return evaluate_score_counts(
        score_counts, by, range_slice_id(scored, [F.col("score")])
    )


def compute_mllib_auc(scored: DataFrame, score: str = "score") -> float | None:
    """Compute AUC with MLlib's evaluator and binning disabled; return None if a class is absent.

    The input is pre-aggregated to one weighted row per distinct score and label.
    """
    with temporary_table(count_by(scored, score, LABEL)) as counts:
        if counts.select(LABEL).distinct().count() < 2:
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score, labelCol=LABEL, weightCol="loans", numBins=0
        )
        return evaluator.evaluate(counts)


def screen_features(loans: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the univariate AUC of each feature over the loans where it is non-null and finite."""
    finite_features = loans.select(
        LABEL, *(finite(name).alias(name) for name in features)
    )
    stacked = stack_columns(finite_features, features, "score", keep=[LABEL]).filter(
        F.col("score").isNotNull()
    )
    with temporary_table(
        count_labels_by_score(
            stacked.withColumnRenamed("column_name", "feature"), ["feature"]
        )
    ) as score_counts:
        metrics = evaluate_score_counts(
            score_counts, ["feature"], range_slice_id(score_counts, [F.col("score")])
        )
        metrics = evaluated(
            metrics.selectExpr(
                "feature",
                "positives + negatives AS loans",
                "positives AS defaults",
                "auc",
            )
        )
    feature_names = literal_table(
        loans.sparkSession, [(name,) for name in features], "feature string"
    )
    return feature_names.join(metrics, "feature", "left").fillna(
        0, ["loans", "defaults"]
    )


def _counts_at_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    score_counts = count_labels_by_score(scored, by)
    order = [-F.col("score")]
    running_totals = with_running_totals(
        score_counts,
        by,
        order,
        ["positives", "negatives"],
        range_slice_id(scored, order),
    )
    return running_totals.withColumnsRenamed(
        {"score": "threshold", "running_positives": "tp", "running_negatives": "fp"}
    )


def compute_curve_points(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as an inclusive threshold."""
    return _counts_at_thresholds(scored, by).select(
        *by,
        "threshold",
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision_score"),
        ratio_or_zero("tp", "total_positives").alias("recall_score"),
        ratio_or_zero("fp", "total_negatives").alias("false_positive_rate"),
    )


def find_best_f1(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the threshold that maximises F1 (the highest one on ties) and the F1 at the default cutoff."""
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("total_positives") - tp
    f1 = _f1(tp, fp, fn)
    f1_at_cutoff = F.min_by(
        f1, F.when(predicts_default("threshold"), F.col("threshold"))
    )
    return (
        _counts_at_thresholds(scored, by)
        .groupBy(*by)
        .agg(
            F.max(
                F.struct(f1.alias("f1_score"), "threshold", tp, fp, fn.alias("fn"))
            ).alias("best"),
            F.coalesce(f1_at_cutoff, F.lit(0.0)).alias("f1_at_half"),
        )
        .select(
            *by,
            "best.threshold",
            "best.tp",
            "best.fp",
            "best.fn",
            "best.f1_score",
            "f1_at_half",
        )
    )


def score_quality(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute threshold-independent metrics: Brier score, log loss, KS statistic and average precision.

    `ks_statistic` is the maximum absolute difference between recall and false positive rate over all thresholds.
    """
    score = F.col("threshold")
    positives = F.col("positives")
    negatives = F.col("negatives")

    def mean_loss(positive_loss: Column, negative_loss: Column) -> Column:
        return F.sum(positives * positive_loss + negatives * negative_loss) / F.sum(
            positives + negatives
        )

    log_losses = (
        -F.log(F.greatest(probability, F.lit(LEAST_CHANCE)))
        for probability in (score, 1 - score)
    )
    tpr_minus_fpr = F.try_divide("tp", "total_positives") - F.try_divide(
        "fp", "total_negatives"
    )
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    return (
        _counts_at_thresholds(scored, by)
        .groupBy(*by)
        .agg(
            mean_loss((1 - score) ** 2, score**2).alias("brier_score"),
            mean_loss(*log_losses).alias("log_loss"),
            F.max(F.abs(tpr_minus_fpr)).alias("ks_statistic"),
            F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def _aggregate_deciles(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    loans = scored.withColumn("loans", F.lit(1))
    ranked = with_running_totals(
        loans, by, [-F.col("score"), F.col("loan_id")], ["loans", LABEL]
    )
    decile = F.expr("1 + 10 * (running_loans - 1) div total_loans").cast("int")
    return ranked.groupBy(*by, decile.alias("decile")).agg(
        F.count("*").alias("loans"),
        F.sum(LABEL).alias("defaults"),
        F.avg("score").alias("mean_score"),
        F.avg(LABEL).alias("default_rate"),
        F.try_divide(F.max(f"running_{LABEL}"), F.max(f"total_{LABEL}")).alias(
            "captured_share"
        ),
    )


def score_deciles(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare predicted and observed default rates per group and decile, riskiest first; `loan_id` breaks ties."""
    with temporary_table(scored.select(*by, "loan_id", "score", LABEL)) as materialized:
        return materialize(_aggregate_deciles(materialized, by))
