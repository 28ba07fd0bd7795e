"""Jobs that train loan default models and publish their scores and evaluation metrics."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.dates import month_label, parse_date
from loanloom.functions.numbers import all_finite, format_percent
from loanloom.functions.scores import predicts_default
from loanloom.jobs.summary import summary_to_dict, write_summary
from loanloom.models.experiments import (
    evaluate_side_by_side,
    score_held_out,
    score_test_split,
)
from loanloom.models.forest import Forest, ForestSpec, modelling_table
from loanloom.models.logistic import LogisticModel
from loanloom.operators.features import TEST, TRAIN, drop_incomplete, assign_split
from loanloom.operators.keys import deduplicate_with_counts
from loanloom.operators.metrics import evaluate
from loanloom.schema import LABEL, LOAN_TYPES, TEXT_FEATURES
from loanloom.sources import storage
from loanloom.sources.csv import read_csv_inferred


def _read_published_scores(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(f"{output_path}/scores")


def evaluate_forest(
    spark: SparkSession,
    csv_path: str,
    spec: ForestSpec,
    output_path: str,
    line_breaks: bool = False,
    empty_text: bool = False,
) -> DataFrame:
    """Train and evaluate a random forest on CSV input with a header, using a 75/25 train/test split.

    Publishes and returns `scores`, with a row for every usable loan. Test loans predicted to default go
    to `predicted_defaulters`; the input shape, excluded loan count, feature importances and metrics go
    to the summary. `line_breaks` and `empty_text` are CSV options passed to `read_csv_inferred`.
    """
    storage.require_absent(spark, output_path)
    raw_df = read_csv_inferred(spark, csv_path, TEXT_FEATURES, line_breaks, empty_text)
    # Small ids are inferred as int and empty columns as string; cast so this cannot affect the split or the model.
    typed_df = raw_df.withColumns(
        {
            name: F.col(name).cast(LOAN_TYPES[name])
            for name in ("loan_id", "user_id", LABEL)
        }
        | {name: F.col(name).try_cast("double") for name in spec.numbers}
    ).withColumn("usable", spec.can_use())
    deduped_df = deduplicate_with_counts(
        typed_df, "loan_id", LABEL, "user_id", "usable", *spec.features
    )
    with storage.publishing(spark, output_path) as folder, storage.temporary_table(
        deduped_df
    ) as table:
        row_count, excluded_count = table.agg(
            F.sum("copies"), F.count_if(~F.col("usable"))
        ).first()
        loans = table.filter("usable").withColumn("split", assign_split())
        is_test = F.col("split") == TEST
        forest = Forest.train(
            loans.filter(F.col("split") == TRAIN), spec, allow_empty=True
        )
        scores = score_test_split(loans, {"score": forest}).select(
            "loan_id", "user_id", LABEL, "split", "score"
        )
        scores = scores.withColumn(
            "prediction", predicts_default(cutoff=spec.cutoff).cast("int")
        )
        scores = storage.materialize(scores, f"{folder}/scores")
        scores.filter(F.col("prediction") == 1).write.parquet(
            f"{folder}/predicted_defaulters"
        )
        metrics = evaluate(scores.filter(is_test), cutoff=spec.cutoff).withColumn(
            "auc_percent", format_percent("auc")
        )
        write_summary(
            spark,
            folder,
            "evaluate_forest",
            rows=row_count or 0,
            columns=len(raw_df.columns),
            schema=dict(raw_df.dtypes),
            loans_left_out=excluded_count,
            forest=asdict(spec),
            importances=forest.importances(),
            metrics=metrics.first().asDict(),
        )
    return _read_published_scores(spark, output_path)


def compare_forests(
    loans: DataFrame, specs: Mapping[str, ForestSpec], output_path: str
) -> DataFrame:
    """Train each forest on the same split; publish and return `scores`, with one column per forest.

    `complete` flags loans with no missing numeric features. The summary reports each forest's test set
    coverage, and its metrics on the test loans scored by every forest.
    """
    spark = loans.sparkSession
    features = list(
        dict.fromkeys(name for spec in specs.values() for name in spec.features)
    )
    is_complete = all_finite(*(name for name in features if name not in TEXT_FEATURES))
    with storage.publishing(spark, output_path) as folder, modelling_table(
        loans, features
    ) as table:
        scores = score_held_out(table, specs).select(
            "loan_id", LABEL, is_complete.alias("complete"), "split", *specs
        )
        scores = storage.materialize(scores, f"{folder}/scores")
        coverage_exprs = [
            F.try_divide(F.count(name), F.count("*")).alias(name) for name in specs
        ]
        write_summary(
            spark,
            folder,
            "compare_forests",
            share_scored=scores.filter(F.col("split") == TEST)
            .agg(*coverage_exprs)
            .first()
            .asDict(),
            metrics=summary_to_dict(
                evaluate_side_by_side(scores, list(specs)), "model"
            ),
        )
    return _read_published_scores(spark, output_path)


def backtest_forest(
    loans: DataFrame, spec: ForestSpec, test_start: datetime.date, output_path: str
) -> DataFrame:
    """Train on loans issued before `test_start`; publish and return `scores` for those issued on or after it.

    Loans without a parseable issue date are excluded. The summary reports metrics per issue month.
    """
    spark = loans.sparkSession
    issue_date = F.col("issued")
    usable = loans.filter(spec.can_use()).withColumn("issued", parse_date("issue_date"))
    with storage.publishing(spark, output_path) as folder, modelling_table(
        usable, ["issued", *spec.features]
    ) as table:
        forest = Forest.train(
            table.filter(issue_date < test_start), spec, allow_empty=True
        )
        scores = forest.score(table.filter(issue_date >= test_start))
        scores = scores.select(
            "loan_id", month_label(issue_date).alias("issue_month"), LABEL, "score"
        )
        scores = storage.materialize(scores, f"{folder}/scores")
        monthly_stats = scores.groupBy("issue_month").agg(
            F.count("*").alias("loans"),
            F.avg("score").alias("mean_score"),
            F.avg(LABEL).alias("default_rate"),
        )
        metrics = monthly_stats.join(
            evaluate(scores, ["issue_month"]).select("issue_month", "auc"),
            "issue_month",
        )
        write_summary(
            spark,
            folder,
            "backtest_forest",
            months=summary_to_dict(metrics, "issue_month"),
        )
    return _read_published_scores(spark, output_path)


def fit_baseline(
    loans: DataFrame, features: Sequence[str], output_path: str
) -> DataFrame:
    """Fit the logistic regression baseline on all complete loans; publish and return their `scores`.

    The summary stores all model parameters and the convergence status. The intercept is null if
    only one class is present, and no model is fitted if there are no complete loans.
    """
    spark = loans.sparkSession
    complete_df = drop_incomplete(loans, features)
    with storage.publishing(spark, output_path) as folder, modelling_table(
        complete_df, features
    ) as table:
        if table.isEmpty():
            scores, model_summary = (
                table.withColumn("score", F.lit(None).cast("double")),
                {},
            )
        else:
            model = LogisticModel.fit(table, features)
            scores, model_summary = model.score(table), asdict(model)
        scores.select("loan_id", LABEL, "score").write.parquet(f"{folder}/scores")
        write_summary(spark, folder, "fit_baseline", **model_summary)
    return _read_published_scores(spark, output_path)
