"""Train the default prediction model and generate application decisions with it."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import all_finite
from loanloom.functions.scores import decision
from loanloom.jobs.summary import write_summary
from loanloom.models.experiments import cross_validate
from loanloom.models.forest import Forest, ForestSpec, modelling_table
from loanloom.operators.keys import get_latest_per_key
from loanloom.schema import SUBMISSION_ORDER
from loanloom.sources import storage


@dataclass(frozen=True)
class Search:
    """Hyperparameter grid for model tuning."""

    sizes: tuple[int, ...] = (50, 100)
    depths: tuple[int, ...] = (5, 10)
    cutoff_percents: tuple[int, ...] = (20, 30, 40, 50)

    def run(self, train_df: DataFrame, spec: ForestSpec) -> DataFrame:
        return cross_validate(
            train_df, spec, self.sizes, self.depths, self.cutoff_percents
        )


def train_model(
    loans: DataFrame,
    spec: ForestSpec,
    model_path: str,
    search_space: Search | None = None,
    allow_empty: bool = False,
) -> None:
    """Train a random forest on the deduplicated usable loans and publish it to a new directory.

    If `search_space` is given, the tree count, depth and cutoff with the best cross-validated F1 override the
    spec, and the summary reports the F1 of every combination. See `Forest.train` for `allow_empty`.
    """
    spark = loans.sparkSession
    usable_loans = loans.filter(spec.can_use())
    summary = {}
    with storage.publishing(spark, model_path) as staging_dir, modelling_table(
        usable_loans, spec.features
    ) as train_df:
        if search_space:
            summary_columns = (
                "trees",
                "max_depth",
                "cutoff_percent",
                "f1_score",
                "chosen",
            )
            cv_results = (
                search_space.run(train_df, spec).select(*summary_columns).collect()
            )
            (best,) = (row for row in cv_results if row.chosen)
            spec = replace(
                spec,
                trees=best.trees,
                depth=best.max_depth,
                cutoff=best.cutoff_percent / 100,
            )
            summary["search"] = [row.asDict() for row in sorted(cv_results)]
        forest = Forest.train(train_df, spec, allow_empty)
        forest.save(spark, staging_dir)
        summary |= {
            "training_loans": train_df.count(),
            "importances": forest.importances(),
        }
        write_summary(spark, staging_dir, "train_model", **summary)


def score_applications(applications: DataFrame, forest: Forest) -> DataFrame:
    """Add the model `score` and a `complete` flag that is true when all numeric features are finite."""
    return forest.score(
        applications.withColumn("complete", all_finite(*forest.spec.numbers))
    )


def decide_applications(
    applications: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score each application's latest submission with a saved model, apply its cutoff and publish the decisions."""
    spark = applications.sparkSession
    with storage.publishing(spark, output_path) as staging_dir:
        forest = Forest.load(spark, model_path)
        submissions = applications.select(
            "loan_id", "user_id", *SUBMISSION_ORDER, *forest.spec.features
        )
        decisions = score_applications(
            get_latest_per_key(submissions, ["loan_id"], SUBMISSION_ORDER), forest
        ).select("loan_id", "submission_id", "user_id", "complete", "score")
        decisions = decisions.withColumn(
            "decision", decision(cutoff=forest.spec.cutoff)
        )
        counts_df = (
            storage.materialize(decisions, staging_dir)
            .groupBy("decision")
            .agg(F.count("*"))
        )
        write_summary(
            spark,
            staging_dir,
            "decide_applications",
            model=model_path,
            decisions=dict(counts_df.collect()),
        )
    return spark.read.schema(decisions.schema).parquet(output_path)
