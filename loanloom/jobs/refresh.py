"""Retrain the default prediction model on the updated loan book and promote it only if it performs better."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.jobs.book import LoanBook
from loanloom.jobs.summary import summary_to_dict, write_summary
from loanloom.models.experiments import evaluate_side_by_side, score_test_split
from loanloom.models.forest import Forest, ForestSpec
from loanloom.operators.features import TEST, TRAIN, assign_split
from loanloom.schema import LABEL
from loanloom.sources import storage
from loanloom.sources.commits import Commits


class ModelRegistry:
    """Versioned model store with a history of promotions to production.

    A version is fully written before a promotion record can reference it, and both are committed atomically,
    so an interrupted run always leaves a complete model in production. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = Commits(spark, f"{path}/versions")
        self._service = Commits(spark, f"{path}/service")

    def add(self, forest: Forest, loans: DataFrame) -> int:
        """Register a new model version, along with a snapshot of the loan ids in the book."""
        version = self._versions.next_number()
        with self._versions.commit(version) as commit_dir:
            forest.save(self._spark, commit_dir)
            loans.select("loan_id").write.parquet(f"{commit_dir}/known_loans")
        return version

    def model_path(self, version: int) -> str:
        return self._versions.path(version)

    def known_loans(self, version: int) -> DataFrame:
        return self._versions.read("known_loans", "loan_id bigint", [version])

    def put_in_service(self, version: int) -> None:
        with self._service.commit(self._service.next_number()) as record_path:
            storage.write_json(self._spark, record_path, {"version": version})

    def in_service(self) -> int | None:
        commits = self._service.numbers()
        return (
            storage.read_json(self._spark, self._service.path(commits[-1]))["version"]
            if commits
            else None
        )


def refresh_model(
    book: LoanBook,
    lines: DataFrame,
    files: DataFrame,
    registry: ModelRegistry,
    spec: ForestSpec,
    output_path: str,
) -> DataFrame:
    """Merge the deliveries, train a candidate model, and promote it if its AUC exceeds the current model's.

    If there is no production model, one is first trained on the pre-merge book. Both models are evaluated on
    25% of the loans added since the current model was trained, which are also held out from the candidate.
    Publishes and returns `scores`, with one row per usable loan. The summary compares the two models.
    """
    spark = lines.sparkSession
    is_test = F.col("split") == TEST
    with storage.publishing(spark, output_path) as staging_dir:
        if registry.in_service() is None:
            registry.put_in_service(
                registry.add(
                    Forest.train(book.read(), spec, allow_empty=True), book.read()
                )
            )
        current_version = registry.in_service()
        book.merge(lines, files)
        loans = (
            book.read()
            .filter(spec.can_use())
            .join(
                registry.known_loans(current_version).withColumn("known", F.lit(True)),
                "loan_id",
                "left",
            )
            .select(
                "loan_id",
                LABEL,
                F.col("known").isNull().alias("is_new"),
                *spec.features,
            )
            .withColumn(
                "split", F.when(F.col("is_new"), assign_split()).otherwise(TRAIN)
            )
        )
        with storage.temporary_table(loans) as dataset:
            models = {
                "score_current": Forest.load(
                    spark, registry.model_path(current_version)
                ),
                "score_candidate": Forest.train(
                    dataset.filter(~is_test), spec, allow_empty=True
                ),
            }
            scores = storage.materialize(
                score_test_split(dataset, models).drop(*spec.features),
                f"{staging_dir}/scores",
            )
        candidate_version = registry.add(models["score_candidate"], book.read())
        metrics = summary_to_dict(evaluate_side_by_side(scores, list(models)), "model")
        current_auc, candidate_auc = (
            metrics.get(name, {}).get("auc") for name in models
        )
        promoted = candidate_auc is not None and candidate_auc > current_auc
        if promoted:
            registry.put_in_service(candidate_version)
        versions = {"current": current_version, "candidate": candidate_version}
        write_summary(
            spark,
            staging_dir,
            "refresh_model",
            **versions,
            promoted=promoted,
            metrics=metrics,
        )
    return spark.read.parquet(f"{output_path}/scores").withColumn(
        "promoted", F.lit(promoted)
    )
