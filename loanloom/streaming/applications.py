"""Streaming quotes and decisions, with one output row per submission despite late or duplicate delivery."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.money import interest_due
from loanloom.functions.scores import decision
from loanloom.jobs.decisions import score_applications
from loanloom.models.forest import Forest
from loanloom.schema import PRICE_COLUMNS
from loanloom.sources import storage
from loanloom.streaming.base import LARGE_STATE_SETTINGS, StreamJob, deduplicate_stream


class InterestQuotes(StreamJob):
    """Appends the total interest of each submission to a table."""

    inputs = ("submission_id", "loan_id", "user_id", *PRICE_COLUMNS)
    schema = "submission_id bigint, loan_id bigint, user_id bigint, total_money double"
    settings = LARGE_STATE_SETTINGS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        quotes_df = stream_df.select(
            "submission_id", "loan_id", "user_id", interest_due().alias("total_money")
        )
        return deduplicate_stream(quotes_df, "submission_id")


class ApplicationDecisions(StreamJob):
    """Scores each submission with a saved forest model and appends the decision to a table.

    The job records the model ID on first start and refuses to resume with a different model, even at
    the same path, so the table never mixes scores from different models. The cutoff comes from the model.
    """

    schema = "submission_id bigint, loan_id bigint, complete boolean, score double, decision string"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, path: str, model_path: str):
        super().__init__(spark, path)
        self.forest = Forest.load(spark, model_path)
        self.inputs = ("submission_id", "loan_id", *self.forest.spec.features)
        model_metadata = {"model": self.forest.saved_id}
        if not storage.exists(spark, f"{path}/model.json"):
            with storage.publishing(spark, f"{path}/model.json") as staging_path:
                storage.write_json(spark, staging_path, model_metadata)
        if storage.read_json(spark, f"{path}/model.json") != model_metadata:
            raise ValueError(
                f"the decisions in {path} were made with another model than {model_path}"
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Score before deduplicating, so the state store holds a score instead of all the features.
        scores_df = score_applications(stream_df, self.forest).select(
            "submission_id", "loan_id", "complete", "score"
        )
        return deduplicate_stream(scores_df, "submission_id").withColumn(
            "decision", decision(cutoff=self.forest.spec.cutoff)
        )
