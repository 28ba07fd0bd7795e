"""Streaming reports. Each matches its batch counterpart regardless of batch boundaries and arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.buckets import amount_bucket, bucket_label
from loanloom.functions.dates import SECONDS_PER_DAY, utc_day
from loanloom.functions.scores import predicts_default
from loanloom.operators.distributions import count_by, with_rank, with_share
from loanloom.operators.keys import get_latest_per_key
from loanloom.operators.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    with_confusion_ratios,
)
from loanloom.operators.predictions import filter_labeled_predictions
from loanloom.operators.records import parse_records
from loanloom.schema import LABEL, SUBMISSION_ORDER
from loanloom.sources import storage
from loanloom.streaming.base import (
    LARGE_STATE_SETTINGS,
    KeyedStreamJob,
    StreamJob,
    deduplicate_stream,
)

LATENESS_THRESHOLD_MICROS = SECONDS_PER_DAY * 1_000_000


class IndustryRanking(StreamJob):
    """Counts records per industry from raw input lines and recomputes the ranking after each batch."""

    inputs = ("line",)
    schema = "industry string, loans bigint, loans_rank bigint"
    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_by(parse_records(stream_df, ["industry"]), "industry")

    def write(self, batch_df: DataFrame, batch_id: int, staging_dir: str) -> None:
        with storage.temporary_table(batch_df) as counts_df:
            with_rank(counts_df).write.parquet(f"{staging_dir}/rows")

    def tidy(self, batch_id: int) -> None:
        self.commits.retire(before=batch_id - self.log.fold_after)

    def result(self) -> DataFrame:
        return self.commits.read_latest("rows", self.schema)


class AmountHistogram(KeyedStreamJob):
    """Maintains a histogram of applications by their latest requested amount.

    The keyed log holds each application's latest submission. Each batch looks up the affected
    applications, decrements their old buckets and increments their new ones.
    """

    inputs = ("loan_id", *SUBMISSION_ORDER, "total_loan")
    schema = (
        "loan_id bigint, submitted_at timestamp, submission_id bigint, bucket_lo bigint"
    )
    key = ("loan_id",)
    version = SUBMISSION_ORDER
    output_mode = "append"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *self.key, *self.version, amount_bucket().alias("bucket_lo")
        )

    def write(self, batch_df: DataFrame, batch_id: int, staging_dir: str) -> None:
        old_df = storage.materialize(
            self.log.lookup(batch_df.select(*self.key)), f"{staging_dir}/replaced"
        )
        new_df = storage.materialize(
            get_latest_per_key(old_df.unionByName(batch_df), self.key, self.version),
            f"{staging_dir}/rows",
        )
        counts_and_deltas_df = (
            self.result()
            .select("bucket_lo", "applications")
            .union(old_df.select("bucket_lo", F.lit(-1)))
            .union(new_df.select("bucket_lo", F.lit(1)))
        )
        histogram_df = count_by(
            counts_and_deltas_df,
            "bucket_lo",
            weight="applications",
            name="applications",
        ).filter("applications > 0")
        histogram_df.select(
            bucket_label("bucket_lo").alias("bucket"), "*"
        ).write.parquet(f"{staging_dir}/histogram")

    def result(self) -> DataFrame:
        return self.commits.read_latest(
            "histogram", "bucket string, bucket_lo bigint, applications bigint"
        )


class DailyEmployerShare(KeyedStreamJob):
    """Maintains each employer type's daily share of submissions. A batch recomputes only the affected days."""

    inputs = ("submission_id", "submitted_at", "received_at", "employer_type")
    schema = (
        "submitted_day date, employer_type string, submissions bigint, late_submissions bigint, "
        "share double, batch_id bigint"
    )
    key = ("submitted_day", "employer_type")
    settings = LARGE_STATE_SETTINGS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_late = (
            F.unix_micros("received_at") - F.unix_micros("submitted_at")
            > LATENESS_THRESHOLD_MICROS
        )
        submissions_df = stream_df.select(
            "submission_id",
            utc_day("submitted_at").alias("submitted_day"),
            "employer_type",
            is_late.alias("is_late"),
        )
        return deduplicate_stream(submissions_df, "submission_id")

    def write(self, batch_df: DataFrame, batch_id: int, staging_dir: str) -> None:
        deltas_df = batch_df.groupBy(*self.key).agg(
            F.count("*").alias("submissions"),
            F.count_if("is_late").alias("late_submissions"),
        )
        deltas_df = storage.materialize(deltas_df, f"{staging_dir}/added")
        daily_shares_df = (
            deltas_df.unionByName(
                self.log.lookup(deltas_df.select("submitted_day")).select(
                    *deltas_df.columns
                )
            )
            .groupBy(*self.key)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("submissions", "late_submissions")
                )
            )
            .transform(with_share, ["submitted_day"], "submissions")
        )
        daily_shares_df.withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        ).write.parquet(f"{staging_dir}/rows")


class DailyModelMetrics(KeyedStreamJob):
    """Computes daily accuracy and F1 per model from the prediction log. Late rows update the day they were scored."""

    inputs = ("model_name", "scored_at", "probability", LABEL)
    schema = (
        "model_name string, scored_day date, tp bigint, fp bigint, fn bigint, tn bigint, "
        "accuracy_score double, f1_score double, batch_id bigint"
    )
    key = ("model_name", "scored_day")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_labeled_predictions(stream_df)
            .groupBy("model_name", utc_day("scored_at").alias("scored_day"))
            .agg(*confusion_counts(predicts_default()))
            .transform(with_confusion_ratios)
            .select(*self.key, *CONFUSION_COLUMNS, "accuracy_score", "f1_score")
        )

    def write(self, batch_df: DataFrame, batch_id: int, staging_dir: str) -> None:
        batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(
            f"{staging_dir}/rows"
        )
