"""Queries that replay a stored table through a streaming job, restarting the job between deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.jobs.decisions import train_model
from loanloom.models.forest import NUMERIC_FOREST
from loanloom.plans import sql_parts as sql
from loanloom.sources.storage import scratch_path
from loanloom.sources.tables import read_table
from loanloom.streaming.applications import ApplicationDecisions, InterestQuotes
from loanloom.streaming.base import StreamJob
from loanloom.streaming.replay import replay
from loanloom.streaming.reports import (
    AmountHistogram,
    DailyEmployerShare,
    DailyModelMetrics,
    IndustryRanking,
)


def _replay_applications(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job,
        read_table(job.spark, data_dir, "loan_applications"),
        F.unix_micros("received_at"),
    )


def stream_industry_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the industry ranking incrementally as delivered lines arrive.

    Returns the ranking after the last batch. Records are counted as in the published report; ties share a rank.
    """
    job = IndustryRanking(spark, scratch_path(spark, "live_ranking"))
    return replay(job, read_table(spark, data_dir, "loan_lines"), F.col("line_no"))


STREAM_INDUSTRY_RANKING_SQL = f"""
    SELECT industry, count(*) AS loans, rank() OVER (ORDER BY count(*) DESC) AS loans_rank
    FROM {sql.RECORDS} GROUP BY industry"""


def stream_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a histogram of requested amounts, moving amended applications to their new bucket.

    Each application is counted once, using its latest submission regardless of arrival order.
    """
    return _replay_applications(
        AmountHistogram(spark, scratch_path(spark, "live_histogram")), data_dir
    )


STREAM_AMOUNT_HISTOGRAM_SQL = f"""
    SELECT {sql.BUCKET} AS bucket, bucket_lo, count(*) AS applications
    FROM (SELECT {sql.BUCKET_LO} AS bucket_lo FROM loan_applications
          QUALIFY row_number() OVER (
              PARTITION BY loan_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1)
    GROUP BY bucket_lo"""


def stream_interest_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote the total interest for each incoming submission exactly once.

    Returns all stored quotes. Amendments get a new quote; redeliveries are deduplicated however late they arrive.
    """
    return _replay_applications(
        InterestQuotes(spark, scratch_path(spark, "live_quotes")), data_dir
    )


STREAM_INTEREST_DUE_SQL = f"""
    SELECT submission_id, loan_id, user_id, {sql.TOTAL_MONEY}::DOUBLE AS total_money FROM {sql.SUBMISSIONS}"""


def stream_daily_employer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each employer type's daily share of submissions, updating past days when late data arrives.

    Days are based on event time (`submitted_at`) in UTC. A submission received more than 24 hours after that
    is counted on its event date and also counted as late.
    """
    return _replay_applications(
        DailyEmployerShare(spark, scratch_path(spark, "live_employer_share")), data_dir
    )


STREAM_DAILY_EMPLOYER_SHARE_SQL = f"""
    SELECT submitted_day, employer_type, count(*) AS submissions,
           count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS late_submissions,
           count(*) / sum(count(*)) OVER (PARTITION BY submitted_day) AS share
    FROM (SELECT *, make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day FROM {sql.SUBMISSIONS})
    GROUP BY submitted_day, employer_type"""


def stream_application_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the loan default model, then make a decision on each incoming submission exactly once.

    Returns all stored decisions. The rules match `application_decisions`, except that each amendment gets
    its own decision.
    """
    output_dir = scratch_path(spark, "live_decisions")
    train_model(
        read_table(spark, data_dir, "loans"),
        NUMERIC_FOREST,
        f"{output_dir}/model",
        allow_empty=True,
    )
    return _replay_applications(
        ApplicationDecisions(spark, f"{output_dir}/decisions", f"{output_dir}/model"),
        data_dir,
    )


def stream_daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's daily accuracy and F1 as its predictions are logged.

    Days are in UTC. Every row with a valid score and label is counted, including duplicates and late arrivals.
    """
    job = DailyModelMetrics(spark, scratch_path(spark, "live_model_metrics"))
    return replay(
        job, read_table(spark, data_dir, "loan_scores"), F.unix_micros("scored_at")
    )


STREAM_DAILY_MODEL_METRICS_SQL = f"""
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy_score, {sql.F1} AS f1_score
    FROM (SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_day, {sql.CONFUSION_COUNTS}
          FROM {sql.LABELED_PREDICTIONS} GROUP BY ALL)"""
