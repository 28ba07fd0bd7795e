"""Publish the portfolio reports from raw CSV input.

The input is scanned once regardless of the number of reports, and skipped lines are counted in the same pass.
A report's folder appears only when it is complete, and is never overwritten.
"""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanloom.jobs.summary import read_summary, write_summary
from loanloom.operators import reports
from loanloom.operators.distributions import count_by
from loanloom.operators.records import flag_records
from loanloom.schema import PRICE_COLUMNS
from loanloom.sources import storage
from loanloom.sources.csv import read_csv, write_csv
from loanloom.sources.text import read_lines, single_file, write_report_file


@dataclass(frozen=True)
class SummaryReport:
    """A report with one row per group, written as single human-readable files plus the exact rows in `table`."""

    name: str
    fields: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    write_files: Callable[[DataFrame, str], None]

    def write(self, records: DataFrame, folder: str, one_file: bool) -> None:
        self.write_files(
            storage.materialize(self.build(records), f"{folder}/table"), folder
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/table")


@dataclass(frozen=True)
class DetailReport:
    """A report with one row per record: headerless CSV, written in parallel unless `one_file` is set."""

    name: str
    fields: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    schema: str
    empty_text: bool = False

    def write(self, records: DataFrame, folder: str, one_file: bool) -> None:
        write_csv(
            self.build(records), folder, one_part=one_file, empty_text=self.empty_text
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return read_csv(
            spark, folder, self.schema, line_breaks=False, empty_text=self.empty_text
        )


Report = SummaryReport | DetailReport


def _write_lines(rows: DataFrame, folder: str) -> None:
    write_report_file(rows, "report_line", "report_position", f"{folder}/report.txt")


def _write_ranking(rows: DataFrame, folder: str) -> None:
    tsv_line = F.concat_ws("\t", "loans", F.coalesce("industry", F.lit("")))
    write_report_file(rows, tsv_line, "report_position", f"{folder}/counts.tsv")
    _write_lines(rows, folder)


def _write_shares(rows: DataFrame, folder: str, precision: str = "double") -> None:
    with single_file(rows.sparkSession, f"{folder}/shares.csv") as parts_dir:
        write_csv(
            rows.drop("loans").withColumn("share", F.col("share").cast(precision)),
            parts_dir,
            one_part=True,
        )


INDUSTRY_RANKING = SummaryReport(
    "industry_ranking_job", ("industry",), reports.industry_ranking, _write_ranking
)
AMOUNT_HISTOGRAM = SummaryReport(
    "amount_histogram_job", ("total_loan",), reports.amount_histogram, _write_lines
)
EMPLOYER_SHARE = SummaryReport(
    "employer_share_job",
    ("employer_type",),
    reports.employer_share,
    partial(_write_shares, precision="float"),
)
TENURE_STATUS_SHARE = SummaryReport(
    "tenure_status_share_job",
    ("work_year", "censor_status"),
    reports.tenure_status_share,
    _write_shares,
)
INTEREST_DUE = DetailReport(
    "interest_due_job",
    ("user_id", *PRICE_COLUMNS),
    reports.interest_listing,
    "user_id string, total_money double",
)
LONG_TENURE = DetailReport(
    "long_tenure_listing_job",
    ("user_id", "work_year", "censor_status"),
    reports.long_tenure_listing,
    "user_id string, censor_status string, years int",
)
LONG_TENURE_TEXT_RULE = DetailReport(
    "long_tenure_text_rule_job",
    LONG_TENURE.fields,
    reports.text_rule_listing,
    "user_id string, censor_status string, years_text string",
    empty_text=True,
)

PORTFOLIO = (AMOUNT_HISTOGRAM, EMPLOYER_SHARE, INTEREST_DUE, LONG_TENURE)
REPORTS = (INDUSTRY_RANKING, *PORTFOLIO, TENURE_STATUS_SHARE, LONG_TENURE_TEXT_RULE)


def _publish(
    spark: SparkSession,
    input_path: str,
    folders: Mapping[Report, str],
    one_file: bool,
    **facts: str,
) -> None:
    """Publish each report to its folder, with a summary of the input counts and any extra metadata in `facts`."""
    facts["input"] = storage.qualify_path(spark, input_path)
    fields = list(dict.fromkeys(name for report in folders for name in report.fields))
    lines = flag_records(read_lines(spark, input_path), fields).drop("line")
    only_summaries = all(isinstance(report, SummaryReport) for report in folders)
    lines = (
        count_by(lines, *lines.columns)
        if only_summaries
        else lines.withColumn("loans", F.lit(1))
    )

    # Observe the line counts in a write stage, where retried tasks are not double-counted.
    observation = Observation()
    is_record = F.col("is_record")
    count_exprs = [
        F.coalesce(F.sum(F.when(condition, F.col("loans"))), F.lit(0)).alias(name)
        for name, condition in (("records", is_record), ("skipped_lines", ~is_record))
    ]
    records = lines.observe(observation, *count_exprs).filter(is_record)
    skip_staging = len(folders) == 1 and not only_summaries and not one_file
    with (
        nullcontext(records) if skip_staging else storage.temporary_table(records)
    ) as source_df:
        for report, path in folders.items():
            with storage.publishing(spark, path) as folder:
                report.write(source_df, folder, one_file)
                write_summary(spark, folder, report.name, **facts, **observation.get)


def publish_report(
    spark: SparkSession,
    report: Report,
    input_path: str,
    output_path: str,
    one_file: bool = False,
) -> DataFrame:
    """Publish one report as a new folder and return its stored rows."""
    storage.require_absent(spark, output_path)
    _publish(spark, input_path, {report: output_path}, one_file)
    return report.read(spark, output_path)


def publish_portfolio(
    spark: SparkSession, input_path: str, output_path: str, one_file: bool = False
) -> DataFrame:
    """Publish the portfolio reports missing from `output_path` and return row counts for all four.

    Rerunning resumes an interrupted job. Raises `FileExistsError` if an existing report was built from a
    different input; adding, removing or modifying any input file counts as a difference.
    """
    if not input_path:
        raise ValueError("usage: publish_portfolio(spark, INPUT_PATH, OUTPUT_PATH)")
    folders = {report: f"{output_path}/{report.name}" for report in PORTFOLIO}
    pending = {
        report: folder
        for report, folder in folders.items()
        if not storage.exists(spark, folder)
    }
    fingerprint = storage.fingerprint(spark, input_path)
    for report in folders.keys() - pending.keys():
        if read_summary(spark, folders[report]).get("input_files") != fingerprint:
            raise FileExistsError(f"{folders[report]} was made from another input")
    if pending:
        _publish(spark, input_path, pending, one_file, input_files=fingerprint)

    report_counts = (
        report.read(spark, folder).agg(
            F.lit(report.name).alias("report"),
            F.lit(read_summary(spark, folder)["records"])
            .cast("bigint")
            .alias("records"),
            F.count("*").alias("rows_written"),
        )
        for report, folder in folders.items()
    )
    return reduce(DataFrame.unionByName, report_counts)
