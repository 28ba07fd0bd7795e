"""The command line: one subcommand per job.

The exit status is 0 on success, 1 if a job fails and 2, with a usage message, for wrong arguments.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs import decisions, handover, reports, tables, training
from loanloom.jobs.book import BATCHES, LoanBook
from loanloom.jobs.refresh import ModelRegistry, refresh_model
from loanloom.models.explanation import explain_scores
from loanloom.models.forest import PRESETS, ForestSpec
from loanloom.plans.catalog import QUERIES
from loanloom.schema import TABLE_SCHEMAS
from loanloom.session import build_session
from loanloom.sources import storage
from loanloom.sources.tables import read_table, run_sql, table_path
from loanloom.sources.text import read_lines
from loanloom.streaming.applications import ApplicationDecisions, InterestQuotes
from loanloom.streaming.replay import read_parquet_stream
from loanloom.streaming.reports import (
    AmountHistogram,
    DailyEmployerShare,
    DailyModelMetrics,
    IndustryRanking,
)

REPORTS = {
    report.name.removesuffix("_job").replace("_", "-"): report
    for report in reports.REPORTS
}
# Each streaming job with the table whose rows it is fed.
STREAMS = {
    "industry-ranking": (IndustryRanking, "loan_lines"),
    "amount-histogram": (AmountHistogram, "loan_applications"),
    "employer-share": (DailyEmployerShare, "loan_applications"),
    "interest-due": (InterestQuotes, "loan_applications"),
    "decisions": (ApplicationDecisions, "loan_applications"),
    "model-metrics": (DailyModelMetrics, "loan_scores"),
}
MAX_DISPLAY_ROWS = 50

logger = logging.getLogger(__name__)


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def _publish_result(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
        return
    with storage.publishing(result.sparkSession, output) as folder:
        result.write.parquet(folder)


def _get_spec_overrides(args: argparse.Namespace) -> dict[str, float]:
    return {
        name: vars(args)[name]
        for name in ("trees", "depth", "cutoff")
        if vars(args)[name] is not None
    }


def _build_forest_spec(args: argparse.Namespace) -> ForestSpec:
    return replace(PRESETS[args.preset], **_get_spec_overrides(args))


def _describe_query(name: str | None) -> str:
    if name:
        return inspect.getdoc(QUERIES[name])
    return "\n".join(
        f"{name:34}{_describe_query(name).splitlines()[0]}" for name in QUERIES
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one report from delivered CSV text."""
    reports.publish_report(
        spark, REPORTS[args.name], args.input, args.output, args.one_file
    )


def portfolio(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the four portfolio reports, or those that a stopped run left unfinished."""
    reports.publish_portfolio(spark, args.input, args.output, args.one_file).show(
        truncate=False
    )


def merge_histograms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge published histogram reports into wider bands."""
    _publish_result(
        handover.merge_published_histograms(spark, args.reports, args.width),
        args.output,
    )


def rank_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add up and rank the partial counts in SequenceFiles."""
    _publish_result(
        handover.rank_partial_counts(spark, args.counts, args.key), args.output
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delivered lines into a typed table and quarantine the invalid ones."""
    if args.text:
        lines = read_lines(spark, args.lines).select("_metadata.file_path", "line")
    else:
        lines = _read_table(spark, args.lines, "loan_lines")
    tables.ingest_lines(lines, args.output)


def merge_book(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the deliveries that the stored loan book has not seen yet."""
    book = LoanBook(spark, args.book)
    if args.opening and not book.exists():
        book.create(_read_table(spark, args.opening, "loans"), args.buckets)
    lines = _read_table(spark, args.lines, "loan_lines")
    files = _read_table(spark, args.files, "loan_files")
    book.merge(lines, files, args.batches, args.compact)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export loans as CSV files with headers."""
    tables.export_csv(_read_table(spark, args.loans, "loans"), args.output)


def evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a forest on three quarters of the loans in CSV files and judge it on the rest."""
    training.evaluate_forest(
        spark,
        args.csv,
        _build_forest_spec(args),
        args.output,
        args.line_breaks,
        args.empty_text,
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a forest on all usable loans and save it."""
    if args.tune and _get_spec_overrides(args):
        raise ValueError("--tune chooses the trees, the depth and the cutoff itself")
    search = decisions.Search() if args.tune else None
    decisions.train_model(
        _read_table(spark, args.loans, "loans"),
        _build_forest_spec(args),
        args.model,
        search,
    )


def decide(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decide the current submission of every application with a saved forest."""
    decisions.decide_applications(
        _read_table(spark, args.applications, "loan_applications"),
        args.model,
        args.output,
    )


def explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Explain a saved forest's score of every complete submission by its features."""
    _publish_result(
        explain_scores(
            _read_table(spark, args.applications, "loan_applications"), args.model
        ),
        args.output,
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge deliveries into the book, retrain the forest, and put it in service if it is better."""
    lines = _read_table(spark, args.lines, "loan_lines")
    files = _read_table(spark, args.files, "loan_files")
    registry = ModelRegistry(spark, args.models)
    refresh_model(
        LoanBook(spark, args.book),
        lines,
        files,
        registry,
        _build_forest_spec(args),
        args.output,
    )
    logger.info(
        "the model in service is %s", registry.model_path(registry.in_service())
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in a folder."""
    kind, table = STREAMS[args.name]
    if (kind is ApplicationDecisions) != bool(args.model):
        raise ValueError(
            "--model is needed for the decisions stream, and only for that"
        )
    job = (
        kind(spark, args.output, args.model) if args.model else kind(spark, args.output)
    )
    job.start(
        read_parquet_stream(spark, args.inbox, TABLE_SCHEMAS[table]), args.every
    ).awaitTermination()
    job.result().show(MAX_DISPLAY_ROWS, truncate=60)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    _publish_result(QUERIES[args.name](spark, args.data_dir), args.output)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a SQL statement in which the tables of a folder are views."""
    present = [
        name
        for name in TABLE_SCHEMAS
        if storage.exists(spark, table_path(args.data_dir, name))
    ]
    views = {name: read_table(spark, args.data_dir, name) for name in present}
    _publish_result(run_sql(spark, args.statement, **views), args.output)


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Loan portfolio analytics and default prediction."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        job: Callable[..., None], *paths: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        if names:
            command.add_argument(
                "name", choices=names, metavar="NAME", help="one of: %(choices)s"
            )
        for path in paths:
            command.add_argument(path, metavar=path.upper())
        return command

    for command in (
        add(report, "input", "output", names=list(REPORTS)),
        add(portfolio, "input", "output"),
    ):
        command.add_argument(
            "--one-file",
            action="store_true",
            help="write a listing as one file, from one task",
        )

    command = add(ingest, "lines", "output")
    command.add_argument(
        "--text",
        action="store_true",
        help="read CSV files instead of a table of their lines",
    )
    command = add(merge_book, "book", "lines", "files")
    command.add_argument(
        "--opening",
        metavar="LOANS",
        help="the loans to create the book from if there is none",
    )
    command.add_argument(
        "--buckets",
        type=int,
        help="the tasks that each merge into a new book will have",
    )
    command.add_argument(
        "--batches",
        type=int,
        default=BATCHES,
        help="commits to spread the deliveries over",
    )
    command.add_argument(
        "--no-compact",
        dest="compact",
        action="store_false",
        help="do not rewrite the whole book",
    )
    add(export, "loans", "output")

    evaluating = add(evaluate, "csv", "output")
    training_only = add(train, "loans", "model")
    for command in (
        evaluating,
        training_only,
        add(refresh, "book", "lines", "files", "models", "output"),
    ):
        command.add_argument(
            "--preset",
            choices=list(PRESETS),
            default="numeric",
            help="the forest to train",
        )
        command.add_argument(
            "--trees", type=int, help="the number of trees, in place of the preset's"
        )
        command.add_argument(
            "--depth", type=int, help="the depth of the trees, in place of the preset's"
        )
        command.add_argument(
            "--cutoff",
            type=float,
            help="the score above which default is predicted, in place of 0.5",
        )
    evaluating.add_argument(
        "--line-breaks",
        action="store_true",
        help="fields may hold line breaks: one task a file",
    )
    evaluating.add_argument(
        "--empty-text",
        action="store_true",
        help='read "" as empty text and not as missing',
    )
    training_only.add_argument(
        "--tune",
        action="store_true",
        help="choose trees, depth and cutoff for the best F1",
    )
    add(decide, "applications", "model", "output")
    add(explain, "applications", "model", "output")

    command = add(stream, "inbox", "output", names=list(STREAMS))
    command.add_argument("--model", help="the saved forest that makes the decisions")
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, a batch per interval like '1 minute'",
    )

    histograms = add(merge_histograms, "reports")
    counts = add(rank_counts, "counts")
    histograms.add_argument(
        "--width", type=int, default=5000, help="the width of the merged bands"
    )
    counts.add_argument("--key", default="industry", help="what the keys stand for")
    for command in (
        histograms,
        counts,
        add(query, "data_dir", names=list(QUERIES)),
        add(sql, "data_dir", "statement"),
    ):
        command.add_argument(
            "--output",
            help="publish all rows as Parquet instead of showing the first ones",
        )

    command = commands.add_parser(
        "list", help="List the named queries, or describe one."
    )
    command.add_argument("name", nargs="?", choices=list(QUERIES), metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or else in a new one, and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(_describe_query(args.name))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    try:
        args.job(spark or build_session(args.master, dict(args.conf or [])), args)
    except (OSError, ValueError, RuntimeError, PySparkException, Py4JError) as error:
        logger.error("%s failed: %s", args.command, error)
        return 1
    return 0
