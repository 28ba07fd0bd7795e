import subprocess
import sys

import pytest

from loanloom.cli import main
from loanloom.jobs.book import LoanBook
from loanloom.models.forest import ForestSpec, load_spec
from loanloom.plans.catalog import QUERIES
from loanloom.schema import CORE_FEATURES
from tests.rows import (
    HEADER,
    make_delivery,
    make_line,
    make_file_entry,
    make_loan,
    make_submission,
    write_parquet_file,
    write_tables,
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_missing_input_path_exits_with_usage_message(pytestconfig):
    command = [sys.executable, "-m", "loanloom", "portfolio"]
    result = subprocess.run(
        command, capture_output=True, text=True, cwd=pytestconfig.rootpath, timeout=120
    )
    assert result.returncode == 2 and result.stderr.startswith(
        "usage: loanloom portfolio"
    )


def test_lists_all_queries_with_descriptions(run, capsys):
    assert run("list") == 0
    assert list(
        dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    ) == list(QUERIES)
    assert (
        run("list", "roc_auc_exact") == 0
        and "ties counting half" in capsys.readouterr().out
    )


def test_report_is_published_once_and_failures_exit_with_code_1(run, tmp_path, capsys):
    (tmp_path / "in.csv").write_text(make_line(total_loan=7000))
    assert (
        run("report", "amount-histogram", tmp_path / "absent.csv", tmp_path / "out")
        == 1
    )
    assert run("report", "amount-histogram", tmp_path / "in.csv", tmp_path / "out") == 0
    assert run("report", "amount-histogram", tmp_path / "in.csv", tmp_path / "out") == 1
    assert run("merge-histograms", tmp_path / "*" / "report.txt") == 0
    assert "[5000,10000)" in capsys.readouterr().out


def test_query_and_sql_commands_run_on_table_directory(spark, run, tmp_path, capsys):
    tables_dir = write_tables(tmp_path, loans=[make_loan(1), make_loan(2)])
    assert run("query", "table_shape", tables_dir, "--output", tmp_path / "shape") == 0
    assert spark.read.parquet(f"{tables_dir}/shape").first().row_count == 2
    assert run("sql", tables_dir, "SELECT sum(total_loan) FROM loans") == 0
    assert "24000.0" in capsys.readouterr().out
    assert run("sql", tables_dir, "SELECT 1 / (loan_id - 1) FROM loans") == 1


def test_deliveries_are_ingested_and_merged(spark, run, tmp_path):
    write_tables(
        tmp_path,
        loans=[make_loan(1)],
        loan_lines=make_delivery(4, make_line(2)),
        loan_files=[make_file_entry(4)],
    )
    lines_path, files_path, loans_path = (
        tmp_path / f"{name}.parquet" for name in ("loan_lines", "loan_files", "loans")
    )
    assert run("ingest", lines_path, tmp_path / "typed") == 0
    assert (
        run(
            "merge-book",
            tmp_path / "book",
            lines_path,
            files_path,
            "--opening",
            loans_path,
            "--batches",
            1,
        )
        == 0
    )
    assert LoanBook(spark, str(tmp_path / "book")).read().count() == 2


def test_csv_ingest_records_source_file_path(spark, run, tmp_path):
    (tmp_path / "in.csv").write_text(f"{HEADER}\n{make_line(8)}\n")
    assert run("ingest", "--text", tmp_path / "in.csv", tmp_path / "typed") == 0
    (row,) = spark.read.parquet(f"{tmp_path}/typed/status=valid").collect()
    assert row.loan_id == 8 and row.file_path.endswith("/in.csv")


def test_model_workflow_from_evaluation_to_streaming_decisions(
    spark, run, tmp_path, capsys
):
    write_tables(tmp_path, loans=[make_loan(n, is_default=1) for n in range(40)])
    loans_path = tmp_path / "loans.parquet"
    model_dir = tmp_path / "model"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_parquet_file(
        "loan_applications", [make_submission(1, 1)], input_dir / "first.parquet"
    )

    assert run("export", loans_path, tmp_path / "csv") == 0
    assert (
        run("evaluate", tmp_path / "csv", tmp_path / "evaluation", "--preset", "trial")
        == 0
    )
    assert (
        run("train", loans_path, model_dir, "--tune", "--trees", 5)
        == run("train", loans_path, model_dir, "--cutoff", 2)
        == 1
    )
    assert (
        run("train", loans_path, model_dir, "--trees", 5, "--depth", 2, "--cutoff", 0.3)
        == 0
    )
    assert load_spec(spark, str(model_dir)) == ForestSpec(
        CORE_FEATURES, trees=5, depth=2, cutoff=0.3
    )
    assert run("decide", input_dir, model_dir, tmp_path / "decided") == 0
    assert spark.read.parquet(str(tmp_path / "decided")).first().decision == "decline"
    assert run("stream", "decisions", input_dir, tmp_path / "live") == 1
    assert (
        run("stream", "decisions", input_dir, tmp_path / "live", "--model", model_dir)
        == 0
    )
    assert "decline" in capsys.readouterr().out
