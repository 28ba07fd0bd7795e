"""Tests for the published report files. The input is synthetic and includes deliberately malformed lines."""

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from loanloom.jobs import reports
from loanloom.jobs.summary import read_summary
from loanloom.sources.text import read_lines, write_lines
from tests.compare import assert_same_rows, snapshot_files, list_scratch_folders
from tests.rows import HEADER, make_delivery, make_df, make_line

RECORDS = [
    make_line(
        1,
        total_loan=2500,
        work_year="10+ years",
        employer_type="state",
        censor_status=2,
    ),
    make_line(
        2,
        total_loan=10000,
        work_year="6 years",
        employer_type='"firm, listed"',
        censor_status="",
    ),
    make_line(3, total_loan="N/A", industry="", employer_type="state"),
    *[make_line(4, total_loan=2999.99, industry="农、林", employer_type="state")] * 3,
]
SKIPPED_LINES = ["﻿" + HEADER, "", make_line(5)[:60], "END OF FILE"]


@pytest.fixture
def text(tmp_path):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    (input_dir / "unix.csv").write_bytes(
        "\n".join(SKIPPED_LINES + RECORDS[:2]).encode()
    )
    (input_dir / "windows.csv").write_bytes(
        "".join(f"{record}\r\n" for record in RECORDS[2:]).encode()
    )
    return str(input_dir)


@pytest.fixture
def publish(spark, text, tmp_path):
    def run(report, **options):
        reports.publish_report(spark, report, text, str(tmp_path / "out"), **options)
        summary = read_summary(spark, str(tmp_path / "out"))
        assert (summary["records"], summary["skipped_lines"]) == (
            len(RECORDS),
            len(SKIPPED_LINES),
        )
        assert sorted(path.name for path in tmp_path.iterdir()) == ["input", "out"]
        assert not list(tmp_path.rglob("_work*")) and not list_scratch_folders(spark)
        return tmp_path / "out"

    return run


def _read_output_lines(output_dir, pattern):
    return [
        line
        for path in sorted(output_dir.glob(pattern))
        for line in path.read_text("utf-8").splitlines()
    ]


def test_industry_ranking_is_written_in_both_column_orders(publish):
    output_dir = publish(reports.INDUSTRY_RANKING)
    assert _read_output_lines(output_dir, "counts.tsv") == [
        "3\t农、林",
        "2\tmining",
        "1\t",
    ]
    assert _read_output_lines(output_dir, "report.txt") == [
        "农、林 3",
        "mining 2",
        " 1",
    ]


def test_histogram_is_in_numeric_order_with_other_last(publish):
    expected = ["([2000,3000),4)", "([10000,11000),1)", "(other,1)"]
    assert (
        _read_output_lines(publish(reports.AMOUNT_HISTOGRAM), "report.txt") == expected
    )


def test_employer_shares_are_written_as_32_bit_floats(publish):
    expected = ['"firm, listed",0.16666667', "state,0.8333333"]
    assert (
        sorted(_read_output_lines(publish(reports.EMPLOYER_SHARE), "shares.csv"))
        == expected
    )


def test_tenure_status_shares_include_null_status(publish):
    assert sorted(
        _read_output_lines(publish(reports.TENURE_STATUS_SHARE), "shares.csv")
    ) == [",0.5", "2,0.5"]


@pytest.mark.parametrize("one_file", [False, True])
def test_interest_report_writes_single_file_only_when_requested(publish, one_file):
    output_dir = publish(reports.INTEREST_DUE, one_file=one_file)
    assert sorted(_read_output_lines(output_dir, "*.csv")) == [
        "1,13346.0",
        "2,5846.0",
        "3,",
        *["4,12846.01"] * 3,
    ]
    assert len(list(output_dir.glob("*.csv"))) == (1 if one_file else 2)


def test_long_tenure_report_writes_numeric_years(publish):
    assert sorted(_read_output_lines(publish(reports.LONG_TENURE), "*.csv")) == [
        "1,2,10",
        "2,,6",
    ]


def test_task_retries_do_not_change_rows_or_counts(publish):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    def build(records_df):
        return reports.LONG_TENURE.build(records_df).mapInArrow(
            fail_first_attempt, reports.LONG_TENURE.schema
        )

    assert sorted(
        _read_output_lines(publish(replace(reports.LONG_TENURE, build=build)), "*.csv")
    ) == ["1,2,10", "2,,6"]


def test_report_round_trips_special_characters_in_user_id(spark, tmp_path):
    user_ids = ["\ufeff1", " 2 ", "a\rb", '"', ",", "\\", "#", "\0", "\uffff", ""]
    for index, user_id in enumerate(user_ids):
        (tmp_path / f"{index}.csv").write_bytes(
            make_line(user_id='"' + user_id.replace('"', '""') + '"').encode()
        )
    report_df = reports.publish_report(
        spark, reports.INTEREST_DUE, f"{tmp_path}/*.csv", str(tmp_path / "out")
    )
    assert_same_rows(
        report_df.collect(), [(user_id or None, 3846.0) for user_id in user_ids]
    )


@pytest.mark.parametrize("report", reports.REPORTS, ids=lambda report: report.name)
def test_existing_directory_is_not_overwritten(spark, text, tmp_path, report):
    before = snapshot_files(tmp_path)
    with pytest.raises(FileExistsError):
        reports.publish_report(spark, report, text, text)
    assert snapshot_files(tmp_path) == before


def _make_failing_report(report):
    return replace(
        report, build=lambda df: df.select(F.raise_error("user_id").cast("string"))
    )


def test_failed_report_leaves_no_partial_output(spark, text, tmp_path):
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        reports.publish_report(
            spark,
            _make_failing_report(reports.INTEREST_DUE),
            text,
            str(tmp_path / "out"),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["input"]


def test_portfolio_run_resumes_after_failure(spark, text, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="USER_RAISED_EXCEPTION"
    ):
        patch.setattr(
            reports,
            "PORTFOLIO",
            (*reports.PORTFOLIO[:2], _make_failing_report(reports.INTEREST_DUE)),
        )
        reports.publish_portfolio(spark, text, str(output_dir))
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "amount_histogram_job",
        "employer_share_job",
    ]
    published_files = snapshot_files(output_dir)

    result_df = reports.publish_portfolio(spark, text, str(output_dir))
    assert_same_rows(
        result_df.collect(),
        [(report.name, 6, n) for report, n in zip(reports.PORTFOLIO, [3, 2, 6, 2])],
    )
    assert published_files.items() < snapshot_files(output_dir).items()

    with pytest.raises(FileExistsError, match="another input"):
        reports.publish_portfolio(spark, f"{text}/unix.csv", str(output_dir))


@pytest.mark.parametrize("name", ["arrived.csv", "unix.csv"])
def test_portfolio_run_does_not_resume_if_input_changed(
    spark, text, tmp_path, monkeypatch, name
):
    with monkeypatch.context() as patch:
        patch.setattr(reports, "PORTFOLIO", reports.PORTFOLIO[:1])
        reports.publish_portfolio(spark, text, str(tmp_path / "out"))
    (tmp_path / "input" / name).write_text(make_line(9))
    with pytest.raises(FileExistsError, match="another input"):
        reports.publish_portfolio(spark, text, str(tmp_path / "out"))


def test_text_rule_report_trims_values_and_distinguishes_empty_from_null(
    spark, tmp_path
):
    tenures = ["8 years", "n/a", "<1 year", "10+ years", "< 1 year", "5 years", ""]
    lines = [
        make_line(n, user_id=f" {n}\t", work_year=tenure, censor_status=" " * n)
        for n, tenure in enumerate(tenures)
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    report_df = reports.publish_report(
        spark, reports.LONG_TENURE_TEXT_RULE, f"{tmp_path}/in.csv", f"{tmp_path}/out"
    )
    assert sorted(report_df.collect()) == [
        ("0", None, "8"),
        ("1", "", ""),
        ("2", "", "<1"),
    ]
    assert _read_output_lines(tmp_path / "out", "*.csv") == [
        "0,,8",
        '1,"",""',
        '2,"",<1',
    ]


def test_lines_round_trip_through_text_files(spark, tmp_path):
    lines = ["plain", "", "inner\rreturn", "final return\r", "\r"]
    write_lines(
        make_df(spark, "loan_lines", make_delivery(1, *lines)), str(tmp_path / "text")
    )
    assert_same_rows(
        read_lines(spark, str(tmp_path / "text")).collect(), [(line,) for line in lines]
    )
