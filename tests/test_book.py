import re
from unittest.mock import Mock

import pytest

from loanloom.jobs import book as book_job
from loanloom.jobs.book import LoanBook
from loanloom.jobs.summary import read_summary
from loanloom.operators import keys
from loanloom.operators.records import parse_lines
from tests.compare import (
    assert_same_rows,
    with_read_counter,
    executed_plan,
    snapshot_files,
)
from tests.rows import (
    HEADER,
    make_delivery,
    make_df,
    make_line,
    make_file_entry,
    make_loan,
)

# File 3 arrives last but was exported first; files 1 and 2 tie on export time; file 9 is not in the file log.
FILES = [
    make_file_entry(1, exported=5, delivered=6),
    make_file_entry(2, exported=5, delivered=7),
    make_file_entry(3, exported=1, delivered=8),
]
LINES = [
    *make_delivery(
        1,
        HEADER,
        make_line(1, use=11),
        make_line(2, use=12),
        make_line(5, use=15),
        make_line(5, use=16),
    ),
    *make_delivery(2, make_line(2, use=22), make_line(1, use="many")),
    *make_delivery(3, make_line(1, use=31), make_line(3, use="")),
    *make_delivery(9, make_line(4, use=94)),
]
EXPECTED_MERGED_ROWS = [(1, 11, 1), (2, 22, 2), (3, None, 3), (4, 1, None), (5, 16, 1)]


@pytest.fixture
def book(spark, tmp_path):
    book = LoanBook(spark, str(tmp_path))
    book.create(
        make_df(spark, "loans", [make_loan(loan_id) for loan_id in (1, 2, 3, 4, 4)])
    )
    return book


def _merge(spark, book, files=FILES, lines=LINES, **options):
    book.merge(
        make_df(spark, "loan_lines", lines),
        make_df(spark, "loan_files", files),
        **options,
    )


def _contents(book):
    return book.read().select("loan_id", "use", "source_file_id").collect()


def test_merge_keeps_latest_export_and_is_idempotent(spark, book, tmp_path):
    _merge(spark, book)
    assert_same_rows(_contents(book), EXPECTED_MERGED_ROWS)
    assert book.rejected_lines().drop("line").collect() == [(2, 2, "value", "use")]
    assert book.unlisted_lines().collect() == [tuple(LINES[-1].values())]
    first_batch_summary = {
        "job": "merge_book",
        "valid_lines": 4,
        "header_lines": 1,
        "quarantined_lines": 0,
    }
    assert (
        read_summary(spark, str(tmp_path / "changes/00000001")) == first_batch_summary
    )

    files_before = snapshot_files(tmp_path / "changes") | snapshot_files(
        tmp_path / "snapshots"
    )
    _merge(spark, book)
    assert (
        snapshot_files(tmp_path / "changes") | snapshot_files(tmp_path / "snapshots")
        == files_before
    )


def test_merge_is_independent_of_delivery_order_and_join_strategy(
    spark, book, monkeypatch
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", 0)
    _merge(spark, book, FILES[1:], batches=1, compact=False)
    _merge(spark, book, batches=1, compact=False)
    assert_same_rows(_contents(book), EXPECTED_MERGED_ROWS)


def test_interrupted_merge_leaves_book_readable_and_resumes_on_restart(
    spark, book, tmp_path, monkeypatch
):
    def fail_on_second_batch(lines):
        if book.applied_files().count():
            raise InterruptedError
        return parse_lines(lines)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(book_job, "parse_lines", fail_on_second_batch)
        _merge(spark, book)
    assert_same_rows(
        _contents(book),
        [(1, 11, 1), (2, 12, 1), (3, 1, None), (4, 1, None), (5, 16, 1)],
    )

    restarted = LoanBook(spark, str(tmp_path))
    _merge(spark, restarted)
    assert_same_rows(_contents(restarted), EXPECTED_MERGED_ROWS)
    assert_same_rows(restarted.applied_files().collect(), [(1,), (2,), (3,)])


@pytest.mark.parametrize("resent_from", [0, 2], ids=["all of it", "the rest"])
def test_truncated_file_is_completed_on_redelivery(spark, book, resent_from):
    all_lines = make_delivery(
        1,
        make_line(1, use=11),
        make_line(2, use="many"),
        make_line(6, use=16),
        make_line(7, use=17),
        "junk",
    )
    _merge(
        spark,
        book,
        lines=[*all_lines[:2], all_lines[2] | {"line": all_lines[2]["line"][:30]}],
        batches=1,
    )
    _merge(spark, book, lines=all_lines[resent_from:], batches=1)
    assert_same_rows(
        _contents(book),
        [(1, 11, 1), (2, 1, None), (3, 1, None), (4, 1, None), (6, 16, 1), (7, 17, 1)],
    )
    assert_same_rows(
        book.rejected_lines().drop("line").collect(),
        [(1, 2, "value", "use"), (1, 5, "shape", None)],
    )


def test_bucketed_snapshot_is_not_shuffled(spark, book, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", 0)
    _merge(spark, book, batches=1, compact=False)
    plan_above_scan, plan_below_scan = re.split(
        r"FileScan parquet .*Bucketed: true", executed_plan(book.read())
    )
    assert "Exchange" not in plan_above_scan and "Exchange" in plan_below_scan

    _merge(spark, book)
    buckets = [
        re.search(r"_(\d+)\.c000", part.name)[1]
        for part in tmp_path.glob("snapshots/00000001/rows/part-*")
    ]
    assert len(buckets) == len(set(buckets)) > 1 and not [
        t for t in spark.catalog.listTables() if not t.isTemporary
    ]
    assert_same_rows(_contents(book), EXPECTED_MERGED_ROWS)


def test_merge_computes_digests_once_and_scans_lines_twice(spark, book, monkeypatch):
    _merge(spark, book, FILES[:1], batches=1, compact=False)
    digest_spy = Mock(wraps=book_job._contents)
    monkeypatch.setattr(book_job, "_contents", digest_spy)
    lines, rows_read = with_read_counter(make_df(spark, "loan_lines", LINES))
    book.merge(lines, make_df(spark, "loan_files", FILES), compact=False)
    assert (digest_spy.call_count, rows_read.value) == (1, 2 * len(LINES))
    assert_same_rows(_contents(book), EXPECTED_MERGED_ROWS)


def test_files_are_recorded_in_correct_commit_when_a_batch_is_empty(
    spark, book, tmp_path
):
    _merge(
        spark, book, lines=[row for row in LINES if row["file_id"] != 1], compact=False
    )
    for version, record in enumerate([(2, 2, 1, 2, 1), (3, 2, 1, 2, 2)], 1):
        assert spark.read.parquet(f"{tmp_path}/changes/{version:08d}/files").drop(
            "digest"
        ).collect() == [record]
    assert book.rejected_lines().drop("line").collect() == [(2, 2, "value", "use")]
    assert not list(tmp_path.rglob("_work*"))


def test_nulls_and_duplicates_in_lines_and_file_log_cause_no_data_loss(
    spark, book, tmp_path
):
    files = [
        make_file_entry(1, exported=5),
        make_file_entry(1, exported=5),
        make_file_entry(2, exported_at=None, delivered_at=None),
        make_file_entry(None),
    ]
    unlisted = [
        *make_delivery(None, make_line(4, use=94)),
        *make_delivery(9, None),
        *make_delivery(9, None),
    ]
    lines = [
        *make_delivery(1, make_line(1, use=11)) * 2,
        *make_delivery(2, make_line(1, use=21), make_line(2, use=22), None),
        *unlisted,
    ]
    _merge(spark, book, files, lines, compact=False)
    assert_same_rows(
        _contents(book), [(1, 11, 1), (2, 22, 2), (3, 1, None), (4, 1, None)]
    )
    assert book.rejected_lines().select("file_id", "line_no").collect() == [(2, 3)]
    assert_same_rows(
        book.unlisted_lines().collect(), [row.values() for row in unlisted]
    )
    assert (
        read_summary(spark, str(tmp_path / "unlisted/00000001"))["unlisted_lines"] == 3
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
@pytest.mark.parametrize(("files", "lines"), [(FILES, []), ([], LINES), ([], [])])
def test_empty_merge_commits_no_changes(
    spark, book, tmp_path, monkeypatch, files, lines, broadcast_bytes
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", broadcast_bytes)
    _merge(spark, book, files, lines)
    assert not (tmp_path / "changes").exists()
    assert book.unlisted_lines().count() == len(lines)
    assert spark.read.parquet(f"{tmp_path}/unlisted/00000001/lines").count() == len(
        lines
    )
    assert read_summary(spark, str(tmp_path / "unlisted/00000001"))[
        "unlisted_lines"
    ] == len(lines)


def test_merge_rejects_zero_batches(spark, book):
    with pytest.raises(ValueError, match="at least one batch"):
        _merge(spark, book, batches=0)


def test_merge_requires_existing_book(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        _merge(spark, LoanBook(spark, str(tmp_path)))
