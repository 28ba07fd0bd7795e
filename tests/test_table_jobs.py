from math import inf, nan

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from loanloom.jobs import handover, tables
from loanloom.jobs.summary import RowCountMismatchError, read_summary
from loanloom.operators.records import parse_lines
from loanloom.schema import ALL_FEATURES, LOAN_COLUMNS, NUMERIC_FEATURES
from loanloom.sources import csv, sequencefile
from loanloom.sources.tables import literal_table
from tests.compare import assert_same_rows, with_read_counter
from tests.rows import (
    HEADER,
    EDGE_CASE_TEXTS,
    make_delivery,
    make_df,
    make_line,
    make_loan,
)

# Synthetic input lines; the last two are deliberately malformed.
LINES = make_delivery(
    7, HEADER, make_line(1), make_line(1), make_line(2, interest="11%"), "cut off"
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_ingest_accounts_for_every_line(spark, out):
    valid_df = tables.ingest_lines(make_df(spark, "loan_lines", LINES), out)
    assert_same_rows(
        valid_df.collect(), [(7, line_no, *make_loan(1).values()) for line_no in (2, 3)]
    )
    quarantined_df = spark.read.parquet(f"{out}/status=quarantined").select(
        "file_id", "line_no", "bad_column", "line"
    )
    assert_same_rows(
        quarantined_df.collect(),
        [(7, 4, "interest", LINES[3]["line"]), (7, 5, None, "cut off")],
    )
    counts = {
        "input_lines": 5,
        "valid_lines": 2,
        "header_lines": 1,
        "quarantined_lines": 2,
    }
    assert read_summary(spark, out) == {"job": "ingest"} | counts


def test_ingest_publishes_nothing_on_row_count_mismatch(
    spark, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        tables, "parse_lines", lambda df: parse_lines(df).filter("line_no != 2")
    )
    with pytest.raises(RowCountMismatchError):
        tables.ingest_lines(make_df(spark, "loan_lines", LINES), out)
    assert not list(tmp_path.iterdir())


def test_export_round_trips_edge_case_values(spark, out, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\r\nb",
        "\r",
        '"',
        '""',
        "\\",
        '\\"',
        " ",
        "\t",
        "#",
        "industry",
        "﻿",
        "a\0",
    ]
    numbers = [nan, inf, -inf, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    rows = [make_loan(2**63 - 1, industry=text) for text in texts] + [
        make_loan(2, total_loan=number) for number in numbers
    ]
    actual = tables.export_csv(make_df(spark, "loans", rows), out).collect()
    expected = [(row | {"industry": row["industry"] or None}).values() for row in rows]
    assert sorted(repr(tuple(row)) for row in actual) == sorted(
        repr(tuple(row)) for row in expected
    )
    assert all(
        part_file.read_bytes().startswith(f"{HEADER}\n".encode())
        for part_file in tmp_path.glob("out/part-*")
    )
    with pytest.raises(FileExistsError):
        tables.export_csv(make_df(spark, "loans", rows), out)


def test_export_scans_input_once(spark, out):
    df, rows_read = with_read_counter(spark.range(10))
    assert tables.export_csv(df, out).count() == 10
    assert rows_read.value == read_summary(spark, out)["rows"] == 10


@pytest.mark.parametrize(("splits", "files"), [(1, 20), (4, 8)])
def test_export_uses_min_rows_per_file_only_with_few_partitions(
    spark, out, tmp_path, monkeypatch, splits, files
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(csv, "FEWEST_ROWS_PER_FILE", 2)
    monkeypatch.setattr(csv, "MOST_ROWS_PER_FILE", 5)
    assert tables.export_csv(spark.range(40, numPartitions=splits), out).count() == 40
    assert len(list(tmp_path.glob("out/part-*"))) == files


@pytest.mark.parametrize(
    "rows",
    [[], [make_loan(1), make_loan(1), make_loan(None), dict.fromkeys(LOAN_COLUMNS)]],
    ids=["none", "odd"],
)
def test_export_row_count_handles_duplicates_nulls_and_empty_input(spark, out, rows):
    assert_same_rows(
        tables.export_csv(make_df(spark, "loans", rows), out).collect(),
        [row.values() for row in rows],
    )
    assert read_summary(spark, out)["rows"] == len(rows)


def test_export_row_count_excludes_failed_task_attempts(spark, out):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    tables.export_csv(
        spark.range(30_000, numPartitions=2).mapInArrow(
            fail_first_attempt, "id bigint"
        ),
        out,
    )
    assert read_summary(spark, out)["rows"] == 30_000


def test_export_publishes_nothing_on_row_count_mismatch(
    spark, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        tables,
        "read_csv",
        lambda *args, **options: csv.read_csv(*args, **options).limit(1),
    )
    with pytest.raises(RowCountMismatchError):
        tables.export_csv(make_df(spark, "loans", [make_loan(1), make_loan(2)]), out)
    assert not list(tmp_path.iterdir())


def test_csv_is_read_by_position_or_with_inferred_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,rate,issued,grade\n1,2.5,2021-07-01,007\n")
    positional_df = csv.read_csv(spark, str(tmp_path))
    assert (
        positional_df.dtypes == [(f"_c{index}", "string") for index in range(4)]
        and positional_df.count() == 2
    )
    inferred_df = csv.read_csv_inferred(
        spark, str(tmp_path), keep_as_text=["issued", "grade"]
    )
    assert inferred_df.collect() == [(1, 2.5, "2021-07-01", "007")]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_csv_with_inferred_schema_is_split_into_partitions(
    spark, tmp_path, ending
):
    (tmp_path / "a.csv").write_bytes(
        ending.join(["name,id", *(f'"a, b",{n}' for n in range(20_000))]).encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    df = csv.read_csv_inferred(session, str(tmp_path))
    assert df.rdd.getNumPartitions() >= 4
    assert sorted(df.collect()) == [("a, b", n) for n in range(20_000)]


def test_csv_preserves_line_breaks_and_empty_strings_when_enabled(spark, out):
    rows = [(1, "two\nlines", 0.5), (2, "", None), (3, None, 1.5)]
    csv.write_csv_table(
        literal_table(spark, rows, "id int, name string, rate double"),
        out,
        empty_text=True,
    )
    assert (
        sorted(
            csv.read_csv_inferred(
                spark, out, line_breaks=True, empty_text=True
            ).collect()
        )
        == rows
    )


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("rate,id\n2,1\n")
    with pytest.raises(Exception, match="does not conform to the schema"):
        csv.read_csv(spark, str(tmp_path), "id int, rate int", header=True).collect()


def test_complete_loans_are_published_with_all_columns(spark, out):
    rows = [
        make_loan(1, industry=None),
        make_loan(1, industry=None),
        make_loan(2, f0=nan, use=None),
        make_loan(2, f0=nan, use=None),
    ]
    audit_df = tables.publish_complete_loans(
        make_df(spark, "loans", rows), NUMERIC_FEATURES, out
    )
    assert_same_rows(audit_df.collect(), [(1, 0, "", True), (2, 2, "use,f0", False)])
    stored_df = spark.read.parquet(f"{out}/loans")
    assert stored_df.columns == list(LOAN_COLUMNS) and stored_df.collect() == [
        tuple(rows[0].values())
    ]
    assert read_summary(spark, out)["dropped_loans"] == 1


def test_feature_vectors_are_stored_with_all_dimensions(spark, out):
    zero_feature_loan = make_loan(1, **dict.fromkeys(NUMERIC_FEATURES, 0))
    tables.publish_feature_vectors(
        make_df(spark, "loans", [zero_feature_loan]), ALL_FEATURES, out
    )
    (stored_row,) = spark.read.parquet(f"{out}/vectors").collect()
    assert stored_row.features.toArray().tolist() == [0.0] * 39


def test_sequence_files_support_64_bit_counts(spark, out, tmp_path):
    counts = [("农、林", 2**32 + 5), ("b", 2), ("b", 1), (None, 3), ("none", 0)]
    sequencefile.write_counts(
        literal_table(spark, counts, "k string, n bigint"), "k", "n", out
    )
    expected = [
        ("农、林", 1, 2**32 + 5, 1),
        ("b", 2, 3, 2),
        ("", 1, 3, 2),
        ("none", 1, 0, 4),
    ]
    assert_same_rows(
        handover.rank_partial_counts(spark, out, "industry").collect(), expected
    )
    file_bytes = next(tmp_path.glob("out/part-*")).read_bytes()
    assert b"hadoop.io.Text" in file_bytes and b"hadoop.io.LongWritable" in file_bytes


def test_sequence_files_with_32_bit_counts_still_load(spark, out, tmp_path):
    spark.sparkContext.parallelize([("a", 1), ("a", 2)], 1).saveAsSequenceFile(out)
    assert b"hadoop.io.IntWritable" in next(tmp_path.glob("out/part-*")).read_bytes()
    assert handover.rank_partial_counts(spark, out, "industry").collect() == [
        ("a", 2, 3, 1)
    ]


def test_empty_counts_produce_empty_ranking(spark, out):
    sequencefile.write_counts(
        spark.range(0).withColumn("k", F.lit("a")), "k", "id", out
    )
    assert handover.rank_partial_counts(spark, out, "industry").collect() == []


def test_published_histograms_merge_into_wider_bands(spark, tmp_path):
    (tmp_path / "north.txt").write_text(
        "([4000,5000),1)\n([10000,11000),2)\n(other,4)\n"
    )
    (tmp_path / "south.txt").write_text("([0,1000),8)\n([5000,6000),16)\n\n")
    merged_df = handover.merge_published_histograms(spark, str(tmp_path), 5000).drop(
        "band_lo"
    )
    expected = [
        ("[0,5000)", 2, 9, 1),
        ("[5000,10000)", 1, 16, 2),
        ("[10000,15000)", 1, 2, 3),
        ("other", 1, 4, 4),
    ]
    assert_same_rows(merged_df.collect(), expected)


@pytest.mark.parametrize("text", ["([4000,6000),1)", "([0,1000),many)", "(small,1)"])
def test_histogram_merge_rejects_malformed_or_misaligned_buckets(spark, tmp_path, text):
    (tmp_path / "report.txt").write_text(text)
    with pytest.raises(Exception, match="cannot merge the report line"):
        handover.merge_published_histograms(spark, str(tmp_path), 5000).collect()
