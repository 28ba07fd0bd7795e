"""Tests for deduplication that avoids shuffling rows with unique keys."""

from math import inf, nan

import pytest

from loanloom.operators import keys
from loanloom.plans import features
from loanloom.schema import LABEL
from tests.compare import assert_same_rows, executed_plan, count_shuffled_rows
from tests.rows import make_df, make_loan, write_tables

DUPLICATE_CASES = {
    "empty": [],
    "no copies": [make_loan(n) for n in (None, *range(20))],
    "all twice": [make_loan(n) for n in range(20)] * 2,
    "null and extreme ids": [
        make_loan(n, f0=None) for n in (None, -(2**63), 2**63 - 1) * 2
    ]
    + [make_loan(n) for n in range(20)],
    "a hot id": [make_loan(-1, f0=nan, f1=inf, industry=None)] * 300
    + [make_loan(n) for n in range(300)],
}


@pytest.mark.parametrize("words", [1, 1024])
@pytest.mark.parametrize("case", DUPLICATE_CASES)
def test_deduplicates_loans_regardless_of_filter_size(spark, monkeypatch, case, words):
    monkeypatch.setattr(keys, "FILTER_WORDS", words)
    result = keys.deduplicate_loans(
        make_df(spark, "loans", DUPLICATE_CASES[case]), few_repeated=True
    )
    assert_same_rows(
        result.collect(),
        {row["loan_id"]: row.values() for row in DUPLICATE_CASES[case]}.values(),
    )


@pytest.mark.parametrize(
    ("repeated", "most", "filtered"),
    [(10, 10, True), (11, 10, False), (51, 1000, False)],
)
def test_filter_is_skipped_when_too_many_keys_are_duplicated(
    spark, monkeypatch, repeated, most, filtered
):
    monkeypatch.setattr(keys, "MOST_FILTERED_KEYS", most)
    df = spark.range(100 + repeated).selectExpr("id % 100 AS k", "id % 100 * 2 AS v")
    result = keys.deduplicate(df, ["k"], few_repeated=True)
    assert ("Broadcast" in executed_plan(result)) == filtered
    assert_same_rows(result.collect(), [(k, 2 * k) for k in range(100)])


def test_screening_shuffles_only_duplicated_loans(spark, tmp_path, monkeypatch):
    tables_dir = write_tables(
        tmp_path, loans=[make_loan(n % 1000) for n in range(1010)]
    )
    monkeypatch.setattr(features, "screen_features", lambda loans, _: loans)
    loans = features.feature_auc_screening(spark, tables_dir)
    assert (loans.count(), count_shuffled_rows(loans)) == (1000, 10)


def test_screening_counts_duplicate_and_null_ids_once(spark, tmp_path):
    defaulted = [make_loan(None, f0=3.0, **{LABEL: 1})] * 2 + [
        make_loan(1, f0=1.0, **{LABEL: 1})
    ]
    repaid = [make_loan(2, f0=1.0)] * 3 + [
        make_loan(3, f0=2.0),
        make_loan(4, f0=nan),
        make_loan(5, f0=None),
    ]
    result = features.feature_auc_screening(
        spark, write_tables(tmp_path, loans=defaulted + repaid)
    )
    assert result.filter("feature = 'f0'").collect() == [("f0", 4, 2, 0.625)]
