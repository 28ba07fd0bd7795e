import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from loanloom.operators.categories import HEAD_BYTES, CategoryIndex
from loanloom.operators.features import (
    SEED,
    impute_with_means,
    assign_fold,
    assign_split,
)
from loanloom.operators.profiling import compute_correlations
from loanloom.plans import features
from loanloom.sources.tables import literal_table, read_table
from tests.compare import assert_same_rows
from tests.rows import EDGE_CASE_TEXTS, make_loan, odd_tables, write_tables


def _make_text_df(spark, values):
    return literal_table(spark, enumerate(values), "loan_id bigint, x string")


@pytest.mark.parametrize(
    "head_bytes",
    [HEAD_BYTES, 200, 0],
    ids=["all in the head", "head and tail", "all joined"],
)
def test_saved_category_index_orders_by_frequency_then_bytes(
    spark, tmp_path, head_bytes
):
    values = EDGE_CASE_TEXTS + random.Random(1).choices([None, "x", "y", "z\n"], k=40)
    counts = Counter(value for value in values if value is not None)
    ranked = sorted(counts, key=lambda value: (-counts[value], value.encode()))
    CategoryIndex.fit(_make_text_df(spark, values), ["x"], str(tmp_path / "index"))

    test_values = [*values, "unseen", "__unknown"]
    encoded = CategoryIndex.load(spark, str(tmp_path / "index"), head_bytes).encode(
        _make_text_df(spark, test_values), ["x"]
    )
    expected = [
        (n, value, ranked.index(value) if value in counts else len(ranked))
        for n, value in enumerate(test_values)
    ]
    assert_same_rows(encoded.collect(), expected)


def test_category_index_matches_string_indexer(spark, small_dir):
    loans = read_table(spark, small_dir, "loans").select(
        "loan_id", "earlies_credit_mon"
    )
    indexer = StringIndexer(
        inputCol="earlies_credit_mon", outputCol="expected", handleInvalid="keep"
    ).fit(loans)
    encoded = indexer.transform(
        CategoryIndex.fit(loans, ["earlies_credit_mon"]).encode(
            loans, ["earlies_credit_mon"]
        )
    )
    assert encoded.filter("earlies_credit_mon2 != expected").isEmpty()


def _expected_split(loan_id):
    digest = 42
    for value in (SEED, loan_id):
        digest = xxhash.xxh64_intdigest(
            value.to_bytes(8, "little", signed=True), seed=digest
        )
    return "train" if digest < 0.75 * 2**64 else "test"


def test_split_assignment_depends_only_on_loan_id(spark, odd_dir):
    rows = odd_tables()["loans"]
    loans = {
        (
            row["loan_id"],
            row["user_id"],
            row["is_default"],
            _expected_split(row["loan_id"]),
        )
        for row in rows
    }
    assert_same_rows(features.train_test_split(spark, odd_dir).collect(), loans)

    label_split_counts = Counter(row[2:] for row in loans)
    split_sizes = Counter(row[3] for row in loans)
    counts = [
        (label, label_split_counts[label, "train"], label_split_counts[label, "test"])
        for label in (0, 1)
    ]
    expected_balance = [
        (
            label,
            train + test,
            train,
            test,
            train / split_sizes["train"],
            test / split_sizes["test"],
        )
        for label, train, test in counts
    ]
    assert_same_rows(
        features.split_label_balance(spark, odd_dir).collect(), expected_balance
    )


def test_borrower_overlap_groups_test_loans_by_training_membership(spark, odd_dir):
    loans = {
        row["loan_id"]: (row["user_id"], row["is_default"])
        for row in odd_tables()["loans"]
    }
    train_user_ids = {
        user_id
        for loan_id, (user_id, _) in loans.items()
        if _expected_split(loan_id) == "train"
    }
    test_rows = [
        row for loan_id, row in loans.items() if _expected_split(loan_id) == "test"
    ]
    expected = []
    for in_training in (False, True):
        user_ids, labels = zip(
            *(row for row in test_rows if (row[0] in train_user_ids) == in_training)
        )
        expected.append(
            (in_training, len(set(user_ids)), len(user_ids), sum(labels) / len(labels))
        )
    assert_same_rows(
        features.split_borrower_overlap(spark, odd_dir).collect(), expected
    )


def test_label_share_is_null_for_empty_split(spark, tmp_path):
    train_loans = [
        make_loan(loan_id)
        for loan_id in range(9)
        if _expected_split(loan_id) == "train"
    ]
    (row,) = features.split_label_balance(
        spark, write_tables(tmp_path, loans=train_loans)
    ).collect()
    assert (row.test_loans, row.train_share, row.test_share) == (0, 1.0, None)


@pytest.mark.parametrize("step", [1, 4, 1000, 2**32])
def test_split_and_fold_proportions_hold_across_id_ranges(spark, step):
    ids = spark.range(100_000).withColumn("loan_id", F.col("id") * step)
    count_exprs = [
        F.count_if(assign_split() == "train"),
        F.count_if(assign_fold(3) == 0),
    ]
    for _, train_count, first_fold_count in (
        ids.groupBy(F.floor(F.col("id") / 10_000)).agg(*count_exprs).collect()
    ):
        assert abs(train_count - 7500) < 220 and abs(first_fold_count - 3333) < 240


def test_imputation_leaves_all_missing_feature_null(spark):
    df = literal_table(
        spark, [(1.0, None), (math.inf, math.nan), (2.0, None)], "a double, b double"
    )
    imputed = impute_with_means(df, ["a", "b"])
    assert_same_rows(
        imputed.collect(), [(1.0, None, 1), (1.5, None, 2), (2.0, None, 1)]
    )


def test_correlations_distinguish_low_variance_from_zero_variance(spark):
    rows = [(1e12 + n, -n * 1e-9, 0.1) for n in range(1000)]
    df = literal_table(spark, rows, "far double, tiny double, fixed double")
    result = {
        row[:2]: row.correlation
        for row in compute_correlations(df, df.columns).collect()
    }
    assert result == {
        ("far", "tiny"): pytest.approx(-1),
        ("far", "fixed"): None,
        ("tiny", "fixed"): None,
    }
