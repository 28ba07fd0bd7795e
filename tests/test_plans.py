"""Tests for physical plan properties that determine whether queries scale to large tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanloom.operators import keys, metrics
from loanloom.operators.ordering import range_slice_id, with_row_number
from loanloom.plans.catalog import QUERIES
from loanloom.sources import storage
from loanloom.sources.tables import read_table
from tests.compare import executed_plan

# Queries that reuse an aggregation, mapped to the only columns each scan may read.
EXPECTED_SCAN_COLUMNS = {
    "employer_share_by_industry": ["employer_type,industry"],
    "default_rate_by_category": [
        "class,sub_class,work_type,employer_type,industry,work_year,is_default"
    ],
    "default_rate_by_tenure_status": ["work_year,censor_status,is_default"],
    "category_rankings": [
        "class,sub_class,work_type,employer_type,industry,work_year,issue_date,earlies_credit_mon"
    ],
    "split_label_balance": ["loan_id,is_default"],
    "threshold_curve": ["model_name,probability,is_default"],
    "model_disagreement": ["loan_id,model_name,probability,is_default"],
    "borrower_watchlist": [
        "loan_id,model_name,probability",
        "loan_id,user_id,total_loan",
    ],
}


@pytest.mark.parametrize("name", EXPECTED_SCAN_COLUMNS)
def test_tables_are_scanned_once_with_column_pruning(spark, small_dir, name):
    plan = executed_plan(QUERIES[name](spark, small_dir))
    assert (
        sorted(re.findall(r"FileScan parquet \[(.*?)\]", plan))
        == EXPECTED_SCAN_COLUMNS[name]
    )
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_deciles_use_materialized_scores_without_rescanning_source(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(metrics, "materialize", executed_plan)
    plan = QUERIES["score_decile_report"](spark, small_dir)
    assert "probability" not in plan and "windowspecdefinition(_slice" in plan


def test_top_borrowers_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = executed_plan(QUERIES["top_borrowers_by_region"](spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(region, \d+\).*\n.*WindowGroupLimit .*Partial",
        plan,
    )


@pytest.mark.parametrize("columns", [(), ("user_id",)], ids=["wide", "narrow"])
def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, small_dir, columns
):
    plan = executed_plan(
        keys.deduplicate_loans(read_table(spark, small_dir, "loans"), *columns)
    )
    assert re.search(
        r"Exchange hashpartitioning\(loan_id, \d+\).*\n.*partial_first", plan
    )


def test_lexicographic_tenure_filter_is_pushed_down(spark, small_dir):
    plan = executed_plan(QUERIES["long_tenure_text_rule"](spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(work_year,5 years\)", plan)


def test_lookup_above_broadcast_threshold_uses_salted_sort_merge_join(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", 10)
    lines, files = (
        read_table(spark, small_dir, name) for name in ("loan_lines", "loan_files")
    )
    assert "SortMergeJoin [file_id, _salt]" in executed_plan(
        keys.join_lookup(lines, files, "file_id", "line_no")
    )


@pytest.mark.parametrize(
    "name",
    ["score_decile_report", "feature_auc_screening", "industry_recount_after_recopy"],
)
def test_intermediate_data_is_removed_from_scratch_space(
    spark, small_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(storage, "scratch_root", lambda _: str(tmp_path))
    row_count = QUERIES[name](spark, small_dir).count()
    assert (
        sum(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.rglob("*.parquet")
        )
        <= row_count
    )


def test_long_strings_are_numbered_in_order_with_truncated_range_boundaries(spark):
    df = spark.range(300).selectExpr(
        "id", "concat(id % 3, repeat('x', 5000), lpad(id, 3, '0')) AS text"
    )
    assert len(str(range_slice_id(df, [F.col("text")]))) < 5000
    ordered_rows = (
        with_row_number(df, "place", [F.col("text")])
        .orderBy("place")
        .select("id")
        .collect()
    )
    assert [row.id for row in ordered_rows] == sorted(
        range(300), key=lambda n: (n % 3, n)
    )
