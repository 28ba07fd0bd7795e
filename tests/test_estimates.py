"""Compare approximate aggregates with exact results on edge-case data and on inputs that exceed sketch capacity."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanloom.plans import estimates
from loanloom.schema import NUMERIC_FEATURES
from tests.rows import make_loan, odd_tables, prediction, write_tables


def _make_large_tables():
    rng = np.random.default_rng(11)
    size = 60_000
    user_ids = np.where(
        rng.random(size) < 1 / 3, 2**53 + 1, rng.integers(0, 40_000, size)
    )
    loan_values = zip(
        user_ids.tolist(), rng.lognormal(9, 1, size), rng.zipf(1.3, size) / 2
    )
    labels = rng.random(size) < 0.3
    # Scores differ only from the ninth decimal place on, so fixed-width bins would treat them as tied.
    scores = 0.5 + (rng.normal(size=size) + labels) * 1e-9
    return {
        "loans": [
            make_loan(n, user_id=user_id, total_loan=amount, title=title, region=n % 3)
            for n, (user_id, amount, title) in enumerate(loan_values)
        ],
        "loan_scores": [prediction(n, scores[n], int(labels[n])) for n in range(size)],
    }


@pytest.fixture(
    scope="module",
    params=[odd_tables, _make_large_tables, dict],
    ids=["odd", "many", "empty"],
)
def case(request, tmp_path_factory):
    tables = defaultdict(list, request.param())
    return write_tables(tmp_path_factory.mktemp("estimates"), **tables), tables


def _finite_values(rows, column):
    return [
        row[column]
        for row in rows
        if row[column] is not None and math.isfinite(row[column])
    ]


def test_approx_quantiles_are_input_values_within_rank_error_bound(spark, case):
    tables_dir, tables = case
    result = sorted(estimates.numeric_quantiles_approx(spark, tables_dir).collect())
    assert [row[:2] for row in result] == [
        (name, p) for name in sorted(NUMERIC_FEATURES) for p in estimates.PERCENTS
    ]
    values_by_column = {
        name: np.array(_finite_values(tables["loans"], name))
        for name in NUMERIC_FEATURES
    }
    for name, percentile, count, estimate in result:
        values = values_by_column[name]
        assert count == len(values) and (
            estimate in values if count else estimate is None
        )
        if count:
            assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_approx_distinct_borrowers_are_within_tolerance_at_each_rollup_level(
    spark, case
):
    tables_dir, tables = case
    users_by_group = defaultdict(list)
    for row in tables["loans"]:
        industry, region = row["industry"], row["region"]
        for group in [
            ("region", industry, region),
            ("industry", industry, None),
            ("total", None, None),
        ]:
            users_by_group[group].append(row["user_id"])
    result = estimates.distinct_borrowers_approx(spark, tables_dir).collect()
    assert Counter(row[:4] for row in result) == Counter(
        (*group, len(ids)) for group, ids in users_by_group.items()
    )
    assert all(
        row.borrowers
        == pytest.approx(len(set(users_by_group[row[:3]])), rel=0.05, abs=3)
        for row in result
    )


def test_approx_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, case
):
    tables_dir, tables = case
    loans = tables["loans"]
    exact_counts = Counter(
        (name, int(v))
        for name in estimates.CODE_COLUMNS
        for v in _finite_values(loans, name)
        if v == int(v)
    )
    approx_counts = {
        row[:2]: row.estimated_loans
        for row in estimates.frequent_values_approx(spark, tables_dir).collect()
    }
    assert {
        code for code, count in exact_counts.items() if count > len(loans) / 100
    } <= approx_counts.keys()
    assert all(
        exact_counts[code] >= len(loans) / 200 >= abs(estimate - exact_counts[code])
        for code, estimate in approx_counts.items()
    )


def test_approx_auc_is_within_tolerance(spark, case):
    tables_dir, tables = case
    scores_by_model = defaultdict(lambda: ([], []))
    for row in tables["loan_scores"]:
        score = [*(row["probability"] or []), None, None][1]
        if score is not None and 0 <= score <= 1 and row["is_default"] in (0, 1):
            scores_by_model[row["model_name"]][row["is_default"]].append(score)

    def expected_metrics(negatives, positives):
        u_statistic = (
            sum(
                np.searchsorted(sorted(negatives), positives, side).sum()
                for side in ("left", "right")
            )
            / 2
        )
        num_pairs = len(negatives) * len(positives)
        return (
            len(positives),
            len(negatives),
            pytest.approx(u_statistic / num_pairs, abs=0.002) if num_pairs else None,
        )

    result = {
        row.model_name: row[1:]
        for row in estimates.roc_auc_approx(spark, tables_dir).collect()
    }
    assert result == {
        model: expected_metrics(*scores_by_label)
        for model, scores_by_label in scores_by_model.items()
    }
