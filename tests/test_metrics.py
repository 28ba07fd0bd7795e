import itertools
import random

import pytest
from pyspark.sql import functions as F

from loanloom.operators import metrics
from loanloom.operators.ordering import with_running_totals, range_slice_id
from loanloom.sources.tables import literal_table
from tests.compare import assert_same_rows, pairwise_auc

WORKED_EXAMPLE = [
    (1, 0.9),
    (1, 0.7),
    (0, 0.7),
    (1, 0.5),
    (0, 0.4),
    (1, 0.3),
    (0, 0.2),
    (0, 0.1),
]


def _make_scored_df(spark, rows):
    return literal_table(spark, rows, "is_default int, score double")


def test_metrics_match_worked_example(spark):
    counts = {"positives": 4, "negatives": 4, "tp": 2, "fp": 1, "fn": 2, "tn": 3}
    ratios = {
        "precision_score": 2 / 3,
        "recall_score": 1 / 2,
        "f1_score": 4 / 7,
        "accuracy_score": 5 / 8,
    }
    assert metrics.evaluate(
        _make_scored_df(spark, WORKED_EXAMPLE)
    ).first().asDict() == counts | ratios | {"auc": 0.78125}


def test_undefined_ratios_are_zero_and_undefined_auc_is_null(spark):
    result = metrics.evaluate(_make_scored_df(spark, [(0, 0.1)])).first()
    assert (
        result.precision_score,
        result.recall_score,
        result.f1_score,
        result.auc,
    ) == (0, 0, 0, None)


def test_auc_matches_pairwise_definition_and_mllib_evaluator(spark):
    rng = random.Random(5)
    rows = [
        (n % 3 // 2, rng.choice([0.5, 0.0, 1e-300 * n, rng.random() + n % 3]))
        for n in range(3000)
    ]
    scored_df = _make_scored_df(spark, rows)
    expected = pytest.approx(pairwise_auc(*zip(*rows)), abs=1e-12)
    assert metrics.evaluate(scored_df).first().auc == expected
    assert metrics.compute_mllib_auc(scored_df) == expected


def test_zero_and_negative_zero_scores_are_tied(spark):
    scored_df = _make_scored_df(spark, [(1, 0.0), (0, -0.0)])
    assert metrics.evaluate(scored_df).first().auc == 0.5
    assert metrics.compute_curve_points(scored_df).select(
        "threshold", "tp", "fp"
    ).collect() == [(0.0, 1, 1)]


def test_best_f1_breaks_ties_by_highest_threshold(spark):
    result = metrics.find_best_f1(
        _make_scored_df(spark, [(1, 0.4), (0, 0.3), (0, 0.2), (1, 0.1)])
    ).first()
    assert (result.threshold, result.f1_score, result.f1_at_half) == (0.4, 2 / 3, 0)


def test_running_totals_match_cumulative_sum(spark):
    rng = random.Random(2)
    groups = {
        name: sorted((rng.randrange(4), f"{n}", rng.randrange(9)) for n in range(700))
        for name in (None, "b")
    }
    rows = [(name, *row) for name, group in groups.items() for row in group]
    df = literal_table(
        spark,
        rng.sample(rows, len(rows)),
        "g string, major int, minor string, x bigint",
    )
    expected = [
        (name, *row, running_total, sum(x for *_, x in group))
        for name, group in groups.items()
        for row, running_total in zip(group, itertools.accumulate(x for *_, x in group))
    ]
    assert_same_rows(
        with_running_totals(
            df, ["g"], [F.col("major"), F.col("minor")], ["x"]
        ).collect(),
        expected,
    )


def test_range_slices_stay_small_with_skewed_scores(spark):
    skewed_df = spark.range(100_000).select(
        (0.5 + F.pow("id", 2) * 1e-15).alias("score")
    )
    slice_sizes = skewed_df.groupBy(range_slice_id(skewed_df, [F.col("score")])).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 12_500
