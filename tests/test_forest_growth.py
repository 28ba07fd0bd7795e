"""Tests for split selection and training cost of random forests, using synthetic loans."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from loanloom.functions.scores import vector_element
from loanloom.models import forest
from loanloom.models.experiments import cross_validate, eliminate_features
from loanloom.models.forest import Forest, ForestSpec
from loanloom.models.trees import Bins
from loanloom.operators.features import assemble_features
from loanloom.plans.catalog import QUERIES
from loanloom.schema import CORE_FEATURES
from tests.rows import (
    make_delivery,
    make_df,
    make_line,
    make_file_entry,
    make_loan,
    make_submission,
    write_tables,
)

SPEC = ForestSpec(("f0", "f1", "f2"), trees=6, depth=4)


def _make_loans(num_loans=600):
    """Generate loans whose default risk rises with `f0` and `f1`. Cardinality is low enough for one bin per value."""
    rng = random.Random(3)
    values = [[float(rng.randrange(10)) for _ in range(3)] for _ in range(num_loans)]
    return [
        make_loan(n, f0=a, f1=b, f2=c, is_default=int(rng.random() < a * b / 70))
        for n, (a, b, c) in enumerate(values)
    ]


def _collect_scores(model, loans):
    return [row.score for row in model.score(loans).select("score").collect()]


@pytest.fixture
def grown(monkeypatch):
    """Record the tree count and depth of each `grow_trees` call."""
    calls, original_grow_trees = [], forest.grow_trees

    def grow_trees_spy(blocks, bins, num_trees, depth, *args):
        calls.append((num_trees, depth))
        return original_grow_trees(blocks, bins, num_trees, depth, *args)

    monkeypatch.setattr(forest, "grow_trees", grow_trees_spy)
    return calls


@pytest.fixture
def scored(monkeypatch):
    """Record the input row count of each `Forest.score` call."""
    row_counts, original_score = [], Forest.score

    def score_spy(self, loans, *args, **kwargs):
        row_counts.append(loans.count())
        return original_score(self, loans, *args, **kwargs)

    monkeypatch.setattr(Forest, "score", score_spy)
    return row_counts


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write a loan book, delivery and submission where every core feature equals the label, so one split is enough."""

    def make_separable_fields(n):
        return dict.fromkeys([*CORE_FEATURES, "is_default"], n % 2)

    return write_tables(
        tmp_path_factory.mktemp("telling"),
        loans=[make_loan(n, **make_separable_fields(n)) for n in range(60)],
        loan_lines=make_delivery(
            1, *(make_line(n, **make_separable_fields(n)) for n in range(100, 140))
        ),
        loan_files=[make_file_entry(1)],
        loan_applications=[make_submission(1, 1, **make_separable_fields(1))],
    )


@pytest.mark.parametrize("balanced", [False, True])
def test_deterministic_tree_matches_mllib(spark, balanced):
    rows = _make_loans(3000)
    loans = make_df(spark, "loans", rows)
    num_defaults = sum(row["is_default"] for row in rows)
    class_size = F.when(F.col("is_default") == 1, num_defaults).otherwise(
        3000 - num_defaults
    )
    train_df = assemble_features(loans, SPEC.features).withColumn(
        "weight", 1500 / class_size if balanced else F.lit(1.0)
    )
    classifier = RandomForestClassifier(
        labelCol="is_default", weightCol="weight", numTrees=1, maxDepth=4
    )
    mllib_model = classifier.setBootstrap(False).fit(train_df).copy()
    expected = [
        score
        for (score,) in mllib_model.transform(train_df)
        .select(vector_element("probability", 1))
        .collect()
    ]
    model = Forest.train(loans, replace(SPEC, trees=1, balanced=balanced))
    assert _collect_scores(model, loans) == pytest.approx(expected, abs=1e-12)
    assert model.importances() == pytest.approx(
        dict(zip(SPEC.features, mllib_model.featureImportances.toArray()))
    )


def test_each_tree_draws_a_bootstrap_sample_of_all_loans(spark):
    loans = spark.range(90_000).selectExpr(
        "id AS loan_id", "int(id % 2) AS is_default", "double(id % 7) AS f0"
    )
    sample_sizes = [
        tree.weights[0].sum()
        for tree in Forest.train(loans, ForestSpec(("f0",), trees=200, depth=0)).trees
    ]
    assert np.mean(sample_sizes) == pytest.approx(90_000, abs=100) and np.std(
        sample_sizes
    ) == pytest.approx(300, rel=0.25)


def test_skewed_feature_uses_all_bins():
    vectors = pa.array([[0.0]] * 900 + [[float(n)] for n in range(1, 101)])
    bins = Bins.fit(vectors, [None], 11)
    assert np.bincount(bins.of(vectors).ravel()).tolist() == [900] + [10] * 10


def test_histogram_memory_limit_does_not_change_scores(spark):
    loans = make_df(spark, "loans", _make_loans())
    batched_model, per_node_model = (
        Forest.train(loans, replace(SPEC, histogram_megabytes=limit))
        for limit in (32, 0)
    )
    assert _collect_scores(batched_model, loans) == _collect_scores(
        per_node_model, loans
    )


@pytest.mark.parametrize("label", [None, 2])
def test_training_rejects_invalid_labels(spark, label):
    with pytest.raises(Exception, match="must be 0 or 1"):
        Forest.train(
            make_df(spark, "loans", [make_loan(1), make_loan(2, is_default=label)]),
            SPEC,
        )


def test_reduced_forest_matches_forest_trained_at_same_size(spark):
    loans = make_df(spark, "loans", _make_loans())
    reduced = Forest.train(loans, SPEC).reduced(3, 2)
    trained = Forest.train(loans, replace(SPEC, trees=3, depth=2))
    assert reduced.spec == trained.spec and _collect_scores(
        reduced, loans
    ) == _collect_scores(trained, loans)


def test_cross_validation_trains_one_forest_per_fold(spark, grown):
    result = cross_validate(
        make_df(spark, "loans", _make_loans()),
        SPEC,
        sizes=[2, 4],
        depths=[1, 2],
        cutoff_percents=[50],
    )
    assert [row.loans for row in result.collect()] == [600] * 4
    assert grown == [(4, 2)] * 3


def test_model_refresh_scores_only_test_split(spark, tables, grown, scored):
    result = QUERIES["model_refresh_job"](spark, tables)
    assert result.count() == 100 and grown == [(100, 10)] * 2
    assert scored == [result.filter("split = 'test'").count()] * 2


def test_tuned_decisions_train_one_forest_per_fold_and_refit_best(spark, tables, grown):
    (result,) = QUERIES["tuned_decisions_job"](spark, tables).collect()
    assert result.decision == "decline" and grown == [(100, 10)] * 3 + [
        (result.trees, result.max_depth)
    ]


def test_preset_comparison_scores_only_test_split(spark, tables, grown, scored):
    result = QUERIES["forest_preset_comparison"](spark, tables)
    assert result.count() == 60 and sorted(grown) == [(50, 5), (100, 10)]
    assert scored == [result.filter("split = 'test'").count()] * 2


def test_evaluation_scores_only_test_split(spark, tables, grown, scored):
    result = QUERIES["default_forest_numeric_job"](spark, tables)
    assert result.count() == 60 and grown == [(100, 10)]
    assert scored == [result.filter("split = 'test'").count()]


def test_score_reasons_train_one_full_size_forest(spark, tables, grown):
    (result,) = QUERIES["application_score_reasons"](spark, tables).collect()
    assert result.score == 1 and grown == [(100, 10)]
    assert result.base_score + sum(
        result[f"{name}_effect"] for name in CORE_FEATURES
    ) == pytest.approx(1, abs=1e-12)


def test_streaming_decisions_train_one_full_size_forest(spark, tables, grown):
    (result,) = QUERIES["stream_application_decisions"](spark, tables).collect()
    assert (result.score, result.decision) == (1, "decline") and grown == [(100, 10)]


def test_feature_importances_train_one_full_size_forest(spark, tables, grown):
    result = QUERIES["forest_feature_importances"](spark, tables).collect()
    assert sum(row.importance for row in result) == pytest.approx(1) and grown == [
        (100, 10)
    ]


def test_application_decisions_train_one_full_size_forest(spark, tables, grown):
    (result,) = QUERIES["application_decisions"](spark, tables).collect()
    assert (result.score, result.decision) == (1, "decline") and grown == [(100, 10)]


def test_missing_policy_comparison_scores_only_test_split(spark, tables, grown, scored):
    result = QUERIES["missing_policy_comparison"](spark, tables)
    assert result.count() == 60 and grown == [(50, 5)] * 2
    assert scored == [result.filter("split = 'test'").count()] * 2


def test_feature_elimination_bins_loans_once(spark, monkeypatch, grown):
    calls = []
    original_binned_blocks = forest.binned_blocks
    monkeypatch.setattr(
        forest,
        "binned_blocks",
        lambda *args: calls.append(args) or original_binned_blocks(*args),
    )
    loans = make_df(
        spark,
        "loans",
        [row | {"is_default": int(row["f2"] > 4)} for row in _make_loans()],
    )
    last_round = max(
        eliminate_features(loans, SPEC, steps=3, drop_per_step=1).collect()
    )
    assert (last_round.features, last_round.auc) == ("f2", 1)
    assert len(calls) == 1 and grown == [(6, 4)] * 3
