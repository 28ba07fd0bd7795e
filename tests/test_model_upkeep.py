"""Tests for model explanation, recalibration and refresh, using synthetic loans."""

import random

import numpy as np
import pytest

from loanloom.cli import main
from loanloom.jobs import refresh
from loanloom.jobs.book import LoanBook
from loanloom.jobs.decisions import train_model
from loanloom.jobs.refresh import ModelRegistry, refresh_model
from loanloom.jobs.summary import read_summary
from loanloom.jobs.tables import recalibrate
from loanloom.models.forest import Forest, ForestSpec
from loanloom.operators import keys
from loanloom.operators.calibration import calibrate
from loanloom.operators.predictions import get_valid_scores
from loanloom.plans.evaluation import score_recalibration
from tests.compare import assert_same_rows
from tests.rows import (
    make_delivery,
    make_df,
    make_line,
    make_file_entry,
    make_loan,
    prediction,
    make_submission,
    write_tables,
)

SINGLE_TREE_SPEC = ForestSpec(("interest", "f0"), trees=1, depth=3)


def test_single_predictive_feature_gets_full_attribution(spark, tmp_path):
    loans = make_df(
        spark,
        "loans",
        [
            make_loan(n, f0=float(n % 4 == 0), is_default=int(n % 4 == 0))
            for n in range(100)
        ],
    )
    train_model(loans, SINGLE_TREE_SPEC, f"{tmp_path}/model")
    write_tables(
        tmp_path,
        loan_applications=[
            make_submission(n, n, f0=f0) for n, f0 in enumerate([0.0, 0.5, 1.0, None])
        ],
    )
    paths = [
        f"{tmp_path}/{name}" for name in ("loan_applications.parquet", "model", "out")
    ]
    assert main(["explain", *paths], spark) == 0
    columns = (
        "f0",
        "score",
        "base_score",
        "main_reason",
        "interest_effect",
        "f0_effect",
    )
    result = spark.read.parquet(paths[-1]).select(*columns)
    expected = [(f0, 0.0, 0.25, None, 0.0, -0.25) for f0 in (0.0, 0.5)] + [
        (1.0, 1.0, 0.25, "f0", 0.0, 0.75)
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [keys.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_calibration_pools_adjacent_violators_and_applies_to_new_scores(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", broadcast_bytes)
    outcomes = [
        (0.1, 0),
        (0.2, 1),
        (0.4, 0),
        (0.4, 0),
        (0.8, 1),
        (0.6, None),
        (0.0, 2),
        (1.5, 1),
    ]
    predictions = [prediction(n, *outcome) for n, outcome in enumerate(outcomes)] + [
        prediction(1, 0.2, 1)
    ]
    predictions.append(prediction(9, 0.5, None, "elm"))
    result = recalibrate(
        get_valid_scores(make_df(spark, "loan_scores", predictions)), f"{tmp_path}/maps"
    )
    expected = [*enumerate([0.0, 1 / 3, 1 / 3, 1 / 3, 1.0, 2 / 3, 0.0]), (9, None)]
    assert_same_rows(result.select("loan_id", "calibrated_score").collect(), expected)

    predictions = [
        prediction(n, score, None) for n, score in enumerate([0.15, 0.3, 1.0])
    ]
    new_scores = get_valid_scores(make_df(spark, "loan_scores", predictions))
    result = calibrate(new_scores, spark.read.parquet(f"{tmp_path}/maps"))
    assert_same_rows(
        result.select("loan_id", "calibrated_score").collect(),
        enumerate([1 / 6, 1 / 3, 1.0]),
    )


def test_calibration_matches_isotonic_min_max_formula(spark, small_dir):
    result = score_recalibration(spark, small_dir).toPandas()
    assert not result.duplicated(["model_name", "loan_id"]).any()
    for _, rows in result.groupby("model_name"):
        counts = (
            rows[rows.is_default.isin([0, 1])]
            .groupby("score")
            .is_default.agg(["sum", "size"])
        )
        defaults, loans = (
            np.append(0, counts[name].cumsum()) for name in ("sum", "size")
        )
        fitted = [
            (
                (defaults[i + 1 :] - defaults[: i + 1, None])
                / (loans[i + 1 :] - loans[: i + 1, None])
            )
            .min(axis=1)
            .max()
            for i in range(len(counts))
        ]
        assert rows.calibrated_score.tolist() == pytest.approx(
            np.interp(rows.score, counts.index, fitted)
        )


def test_refresh_promotes_only_better_candidates_and_keeps_model_if_interrupted(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    book = LoanBook(spark, f"{tmp_path}/book")
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    book.create(
        make_df(
            spark,
            "loans",
            [make_loan(n, is_default=rng.randrange(2)) for n in range(40)],
        )
    )

    def run_refresh(file_id):
        new_lines = [
            make_line(n, f0=n % 2, is_default=n % 2)
            for n in range(100 * file_id, 100 * file_id + 100)
        ]
        lines = make_df(spark, "loan_lines", make_delivery(file_id, *new_lines))
        files = make_df(spark, "loan_files", [make_file_entry(file_id)])
        return refresh_model(
            book, lines, files, registry, SINGLE_TREE_SPEC, f"{tmp_path}/run{file_id}"
        ).collect()

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "evaluate_side_by_side", raise_interrupted)
        run_refresh(1)
    assert (
        registry.in_service() == 1
        and Forest.load(spark, registry.model_path(1)).spec == SINGLE_TREE_SPEC
    )

    rows = run_refresh(1)
    assert len(rows) == 140 and all(
        row.promoted and row.is_new == (row.loan_id >= 100) for row in rows
    )
    assert all(
        (row.score_current is None)
        == (row.score_candidate is None)
        == (row.split == "train")
        for row in rows
    )
    metrics = read_summary(spark, f"{tmp_path}/run1")["metrics"]
    assert (
        metrics["score_current"]["auc"],
        metrics["score_candidate"]["auc"],
        registry.in_service(),
    ) == (0.5, 1, 3)

    rows = run_refresh(2)
    assert (
        all(not row.promoted and row.is_new == (row.loan_id >= 200) for row in rows)
        and registry.in_service() == 3
    )
