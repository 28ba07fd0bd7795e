"""Quality checks for the full-size models, evaluated on held-out loans from the sample loan book."""

import itertools
import math

import pytest

from loanloom.plans import models, streams
from loanloom.plans import sql_parts as sql
from loanloom.schema import CORE_FEATURES, NUMERIC_FEATURES
from tests.compare import connect_duckdb, pairwise_auc


@pytest.fixture
def run(spark, data_dir):
    return lambda query: query(spark, data_dir).toPandas()


@pytest.fixture
def ask(data_dir):
    return lambda statement: connect_duckdb(data_dir).sql(statement).fetchall()


@pytest.fixture
def usable_ids(ask):
    def get_usable_ids(features):
        return sorted(
            loan_id
            for (loan_id,) in ask(
                f"SELECT loan_id FROM {sql.BOOK} WHERE {sql.all_finite(features)}"
            )
        )

    return get_usable_ids


def _validate_holdout(scores, score_col):
    """Check the train/test split and holdout AUC, then return the scored test rows."""
    is_training = scores.split == "train"
    assert abs(is_training.sum() - 0.75 * len(scores)) < 2.2 * math.sqrt(len(scores))
    assert scores[score_col][is_training].isna().all()
    test_df = scores[~is_training].dropna(subset=score_col)
    assert (
        test_df[score_col].between(0, 1).all()
        and pairwise_auc(test_df.is_default, test_df[score_col]) > 0.8
    )
    return test_df


@pytest.mark.parametrize(
    ("query", "features"),
    [
        (models.default_forest_numeric_job, CORE_FEATURES),
        (models.default_forest_full_job, NUMERIC_FEATURES),
    ],
)
def test_both_presets_predict_held_out_loans(run, usable_ids, query, features):
    scores = run(query)
    assert sorted(scores.loan_id) == usable_ids(features)
    test_df = _validate_holdout(scores, "score")
    assert len(test_df) == (scores.split == "test").sum()
    assert (test_df.prediction == (test_df.score > 0.5)).all() and (
        test_df.prediction == test_df.is_default
    ).mean() > 0.8


def test_presets_are_compared_on_same_holdout(run, usable_ids):
    scores = run(models.forest_preset_comparison)
    assert sorted(scores.loan_id) == usable_ids(NUMERIC_FEATURES)
    assert _validate_holdout(scores, "score_numeric").equals(
        _validate_holdout(scores, "score_full")
    )


def test_class_balancing_improves_recall(run):
    scores = run(models.forest_balanced_classes)
    unweighted, balanced = (
        _validate_holdout(scores, name).query("is_default == 1")
        for name in ("score_plain", "score_balanced")
    )
    assert (balanced.score_balanced > 0.5).mean() > (
        unweighted.score_plain > 0.5
    ).mean()


def test_mean_imputation_scores_every_test_loan(run, usable_ids):
    scores = run(models.missing_policy_comparison)
    assert sorted(scores.loan_id[scores.complete]) == usable_ids(CORE_FEATURES)
    assert _validate_holdout(scores, "score_mean").equals(
        scores.query("split == 'test'")
    )
    assert _validate_holdout(scores, "score_drop").equals(
        scores.query("split == 'test' and complete")
    )


def test_feature_importances_rank_interest_and_debt_ratio_highly(run):
    result = (
        run(models.forest_feature_importances).sort_values("slot").set_index("feature")
    )
    assert list(result.index) == list(CORE_FEATURES)
    assert (
        result.importance.sum() == pytest.approx(1)
        and result.importance["policy_code"] == 0
    )
    rank = result.importance_rank
    assert (rank == result.importance.rank(method="first", ascending=False)).all()
    assert (
        rank["interest"] <= 8 and rank["debt_loan_ratio"] <= 8 and rank["post_code"] > 5
    )


def test_permutation_reduces_auc_for_predictive_but_not_constant_features(run):
    result = run(models.forest_permutation_importances).set_index("feature")
    assert sorted(result.index) == sorted(CORE_FEATURES)
    assert result.auc_loss["policy_code"] == 0 and result.auc["policy_code"] > 0.8
    assert (result.auc + result.auc_loss).tolist() == pytest.approx(
        [result.auc["policy_code"]] * len(result)
    )
    assert result.auc_loss["interest"] > 0.01 > abs(result.auc_loss["post_code"])


def test_feature_elimination_keeps_auc_high_down_to_six_features(run):
    steps = run(models.forest_feature_elimination).sort_values("round_no")
    feature_lists = [names.split(",") for names in steps.features]
    assert (
        list(steps.feature_count)
        == list(map(len, feature_lists))
        == [26, 21, 16, 11, 6]
    )
    assert all(
        set(after) == set(before[:-5])
        for before, after in itertools.pairwise(feature_lists)
    )
    assert (steps.auc > 0.8).all() and "interest" in feature_lists[-1]


def test_tuning_selects_best_f1_above_half(run, usable_ids):
    result = run(models.forest_tuning_f1)
    param_grid = sorted(zip(result.trees, result.max_depth, result.cutoff_percent))
    assert param_grid == list(itertools.product((50, 100), (5, 10), (20, 30, 40, 50)))
    assert (
        set(result.tp + result.fp + result.fn + result.tn)
        == set(result.loans)
        == {len(usable_ids(CORE_FEATURES))}
    )
    assert (
        list(result.f1_score[result.chosen]) == [result.f1_score.max()]
        and result.f1_score.max() > 0.5
    )


def test_out_of_time_backtest_exceeds_minimum_auc(run):
    scores = run(models.forest_out_of_time_backtest)
    assert scores.loan_id.is_unique and scores.issue_month.min() == "2025-01"
    assert pairwise_auc(scores.is_default, scores.score) > 0.8


def test_logistic_baseline_mean_score_matches_default_rate(run, usable_ids):
    scores = run(models.default_logistic_baseline)
    assert sorted(scores.loan_id) == usable_ids(CORE_FEATURES)
    assert scores.score.mean() == pytest.approx(scores.is_default.mean(), abs=1e-7)


def test_batch_and_stream_decisions_match_and_riskier_grades_score_higher(run, ask):
    stream_df = (
        run(streams.stream_application_decisions)
        .set_index("submission_id")
        .sort_index()
    )
    submissions = sorted(
        ask(
            f"SELECT submission_id, {sql.all_finite(CORE_FEATURES)}, class FROM {sql.SUBMISSIONS}"
        )
    )
    assert list(zip(stream_df.index, stream_df.complete)) == [
        row[:2] for row in submissions
    ]
    mean_score = (
        stream_df.assign(grade=[row[2] for row in submissions])
        .groupby("grade")
        .score.mean()
    )
    assert mean_score["A"] < mean_score["C"] < mean_score["E"]

    batch_df = (
        run(models.application_decisions)
        .set_index("submission_id")
        .drop(columns="user_id")
    )
    assert sorted(batch_df.loan_id) == sorted(
        set(stream_df.loan_id)
    ) and batch_df.equals(stream_df.loc[batch_df.index])


def test_effects_sum_to_score_and_correlate_with_interest_and_debt_ratio(run, ask):
    result = run(models.application_score_reasons).sort_values("submission_id")
    complete_sql = f"{sql.SUBMISSIONS} WHERE {sql.all_finite(CORE_FEATURES)}"
    submissions = ask(
        f"SELECT submission_id, interest, debt_loan_ratio FROM {complete_sql}"
    )
    ids, interest, debt = zip(*sorted(submissions))
    effects = result.filter(like="_effect")
    assert tuple(result.submission_id) == ids and list(effects) == [
        f"{name}_effect" for name in CORE_FEATURES
    ]
    assert (result.base_score + effects.sum(axis=1) - result.score).abs().max() < 1e-9
    assert not result.policy_code_effect.any()
    correlations = result.assign(interest=interest, debt=debt).corr(numeric_only=True)
    assert (
        correlations.interest.interest_effect > 0
        and correlations.debt.debt_loan_ratio_effect > 0
    )


def test_refresh_evaluates_current_and_candidate_models_on_new_loans(run):
    result = run(models.model_refresh_job)
    test_df = result.query("split == 'test'")
    current_auc, candidate_auc = (
        pairwise_auc(test_df.is_default, test_df[name])
        for name in ("score_current", "score_candidate")
    )
    assert (
        result.loan_id.is_unique
        and test_df.is_new.all()
        and abs(len(test_df) / result.is_new.sum() - 0.25) < 0.03
    )
    assert min(current_auc, candidate_auc) > 0.8 and set(result.promoted) == {
        candidate_auc > current_auc
    }
