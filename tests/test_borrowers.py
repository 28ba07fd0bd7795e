"""Tests for repayment schedules and borrower-grouped train/test splits."""

import math
from collections import defaultdict

import numpy as np
import pytest

from loanloom.jobs.summary import read_summary
from loanloom.jobs.tables import publish_repayment_calendar
from loanloom.plans import sql_parts as sql
from loanloom.plans.features import borrower_grouped_split
from loanloom.plans.portfolio import repayment_calendar
from tests.compare import connect_duckdb
from tests.rows import make_df, make_loan, write_tables


def _assert_repayment_schedule(schedule_df, terms):
    monthly_totals = defaultdict(lambda: np.zeros(4))
    for balance, instalment, annual_rate_pct, term_years, year, month in terms:
        for months_remaining in reversed(range(12 * term_years)):
            year, month = (year, month + 1) if month < 12 else (year + 1, 1)
            interest = balance * annual_rate_pct / 1200
            payment = (
                min(instalment, balance + interest)
                if months_remaining
                else balance + interest
            )
            balance = balance + interest - payment
            monthly_totals[f"{year:04d}-{month:02d}"] += (1, payment, interest, balance)
    actual = {row.due_month: list(row[1:]) for row in schedule_df.collect()}
    assert actual == {
        month: pytest.approx(totals, rel=1e-9, abs=0)
        for month, totals in monthly_totals.items()
    }


def test_repayment_calendar_matches_reference_amortization(spark, small_dir):
    terms = connect_duckdb(small_dir).sql(f"""
        SELECT total_loan, monthly_payment, interest, year_of_loan, year(issued), month(issued)
        FROM (SELECT *, TRY_CAST(issue_date AS DATE) AS issued FROM {sql.BOOK})
        WHERE {sql.all_finite(["total_loan", "monthly_payment", "interest"])} AND total_loan > 0 AND monthly_payment > 0
          AND interest BETWEEN 0 AND 100 AND year_of_loan BETWEEN 1 AND 100 AND issued IS NOT NULL
          AND regexp_full_match(issue_date, '....(-..-..|/..?/..?)')""")
    _assert_repayment_schedule(repayment_calendar(spark, small_dir), terms.fetchall())


def test_repayment_calendar_handles_early_payoff_and_balloon_payment(spark, tmp_path):
    terms = [
        (1000.0, 300.0, 0.0, 1, 2020, 12),
        (1000.0, 600.0, 12.0, 1, 2021, 3),
        (1000.0, 1.0, 24.0, 2, 2030, 1),
    ]
    columns = ("total_loan", "monthly_payment", "interest", "year_of_loan")
    rows = [
        make_loan(n, issue_date=f"{year}/{month}/28", **dict(zip(columns, values)))
        for n, (*values, year, month) in enumerate(terms)
    ]
    invalid_overrides = [
        {name: value}
        for name, value in zip(
            [*columns, "issue_date"], [math.inf, 0.0, math.nan, None, "x"]
        )
    ]
    rows += [
        make_loan(10 + n, **override) for n, override in enumerate(invalid_overrides)
    ]
    _assert_repayment_schedule(
        publish_repayment_calendar(
            make_df(spark, "loans", rows * 2), f"{tmp_path}/out"
        ),
        terms,
    )
    assert read_summary(spark, f"{tmp_path}/out")["loans_left_out"] == 5


def test_split_groups_by_borrower_except_for_pooled_accounts(spark, tmp_path_factory):
    user_ids = [-1] * 101 + [-2] * 100 + [n // 2 for n in range(2_000)]
    rows = [make_loan(n, user_id=user_id) for n, user_id in enumerate(user_ids)]
    result, result_with_new_loan = (
        borrower_grouped_split(
            spark, write_tables(tmp_path_factory.mktemp("book"), loans=loans)
        ).toPandas()
        for loans in (
            rows + rows[150:160],
            [make_loan(9_000, user_id=5), *reversed(rows)],
        )
    )
    assert sorted(result.loan_id) == list(range(len(rows))) and result.pooled.equals(
        result.user_id == -1
    )
    splits_by_borrower = result[~result.pooled].groupby("user_id").split
    assert (splits_by_borrower.nunique() == 1).all()
    for assignments in (splits_by_borrower.first(), result.split[result.pooled]):
        assert abs(
            (assignments == "train").sum() - 0.75 * len(assignments)
        ) <= 1 + 2.2 * math.sqrt(len(assignments))
    assert len(result.merge(result_with_new_loan)) == len(result)
