import datetime
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.functions import buckets, dates, delimited, money, numbers, scores, tenure
from loanloom.sources.tables import literal_table
from tests.compare import evaluate_expression
from tests.rows import timestamp_at
from tests.strict_csv import fields_of


@pytest.fixture
def check(spark):
    """Assert that an expression over `schema` maps each input in `cases` to its expected value."""

    def assert_cases(expression, schema, cases):
        assert (
            dict(zip(cases, evaluate_expression(spark, expression, schema, cases)))
            == cases
        )

    return assert_cases


def test_tenure_parsing_with_numeric_and_lexicographic_comparison(check):
    tenure_struct = F.struct(
        tenure.tenure_years(),
        tenure.is_long_tenure_numeric(),
        tenure.is_long_tenure_lexicographic(),
    )
    cases = {
        "< 1 year": (0, False, False),
        "<1 year": (0, False, True),
        "< 6 years": (0, False, True),
        "5 years": (5, False, False),
        "6 years": (6, True, True),
        "about 007 Years": (7, True, True),
        "10+ years": (10, True, False),
        "2147483648 years": (None, False, False),
        "７ years": (None, False, True),
        "n/a": (None, False, True),
        None: (None, False, False),
    }
    check(tenure_struct, "work_year string", cases)


def test_suffix_is_counted_in_code_points(check):
    cases = {
        "8 years": "8 ",
        "years": "",
        "n/a": "",
        "\U0001f600" * 6: "\U0001f600",
        None: None,
    }
    check(tenure.strip_suffix("x", 5), "x string", cases)


def test_amount_buckets_are_half_open_and_end_at_41000(check):
    in_range = {
        0.0: "[0,1000)",
        999.99: "[0,1000)",
        1000.0: "[1000,2000)",
        40999.99: "[40000,41000)",
    }
    out_of_range = dict.fromkeys([41000.0, -0.01, nan, inf, None], "other")
    check(
        buckets.bucket_label(buckets.amount_bucket()),
        "total_loan double",
        in_range | out_of_range,
    )


def test_bucket_floor_is_unbounded(check):
    cases = {
        -1.0: -1000.0,
        -1e-300: -1000.0,
        1999.9999999999998: 1000.0,
        1e30: 1e30,
        nan: None,
        -inf: None,
    }
    check(buckets.bucket_floor("x", 1000), "x double", cases)


def test_histogram_lines_parse_into_bounds_and_count(check):
    label, count = buckets.parse_histogram_line("x")
    cases = {
        "([2000,3000),17)": (2000, 3000, 17),
        "([-1000,0),5000000000)": (-1000, 0, 5_000_000_000),
        "(other,3)": (None, None, 3),
        "([2000,3000),17": (None, None, None),
    }
    check(F.struct(*buckets.parse_label_bounds(label), count), "x string", cases)


def test_parse_plain_decimal_returns_null_for_other_formats(check):
    valid = {"12": 12.0, "-0.5": -0.5, "007.10": 7.1}
    invalid = dict.fromkeys(
        [
            "",
            " 1",
            "1\n",
            "+1",
            ".5",
            "5.",
            "1e3",
            "1d",
            "NaN",
            "Inf",
            "1,000",
            "１",
            None,
        ]
    )
    check(numbers.parse_plain_decimal("x"), "x string", valid | invalid)


def test_all_finite_is_never_null(check):
    cases = {
        (1e308, 1): True,
        (-0.0, 0): True,
        (nan, 1): False,
        (-inf, 1): False,
        (1.0, None): False,
    }
    check(numbers.all_finite("x", "y"), "x double, y int", cases)
    check(numbers.all_finite(), "x double", {nan: True})


def test_to_exact_bigint_accepts_only_64_bit_integers(check):
    cases = {
        3.0: 3,
        -(2.0**63): -(2**63),
        2.0**63: None,
        2.5: None,
        nan: None,
        inf: None,
    }
    check(numbers.to_exact_bigint("x"), "x double", cases)


def test_percentages_round_half_to_even(check):
    cases = {
        0.834: "83%",
        0.125: "12%",
        0.135: "14%",
        0.545: "54%",
        0.575: "58%",
        1.0: "100%",
        None: None,
    }
    check(numbers.format_percent("x"), "x double", cases)


def test_parse_date_accepts_only_valid_dates_in_supported_formats(check):
    valid = {
        "2021-07-01": "2021-07",
        "2021/7/1": "2021-07",
        "2024/02/29": "2024-02",
        "0987-01-01": "0987-01",
    }
    invalid = dict.fromkeys(
        [
            "2021-02-30",
            "2021-7-1",
            "2021/13/1",
            " 2021-07-01",
            "2021-07",
            "0000-01-01",
            "",
            None,
        ]
    )
    check(dates.month_label(dates.parse_date("x")), "x string", valid | invalid)


def test_days_end_at_midnight_utc(check):
    date = datetime.date
    check(
        dates.utc_day("x"),
        "x timestamp",
        {
            timestamp_at(23.999): date(2026, 1, 1),
            timestamp_at(24): date(2026, 1, 2),
            None: None,
        },
    )


def test_decision_approves_at_threshold_and_flags_invalid_scores_for_review(spark):
    probabilities = [
        [0.5, 0.5],
        [0.0, 1.0],
        [0.2],
        [],
        None,
        [0.0, nan],
        [0.0, None],
        [0.0, 1.01],
    ]
    decisions = evaluate_expression(
        spark,
        scores.decision(scores.default_probability()),
        "probability array<double>",
        probabilities,
    )
    assert decisions == ["approve", "decline", *["review"] * 6]


def test_raw_field_keeps_empty_values_and_raw_token_skips_them(check):
    field_and_token = F.struct(
        delimited.raw_field(F.col("x"), 1), delimited.raw_token(F.col("x"), 1)
    )
    cases = {
        "a,b,c": ("b", "b"),
        "a,,c": ("", "c"),
        "a,农、林": ("农、林",) * 2,
        "a,": ("", None),
        "a": (None, None),
    }
    check(field_and_token, "x string", cases)


def test_csv_fields_match_reference_parser_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(9)
        for chars in itertools.product('a,"', repeat=length)
    ]
    text = F.col("x")
    fields = F.when(
        delimited.csv_has_fields(text, 3),
        F.array(*(delimited.csv_field(text, i) for i in range(3))),
    )
    expected = [
        [field or None for field in parsed] if len(parsed or "") == 3 else None
        for parsed in map(fields_of, lines)
    ]
    assert evaluate_expression(spark, fields, "x string", lines) == expected


PRICE_SCHEMA = "total_loan double, year_of_loan int, monthly_payment double"


def test_interest_due_rounds_to_cents_half_away_from_zero(check):
    cases = {
        (8000.0, 3, 273.35): 1840.6,
        (0.005, 0, 0.0): -0.01,
        (999.995, 3, 100.0): 2600.01,
        (0.0, 3, 0.00125): 0.05,
        (5000.0, 3, 0.0): -5000.0,
        (1e15, 5, 1e15): 5.9e16,
        (nan, 3, 1.0): None,
        (1.0, None, 1.0): None,
        (1.0, 0, inf): None,
    }
    check(money.interest_due(), PRICE_SCHEMA, cases)


AMOUNTS = st.decimals(-(10**7), 10**7, places=3)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(AMOUNTS, st.integers(-1, 999), AMOUNTS), min_size=100, max_size=100
    )
)
def test_interest_due_equals_decimal_arithmetic(spark, prices):
    expected = [
        (years * payment * 12 - principal).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for principal, years, payment in prices
    ]
    float_rows = [
        (float(principal), years, float(payment))
        for principal, years, payment in prices
    ]
    assert evaluate_expression(
        spark, money.interest_due(), PRICE_SCHEMA, float_rows
    ) == list(map(float, expected))


def test_annuity_returns_monthly_payment_or_null_for_invalid_terms(check):
    valid = {
        (12000.0, 5, 11.47): 263.73,
        (3600.0, 3, 0.0): 100.0,
        (3600.0, 3, 1e-300): 100.0,
    }
    invalid = dict.fromkeys(
        [(1.0, 0, 5.0), (1.0, 0, 0.0), (1.0, 3, -1.0), (1.0, 3, nan), (inf, 3, 5.0)]
    )
    check(
        money.annuity(),
        "total_loan double, year_of_loan int, interest double",
        valid | invalid,
    )


def test_money_sum_avoids_floating_point_drift(spark):
    cents = random.Random(1).choices(range(-(10**6), 10**9), k=20_000)
    amounts = literal_table(spark, [(amount / 100,) for amount in cents], "x double")
    assert amounts.agg(money.money_sum("x")).first()[0] == sum(cents) / 100
