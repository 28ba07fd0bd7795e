"""Test queries on small synthetic datasets against hand-calculated results."""

from math import inf, log, nan

import pytest

from loanloom.plans.catalog import QUERIES
from tests.compare import assert_same_rows
from tests.rows import (
    HEADER,
    make_delivery,
    make_line,
    make_file_entry,
    make_loan,
    prediction,
    make_submission,
    write_tables,
)

COLUMNS = (
    *(
        "user_id",
        "total_loan",
        "year_of_loan",
        "monthly_payment",
        "class",
        "industry",
        "employer_type",
    ),
    *("region", "work_year", "censor_status", "issue_date", "f0", "is_default"),
)
# Interest due on loans 1 to 4 is 200, 200, 400 and -0.01, and undefined for loan 5. Loan 1 is duplicated.
BOOK = [
    make_loan(loan_id, interest=0.0, **dict(zip(COLUMNS, values, strict=True)))
    for loan_id, *values in [
        *[
            (
                1,
                10,
                1000.0,
                1,
                100.0,
                "A",
                "art",
                "state",
                1,
                "10+ years",
                0,
                "2020-01-01",
                3.0,
                1,
            )
        ]
        * 2,
        (
            2,
            10,
            1000.0,
            2,
            50.0,
            "A",
            "art",
            "firm",
            1,
            "10 years",
            None,
            "2020/12/31",
            3.0,
            0,
        ),
        (
            3,
            9,
            2000.0,
            2,
            100.0,
            "A",
            "art",
            None,
            1,
            "< 1 year",
            0,
            "2021-01-01",
            1.0,
            0,
        ),
        (
            4,
            20,
            120.01,
            1,
            10.0,
            None,
            None,
            "state",
            None,
            "n/a",
            0,
            "2021-02-30",
            5.0,
            1,
        ),
        (5, 30, nan, 1, 10.0, None, "", "state", None, None, 0, None, inf, 0),
    ]
]
# Model "oak" scores loan 1 twice and ties loans 2 and 4. Loan 6 is not in the loans table, and loan 5 has no label.
PREDICTION_LOG = [
    *[prediction(1, 0.75, 1)] * 2,
    prediction(2, 0.5, 0),
    prediction(4, 0.5, 1),
    prediction(6, 0.25, 0),
    prediction(5, 1.0, None),
    prediction(3, 1.5, 0),
    prediction(1, 1.0, 1, "elm"),
    prediction(2, 0.625, 0, "elm"),
    prediction(4, 0.625, 1, "elm"),
]
SUBMISSIONS = [
    *[make_submission(1, 7, industry="art", f0=3.0)] * 2,
    make_submission(2, 7, industry="new", f0=9.0),
]

# Maps each query name to a filter on its result and the rows expected after filtering.
EXAMPLES = {
    "sql_view_preview": ("true", [row.values() for row in BOOK[1:]]),
    "loan_table_profile": (
        "column_name IN ('industry', 'f0')",
        [
            ("industry", 10, "string", 6, 1, 0, 2, None, None, None),
            ("f0", 35, "double", 6, 0, 1, 3, 1.0, 5.0, 3.0),
        ],
    ),
    "application_category_drift": (
        "column_name = 'industry'",
        [
            ("industry", "art", 3, 1, 0.6, 0.5, False),
            ("industry", "new", 0, 1, 0.0, 0.5, True),
            ("industry", "", 1, 0, 0.2, 0.0, False),
            ("industry", None, 1, 0, 0.2, 0.0, False),
        ],
    ),
    "application_feature_drift": (
        "feature IN ('f0', 'f1')",
        [("f0", 4, 2, 6 / 8), ("f1", 5, 2, 0.5)],
    ),
    "amount_histogram_by_industry": (
        "true",
        [
            ("art", 1000, 3, 0.75, 0.75),
            ("art", 2000, 1, 0.25, 1.0),
            (None, 0, 1, 1.0, 1.0),
        ],
    ),
    "employer_share_by_industry": (
        "true",
        [
            ("art", "state", 2, 0.5, 4 / 6, 0.75),
            ("art", "firm", 1, 0.25, 1 / 6, 1.5),
            ("art", None, 1, 0.25, 1 / 6, 1.5),
            (None, "state", 1, 1.0, 4 / 6, 1.5),
            ("", "state", 1, 1.0, 4 / 6, 1.5),
        ],
    ),
    "borrower_interest_totals": (
        "true",
        [
            (10, 2, 2, 1, 2000.0, 400.0),
            (9, 1, 1, 0, 2000.0, 400.0),
            (20, 1, 1, 1, 120.01, -0.01),
            (30, 1, 0, 0, None, None),
        ],
    ),
    "top_borrowers_by_region": (
        "true",
        [(1, 1, 9, 1, 400.0), (1, 2, 10, 2, 400.0), (None, 1, 20, 1, -0.01)],
    ),
    "interest_by_grade_and_term": (
        "true",
        [
            ("term", "A", 1, 1, 1000.0, 200.0, 0.2),
            ("term", "A", 2, 2, 3000.0, 600.0, 0.2),
            ("term", None, 1, 1, 120.01, -0.01, -1 / 12001),
            ("class", "A", None, 3, 4000.0, 800.0, 0.2),
            ("class", None, None, 1, 120.01, -0.01, -1 / 12001),
            ("total", None, None, 4, 4120.01, 799.99, 79999 / 412001),
        ],
    ),
    "instalment_audit": (
        "true",
        [
            (1, 10, 100.0, 83.33, 200.0, -0.04),
            (2, 10, 50.0, 41.67, 200.0, 0.08),
            (3, 9, 100.0, 83.33, 400.0, -0.08),
        ],
    ),
    "default_rate_by_category": (
        "column_name = 'industry'",
        [
            ("industry", "art", 4, 2, 0.5, 1.0),
            ("industry", None, 1, 1, 1.0, 2.0),
            ("industry", "", 1, 0, 0.0, 0.0),
        ],
    ),
    "default_rate_by_amount_band": (
        "bucket_lo <= 1000",
        [
            (1, 0, 1, 1, 1.0),
            (1, 1000, 2, 2, 1.0),
            (2, 0, 0, 0, None),
            (2, 1000, 1, 0, 0.0),
        ],
    ),
    "default_rate_by_tenure_status": (
        "true",
        [
            (10, 0, 2, 2, 1.0, 2 / 3),
            (10, None, 1, 0, 0.0, 1 / 3),
            (0, 0, 1, 0, 0.0, 1.0),
            (None, 0, 2, 1, 0.5, 1.0),
        ],
    ),
    "default_rate_by_vintage": (
        "true",
        [
            ("A", "2020-01", 2, 2, 1.0, 1.0),
            ("A", "2020-12", 1, 0, 0.0, 2 / 3),
            ("A", "2021-01", 1, 0, 0.0, 0.0),
            (None, None, 2, 1, 0.5, None),
        ],
    ),
    "feature_auc_screening": (
        "feature IN ('f0', 'f1', 'total_loan')",
        [("f0", 4, 2, 3.5 / 4), ("f1", 5, 2, 0.5), ("total_loan", 4, 2, 0.5 / 4)],
    ),
    # With additive smoothing of 0.5, the two grades hold 1/2 and 1/2 of defaults, and 5/8 and 3/8 of repaid loans.
    "category_information_value": (
        "column_name = 'class'",
        [("class", 2, (log(5 / 4) + log(4 / 3)) / 8)],
    ),
    "predicted_defaulters": (
        "model_name = 'oak'",
        [("oak", 1, 1, 0.75, 1), ("oak", 5, 5, 1.0, None)],
    ),
    "score_decile_report": (
        "model_name = 'oak'",
        [
            ("oak", 1, 1, 1, 0.75, 1.0, 0.5),
            ("oak", 3, 1, 0, 0.5, 0.0, 0.5),
            ("oak", 6, 1, 1, 0.5, 1.0, 1.0),
            ("oak", 8, 1, 0, 0.25, 0.0, 1.0),
        ],
    ),
    "metrics_by_industry": (
        "true",
        [
            ("oak", "art", 2, 0, 0, 1, 1.0, 1.0),
            ("oak", None, 0, 0, 1, 1, 0.0, 1.0),
            ("elm", "art", 1, 1, 0, 0, 2 / 3, 1.0),
            ("elm", None, 1, 0, 0, 0, 1.0, None),
        ],
    ),
    "model_disagreement": ("true", [("elm", "oak", 3, 1, 2, 0, 1, 1)]),
    "approval_cutoff_value": (
        "model_name = 'oak' AND cutoff_percent IN (45, 50, 75)",
        [
            ("oak", 45, 0, 0, 0.0, 0.0),
            ("oak", 50, 2, 1, 200.0, 120.01),
            ("oak", 75, 3, 2, 200.0, 1120.01),
        ],
    ),
    "borrower_watchlist": (
        "true",
        [
            ("oak", 10, 1, 0.75, 1000.0, 2, 2000.0),
            ("oak", 30, 1, 1.0, 0.0, 1, 0.0),
            ("elm", 10, 2, 1.0, 2000.0, 2, 2000.0),
            ("elm", 20, 1, 0.625, 120.01, 1, 120.01),
        ],
    ),
    "score_quality": (
        "model_name = 'oak'",
        [
            (
                "oak",
                (3 / 16 + 2 / 4) / 5,
                -(3 * log(0.75) + 2 * log(0.5)) / 5,
                2 / 3,
                (1 + 1 + 3 / 4) / 3,
            )
        ],
    ),
    "expected_defaults_by_grade": (
        "model_name = 'oak'",
        [
            ("oak", "A", 2, 2000.0, 1250.0, 1000.0),
            ("oak", None, 1, 120.01, 60.005, 120.01),
        ],
    ),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        loans=BOOK,
        loan_scores=PREDICTION_LOG,
        loan_applications=SUBMISSIONS,
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_results(spark, tables, name):
    predicate, expected = EXAMPLES[name]
    assert_same_rows(QUERIES[name](spark, tables).filter(predicate).collect(), expected)


def test_preview_returns_ten_smallest_loan_ids(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, loans=[make_loan(n // 2) for n in range(60, -5, -1)]
    )
    assert sorted(
        row.loan_id for row in QUERIES["sql_view_preview"](spark, data_dir).collect()
    ) == list(range(-2, 8))


def test_completeness_check_detects_missing_bytes_when_line_counts_match(
    spark, tmp_path
):
    lines = [
        row for file_id in (1, 2, 3, 4, 9) for row in make_delivery(file_id, "农", "")
    ]
    control_totals = {1: (2, 5), 2: (2, 6), 3: (None, None), 4: (None, 5), 5: (1, None)}
    files = [
        make_file_entry(n, file_name="f", sent_lines=count, sent_bytes=size)
        for n, (count, size) in control_totals.items()
    ]
    result_df = QUERIES["delivery_completeness_check"](
        spark, write_tables(tmp_path, loan_lines=lines, loan_files=files)
    )
    expected = [
        (1, "f", 2, 5, 0, 0, "complete"),
        (2, "f", 2, 5, 0, 1, "mismatch"),
        (3, "f", 2, 5, None, None, "unchecked"),
        (4, "f", 2, 5, None, 0, "complete"),
        (5, "f", 0, 0, 1, None, "mismatch"),
        (9, None, 2, 5, None, None, "unlisted"),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_recount_prefers_most_complete_then_latest_delivery(spark, tmp_path):
    lines = [
        *make_delivery(1, HEADER, make_line(industry="new"), make_line(industry="")),
        *make_delivery(2, HEADER, make_line(industry="old"), make_line(industry="")),
        *make_delivery(3, HEADER, make_line(industry="new")),
        *make_delivery(9, make_line(industry="new")),
    ]
    files = [
        make_file_entry(n, delivered=hour, file_name="same")
        for n, hour in ((1, 2), (2, 1), (3, 3))
    ]
    result_df = QUERIES["industry_recount_after_recopy"](
        spark, write_tables(tmp_path, loan_lines=lines, loan_files=files)
    )
    assert_same_rows(result_df.collect(), [("new", 2, 1), ("old", 0, 1), (None, 1, 1)])


def test_raw_fields_are_split_on_every_comma(spark, tmp_path):
    data_dir = write_tables(tmp_path, loan_lines=make_delivery(1, '"a,b",', "", ",A"))
    result_df = QUERIES["line_field_value_counts"](spark, data_dir)
    assert_same_rows(
        result_df.collect(),
        [(0, '"a', 1), (0, "", 2), (1, 'b"', 1), (1, "A", 1), (2, "", 1)],
    )
