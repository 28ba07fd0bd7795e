"""Tests for input line validation. The lines are synthetic, and most are deliberately malformed."""

import random

from pyspark.sql import functions as F

from loanloom.operators.deliveries import infer_column_types
from loanloom.operators.records import parse_lines, parse_records, rejected_lines
from loanloom.schema import LOAN_COLUMNS
from tests.compare import assert_same_rows
from tests.rows import HEADER, make_delivery, make_df, make_line
from tests.strict_csv import validate_line

INTEGER_BOUNDARIES = [
    sign * (2**bits + offset)
    for sign in (1, -1)
    for bits in (31, 63)
    for offset in (-1, 0, 1)
]
NUMERIC_CASES = [
    *INTEGER_BOUNDARIES,
    "0" * 30 + "7",
    "-0",
    "01",
    "2",
    "1.50",
    "1.",
    ".5",
    "+1",
    "1e3",
    "-",
    " 1",
    "NaN",
    "٣",
    "",
]
QUOTING_CASES = [
    '""',
    '"1"',
    '"1,5"',
    '"a ""b"""',
    '""""',
    '"open',
    'in"side',
    '"a"b',
    "a,b",
    "\\",
    '"\\"',
]
# The smallest integer that rounds to infinity as a double, nearby values, and long numbers that do not overflow.
DOUBLE_OVERFLOW_THRESHOLD = 2**1024 - 2**970
LONG_NUMBER_CASES = [
    DOUBLE_OVERFLOW_THRESHOLD,
    f"{DOUBLE_OVERFLOW_THRESHOLD - 1}.9",
    f'"-{"9" * 400}.5"',
    "0" * 400 + "1",
    "0." + "3" * 400,
]
EDGE_CASE_FIELDS = [
    *NUMERIC_CASES,
    *LONG_NUMBER_CASES,
    *QUOTING_CASES,
    "#",
    " ",
    "industry",
]


def _make_lines_df(spark, raw_lines):
    return make_df(spark, "loan_lines", make_delivery(1, *raw_lines)).repartition(2)


def test_edge_cases_in_every_column_match_reference_validator(spark):
    rng = random.Random(3)
    raw_lines = [
        make_line(**{column: value})
        for column in LOAN_COLUMNS
        for value in EDGE_CASE_FIELDS
    ]
    raw_lines += [
        make_line(
            **{
                column: rng.choice(EDGE_CASE_FIELDS)
                for column in rng.sample(LOAN_COLUMNS, 3)
            }
        )
        for _ in raw_lines
    ]
    raw_lines += [
        "",
        HEADER,
        "\ufeff" + HEADER,
        "\ufeff" + make_line(),
        make_line() + ",",
        make_line()[:-2],
    ]
    expected = [
        (line_no, *validate_line(text)) for line_no, text in enumerate(raw_lines, 1)
    ]
    lines = _make_lines_df(spark, raw_lines)

    parsed = parse_lines(lines).select(
        "line_no", "status", "reason", "bad_column", *LOAN_COLUMNS
    )
    assert_same_rows(parsed.collect(), expected)
    expected_rejects = [
        (1, line_no, reason, column, raw_lines[line_no - 1])
        for line_no, _, reason, column, *_ in expected
        if reason
    ]
    assert_same_rows(rejected_lines(lines).collect(), expected_rejects)


def test_parsing_preserves_unicode_and_long_strings_with_or_without_quotes(spark):
    code_points = [*range(0x3000), 0xFEFF, 0xFFFD, 0xFFFE, 0xFFFF, 0x1F600]
    values = [chr(code) * 2 for code in code_points if chr(code) != "\n"] + [
        'a"b,' * 50_000,
        "x" * 200_000,
    ]
    fields = {'"' + value.replace('"', '""') + '"': value for value in values}
    fields |= {value: value for value in values if not set(value) & set(',"')}
    lines = _make_lines_df(spark, [make_line(industry=field) for field in fields])
    assert_same_rows(
        parse_lines(lines).select("industry", "is_default").collect(),
        [(v, 0) for v in fields.values()],
    )
    assert_same_rows(
        parse_records(lines, ["industry"]).collect(),
        [(value,) for value in fields.values()],
    )


def test_infers_narrowest_type_for_each_column(spark):
    cases = {
        "loan_id": (2**31 - 1, "int"),
        "user_id": (-(2**31) - 1, "bigint"),
        "use": ("0" * 50 + "1", "int"),
        "region": (-(2**63), "bigint"),
        "f0": (2**63, "double"),
        "f1": ("9" * 50, "double"),
        "f2": ("-Inf", "double"),
        "f3": ("1.", "string"),
        "f4": ('""', "string"),
    }
    lines = _make_lines_df(
        spark, [HEADER, make_line(**{name: text for name, (text, _) in cases.items()})]
    )
    result = (
        infer_column_types(lines)
        .filter(F.col("column_name").isin(*cases))
        .select("column_name", "inferred_type")
    )
    assert dict(result.collect()) == {
        name: data_type for name, (_, data_type) in cases.items()
    }
