"""Test data builders. All loans, borrowers and malformed lines are synthetic."""

import datetime
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom.schema import (
    ALL_FEATURES,
    DOUBLE,
    INT,
    LABEL,
    LOAN_COLUMNS,
    LOAN_TYPES,
    TABLE_SCHEMAS,
    TEXT,
)
from loanloom.sources.tables import table_path

HEADER = ",".join(LOAN_COLUMNS)
DEFAULT_LOAN = {
    name: {DOUBLE: 1.0, TEXT: "usual"}.get(data_type, 1)
    for name, data_type in LOAN_TYPES.items()
} | {
    "total_loan": 12000.0,
    "year_of_loan": 5,
    "interest": 11.47,
    "monthly_payment": 264.1,
    "industry": "mining",
    "work_year": "3 years",
    "issue_date": "2021-07-01",
    LABEL: 0,
}


def timestamp_at(hours):
    """Return the UTC timestamp the given number of hours after the start of 2026."""
    return datetime.datetime(2026, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def make_loan(loan_id, **overrides):
    return DEFAULT_LOAN | {"loan_id": loan_id, "user_id": loan_id} | overrides


def make_line(loan_id=1, **fields):
    """Build a raw CSV line. Fields are written verbatim, so the caller must handle any quoting."""
    return ",".join(
        "" if value is None else str(value)
        for value in make_loan(loan_id, **fields).values()
    )


def make_delivery(file_id, *lines):
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_file_entry(file_id, exported=0, delivered=0, **overrides):
    timestamps = {
        "exported_at": timestamp_at(exported),
        "delivered_at": timestamp_at(delivered),
    }
    return (
        {"file_id": file_id, "file_name": f"loans-{file_id}.csv"}
        | timestamps
        | overrides
    )


def make_submission(submission_id, loan_id, submitted=0, received=0, **overrides):
    timestamps = {
        "submitted_at": None if submitted is None else timestamp_at(submitted),
        "received_at": timestamp_at(received),
    }
    return (
        {"submission_id": submission_id} | timestamps | make_loan(loan_id, **overrides)
    )


def prediction(loan_id, score, label, model="oak", scored=0, **overrides):
    metadata = {
        "loan_id": loan_id,
        "user_id": loan_id,
        "model_name": model,
        "scored_at": timestamp_at(scored),
    }
    return metadata | {"probability": [1 - score, score], LABEL: label} | overrides


def _to_arrow(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_df(spark, table, rows):
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(_to_arrow(table, rows), TABLE_SCHEMAS[table])


def write_parquet_file(table, rows, path):
    pq.write_table(_to_arrow(table, rows), path)


def write_tables(output_dir, **tables):
    """Write all five tables to a directory and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_parquet_file(table, tables.get(table, []), table_path(output_dir, table))
    return str(output_dir)


# é appears in both NFC and NFD form; the last two strings sort differently in UTF-8 and UTF-16.
EDGE_CASE_TEXTS = [
    None,
    "",
    " A",
    "a",
    "A",
    "é",
    "e\u0301",
    "a,b",
    'say "no"',
    "农、林",
    "\\N",
    "\uff5e",
    "\U0001f600",
]
_EDGE_CASES_BY_TYPE = {
    TEXT: [*EDGE_CASE_TEXTS, "two\nlines", "back\r\nagain"],
    INT: [None, -1, 0, 3, 999],
    DOUBLE: [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
        -1.0,
        0.125,
        999.99,
        1000.0,
        40999.99,
        41000.0,
    ],
}
_EDGE_CASES_BY_COLUMN = {
    "work_year": [
        None,
        "",
        "n/a",
        "< 1 year",
        "<1 year",
        "5 years",
        "6 years",
        "7 Years",
        "10+ years",
        "9" * 11,
    ],
    "issue_date": [
        None,
        "",
        "2021/7/1",
        "2021-02-30",
        "2022-06-30",
        "2022-07-01",
        "2021-7-1",
        "2025-03-01",
    ],
}


def _make_edge_case_features(rng, fraction):
    sampled_features = (name for name in ALL_FEATURES if rng.random() < fraction)
    return {
        name: rng.choice(
            _EDGE_CASES_BY_COLUMN.get(name, _EDGE_CASES_BY_TYPE[LOAN_TYPES[name]])
        )
        for name in sampled_features
    }


def _make_edge_case_line(rng):
    def format_field(value):
        text = "" if value is None else " ".join(str(value).splitlines())
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.7 else text

    features = {
        name: format_field(value)
        for name, value in _make_edge_case_features(rng, 0.1).items()
    }
    line = make_line(
        rng.randrange(280, 340), is_default=rng.choice([0, 0, 1, 1, 2, ""]), **features
    )
    invalid_lines = [
        HEADER,
        "\ufeff" + HEADER,
        "",
        line[:50],
        line + ",",
        line.replace(",", ";"),
        '"' + line,
    ]
    return rng.choice(invalid_lines) if rng.random() < 0.15 else line


def _with_duplicates(rows, rng):
    """Return the rows in random order, with a few duplicated and one making up about a third of the result."""
    rows = rows + rng.sample(rows, 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def odd_tables(seed=7):
    """Build small edge-case tables with nulls, duplicates, ties, non-finite numbers and unusual strings."""
    rng = random.Random(seed)

    def random_loan_fields():
        borrower = {
            "user_id": rng.choice([5, rng.randrange(60)]),
            LABEL: rng.randrange(2),
        }
        return borrower | _make_edge_case_features(rng, rng.choice([0.05, 0.5]))

    loans = [
        make_loan(loan_id, **random_loan_fields())
        for loan_id in [*range(-2, 300), 2**53, 2**53 + 1]
    ]
    lines = [
        row
        for file_id in range(1, 9)
        for row in make_delivery(
            file_id, *(_make_edge_case_line(rng) for _ in range(50))
        )
    ]
    lines += make_delivery(10, make_line(1, total_loan="9" * 400, year_of_loan=""))
    files = [
        make_file_entry(
            n,
            rng.randrange(3),
            rng.randrange(5),
            file_name=f"{n % 4}.csv",
            sent_lines=rng.choice([None, 50, 51]),
        )
        for n in range(2, 11)
    ]
    submissions = [
        make_submission(
            n,
            rng.randrange(80),
            rng.choice([None, 0, 23.99, 24, 30]),
            rng.choice([0, 24, 48, 49]),
            **random_loan_fields(),
        )
        for n in range(150)
    ]
    invalid_probabilities = [
        None,
        [],
        [0.9],
        [0.1, None],
        [0.0, math.nan],
        [-0.5, 1.5],
        [1.1, -0.1],
    ]
    predictions = [
        prediction(
            n,
            rng.choice([0.0, 0.05, 0.5, 1.0, rng.random()]),
            rng.choice([0, 0, 1, 1, 2, None]),
            model,
            n % 60,
        )
        | (
            {"probability": rng.choice(invalid_probabilities)}
            if rng.random() < 0.1
            else {}
        )
        for n in range(200, 320)
        for model in rng.sample(["oak", "Oak", "\uff5e", "\U0001f600"], 3)
    ] + [prediction(1, 0.7, 0, "one class"), prediction(1, math.nan, 1, "never judged")]
    return {
        "loans": _with_duplicates(loans, rng),
        "loan_lines": lines,
        "loan_files": files,
        "loan_applications": _with_duplicates(submissions, rng),
        "loan_scores": _with_duplicates(predictions, rng),
    }
