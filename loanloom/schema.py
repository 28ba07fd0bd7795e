"""Loan table schemas and the feature column groups used by the models."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
INSTANT = TimestampType()


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The 42 columns of a loan record, in file order and with the lender's original spelling.
LOAN_TYPES: dict[str, DataType] = {
    "loan_id": BIGINT,
    "user_id": BIGINT,
    "total_loan": DOUBLE,
    "year_of_loan": INT,
    "interest": DOUBLE,
    "monthly_payment": DOUBLE,
    "class": TEXT,
    "sub_class": TEXT,
    "work_type": TEXT,
    "employer_type": TEXT,
    "industry": TEXT,
    "work_year": TEXT,
    "house_exist": INT,
    "house_loan_status": INT,
    "censor_status": INT,
    "marriage": INT,
    "offsprings": INT,
    "issue_date": TEXT,
    "use": INT,
    "post_code": DOUBLE,
    "region": INT,
    "debt_loan_ratio": DOUBLE,
    "del_in_18month": DOUBLE,
    "scoring_low": DOUBLE,
    "scoring_high": DOUBLE,
    "pub_dero_bankrup": DOUBLE,
    "early_return": INT,
    "early_return_amount": INT,
    "early_return_amount_3mon": DOUBLE,
    "recircle_b": DOUBLE,
    "recircle_u": DOUBLE,
    "initial_list_status": INT,
    "earlies_credit_mon": TEXT,
    "title": DOUBLE,
    "policy_code": DOUBLE,
    "f0": DOUBLE,
    "f1": DOUBLE,
    "f2": DOUBLE,
    "f3": DOUBLE,
    "f4": DOUBLE,
    "f5": DOUBLE,
    "is_default": INT,
}

LABEL = "is_default"
LOAN_COLUMNS = tuple(LOAN_TYPES)


def _column_range(first: str, last: str) -> tuple[str, ...]:
    return LOAN_COLUMNS[LOAN_COLUMNS.index(first) : LOAN_COLUMNS.index(last) + 1]


ALL_FEATURES = _column_range("total_loan", "f5")
TEXT_FEATURES = tuple(name for name in ALL_FEATURES if LOAN_TYPES[name] == TEXT)
NUMERIC_FEATURES = tuple(name for name in ALL_FEATURES if name not in TEXT_FEATURES)
# The 26 features of the loan default model: all numeric features except the household and review codes.
CORE_FEATURES = (
    _column_range("total_loan", "monthly_payment")
    + _column_range("use", "initial_list_status")
    + _column_range("title", "f5")
)
# The string features that describe a loan or its borrower; the other two are dates.
SEGMENT_COLUMNS = _column_range("class", "work_year")
PRICE_COLUMNS = ("total_loan", "year_of_loan", "monthly_payment")
# Sort keys for an application's submissions; the last submission is the current version.
SUBMISSION_ORDER = ("submitted_at", "submission_id")

LOAN_SCHEMA = _build_schema(LOAN_TYPES)
LINE_SCHEMA = _build_schema({"file_id": BIGINT, "line_no": BIGINT, "line": TEXT})
FILE_SCHEMA = _build_schema(
    {
        "file_id": BIGINT,
        "file_name": TEXT,
        "exported_at": INSTANT,
        "delivered_at": INSTANT,
        "sent_lines": BIGINT,
        "sent_bytes": BIGINT,
    }
)
APPLICATION_SCHEMA = _build_schema(
    {"submission_id": BIGINT, "submitted_at": INSTANT, "received_at": INSTANT}
    | {name: dtype for name, dtype in LOAN_TYPES.items() if name != LABEL}
)
SCORE_SCHEMA = _build_schema(
    {
        "loan_id": BIGINT,
        "user_id": BIGINT,
        "model_name": TEXT,
        "scored_at": INSTANT,
        "probability": ArrayType(DOUBLE),
        LABEL: INT,
    }
)

TABLE_SCHEMAS = {
    "loans": LOAN_SCHEMA,
    "loan_lines": LINE_SCHEMA,
    "loan_files": FILE_SCHEMA,
    "loan_applications": APPLICATION_SCHEMA,
    "loan_scores": SCORE_SCHEMA,
}
