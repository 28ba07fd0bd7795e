"""Feature engineering, train/test splits and feature selection for the loan book."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.tables import publish_complete_loans, publish_feature_vectors
from loanloom.operators.categories import CategoryIndex
from loanloom.operators.features import (
    compute_borrower_overlap,
    impute_with_means,
    compute_label_balance,
    split_by_borrower,
    assign_split,
    unpack_vector,
)
from loanloom.operators.keys import deduplicate_loans, deduplicate
from loanloom.operators.metrics import screen_features
from loanloom.operators.profiling import compute_correlations, compute_numeric_drift
from loanloom.operators.risk import information_values
from loanloom.plans import sql_parts as sql
from loanloom.schema import (
    ALL_FEATURES,
    CORE_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from loanloom.sources.storage import scratch_path
from loanloom.sources.tables import read_table


def category_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the category-to-index mappings for the text columns.

    Indices start at 0 in descending order of frequency. Each column's last index is reserved for nulls and
    unseen values, and its count is the number of null rows.
    """
    loans = read_table(spark, data_dir, "loans")
    return CategoryIndex.fit(
        loans, TEXT_FEATURES, scratch_path(spark, "categories")
    ).entries()


CATEGORY_INDEX_FIT_SQL = f"""
    SELECT column_name,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_index,
           category, count(*) AS loans
    FROM {sql.CATEGORY_VALUES} WHERE category IS NOT NULL GROUP BY column_name, category
    UNION ALL """ + sql.render_per_column(
    "SELECT '{name}', count(DISTINCT {column})::INT, NULL, count(*) - count({column}) FROM loans",
    TEXT_FEATURES,
)
_DICTIONARY = f"WITH dictionary AS MATERIALIZED ({CATEGORY_INDEX_FIT_SQL})"
_INDEX = """(SELECT min(category_index) FROM dictionary
             WHERE column_name = '{name}' AND (category = {column} OR category IS NULL))"""


def category_index_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each submission with the loan book's category index, keeping nulls and unseen values.

    Encoded columns get the suffix `2`, as in `class2`. The index is fitted on the loan book only, and
    redelivered submissions are deduplicated.
    """
    index = CategoryIndex.fit(read_table(spark, data_dir, "loans"), TEXT_FEATURES)
    submissions = read_table(spark, data_dir, "loan_applications").select(
        "submission_id", "loan_id", *TEXT_FEATURES
    )
    # Deduplicate after encoding, so that each shuffled row is only a few integers.
    encoded = index.encode(submissions, TEXT_FEATURES, key="submission_id").drop(
        *TEXT_FEATURES
    )
    return deduplicate(encoded, ["submission_id"])


CATEGORY_INDEX_APPLY_SQL = f"""
    {_DICTIONARY}
    SELECT submission_id, loan_id, {sql.render_per_column(_INDEX + " AS {name}2", TEXT_FEATURES, ", ")} FROM {sql.SUBMISSIONS}"""


def incomplete_loans_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loans with no missing numeric features, and report which loans were dropped.

    Returns one row per loan, with the names of its missing features and whether it was kept.
    """
    loans = read_table(spark, data_dir, "loans")
    return publish_complete_loans(
        loans, NUMERIC_FEATURES, scratch_path(spark, "complete_loans")
    )


_PRESENT = "CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"
_IS_MISSING = f"({_PRESENT} IS NULL)"
INCOMPLETE_LOANS_DROP_SQL = f"""
    SELECT loan_id, {sql.render_per_column(_IS_MISSING + "::INT", NUMERIC_FEATURES, " + ")} AS missing_count,
           concat_ws(',', {sql.render_per_column(f"if({_IS_MISSING}, '{{name}}', NULL)", NUMERIC_FEATURES, ", ")})
               AS missing_columns,
           missing_count = 0 AS kept
    FROM {sql.BOOK}"""


def missing_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with the loan book's column means.

    Loans are deduplicated before computing the means. `missing_count` is the number of values imputed per loan.
    """
    loans = deduplicate_loans(read_table(spark, data_dir, "loans"), *CORE_FEATURES)
    return impute_with_means(loans, CORE_FEATURES).select(
        "loan_id", "missing_count", *CORE_FEATURES
    )


MISSING_MEAN_FILL_SQL = f"""
    SELECT loan_id, {sql.render_per_column(_IS_MISSING + "::INT", CORE_FEATURES, " + ")} AS missing_count,
           {sql.render_per_column(f"coalesce({_PRESENT}, avg({_PRESENT}) OVER ()) AS {{column}}", CORE_FEATURES, ", ")}
    FROM {sql.BOOK}"""


def _materialize_vectors(
    spark: SparkSession, data_dir: str, features: tuple[str, ...]
) -> DataFrame:
    vectors = publish_feature_vectors(
        read_table(spark, data_dir, "loans"),
        features,
        scratch_path(spark, "feature_vectors"),
    )
    return unpack_vector(vectors, len(features))


def _slots_sql(features: tuple[str, ...]) -> str:
    slot_exprs = (
        (_INDEX if name in TEXT_FEATURES else _PRESENT).format(
            name=name, column=f'"{name}"'
        )
        for name in features
    )
    return ", ".join(
        f"({expr})::DOUBLE AS slot_{index:02d}" for index, expr in enumerate(slot_exprs)
    )


def feature_vectors_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each loan's label and a vector of its 26 numeric features, and return one column per slot.

    Slots follow the table's column order. No loans are dropped: missing values appear as null slots.
    """
    return _materialize_vectors(spark, data_dir, CORE_FEATURES)


FEATURE_VECTORS_NUMERIC_SQL = (
    f"SELECT loan_id, is_default, {_slots_sql(CORE_FEATURES)} FROM {sql.BOOK}"
)


def feature_vectors_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a vector of all 39 features for each loan, and return one column per slot.

    Text features are encoded as in `category_index_fit`, and the mappings are saved with the vectors.
    """
    return _materialize_vectors(spark, data_dir, ALL_FEATURES)


FEATURE_VECTORS_FULL_SQL = f"{_DICTIONARY} SELECT loan_id, is_default, {_slots_sql(ALL_FEATURES)} FROM {sql.BOOK}"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split loans deterministically into training and test sets, roughly 75/25.

    The split is based on a hash of the loan id, so duplicates get the same split and adding loans does not
    reassign existing ones.
    """
    return deduplicate_loans(
        read_table(spark, data_dir, "loans"), "user_id", LABEL
    ).withColumn("split", assign_split())


def borrower_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the loan book roughly 75/25, keeping each borrower's loans in the same split.

    This prevents borrower leakage between training and test sets. An account with over 100 loans is marked
    `pooled` and split per loan. Splits are based on id hashes, so they are stable as loans are added.
    """
    loans = deduplicate_loans(read_table(spark, data_dir, "loans"), "user_id", LABEL)
    return split_by_borrower(loans).select(*loans.columns, "pooled", "split")


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of the training and test sets.

    Returns one row per label, with its loan count and share in each split.
    """
    return compute_label_balance(train_test_split(spark, data_dir))


def split_borrower_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test loans whose borrowers also appear in the training set; this leakage can inflate metrics.

    Groups the test set by `in_training`, with the borrower count, loan count and default rate of each group.
    """
    return compute_borrower_overlap(train_test_split(spark, data_dir))


def category_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text feature's information value for default, to decide whether it is worth encoding.

    Loans are deduplicated. Rare categories inflate the value, so interpret it alongside the category count.
    """
    loans = deduplicate_loans(
        read_table(spark, data_dir, "loans"), LABEL, *TEXT_FEATURES
    )
    return information_values(loans, TEXT_FEATURES)


CATEGORY_INFORMATION_VALUE_SQL = sql.render_per_column(
    f"""
    SELECT '{{name}}' AS column_name, count(*) AS categories, sum((bad - good) * ln(bad / good)) AS information_value
    FROM (SELECT defaults / sum(defaults) OVER () AS bad, repaid / sum(repaid) OVER () AS good
          FROM (SELECT sum(is_default) + 0.5::DOUBLE AS defaults, sum(1 - is_default) + 0.5::DOUBLE AS repaid
                FROM {sql.BOOK} GROUP BY {{column}}))
    HAVING count(*) > 0""",
    TEXT_FEATURES,
)


def feature_auc_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate AUC for predicting default.

    The feature value is used as the score, and missing values are excluded. An AUC of 0.5 means no signal;
    below 0.5, higher values indicate lower risk.
    """
    loans = deduplicate_loans(
        read_table(spark, data_dir, "loans"),
        LABEL,
        *NUMERIC_FEATURES,
        few_repeated=True,
    )
    return screen_features(loans, NUMERIC_FEATURES)


_FEATURE_VALUES = sql.render_per_column(
    "SELECT '{name}' AS feature, {column}::DOUBLE AS score, is_default FROM book WHERE isfinite(score)",
    NUMERIC_FEATURES,
)
_SCREENING = f"""
    SELECT feature, coalesce(positives + negatives, 0) AS loans, coalesce(positives, 0) AS defaults, auc
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature)
    LEFT JOIN {sql.rank_sum_auc(f"({_FEATURE_VALUES})", "feature")} USING (feature)"""
FEATURE_AUC_SCREENING_SQL = f"WITH book AS MATERIALIZED {sql.BOOK} {_SCREENING}"


def application_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift between new submissions and the loan book used for training.

    `chance_higher` is the exact probability that a submission's value exceeds a book loan's: 0.5 without drift.
    """
    book = deduplicate_loans(read_table(spark, data_dir, "loans"), *NUMERIC_FEATURES)
    submissions = deduplicate(
        read_table(spark, data_dir, "loan_applications"),
        ["submission_id"],
        *NUMERIC_FEATURES,
    )
    return compute_numeric_drift(book, submissions, NUMERIC_FEATURES)


APPLICATION_FEATURE_DRIFT_SQL = f"""
    WITH book AS MATERIALIZED (
        SELECT * REPLACE (0 AS is_default) FROM {sql.BOOK}
        UNION ALL BY NAME SELECT *, 1 AS is_default FROM {sql.SUBMISSIONS})
    SELECT feature, loans - defaults AS book_loans, defaults AS submissions, auc AS chance_higher FROM ({_SCREENING})"""

_CORRELATED = (*CORE_FEATURES, LABEL)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the model features and the default label.

    All pairs use the same deduplicated loans, excluding any with missing features. The correlation is null
    if either column is constant.
    """
    return compute_correlations(
        deduplicate_loans(read_table(spark, data_dir, "loans"), *_CORRELATED),
        _CORRELATED,
    )


FEATURE_CORRELATIONS_SQL = f"""
    WITH complete AS MATERIALIZED (
             SELECT [{sql.render_per_column("{column}::DOUBLE", _CORRELATED, ", ")}] AS x
             FROM {sql.BOOK} WHERE {sql.all_finite(CORE_FEATURES)}),
         names AS (SELECT unnest({list(_CORRELATED)}) AS name, unnest(range({len(_CORRELATED)})) + 1 AS place)
    SELECT a.name AS column_a, b.name AS column_b, count(x) AS loans,
           nullif(corr(x[a.place], x[b.place]), 'NaN'::DOUBLE) AS correlation
    FROM names a JOIN names b ON a.place < b.place LEFT JOIN complete ON true GROUP BY a.name, b.name"""
