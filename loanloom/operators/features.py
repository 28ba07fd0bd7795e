"""Feature preparation for loan models: missing values, feature vectors and random splits.

A numeric value is missing if it is null, NaN or infinite.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import all_finite, finite, finite_or
from loanloom.operators.distributions import with_share
from loanloom.operators.keys import join_lookup
from loanloom.schema import LABEL

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.75
SEED = 42
# An account with more loans than this is treated as a pooled account shared by many borrowers.
POOLED_LOAN_THRESHOLD = 100


def drop_incomplete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.filter(all_finite(*features))


def missing_features(features: Sequence[str]) -> Column:
    """Return the names of the row's missing features, in the given order.

    Iterates over an array because a check per column would make Spark generate a method too large for the JVM to compile.
    """
    values = F.array(*features).cast("array<double>")
    return F.array_compact(
        F.zip_with(
            values,
            F.lit(list(features)),
            lambda x, name: F.when(finite(x).isNull(), name),
        )
    )


def compute_feature_means(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row with the mean of each feature's non-missing values; null if all are missing."""
    return df.agg(*(F.avg(finite(name)).alias(name) for name in features))


def impute_with_means(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Impute missing values with each feature's mean over `df`, and count them per row in `missing_count`."""
    means = compute_feature_means(df, features).select(F.struct(*features)).scalar()
    with_means = df.withColumns(
        {"missing_count": F.size(missing_features(features)), "_means": means}
    )
    return with_means.withColumns(
        {name: finite_or(name, F.col(f"_means.{name}")) for name in features}
    ).drop("_means")


def assemble_features(
    df: DataFrame, features: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble the features, in order, into an MLlib vector column. Nulls become NaN."""
    return VectorAssembler(
        inputCols=list(features), outputCol=output_col, handleInvalid="keep"
    ).transform(df)


def unpack_vector(
    df: DataFrame, length: int, vector_col: str = "features"
) -> DataFrame:
    """Replace a vector column with the columns `slot_00`, `slot_01`, ..., using null for missing entries."""
    other_cols = [name for name in df.columns if name != vector_col]
    slot_cols = [
        F.get(vector_col, slot).alias(f"slot_{slot:02d}") for slot in range(length)
    ]
    return df.withColumn(
        vector_col, F.transform(vector_to_array(F.col(vector_col)), finite)
    ).select(*other_cols, *slot_cols)


def _hash_uniform(key: str, seed: int) -> Column:
    """Hash the key and seed to a deterministic pseudo-random value in [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), key), 11) / 2.0**53
    )


def assign_split(
    key: str = "loan_id", train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign `train` with probability `train_fraction`, otherwise `test`.

    Unlike `randomSplit`, a key's assignment is stable when the data is repartitioned or rows are added.
    """
    return F.when(_hash_uniform(key, seed) < train_fraction, TRAIN).otherwise(TEST)


def split_by_borrower(
    loans: DataFrame, pooled_threshold: int = POOLED_LOAN_THRESHOLD, seed: int = SEED
) -> DataFrame:
    """Add a `split` column that keeps each borrower's loans in the same split. Expects one row per loan.

    Accounts with more than `pooled_threshold` loans are flagged as `pooled` and split per loan instead.
    """
    pooled_accounts = (
        loans.groupBy("user_id")
        .agg((F.count("*") > pooled_threshold).alias("pooled"))
        .filter("pooled")
    )
    split = F.when(F.col("pooled"), assign_split(seed=seed)).otherwise(
        assign_split("user_id", seed=seed + 1)
    )
    flagged = join_lookup(
        loans, pooled_accounts, "user_id", spread_by="loan_id"
    ).fillna({"pooled": False})
    return flagged.withColumn("split", split)


def assign_fold(num_folds: int, key: str = "loan_id", seed: int = SEED) -> Column:
    """Assign a uniformly distributed fold index in [0, `num_folds`), stable per key like `assign_split`."""
    return F.floor(_hash_uniform(key, seed) * num_folds).cast("int")


def compute_label_balance(split_loans: DataFrame) -> DataFrame:
    """Compute each label's loan count and share in the train and test splits."""
    counts = split_loans.groupBy(LABEL).agg(
        F.count("*").alias("loans"),
        F.count_if(F.col("split") == TRAIN).alias("train_loans"),
        F.count_if(F.col("split") == TEST).alias("test_loans"),
    )
    for split in (TRAIN, TEST):
        counts = with_share(counts, count=f"{split}_loans", name=f"{split}_share")
    return counts


def compute_borrower_overlap(split_loans: DataFrame) -> DataFrame:
    """Summarize test loans by whether their borrower also appears in the training split."""
    is_test = F.col("split") == TEST
    borrowers = split_loans.groupBy("user_id").agg(
        F.bool_or(~is_test).alias("in_training"),
        F.count_if(is_test).alias("test_loans"),
        F.count_if(is_test & (F.col(LABEL) == 1)).alias("defaults"),
    )
    return (
        borrowers.filter(F.col("test_loans") > 0)
        .groupBy("in_training")
        .agg(
            F.count("*").alias("borrowers"),
            F.sum("test_loans").alias("test_loans"),
            (F.sum("defaults") / F.sum("test_loans")).alias("default_rate"),
        )
    )
