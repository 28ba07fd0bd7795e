"""Data profiling: table shape, column statistics, correlations and drift between tables."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.ml.feature import StandardScaler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loanloom.functions.numbers import finite
from loanloom.operators.distributions import count_by, stack_columns, with_share
from loanloom.operators.features import assemble_features, drop_incomplete
from loanloom.operators.metrics import screen_features
from loanloom.schema import LABEL
from loanloom.sources import storage
from loanloom.sources.tables import literal_table


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, column count and schema."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)).alias(
            "table_schema"
        ),
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per distinct value of same-typed columns. Values are grouped uncast, so distinct IDs never collide."""
    is_numeric = isinstance(df.schema[columns[0]].dataType, NumericType)
    numeric_value = finite("value") if is_numeric else F.lit(None).cast("double")
    return count_by(
        stack_columns(df, columns, "value"), "column_name", "value", name="rows"
    ).select(
        "column_name",
        "rows",
        F.col("value").isNull().alias("is_null"),
        (numeric_value if is_numeric else F.col("value"))
        .isNotNull()
        .alias("is_usable"),
        numeric_value.alias("number"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, non-finite and exact distinct counts, plus the min, max and mean, for every column."""
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    value_counts = reduce(
        DataFrame.unionByName,
        (_value_counts(df, names) for names in columns_by_type.values()),
    )

    row_count, numeric_value, is_null, is_usable = (
        F.col(name) for name in ("rows", "number", "is_null", "is_usable")
    )
    count_exprs = {
        "total_rows": F.sum(row_count),
        "null_rows": F.sum(F.when(is_null, row_count)),
        "non_finite_rows": F.sum(F.when(~is_null & ~is_usable, row_count)),
        "distinct_values": F.count_if(is_usable),
    }
    stats = value_counts.groupBy("column_name").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.try_divide(
            F.sum(numeric_value * row_count), F.sum(F.when(is_usable, row_count))
        ).alias("mean_value"),
    )
    column_metadata = literal_table(
        df.sparkSession,
        [(name, position, dtype) for position, (name, dtype) in enumerate(df.dtypes)],
        "column_name string, column_position int, data_type string",
    )
    return column_metadata.join(stats, "column_name", "left").fillna(
        0, list(count_exprs)
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over complete rows; null if either column is constant.

    Tasks exchange only a matrix of sums, whose size depends on the number of columns alone.
    """
    spark = df.sparkSession
    pairs = list(combinations(range(len(columns)), 2))
    correlations = {}
    with storage.temporary_table(
        drop_incomplete(df, columns).select(*columns)
    ) as complete_rows:
        row_count = complete_rows.count()
        if row_count > 1:
            vectors = assemble_features(complete_rows, columns)
            # Standardise first so that a column with very low variance is not treated as constant.
            scaler = StandardScaler(
                inputCol="features", outputCol="standard", withMean=True
            ).fit(vectors)
            matrix = (
                Correlation.corr(scaler.transform(vectors), "standard")
                .first()[0]
                .toArray()
            )
            has_variance = scaler.std.toArray() > 0
            correlations = {
                (a, b): float(matrix[a, b].clip(-1, 1))
                for a, b in pairs
                if has_variance[a] and has_variance[b]
            }
    return literal_table(
        spark,
        [
            (columns[a], columns[b], row_count, correlations.get((a, b)))
            for a, b in pairs
        ],
        "column_a string, column_b string, loans bigint, correlation double",
    )


def compute_category_drift(
    book: DataFrame, submissions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each category's count and share in both tables; `unseen` flags non-null values absent from `book`."""
    baseline = book.select(*columns, F.lit(True).alias("in_book"))
    current = submissions.select(*columns, F.lit(False).alias("in_book"))
    counts = (
        stack_columns(
            baseline.unionByName(current), columns, "category", keep=["in_book"]
        )
        .groupBy("column_name", "category")
        .agg(
            F.count_if("in_book").alias("book_loans"),
            F.count_if(~F.col("in_book")).alias("submissions"),
        )
    )
    return (
        counts.transform(with_share, ["column_name"], "book_loans", "book_share")
        .transform(with_share, ["column_name"], "submissions", "submission_share")
        .withColumn(
            "unseen", F.col("category").isNotNull() & (F.col("book_loans") == 0)
        )
    )


def compute_numeric_drift(
    book: DataFrame, submissions: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Per feature, the chance that a submission's value is above a book loan's, ties counting half.

    It is 0.5 without drift. Unlike a difference of means it needs no scale, and outliers hardly move it.
    """
    baseline, current = (
        df.select(*features, F.lit(label).alias(LABEL))
        for label, df in enumerate([book, submissions])
    )
    return screen_features(baseline.unionByName(current), features).select(
        "feature",
        (F.col("loans") - F.col("defaults")).alias("book_loans"),
        F.col("defaults").alias("submissions"),
        F.col("auc").alias("chance_higher"),
    )
