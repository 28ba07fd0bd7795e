"""Jobs that publish one table: typed ingestion, CSV export, model inputs, repayment calendar and calibration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import all_finite
from loanloom.jobs.summary import RowCountMismatchError, write_summary
from loanloom.operators.calibration import calibrate, fit_calibration
from loanloom.operators.categories import CategoryIndex, index_column_name
from loanloom.operators.distributions import count_by
from loanloom.operators.features import (
    assemble_features,
    drop_incomplete,
    missing_features,
)
from loanloom.operators.keys import deduplicate_loans
from loanloom.operators.portfolio import is_schedulable, repayments_by_month
from loanloom.operators.records import REJECT_COLUMNS, STATUSES, VALID, parse_lines
from loanloom.schema import LABEL, PRICE_COLUMNS, TEXT_FEATURES
from loanloom.sources import storage
from loanloom.sources.csv import read_csv, estimate_rows_per_file, write_csv_table


def ingest_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Publish the valid lines as typed rows in the `status=valid` partition and return them.

    Other lines, except headers, go to `status=quarantined` with their raw text, source and reject reason.
    Writing both as partitions of one table takes a single pass over the input. Nothing is published unless
    the stored valid, header and quarantined line counts reconcile with the input count.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines)
    with storage.publishing(spark, output_path) as folder:
        status_counts = dict(
            count_by(
                storage.materialize(parsed, folder, partition_by="status"), "status"
            ).collect()
        )
        counts = {
            f"{status}_lines": status_counts.get(status, 0) for status in STATUSES
        }
        input_count = lines.count()
        if sum(counts.values()) != input_count:
            raise RowCountMismatchError(
                f"{input_count} lines were received, but {counts} were accounted for"
            )
        write_summary(spark, folder, "ingest", input_lines=input_count, **counts)
    table = spark.read.schema(parsed.schema).parquet(output_path)
    return table.filter(F.col("status") == VALID).drop(*REJECT_COLUMNS, "status")


def export_csv(df: DataFrame, output_path: str) -> DataFrame:
    """Publish a table as CSV with headers after verifying the read-back row count, and return the exported rows."""
    spark = df.sparkSession
    with storage.publishing(spark, output_path) as folder:
        rows_written = write_csv_table(
            df, folder, rows_per_file=estimate_rows_per_file(df)
        )
        rows_read = read_csv(spark, folder, df.schema, header=True).count()
        if rows_written != rows_read:
            raise RowCountMismatchError(
                f"{rows_written} rows were written, but {rows_read} were read back"
            )
        write_summary(
            spark, folder, "export", rows=rows_written, schema=dict(df.dtypes)
        )
    return read_csv(spark, output_path, df.schema, header=True)


def publish_complete_loans(
    loans: DataFrame, features: Sequence[str], output_path: str
) -> DataFrame:
    """Publish loans that have all features to `loans`, and the missing features of the rest to `dropped`.

    Returns one row per loan, with a `kept` flag and any missing columns.
    """
    spark = loans.sparkSession
    incomplete = loans.filter(~all_finite(*features)).withColumn(
        "missing", missing_features(features)
    )
    missing_df = deduplicate_loans(incomplete, "missing").select(
        "loan_id",
        F.size("missing").alias("missing_count"),
        F.concat_ws(",", "missing").alias("missing_columns"),
    )
    with storage.publishing(spark, output_path) as folder:
        complete_df = storage.materialize(
            deduplicate_loans(drop_incomplete(loans, features)), f"{folder}/loans"
        )
        dropped_df = storage.materialize(missing_df, f"{folder}/dropped")
        write_summary(
            spark,
            folder,
            "drop_incomplete",
            kept_loans=complete_df.count(),
            dropped_loans=dropped_df.count(),
        )
    audit_df = spark.read.schema(missing_df.schema).parquet(
        f"{output_path}/loans", f"{output_path}/dropped"
    )
    return audit_df.fillna({"missing_count": 0, "missing_columns": ""}).withColumn(
        "kept", F.col("missing_count") == 0
    )


def publish_feature_vectors(
    loans: DataFrame, features: Sequence[str], output_path: str
) -> DataFrame:
    """Publish each loan's id, label and feature vector as `vectors` and return that table.

    Categorical features are index-encoded, and their mappings are published as `categories`.
    """
    spark = loans.sparkSession
    categorical_cols = [name for name in features if name in TEXT_FEATURES]
    with storage.publishing(spark, output_path) as folder:
        if categorical_cols:
            loans = CategoryIndex.fit(
                loans, categorical_cols, f"{folder}/categories"
            ).encode(loans, categorical_cols)
        cols = [
            index_column_name(name) if name in categorical_cols else name
            for name in features
        ]
        vectors = assemble_features(
            deduplicate_loans(loans, LABEL, *cols), cols
        ).select("loan_id", LABEL, "features")
        vectors.write.parquet(f"{folder}/vectors")
        write_summary(spark, folder, "feature_vectors", features=list(features))
    return spark.read.schema(vectors.schema).parquet(f"{output_path}/vectors")


def publish_repayment_calendar(loans: DataFrame, output_path: str) -> DataFrame:
    """Publish and return the repayments due per month; the summary counts the loans that cannot be scheduled."""
    spark = loans.sparkSession
    loan_terms = deduplicate_loans(loans, *PRICE_COLUMNS, "interest", "issue_date")
    with storage.publishing(spark, output_path) as folder, storage.temporary_table(
        loan_terms
    ) as table:
        repayments_by_month(table.filter(is_schedulable())).write.parquet(folder)
        write_summary(
            spark,
            folder,
            "repayment_calendar",
            loans_left_out=table.filter(~is_schedulable()).count(),
        )
    return spark.read.parquet(output_path)


def recalibrate(scored: DataFrame, calibration_path: str) -> DataFrame:
    """Fit and publish each model's calibration map for reuse with `calibrate`, and return the calibrated scores."""
    spark = scored.sparkSession
    with storage.publishing(spark, calibration_path) as folder:
        fit_calibration(scored).write.parquet(folder)
    return calibrate(scored, spark.read.parquet(calibration_path))
