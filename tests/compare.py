"""Helpers for comparing Spark results with DuckDB and plain Python reference implementations."""

import math
import re

import duckdb
import numpy as np

from loanloom.schema import TABLE_SCHEMAS
from loanloom.sources import storage
from loanloom.sources.tables import literal_table, table_path

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, with a tolerance for floating-point summation error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(result, query, data_dir):
    connection = connect_duckdb(data_dir)
    columns = connection.sql(f"DESCRIBE {query}").fetchall()
    assert result.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in columns
    ]
    assert_same_rows(result.collect(), connection.sql(query).fetchall())


def pairwise_auc(labels, scores):
    """Compute a reference AUC by comparing the score of every defaulted loan with that of every repaid loan."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    if not positives.size or not negatives.size:
        return None
    return float(
        ((positives > negatives).sum() + (positives == negatives).sum() / 2)
        / (positives.size * negatives.size)
    )


def evaluate_expression(spark, expression, schema, inputs):
    """Evaluate the expression for each input, given as a single value or a tuple matching `schema`.

    The rows are shuffled so that they run through Spark's generated code, as real data does.
    """
    rows = [
        (index, *(item if isinstance(item, tuple) else [item]))
        for index, item in enumerate(inputs)
    ]
    df = literal_table(spark, rows, f"place int, {schema}").repartition(1)
    return [value for _, value in sorted(df.select("place", expression).collect())]


def executed_plan(result):
    """Run the query and return its final physical plan, omitting the initial plans replaced by AQE."""
    result.collect()
    plan_lines, initial_plan_indent = [], None
    for line in result._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if initial_plan_indent is None or indent <= initial_plan_indent:
            initial_plan_indent = indent if "== Initial Plan ==" in line else None
            plan_lines.append(re.sub(r"#\d+L?", "", line))
    return "\n".join(plan_lines)


def count_shuffled_rows(result):
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    result.collect()
    return sum_shuffle_records(
        result._jdf.queryExecution().executedPlan().executedPlan()
    )


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting the rows read from it downstream."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def snapshot_files(directory):
    """Map each file's path to its modification time, so tests can check that no file changed."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def list_scratch_folders(spark):
    """List the temporary directories that jobs have left in scratch space."""
    return [
        name
        for name in storage.list_names(spark, f"{storage.scratch_root(spark)}/loanloom")
        if "_work" in name
    ]
