"""Dictionary encoding of string columns, with indices assigned by descending frequency.

Fitting MLlib's `StringIndexer` collects every label in one process and breaks ties in UTF-16 order.
These dictionaries are stored as a table of any size, and break ties in UTF-8 byte order as Spark SQL does.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.distributions import count_by, stack_columns
from loanloom.operators.keys import ROW_OVERHEAD_BYTES, salt, replicate_with_salts
from loanloom.operators.ordering import with_running_totals
from loanloom.sources import storage
from loanloom.sources.tables import evaluated, literal_table

# Size limit for the part of a column's dictionary that is sent to every task: about 18,000 short values.
HEAD_BYTES = 1024 * 1024
_STORED_SCHEMA = "column_name string, category_index int, category string, loans bigint, running_bytes bigint"


def index_column_name(column: str) -> str:
    """Return the name of the column that holds the category indices for `column`."""
    return f"{column}2"


def _index_categories(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    entries = counts.filter(F.col("category").isNotNull()).withColumns(
        {"entries": F.lit(1), "bytes": F.octet_length("category") + ROW_OVERHEAD_BYTES}
    )
    ranked = with_running_totals(
        entries,
        ["column_name"],
        [-F.col("loans"), F.col("category")],
        ["entries", "bytes"],
    )
    null_placeholders = literal_table(
        counts.sparkSession, [(name, None, 0) for name in columns], counts.schema
    )
    reserved_entries = (
        counts.unionByName(null_placeholders)
        .groupBy("column_name")
        .agg(
            F.count("category").cast("int").alias("category_index"),
            F.sum(F.when(F.col("category").isNull(), F.col("loans"))).alias("loans"),
        )
    )
    index = (F.col("running_entries") - 1).cast("int").alias("category_index")
    indexed_entries = ranked.select(
        "column_name", index, "category", "loans", "running_bytes"
    )
    return indexed_entries.unionByName(reserved_entries, allowMissingColumns=True)


class CategoryIndex:
    """Stored category dictionaries for a set of string columns.

    Each column's values are indexed from 0. An extra entry, with a null category and the next index,
    is reserved for nulls and for values not seen during fitting.
    """

    def __init__(self, entries: DataFrame, head_bytes: int = HEAD_BYTES):
        self._stored = entries
        self._in_head = F.col("category").isNull() | (
            F.col("running_bytes") <= head_bytes
        )

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], path: str | None = None
    ) -> Self:
        """Fit all dictionaries in one scan and write them to `path`.

        Without a path they are written to temporary storage, unless they are small enough to stay in memory.
        """
        values = stack_columns(df, columns, "category")
        with storage.temporary_table(
            count_by(values, "column_name", "category")
        ) as counts:
            entries = _index_categories(counts, columns)
            total_bytes = F.sum(
                F.coalesce(F.octet_length("category"), F.lit(0)) + ROW_OVERHEAD_BYTES
            )
            if path is None and (counts.agg(total_bytes).first()[0] or 0) <= HEAD_BYTES:
                return cls(evaluated(entries))
            return cls(storage.materialize(entries, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str, head_bytes: int = HEAD_BYTES) -> Self:
        return cls(spark.read.schema(_STORED_SCHEMA).parquet(path), head_bytes)

    def save(self, path: str) -> None:
        self._stored.write.parquet(path)

    def entries(self) -> DataFrame:
        return self._stored.drop("running_bytes")

    @cached_property
    def _heads(self) -> dict[str, list[Row]]:
        """Each column's most frequent entries that fit the size limit, followed by its reserved entry."""
        heads: dict[str, list[Row]] = {}
        for entry in sorted(
            self._stored.filter(self._in_head).collect(),
            key=lambda row: row.category_index,
        ):
            heads.setdefault(entry.column_name, []).append(entry)
        return heads

    def size(self, column: str) -> int:
        """Return the number of indices for the column, including the reserved one."""
        return self._heads[column][-1].category_index + 1

    def encode(
        self, df: DataFrame, columns: Sequence[str], key: str = "loan_id"
    ) -> DataFrame:
        """Add each column's category index, named by `index_column_name`. No row is dropped and no index is null.

        The most frequent entries, normally the whole dictionary, are looked up without a shuffle. Any remaining
        entries are resolved with a join salted by `key`.
        """
        encoded = df
        for column in columns:
            index_col = index_column_name(column)
            labels = [entry.category for entry in self._heads[column][:-1]]
            encoded = StringIndexerModel.from_labels(
                labels, column, index_col, handleInvalid="keep"
            ).transform(encoded)
            if len(labels) < self.size(column) - 1:
                tail = self._stored.filter(
                    (F.col("column_name") == column) & ~self._in_head
                )
                rare_lookup = tail.select(
                    F.col("category").alias(column),
                    F.col("category_index").alias(index_col),
                )
                encoded = encoded.withColumn(
                    index_col, F.when(F.col(index_col) < len(labels), F.col(index_col))
                )
                encoded = _look_up_rare(encoded, rare_lookup, column, key).fillna(
                    self.size(column) - 1, index_col
                )
        return encoded.select(
            *df.columns,
            *(F.col(index_column_name(column)).cast("int") for column in columns),
        )


def _look_up_rare(
    df: DataFrame, rare_lookup: DataFrame, column: str, key: str
) -> DataFrame:
    index_col = index_column_name(column)
    needs_lookup = F.col(index_col).isNull() & F.col(column).isNotNull()
    # Rows that need no lookup get a negative salt, which never matches and spreads them evenly across partitions.
    negative_salt = -1 - F.shiftrightunsigned(F.hash(key), 1)
    return (
        df.withColumn("_salt", F.when(needs_lookup, salt(key)).otherwise(negative_salt))
        .join(
            replicate_with_salts(rare_lookup.withColumnRenamed(index_col, "_rare")),
            [column, "_salt"],
            "left",
        )
        .withColumn(index_col, F.coalesce(index_col, "_rare"))
        .drop("_salt", "_rare")
    )
