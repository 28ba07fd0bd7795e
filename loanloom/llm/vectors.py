"""Prepare embeddings for the vector operators: deduplicate by id and convert to float64 matrices within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_embeddings(
    embeddings_df: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return one `vector` per `id`, set to null if it is empty, all zeros or has a null or non-finite component.

    Rows with a null id are dropped. For duplicate ids, the valid vector that sorts last is kept.
    """
    is_finite = F.forall(
        vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_vector = F.when(
        is_finite & F.exists(vector_col, lambda x: x != 0), F.col(vector_col)
    )
    vectors_df = embeddings_df.select(
        F.col(id_col).cast("bigint").alias("id"), valid_vector.alias("vector")
    )
    return (
        vectors_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def get_max_dimensions(vectors_df: DataFrame) -> int:
    """Return the largest vector dimension, or 1 if there are no vectors."""
    return vectors_df.agg(F.max(F.array_size("vector"))).first()[0] or 1


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded or truncated to `dimensions`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]
