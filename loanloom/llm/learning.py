"""Shared utilities for text classifiers: bounded sampling of labelled documents and a small logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.frames import sample_by_hash, limit_text_batches
from loanloom.sources import storage

TRAINING_ROWS = 20_000
NEWTON_STEPS = 50


def sample_labelled_docs(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label: str,
    max_rows: int,
    key: str,
    text: str,
) -> DataFrame:
    """Sample at most `max_rows` labelled documents by key hash, returning their `id`, `text` and `label`.

    Labels other than 0 and 1 are ignored, and keys with conflicting labels are dropped. Texts are deduplicated by key.
    """
    limit_text_batches(docs_df.sparkSession)
    valid_labels_df = labels_df.select(
        F.col(key).alias("id"), F.col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    label_ranges_df = (
        valid_labels_df.dropna()
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
    )
    sample_df = storage.materialize(
        sample_by_hash(
            label_ranges_df.filter("label = highest").drop("highest"), "id", max_rows
        )
    )
    texts_df = docs_df.select(F.col(key).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(sample_df), "id"
    )
    return texts_df.groupBy("id", "label").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression using Newton's method and return the weights and intercept.

    L2 regularization keeps them finite for any labels.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - l2_penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights[:-1], float(weights[-1])
