"""Score document quality by combining a text classifier with a hierarchical site prior.

A classifier scores each document from its text signals. The scores are aggregated by path and by host into
a hierarchy of posteriors: a path shrinks towards its host and a host towards the corpus mean, with more
shrinkage for smaller groups. Prior strength is estimated from the true variance between groups. The
leave-one-out posterior of a document's path is then used as the prior for its classifier score.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import as_column
from loanloom.llm.arrays import (
    EncodedWords,
    list_array,
    run_starts,
    mix64,
    sorted_distinct,
    text_chunks,
    utf8_bytes,
)
from loanloom.llm.frames import (
    skew_safe_join,
    row_digest,
    stash_columns,
    restore_columns,
    workspace,
)
from loanloom.llm.learning import (
    TRAINING_ROWS,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from loanloom.sources import storage

CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
NUM_SIGNALS = len(CHARACTER_CLASSES) + 6
SHORT_WORD_BYTES = 3
# The classifier is piecewise linear in each signal, with knots at these quantiles of the training values.
KNOTS = (0, 0.01, 0.03, 0.1, 0.3, 0.7, 0.9, 0.97, 0.99, 1)
RIDGE = 0.1
# Bounds on the weight of a parent's posterior, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e9
# Probabilities are clipped this far from 0 and 1, so that no single source of evidence has infinite log-odds.
LOGIT_EPSILON = 1e-6


def _compute_chunk_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of signals per text: log word count, word lengths, repetition and character class ratios."""
    words, (data, sizes) = EncodedWords.split(pc.ascii_lower(texts)), utf8_bytes(texts)
    text_indices = words.owners
    codes = words.codes.astype(np.int64)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[codes]
    prev_codes = np.roll(codes, 1)
    prev_codes[run_starts(text_indices)] = -1

    def mean_per_word(
        indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, values, len(texts)) / np.maximum(words.counts, 1)

    def distinct_ratio(items: np.ndarray) -> np.ndarray:
        return mean_per_word(
            sorted_distinct(text_indices << 42 | items & (2**42 - 1)) >> 42
        )

    class_by_byte = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        class_by_byte[list(characters.encode())] = class_id
    positions = np.flatnonzero(class_by_byte[data])
    num_classes = len(CHARACTER_CLASSES)
    bins = (
        np.searchsorted(np.cumsum(sizes), positions, "right") * num_classes
        + class_by_byte[data[positions]]
        - 1
    )
    return np.column_stack(
        [
            np.log1p(words.counts),
            mean_per_word(text_indices, word_lengths),
            mean_per_word(text_indices, word_lengths <= SHORT_WORD_BYTES),
            mean_per_word(text_indices, codes == prev_codes),
            distinct_ratio(codes),
            distinct_ratio(mix64(prev_codes) + codes),
            np.bincount(bins, minlength=len(texts) * num_classes).reshape(
                -1, num_classes
            )
            / np.maximum(sizes, 1)[:, None],
        ]
    )


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [np.empty((0, NUM_SIGNALS)), *map(_compute_chunk_signals, text_chunks(texts))]
    )


def _encode_piecewise_linear(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each signal as its fractional position in every interval between adjacent knots, clipped to [0, 1]."""
    widths = np.diff(knots, axis=0)
    fractions = (signals[:, None, :] - knots[:-1]) / np.where(
        widths > 0, widths, np.inf
    )
    return fractions.clip(0, 1).reshape(len(signals), widths.size)


@dataclass(frozen=True)
class QualityModel:
    """An additive logistic model of the text signals. `base_rate` is the share of positive training labels."""

    knots: np.ndarray
    weights: np.ndarray
    intercept: float
    base_rate: float

    def probability(self, text: Column | str) -> Column:
        """Return the probability of high quality based on the text alone, or null if it has no words."""

        @F.arrow_udf("double")
        def classify(texts: pa.Array) -> pa.Array:
            signals = compute_text_signals(texts)
            probabilities = sigmoid(
                _encode_piecewise_linear(signals, self.knots) @ self.weights
                + self.intercept
            )
            return pa.array(probabilities, mask=signals[:, 0] == 0)

        return classify(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training_rows: int = TRAINING_ROWS,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a quality model on at most `training_rows` labelled documents. With no training data, it predicts 0.5."""

    @F.arrow_udf("array<double>")
    def extract_signals(texts: pa.Array) -> pa.Array:
        return list_array(
            compute_text_signals(texts).ravel(), np.full(len(texts), NUM_SIGNALS)
        )

    sample = sample_labelled_docs(docs, labels, label, training_rows, key, text)
    sample = (
        sample.select("id", "label", extract_signals("text").alias("signals"))
        .toArrow()
        .sort_by("id")
    )
    signals = pc.list_flatten(sample["signals"]).to_numpy().reshape(-1, NUM_SIGNALS)
    y = sample["label"].to_numpy()
    knots = (
        np.quantile(signals, KNOTS, axis=0)
        if len(y)
        else np.zeros((len(KNOTS), NUM_SIGNALS))
    )
    return QualityModel(
        knots,
        *fit_logistic(_encode_piecewise_linear(signals, knots), y, RIDGE),
        (y.sum() + 1) / (len(y) + 2),
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global mean score and the host and path prior strengths, using analysis of variance."""
    doc_count = F.col("host_docs").cast("double")
    score_sum = F.col("host_total")
    sums = host_stats.agg(
        F.count("*").alias("hosts"),
        F.sum(doc_count).alias("docs"),
        F.sum(score_sum).alias("total"),
        F.sum(score_sum * score_sum / doc_count).alias("host_fit"),
        F.sum(doc_count * doc_count).alias("host_pairs"),
        F.sum(F.col("path_pairs") / doc_count).alias("path_company"),
        *(F.sum(name).alias(name) for name in ("paths", "squares", "path_fit")),
    ).first()
    if not sums.hosts:
        return 0.5, STRONGEST_PRIOR, STRONGEST_PRIOR

    def estimate_strength(
        fit: float,
        num_groups: int,
        parent_fit: float,
        num_parents: int,
        effective_docs: float,
    ) -> float:
        """Return the clamped ratio of within-group variance to true between-group variance."""
        if sums.docs == num_groups or num_groups == num_parents:
            return STRONGEST_PRIOR
        within_var = max(sums.squares - fit, 0) / (sums.docs - num_groups)
        between_var = (
            fit - parent_fit - (num_groups - num_parents) * within_var
        ) / effective_docs
        return (
            min(max(within_var / between_var, WEAKEST_PRIOR), STRONGEST_PRIOR)
            if between_var > 0
            else STRONGEST_PRIOR
        )

    return (
        sums.total / sums.docs,
        estimate_strength(
            sums.host_fit,
            sums.hosts,
            sums.total**2 / sums.docs,
            1,
            sums.docs - sums.host_pairs / sums.docs,
        ),
        estimate_strength(
            sums.path_fit,
            sums.paths,
            sums.host_fit,
            sums.hosts,
            sums.docs - sums.path_company,
        ),
    )


def _logit(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(LOGIT_EPSILON)), F.lit(1 - LOGIT_EPSILON)
    )
    return F.log(clipped / (1 - clipped))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column | str,
    path: Column | str,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add the classifier's `text_score`, the `site_prior`, their combined `score`, and `keep` (`score >= threshold`).

    `host` and `path` identify a document's origin, such as the host and first path segment of its URL; null
    forms its own group. A null, empty or blank text gets a null `text_score` and a `score` of 0, and is
    excluded from its site's statistics. Long texts are not truncated. Duplicate rows are all kept and counted.
    Empty input returns an empty DataFrame, and input columns with the same name as an output are overwritten.
    """
    site = F.struct(as_column(host).alias("host"), as_column(path).alias("path"))
    rows = stash_columns(docs, site=site, text_score=model.probability(text))
    text_score = F.col("text_score")
    doc_count = F.col("path_docs").cast("double")
    score_sum = F.col("path_total")
    with workspace(docs.sparkSession) as materialize:
        path_stats = rows.groupBy("site").agg(
            F.count(text_score).alias("path_docs"),
            F.sum(text_score).alias("path_total"),
            F.sum(text_score * text_score).alias("squares"),
        )
        path_stats = materialize(
            path_stats.filter(doc_count > 0).withColumn("host", F.struct("site.host"))
        )
        host_stats = materialize(
            path_stats.groupBy("host").agg(
                F.sum(doc_count).alias("host_docs"),
                F.sum(score_sum).alias("host_total"),
                F.count("*").alias("paths"),
                F.sum("squares").alias("squares"),
                F.sum(score_sum * score_sum / doc_count).alias("path_fit"),
                F.sum(doc_count * doc_count).alias("path_pairs"),
            )
        )
        global_mean, host_strength, path_strength = _estimate_hyperparameters(
            host_stats
        )
        site_stats = skew_safe_join(
            path_stats,
            host_stats.select("host", "host_docs", "host_total"),
            "host",
            spread_by="site",
        )
        site_stats = storage.materialize(site_stats.drop("host", "squares"))

    def compute_posterior(level: str, prior: Column, strength: float) -> Column:
        leave_one_out_sum = F.coalesce(f"{level}_total", F.lit(0)) - F.coalesce(
            text_score, F.lit(0)
        )
        leave_one_out_count = F.coalesce(
            f"{level}_docs", F.lit(0)
        ) - text_score.isNotNull().cast("int")
        return (leave_one_out_sum + strength * prior) / (leave_one_out_count + strength)

    site_prior = compute_posterior(
        "path",
        compute_posterior("host", F.lit(global_mean), host_strength),
        path_strength,
    )
    log_odds = (
        _logit(text_score)
        - math.log(model.base_rate / (1 - model.base_rate))
        + _logit(F.col("site_prior"))
    )
    scored = (
        skew_safe_join(rows, site_stats, "site", spread_by=row_digest(docs))
        .withColumn("site_prior", site_prior)
        .withColumn(
            "score",
            F.when(text_score.isNull(), 0.0).otherwise(1 / (1 + F.exp(-log_odds))),
        )
        .withColumn("keep", F.col("score") >= threshold)
    )
    return restore_columns(scored, docs, "text_score", "site_prior", "score", "keep")
