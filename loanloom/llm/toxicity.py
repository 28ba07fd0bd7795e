"""Deobfuscate documents and score them for toxicity.

A few words can make a text toxic, regardless of its length. The model therefore learns cues (whole words
and word prefixes), each weighted by how reliably it indicates toxicity. A logistic regression maps the
weights of a text's most toxic words to a score, controlling for the chance matches that come with a larger
vocabulary. It is fitted on leave-one-out weights to avoid target leakage, so that training features are
comparable to those of unseen texts.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import EncodedWords, list_array, sorted_distinct, text_chunks
from loanloom.llm.deobfuscation import CharacterModel, fit_character_model
from loanloom.llm.expressions import to_valid_utf8
from loanloom.llm.frames import stash_columns, restore_columns, workspace
from loanloom.llm.learning import (
    TRAINING_ROWS,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from loanloom.llm.shingles import SimilarityConfig, shingle_sets

# A cue is a prefix of one of these lengths, taken from a word plus its trailing space.
CUE_LENGTHS = (4, 5, 6, 40)
MAX_CUES = 20_000
MIN_TOXIC_TEXTS = 2
# A cue's toxicity rate is estimated as the lower bound of its Wilson interval at this z-score.
WILSON_Z = 2.0
TOP_TOXIC_WORDS = 3
RIDGE = 0.01

_ONLY_LETTERS = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_lowercase else ord(" ")
    for byte in range(256)
)
_WIDE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


def _normalise_texts(char_model: CharacterModel, texts: pa.Array) -> pa.Array:
    """Deobfuscate texts and replace non-letters with spaces."""
    letters = pa.array(
        [text.translate(_ONLY_LETTERS) for text in char_model.restore(texts)],
        pa.string(),
    )
    return pc.replace_substring_regex(letters, _WIDE_PUNCTUATION, " ")


def _wilson_lower_bound(
    toxic_counts: np.ndarray | Column, doc_counts: np.ndarray | Column
) -> np.ndarray | Column:
    margin = (
        WILSON_Z
        * (toxic_counts * (doc_counts - toxic_counts) / doc_counts + WILSON_Z**2 / 4)
        ** 0.5
    )
    return (toxic_counts + WILSON_Z**2 / 2 - margin) / (doc_counts + WILSON_Z**2)


@dataclass(frozen=True)
class CueCounts:
    """Document frequencies of the `cues`, over all training `texts` and over the `toxic` ones."""

    cues: pa.Array
    texts: np.ndarray
    toxic: np.ndarray
    base_rate: float

    def weights(self, held_out_label: int | None = None) -> np.ndarray:
        """Return each cue's toxicity rate in excess of the base rate, plus a trailing 0 for unknown cues.

        If `held_out_label` is given, one text with that label is left out of the counts.
        """
        doc_counts = np.maximum(self.texts - (held_out_label is not None), 1)
        toxic_counts = np.minimum(self.toxic - (held_out_label == 1), doc_counts)
        excess_rate = np.maximum(
            _wilson_lower_bound(toxic_counts, doc_counts) - self.base_rate, 0
        )
        return np.append(np.where(toxic_counts >= MIN_TOXIC_TEXTS, excess_rate, 0), 0)

    def evidence(
        self, normalized_texts: pa.Array, held_out_label: int | None = None
    ) -> np.ndarray:
        """Return each text's features: the top weights of its distinct words, descending, and its vocabulary size.

        A word's weight is the maximum over its cues. The size is log-scaled to roughly [0, 1].
        """
        words = EncodedWords.split(normalized_texts)
        cue_weights = self.weights(held_out_label)
        terminated_words = pc.binary_join_element_wise(words.vocabulary, "", " ")
        cue_indices = (
            pc.index_in(pc.utf8_slice_codeunits(terminated_words, 0, length), self.cues)
            for length in CUE_LENGTHS
        )
        word_weights = np.max(
            [cue_weights[indices.fill_null(-1).to_numpy()] for indices in cue_indices],
            axis=0,
        )
        doc_indices, word_ids = np.divmod(
            sorted_distinct(words.owners << 32 | words.codes), 2**32
        )
        log_vocab_sizes = (
            np.log1p(np.bincount(doc_indices, minlength=len(normalized_texts))) / 10
        )

        doc_indices = doc_indices[word_weights[word_ids] > 0]
        positive_weights = word_weights[word_ids[word_weights[word_ids] > 0]]
        ranks = np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
        top_weights = np.zeros((len(normalized_texts), TOP_TOXIC_WORDS))
        is_top = ranks < TOP_TOXIC_WORDS
        top_weights[doc_indices[is_top], ranks[is_top]] = positive_weights[
            np.lexsort((-positive_weights, doc_indices))
        ][is_top]
        return np.column_stack([top_weights, log_vocab_sizes])


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, cue counts, and a logistic regression on the cue features.

    Features are clipped to the `bounds` seen in training, so that the regression never extrapolates.
    """

    characters: CharacterModel
    cues: CueCounts
    bounds: tuple[np.ndarray, np.ndarray]
    weights: np.ndarray
    intercept: float

    def probability(self, text_col: Column | str) -> Column:
        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            features = np.vstack(
                [
                    self.cues.evidence(_normalise_texts(self.characters, chunk))
                    for chunk in text_chunks(texts)
                ]
            )
            return pa.array(
                sigmoid(features.clip(*self.bounds) @ self.weights + self.intercept)
            )

        return score(to_valid_utf8(text_col))


def _build_training_examples(
    sample_df: DataFrame, char_model: CharacterModel
) -> DataFrame:
    """Normalize the sampled texts and deduplicate them by label and minimum shingle hash (MinHash).

    Texts that share both are mostly duplicates, and many copies of a toxic text would inflate all its word weights.
    """

    @F.arrow_udf("plain string, family bigint")
    def normalize_and_hash(texts: pa.Array) -> pa.Array:
        normalized_texts = pa.chunked_array(
            [_normalise_texts(char_model, chunk) for chunk in text_chunks(texts)],
            pa.string(),
        )
        min_hashes = pa.array(
            [
                shingles[:1].sum()
                for shingles in shingle_sets(normalized_texts, SimilarityConfig.width)
            ],
            pa.int64(),
        )
        return pa.StructArray.from_arrays(
            [normalized_texts.combine_chunks(), min_hashes], ["plain", "family"]
        )

    texts_df = sample_df.select(
        "id", "label", normalize_and_hash(to_valid_utf8("text")).alias("text")
    )
    first_row_aggs = F.min("id").alias("id"), F.min_by("text.plain", "id").alias(
        "plain"
    )
    return texts_df.groupBy("label", "text.family").agg(*first_row_aggs)


def _count_cues(examples_df: DataFrame) -> CueCounts:
    def extract_cues(word: Column) -> Column:
        return F.array(
            *(
                F.left(F.concat(word, F.lit(" ")), F.lit(length))
                for length in CUE_LENGTHS
            )
        )

    words = F.array_remove(F.array_distinct(F.split("plain", " ")), "")
    cues_df = examples_df.select(
        "label",
        F.explode(F.array_distinct(F.flatten(F.transform(words, extract_cues)))).alias(
            "cue"
        ),
    )
    counts_df = cues_df.groupBy("cue").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    )
    toxicity_rate = _wilson_lower_bound(F.col("toxic"), F.col("texts"))
    ranked_df = counts_df.filter(F.col("toxic") >= MIN_TOXIC_TEXTS).orderBy(
        toxicity_rate.desc(), "cue"
    )
    top_cues = ranked_df.limit(MAX_CUES).toArrow()
    doc_counts = top_cues["texts"].to_numpy()
    toxic_counts = top_cues["toxic"].to_numpy()
    return CueCounts(
        top_cues["cue"].combine_chunks(),
        doc_counts,
        toxic_counts,
        examples_df.agg(F.avg("label")).first()[0] or 0.0,
    )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    training_rows: int = TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the character model on all documents, and the classifier on at most `training_rows` labelled ones.

    Without any labels, every text gets the same low score.
    """
    char_model = fit_character_model(docs_df, text_col)
    with workspace(docs_df.sparkSession) as materialize:
        examples_df = materialize(
            _build_training_examples(
                sample_labelled_docs(
                    docs_df, labels_df, label_col, training_rows, id_col, text_col
                ),
                char_model,
            )
        )
        cue_counts = _count_cues(examples_df)

        @F.arrow_udf("array<double>")
        def compute_leave_one_out_features(
            normalized_texts: pa.Array, labels: pa.Array
        ) -> pa.Array:
            features_if_clean, features_if_toxic = (
                np.vstack(
                    [
                        cue_counts.evidence(chunk, held_out_label)
                        for chunk in text_chunks(normalized_texts)
                    ]
                )
                for held_out_label in (0, 1)
            )
            rows = np.where(
                labels.to_numpy()[:, None] == 1, features_if_toxic, features_if_clean
            )
            return list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))

        training_table = (
            examples_df.select(
                "id",
                "label",
                compute_leave_one_out_features("plain", "label").alias("evidence"),
            )
            .toArrow()
            .sort_by("id")
        )
    # Append an all-zero example that labels empty text as non-toxic.
    features = np.pad(
        pc.list_flatten(training_table["evidence"])
        .to_numpy()
        .reshape(-1, TOP_TOXIC_WORDS + 1),
        [(0, 1), (0, 0)],
    )
    regression = fit_logistic(
        features, np.append(training_table["label"].to_numpy(), 0), RIDGE
    )
    return ToxicityModel(
        char_model,
        cue_counts,
        (features.min(axis=0), features.max(axis=0)),
        *regression,
    )


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    cutoff: float = 0.5,
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, which is 1 if `score >= cutoff`, else 0.

    The score depends only on the text. Null or empty text is scored as having no cues or words. Long texts
    are not truncated, and cues count at any position. Duplicate rows get the same score, empty input gives
    empty output, and existing `score` or `predicted` columns are overwritten.
    """
    scored_df = stash_columns(docs_df, score=model.probability(text_col)).withColumn(
        "predicted", (F.col("score") >= cutoff).cast("int")
    )
    return restore_columns(scored_df, docs_df, "score", "predicted")
