"""Corpus preprocessing pipeline: filter, deduplicate, pseudonymise, mix and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the last
return the `documents` schema. Every stage processes text without truncation, passes extra columns
through unchanged, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.expressions import word_count
from loanloom.llm.frames import stash_columns, restore_columns, workspace
from loanloom.llm.jaccard import drop_near_duplicates
from loanloom.llm.mixing import repeat_rows
from loanloom.llm.pseudonyms import pseudonymise_text
from loanloom.llm.queries import (
    score_document_quality,
    get_pseudonym_key,
    read_corpus,
    tokenize_documents,
    build_training_mix,
)
from loanloom.sources.storage import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier.

    Null, empty and blank texts are dropped. A null source or language forms its own group, rows with a null id
    are scored normally, and duplicate rows are either all kept or all dropped.
    """
    stashed_df = stash_columns(
        docs, doc_id="doc_id", text="text", source="source", lang="lang"
    )
    return restore_columns(
        score_document_quality(stashed_df, read_corpus(spark, sf_dir, "labels")).filter(
            "keep"
        ),
        docs,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows are kept once. Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII in each document, preserving the text length.

    Null and empty texts are unchanged, and duplicate rows get the same pseudonyms.
    """
    return docs.withColumn(
        "text",
        pseudonymise_text(F.col("text"), get_pseudonym_key(spark))["pseudonymised"],
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, emitting each zero, one or two times.

    A null source forms its own group and null text has a word count of 0. Within a source, rows with equal or
    null ids are sampled together.
    """
    stashed_df = stash_columns(
        docs, doc_id="doc_id", source="source", size=word_count("text")
    )
    return restore_columns(repeat_rows(build_training_mix(stashed_df)), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `n_tokens`, the packed token `ids` and their `decoded` text.

    Null text is treated as empty, duplicates are preserved, and existing columns with those names are overwritten.
    """
    return tokenize_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("pseudonyms", hide_personal_data),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared checkpoint directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
