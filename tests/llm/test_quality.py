import random
import zlib
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from loanloom.llm.learning import sample_labelled_docs
from loanloom.llm.quality import fit_quality, score_quality
from loanloom.llm.queries import quality_scores
from loanloom.sources.tables import literal_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    column,
    make_indexed_df,
    prose,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
DOCUMENT_URL_SCHEMA = f"{DOCUMENT_SCHEMA}, host string, path string"


@dataclass
class StubClassifier:
    """Classifier stub that casts the text to a probability so tests can control the text score."""

    base_rate: float = 0.5

    def probability(self, text_col):
        return F.col(text_col).cast("double")


def score_evidence(spark, evidence):
    docs = literal_table(
        spark,
        [(i, str(p), host, path) for i, (p, host, path) in enumerate(evidence)],
        DOCUMENT_URL_SCHEMA,
    )
    result = collect_by_id(score_quality(docs, StubClassifier(), "host", "path"))
    return [result[i] for i in range(len(evidence))]


def junk(rng, words):
    """Generate synthetic, deliberately corrupted text as a low-quality example."""
    text = prose(rng, words)
    return rng.choice(
        [text.upper().replace(" ", "!! "), text.replace(" ", " | "), "buy now " * words]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    labels = [int(i % 4 > 0) for i in range(300)]
    texts = [(prose if label else junk)(rng, rng.randint(20, 400)) for label in labels]
    return fit_quality(
        make_indexed_df(spark, texts), make_indexed_df(spark, labels, LABEL_SCHEMA)
    )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    result = collect_by_id(quality_scores(spark, data_dir))
    assert sorted(result) == sorted(column(data_dir, "documents", "doc_id"))
    labels = zip(
        column(data_dir, "labels", "doc_id"),
        column(data_dir, "labels", "quality"),
        strict=True,
    )
    correct = [
        result[doc_id].keep == label
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_site_prior_resolves_borderline_scores_and_applies_shrinkage_to_sparse_sites(
    spark, either_join
):
    borderline = [
        (0.5, *site)
        for site in (
            ("good", "a"),
            ("bad", "a"),
            ("good", "ads"),
            ("good", "new"),
            ("new", "a"),
        )
    ]
    evidence = [
        *borderline,
        (0.5, "sparse", "a"),
        (0.999, "bad", "a"),
        (0.1, "sparse", "a"),
    ]
    evidence += [(0.1, "good", "ads")] * 20
    evidence += [
        (p, host, path)
        for p, host in ((0.9, "good"), (0.1, "bad"), (0.7, None))
        for path in ["a", None] * 40
    ]
    good_host, bad_host, ads_path, new_path, new_host, sparse_host, high_quality, *_ = (
        score_evidence(spark, evidence)
    )
    assert [
        row.keep for row in (good_host, bad_host, ads_path, new_path, high_quality)
    ] == [True, False, False, True, True]
    assert new_host.site_prior == pytest.approx(
        sum(p for p, *_ in evidence) / len(evidence)
    )
    assert (
        bad_host.site_prior
        < sparse_host.site_prior
        < new_host.site_prior
        < new_path.site_prior
        < good_host.site_prior
    )
    assert good_host.score == pytest.approx(good_host.site_prior)


def test_prior_strength_is_estimated_from_data(spark):
    # Two hosts, 10 texts each, means 0.6 and 0.4: within-host variance 0.1 / between-host 0.01 = prior strength 10.
    first_row, *_ = score_evidence(
        spark,
        [(p, "a", "") for p in (0.9, 0.3) * 5] + [(p, "b", "") for p in (0.7, 0.1) * 5],
    )
    assert first_row.site_prior == pytest.approx((6 - 0.9 + 10 * 0.5) / (9 + 10))
    equal_mean_rows = score_evidence(
        spark, [(p, host, "") for p in (0.9, 0.3) * 5 for host in "ab"]
    )
    assert [row.site_prior for row in equal_mean_rows] == pytest.approx([0.6] * 20)


def test_handles_nulls_long_texts_duplicates_and_column_conflicts(spark, model):
    rng = random.Random(15)
    clean_text = prose(rng, 300)
    texts = [
        None,
        "",
        " \n",
        clean_text,
        clean_text,
        prose(rng, 400_000),
        f"{clean_text} {'BUY!! ' * 100_000}",
    ]
    rows = [(None, text, None, None, "mine", 1) for text in texts]
    docs = literal_table(spark, rows, f"{DOCUMENT_URL_SCHEMA}, site string, keep int")
    scored_df = score_quality(docs, model, "host", "path")
    assert scored_df.columns == [
        *docs.columns[:-1],
        "text_score",
        "site_prior",
        "score",
        "keep",
    ]
    rows = scored_df.collect()
    assert [(row.site, row.keep) for row in rows] == [
        ("mine", i in (3, 4, 5)) for i in range(len(texts))
    ]
    assert (
        all(row.score == 0 and row.text_score is None for row in rows[:3])
        and rows[3] == rows[4]
    )


def test_handles_missing_labels_and_empty_input(spark):
    docs = literal_table(spark, [(1, "some text", "h", "p")], DOCUMENT_URL_SCHEMA)
    model = fit_quality(docs, literal_table(spark, [], LABEL_SCHEMA))
    assert score_quality(docs, model, "host", "path").first()[-2:] == (0.5, True)
    assert score_quality(docs.limit(0), model, "host", "path").collect() == []


def test_training_sample_respects_size_limit_and_skips_invalid_labels(spark):
    docs = literal_table(spark, [(i % 50, "text") for i in range(100)], DOCUMENT_SCHEMA)
    invalid_labels = [(None, 1), (0, None), (1, 2), (2, 0)]
    labels_df = literal_table(
        spark, [*invalid_labels, *((i, 1) for i in range(2, 50)), (3, 1)], LABEL_SCHEMA
    )
    assert (
        sample_labelled_docs(docs, labels_df, "quality", 10, "doc_id", "text").count()
        == 10
    )
    assert sorted(
        collect_by_id(
            sample_labelled_docs(docs, labels_df, "quality", 99, "doc_id", "text")
        )
    ) == list(range(3, 50))
