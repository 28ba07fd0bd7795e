import random
from collections import Counter

import pytest

import corpus_pipeline
from loanloom.sources.storage import materialize
from loanloom.sources.tables import literal_table
from tests.llm.corpus import prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size int, copies int"
# Synthetic card number for testing.
CARD_NUMBER = "4111111111111111"


def write_corpus(spark, corpus_dir, rows, labels):
    literal_table(spark, rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    literal_table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_preserves_schema_between_stages(
    spark, tmp_path
):
    rng = random.Random(16)
    texts = [prose(rng, 100) for _ in range(90)] + [
        prose(rng, 50_000),
        f"{prose(rng, 100)} {CARD_NUMBER}",
    ]
    low_quality_texts = [prose(rng, 100).upper().replace(" ", "!! ") for _ in range(20)]
    texts += [texts[0], texts[1] + " More.", *low_quality_texts, None, ""]
    rows = [
        (i, text, None, ["a", "b", None][i % 3], len(text or ""), "own", -1, -2)
        for i, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, [*rows, rows[5]], [(i, int(i < 94)) for i in range(114)]
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == literal_table(spark, [], SCHEMA).dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results[name] = sorted(docs.collect(), key=lambda row: row.doc_id)

    assert list(map(tuple, results["quality"])) == [*rows[:6], *rows[5:94]]
    assert list(map(tuple, results["near_duplicates"])) == rows[:92]
    assert list(map(tuple, results["pseudonyms"][:91])) == rows[:91]
    assert CARD_NUMBER not in results["pseudonyms"][91].text and len(
        results["pseudonyms"][91].text
    ) == len(texts[91])
    assert (
        set(results["mix"]) <= set(results["pseudonyms"])
        and max(Counter(results["mix"]).values()) == 2
    )
    assert [row.doc_id for row in results["tokens"]] == [
        row.doc_id for row in results["mix"]
    ]
    assert all(
        len(row.ids) == 4 * row.n_tokens == 4 * len(row.decoded.split(" "))
        for row in results["tokens"]
    )
    assert (
        sorted(
            corpus_pipeline.run(spark, corpus_dir).collect(), key=lambda row: row.doc_id
        )
        == results["tokens"]
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", {"no id": 1, "twice": 2, "tie": 1}),
        ("near_duplicates", {None: 1, "no id": 1, "empty": 1, "twice": 1}),
        ("pseudonyms", {None: 1, "no id": 1, "empty": 1, "twice": 2, "tie": 1}),
        ("mix", {None: 1, "no id": 1, "empty": 2, "twice": 4, "tie": 2}),
        ("tokens", {None: 1, "no id": 1, "empty": 1, "twice": 2, "tie": 1}),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, expected
):
    edge_cases = [
        (None, None, None, None),
        (None, "six words in a row here", None, "no id"),
        (1, "", "a", "empty"),
    ]
    edge_cases += [*[(2, "same text", "a", "twice")] * 2, (3, "Same text", "a", "tie")]
    rows = [
        (doc_id, text, None, source, None, tag, None, None)
        for doc_id, text, source, tag in edge_cases
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, [(None, 1), (2, None)])
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert Counter(row.score for row in result_df.collect()) == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
