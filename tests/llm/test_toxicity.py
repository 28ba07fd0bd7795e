import itertools
import random
import zlib

import pytest

from loanloom.llm import deobfuscation
from loanloom.llm.queries import toxicity_scores
from loanloom.llm.toxicity import fit_toxicity, score_toxicity
from loanloom.sources.tables import literal_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    column,
    make_indexed_df,
    prose,
)

# The insults and deliberately obfuscated texts in this file are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "L0S3R": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.1.d": "stupid",
    "looooserrrr": "loser",
    "fooooool": "fool",
    "f00l": "fool",
    "idio7": "idiot",
}
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    labels = [int(i % 5 == 0) for i in range(600)]
    texts = [
        " ".join(
            [
                prose(rng, 30),
                *rng.sample(INSULTS, label * rng.randint(1, 3)),
                prose(rng, 30),
            ]
        )
        for label in labels
    ]
    return fit_toxicity(
        make_indexed_df(spark, texts), make_indexed_df(spark, labels, LABEL_SCHEMA)
    )


def predict_texts(spark, model, texts):
    result = collect_by_id(score_toxicity(make_indexed_df(spark, texts), model))
    return [result[i].predicted for i in range(len(texts))]


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    result = collect_by_id(toxicity_scores(spark, data_dir))
    assert sorted(result) == sorted(column(data_dir, "documents", "doc_id"))
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = zip(
        column(data_dir, "labels", "doc_id"),
        column(data_dir, "labels", "toxic"),
        strict=True,
    )
    outcomes = [
        (label, result[doc_id].predicted)
        for doc_id, label in labels
        if result[doc_id].held_out
    ]
    assert sum(label == predicted for label, predicted in outcomes) >= 0.9 * len(
        outcomes
    )
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_by_id(toxicity_scores(spark, str(tmp_path))) == collect_by_id(
        toxicity_scores(spark, small_dir)
    )


def test_deobfuscation_restores_insults_and_preserves_other_text(spark, model):
    cases = {
        f"The {obfuscated}, of": f"the {word}, of"
        for obfuscated, word in OBFUSCATED_INSULTS.items()
    }
    cases |= {
        "a s t u p i d": "a stupid",
        "Wow!! 3 of $40 | né": "wow!! 3 of $40 | né",
        "a\0b": "a b",
        None: "",
    }
    docs = make_indexed_df(spark, cases)
    assert (
        dict(docs.select("text", model.characters.restored("text")).collect()) == cases
    )


@pytest.mark.parametrize("stretch", [b"1d10t", b"l 0 0 1", b"aaa1|i!", "né3e".encode()])
def test_decode_finds_minimum_cost_lattice_path(model, stretch):
    def compute_path_cost(path):
        context = 0
        total = sum(penalty for _, penalty in path)
        for symbol in map(
            deobfuscation._byte_to_symbol,
            b"".join(candidate for candidate, _ in path) + b" ",
        ):
            if symbol >= 0:
                total += float(model.characters.costs[context * 32 + symbol])
                context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    lattice = [
        deobfuscation._get_byte_candidates(stretch, i, len(stretch.rstrip(b"!")))
        for i in range(len(stretch))
    ]
    best_path = min(itertools.product(*lattice), key=compute_path_cost)
    assert model.characters.decode(stretch) == b"".join(
        candidate for candidate, _ in best_path
    )


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    rng = random.Random(12)
    clean = [prose(rng, 50) + " 4 you!!" for _ in OBFUSCATED_INSULTS]
    obfuscated = [
        f"{text} {insult}"
        for text, insult in zip(clean, OBFUSCATED_INSULTS, strict=True)
    ]
    assert predict_texts(spark, model, clean + obfuscated) == [0] * len(clean) + [
        1
    ] * len(clean)


def test_flags_insult_at_end_of_long_text(spark, model):
    long_text = prose(random.Random(13), 400_000)
    assert predict_texts(
        spark, model, [long_text, f"{long_text} “stupid” l0ser", "x1" * 20_000]
    ) == [0, 1, 0]


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark, model):
    rows = [(None, None, "x"), (1, "", "x"), *[(2, "idiot", None)] * 2]
    docs = literal_table(spark, rows, f"{DOCUMENT_SCHEMA}, score string")
    rows = score_toxicity(docs, model).collect()
    assert (
        [row.predicted for row in rows] == [0, 0, 1, 1]
        and rows[0].score == rows[1].score
        and rows[2] == rows[3]
    )
    untrained_model = fit_toxicity(
        docs.limit(0), literal_table(spark, [(None, 1), (1, None)], LABEL_SCHEMA)
    )
    assert score_toxicity(docs.limit(0), untrained_model).collect() == []
    assert {
        row.predicted for row in score_toxicity(docs, untrained_model).collect()
    } == {0}
