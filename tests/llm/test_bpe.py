import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.arrays import list_array, utf8_bytes
from loanloom.llm.bpe import compile_codec, decode, encode, load_tokenizer, word_counts
from loanloom.llm.queries import TOKENIZER_FILE, token_digests
from loanloom.llm.transducer import Transducer, compile_transducer
from loanloom.sources.tables import literal_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    make_indexed_df,
    physical_plan,
    prose,
    read_texts,
)


def load_reference_tokenizer(filename=TOKENIZER_FILE):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        np.array(ids, "<u4").tobytes(),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


def build_transducer(directory, lexicon):
    path = directory / "lexicon"
    path.write_bytes(
        compile_transducer({word.encode(): ids for word, ids in lexicon.items()})
    )
    return Transducer(str(path))


def test_sample_digests_match_reference_tokenizer(spark, data_dir):
    reference = load_reference_tokenizer()
    digests_df = token_digests(spark, data_dir)
    assert "Exchange" not in physical_plan(digests_df)
    result = collect_by_id(digests_df)
    for doc_id, text in read_texts(data_dir).items():
        n_tokens, ids, decoded = round_trip(reference, text)
        assert result[doc_id][1:] == (
            n_tokens,
            *(hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode())),
        )


@pytest.mark.parametrize(
    ("name", "lexicon_words"),
    [(TOKENIZER_FILE, 0), (TOKENIZER_FILE, 500), ("byte_bpe_50k.json", 500)],
)
def test_edge_cases_match_reference_tokenizer_regardless_of_lexicon_size(
    spark, name, lexicon_words
):
    rng = random.Random(10)
    texts = [
        None,
        "",
        " \n",
        "It's 2024, they'LL say ''twas!'s",
        "ΟΔΟΣ İstanbul é Å ǅ ½ ٣",
        "a\x00b\x1cc　d",
    ]
    texts += [
        "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
        "漢字かな \U0001f600‍\U0001f600",
        "same",
        "same",
    ]
    texts += [
        prose(rng, 100_000),
        "a" * 30_001,
        "!" * 49,
        "".join(rng.choices("etaoin", k=20_000)),
    ]
    texts += [
        f"a{chr(code)}b {chr(code)}{chr(code)}!"
        for code in [*range(0x400), *range(0x2000, 0x2070)]
    ]
    code_points = [
        rng.choice([32, 97, rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)])
        for _ in range(9_000)
    ]
    texts.append("".join(map(chr, code_points)))
    docs = make_indexed_df(spark, texts)
    tokenizer = load_tokenizer(spark, name)
    reference = load_reference_tokenizer(name)
    encoded_df = encode(docs, compile_codec(docs, tokenizer, lexicon_words))
    tokens = collect_by_id(encoded_df)
    decoded = collect_by_id(decode(encoded_df, tokenizer))
    for i, text in enumerate(texts):
        assert (tokens[i].n_tokens, tokens[i].ids, decoded[i].decoded) == round_trip(
            reference, text
        ), text


def test_word_counts_aggregate_across_documents(spark):
    docs = make_indexed_df(spark, ["The cat, the hat", None, "THE end"])
    counts_df = word_counts(docs, load_tokenizer(spark, TOKENIZER_FILE))
    assert dict(counts_df.collect()) == {"the": 3, "cat": 1, ",": 1, "hat": 1, "end": 1}


def test_handles_column_conflicts_unknown_token_ids_and_empty_input(spark):
    tokenizer = load_tokenizer(spark, TOKENIZER_FILE)
    docs = literal_table(
        spark, [(None, "hi", "mine", 7)], f"{DOCUMENT_SCHEMA}, value string, ids int"
    )
    codec = compile_codec(docs.limit(0), tokenizer)
    assert encode(docs.limit(0), codec).collect() == []
    assert tuple(encode(docs, codec, decoded=True).first()) == (
        None,
        "mine",
        *round_trip(load_reference_tokenizer(), "hi"),
    )
    packed_df = literal_table(
        spark, [(None,), (np.array([10**6, 320], "<u4").tobytes(),)], "ids binary"
    )
    assert [row.decoded for row in decode(packed_df, tokenizer).collect()] == [
        "",
        load_reference_tokenizer().decode([10**6, 320]),
    ]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 3), min_size=1, max_size=4)
    ),
    st.lists(st.text("abé")),
)
def test_transducer_returns_ids_only_for_lexicon_words(
    tmp_path_factory, lexicon, extra_words
):
    words = [*lexicon, *extra_words]
    result = build_transducer(tmp_path_factory.mktemp("lexicon"), lexicon).look_up(
        *utf8_bytes(pa.array(words, pa.string()))
    )
    assert list_array(*result).to_pylist() == [lexicon.get(word, []) for word in words]


def test_transducer_shares_states_for_common_suffixes(tmp_path):
    stems = {"walk": 1, "jump": 2, "kick": 3}
    suffixes = {"ing": 8, "ed": 9}
    transducer = build_transducer(
        tmp_path,
        {
            stem + suffix: [stems[stem], suffixes[suffix]]
            for stem in stems
            for suffix in suffixes
        },
    )
    assert (
        len(transducer.labels)
        == sum(map(len, ["wal", "kic", "k", "jump", "ing", "ed"])) + 1
    )
