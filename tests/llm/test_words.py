"""Tests for vectorized word splitting and hashing. All input texts are synthetic."""

import itertools
import json
import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from loanloom.llm.arrays import list_array, split_words, string_hashes, utf8_bytes
from loanloom.llm.tokenizer import Tokenizer

LATIN_CHARS = [
    chr(code_point) for code_point in (*range(0x180), *range(0x2010, 0x2028))
]
EDGE_CASE_TOKENS = [
    "'",
    "'",
    "'s",
    "'T",
    "'re",
    "'ve",
    "'m",
    "'ll",
    "'l",
    "'d",
    "a",
    " ",
    "1",
    "²",
    "…",
    "İ",
    "\xa0",
]


def test_word_hashes_are_distinct_and_position_independent():
    short_words = (
        "".join(letters)
        for size in range(11)
        for letters in itertools.product("a\0é", repeat=size)
    )
    multi_block_words = map(
        "".join, itertools.product(["abcdefgh", "bbcdefgh", "\0" * 8], repeat=5)
    )
    words = [
        *short_words,
        *multi_block_words,
        "x" * 100_000,
        "x" * 100_001,
        "x" * 50_000 + "y" + "x" * 49_999,
    ]
    hashes = string_hashes(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert string_hashes(pa.array(words[::-1])[1:]).tolist() == hashes[-2::-1]
    assert string_hashes(pa.array([], pa.string())).tolist() == []


def test_splits_words_on_ascii_whitespace():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab \t\n\v\f\r\x1c\xa0", k=rng.randrange(8)))
        for _ in range(2_000)
    ]
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts[5:]]
    assert list_array(*split_words(pa.array(texts)[5:])).to_pylist() == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_tokenization_matches_reference_tokenizer(name):
    spec = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer(json.loads(spec))
    reference = tokenizers.Tokenizer.from_str(spec)
    rng = random.Random(2)
    alphabets = [
        EDGE_CASE_TOKENS,
        LATIN_CHARS + 10 * EDGE_CASE_TOKENS,
        [*EDGE_CASE_TOKENS, "<|endoftext|>", "語", "e\u0301"],
    ]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(25)))
        for _ in range(3_000)
    ]
    pretokenized = tokenizer.cut(pa.array(texts))
    words = pretokenized.vocabulary.take(pretokenized.codes)
    assert list_array(words, pretokenized.counts).to_pylist() == [
        tokenizer.words(text) for text in texts
    ]
    expected = [
        token_id
        for text in texts
        for token_id in reference.encode(text, add_special_tokens=False).ids
    ]
    merged_ids = list_array(
        *tokenizer.merge(*utf8_bytes(pretokenized.vocabulary))
    ).to_pylist()
    ids_by_word = dict(
        zip(pretokenized.vocabulary.to_pylist(), merged_ids, strict=True)
    )
    ids_by_word |= {token: [token_id] for token, token_id in tokenizer.special.items()}
    assert [
        token_id for word in words.to_pylist() for token_id in ids_by_word[word]
    ] == expected
