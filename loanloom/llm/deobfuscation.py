"""Restore words obfuscated by leetspeak, spacing or character repetition.

Obfuscation is modelled as a noisy channel. Each character in a suspicious span has a few weighted
candidates, forming a lattice. The Viterbi algorithm finds the path with the lowest combined cost under the
channel and a character language model of the corpus. Text outside these spans is not decoded.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import text_chunks, utf8_bytes
from loanloom.llm.expressions import to_valid_utf8
from loanloom.llm.frames import limit_text_batches

# The letters that each digit or symbol commonly replaces.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
# Channel cost of each type of candidate, in nats.
STAND_IN_COST, LITERAL_COST = 1.0, 6.0
JOIN_COST, BREAK_COST = 0.2, 1.5
STRETCH_COST, DOUBLING_COST = 0.1, 3.0
# Pseudo-count weight given to the next lower-order model.
SMOOTHING = 8.0

# The model uses 4-grams of 5-bit symbols: 0 for word boundaries, 1 to 26 for a to z, and a few for other scripts.
ORDER, BITS = 4, 5
_SEPARATORS = " ._*-"
_LEET_CHAR = f"[{re.escape(''.join(LEET_SUBSTITUTIONS))}]"
_LETTER = r"[a-z\x{df}-\x{24f}]"
_LETTER_OR_LEET = f"(?:{_LETTER}|{_LEET_CHAR})"
_TRIPLE_LETTER = "|".join(letter * 3 for letter in string.ascii_lowercase)
# Matches spaced-out characters, or a word with a leet character before a letter, a digit after one, or a triple letter.
_OBFUSCATION_PATTERN = (
    rf"(?:\b[a-z0-9]|[@$])(?:[{_SEPARATORS}]{_LETTER_OR_LEET}){{2,}}\b"
    rf"|{_LETTER_OR_LEET}*(?:{_LEET_CHAR}{_LETTER}|{_LETTER}[0-9]|{_TRIPLE_LETTER}){_LETTER_OR_LEET}*"
)


def _byte_to_symbol(byte: int) -> int:
    """Map a UTF-8 byte to a model symbol. Non-ASCII characters use only continuation bytes; lead bytes map to -1."""
    if byte >= 0x80:
        return -1 if byte >= 0xC0 else 27 + byte % 5
    return string.ascii_lowercase.find(chr(byte)) + 1


_SYMBOLS = [_byte_to_symbol(byte) for byte in range(256)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the symbol n-grams in a partition. Contexts do not cross word boundaries."""
    counts = np.zeros(2 ** (ORDER * BITS), np.int64)
    symbol_table = np.array(_SYMBOLS, np.int32)
    for chunk in (chunk for batch in batches for chunk in text_chunks(batch.column(0))):
        data, lengths = utf8_bytes(pc.utf8_lower(chunk))
        symbols = symbol_table[np.insert(data, np.cumsum(lengths), ord(" "))]
        symbols = np.pad(symbols[symbols >= 0], (ORDER - 1, 0))
        ngrams = symbols[ORDER - 1 :].copy()
        in_word = True
        for lag in range(1, ORDER):
            lagged_symbols = symbols[ORDER - 1 - lag : -lag] * in_word
            ngrams |= lagged_symbols << (BITS * lag)
            in_word = lagged_symbols > 0
        counts += np.bincount(ngrams, minlength=len(counts))
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed_ngrams, "count": counts[observed_ngrams]})


def _get_byte_candidates(
    span: bytes, i: int, letters_end: int
) -> list[tuple[bytes, float]]:
    """Return the (replacement, cost) candidates for the byte at `i`. An empty replacement is a deletion."""
    byte, character = span[i : i + 1], chr(span[i])
    if character in _SEPARATORS:
        return [(b"", JOIN_COST), (byte, BREAK_COST)]
    candidates = [
        (letter.encode(), STAND_IN_COST)
        for letter in LEET_SUBSTITUTIONS.get(character, "")
    ]
    candidates.append((byte, LITERAL_COST if candidates and i < letters_end else 0.0))
    if i and span[i - 1] == span[i]:
        candidates.append(
            (
                b"",
                (
                    STRETCH_COST
                    if byte * 3 in span[max(i - 2, 0) : i + 2]
                    else DOUBLING_COST
                ),
            )
        )
    return candidates


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model. `costs` holds the negative log probability of each symbol given its context."""

    costs: np.ndarray

    def decode(self, span: bytes) -> bytes:
        """Return the most likely original of a lowercase UTF-8 span. Trailing symbols are treated as punctuation."""
        costs = memoryview(self.costs)
        context_mask = 2 ** ((ORDER - 1) * BITS) - 1
        letters_end = len(span.rstrip(string.punctuation.encode()))
        states = {0: (0.0, None)}
        for i in range(len(span)):
            next_states = {}
            for candidate, channel_cost in _get_byte_candidates(span, i, letters_end):
                symbol = _SYMBOLS[candidate[0]] if candidate else -1
                for context, (cost, path) in states.items():
                    if symbol >= 0:
                        ngram = context << BITS | symbol
                        context, cost = (
                            ngram & context_mask if symbol else 0
                        ), cost + costs[ngram]
                    if (
                        context not in next_states
                        or cost + channel_cost < next_states[context][0]
                    ):
                        next_states[context] = (cost + channel_cost, (path, candidate))
            states = next_states
        path = states[
            min(states, key=lambda context: states[context][0] + costs[context << BITS])
        ][1]
        restored = []
        while path:
            path, candidate = path
            restored.append(candidate)
        return b"".join(reversed(restored))

    def restore(self, texts: pa.Array) -> list[bytes]:
        """Convert null-free texts to lowercase UTF-8, decoding suspicious spans and replacing NUL with a space."""
        lowered = pc.replace_substring(pc.utf8_lower(texts), "\0", " ")
        delimited = pc.replace_substring_regex(
            lowered, _OBFUSCATION_PATTERN, "\0\\0\0"
        ).cast(pa.large_binary())
        parts = [text.split(b"\0") for text in delimited.to_pylist()]
        decoded = {
            span: self.decode(span)
            for span in {span for text in parts for span in text[1::2]}
        }
        return [
            b"".join(decoded[part] if i % 2 else part for i, part in enumerate(text))
            for text in parts
        ]

    def restored(self, text_col: Column | str) -> Column:
        """Return a column of lowercased, deobfuscated text. Nulls become empty strings."""

        @F.arrow_udf("string")
        def restore_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [text for chunk in text_chunks(texts) for text in self.restore(chunk)],
                pa.string(),
            )

        return restore_texts(to_valid_utf8(text_col))


def fit_character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Fit the model on corpus n-gram counts (at most 2**20 distinct), interpolating each order with the one below."""
    limit_text_batches(docs.sparkSession)
    partial_counts = docs.select(to_valid_utf8(text_col)).mapInArrow(
        _count_ngrams, "gram bigint, count bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros([2**BITS] * ORDER)
    counts.flat[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    probabilities = np.full(2**BITS, 2.0**-BITS)
    for num_dropped_axes in reversed(range(ORDER)):
        observed = counts.sum(axis=tuple(range(num_dropped_axes)))
        # Witten-Bell smoothing: contexts with more distinct successors reserve more mass for unseen symbols.
        pseudo_count = SMOOTHING * np.maximum(
            np.count_nonzero(observed, axis=-1, keepdims=True), 1
        )
        probabilities = (observed + pseudo_count * probabilities) / (
            observed.sum(axis=-1, keepdims=True) + pseudo_count
        )
    costs = -np.log(probabilities, dtype=np.float32).ravel()
    costs[0] = 0
    return CharacterModel(costs)
