"""Pre-tokenization, merging and decoding for a pretrained byte-level BPE tokenizer loaded from its JSON file."""

import heapq
import json
import re
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from loanloom.llm.arrays import (
    EncodedWords,
    list_array,
    lengths_to_offsets,
    spans,
    utf8_bytes,
)

# Longer words are merged individually, in O(n log n) time.
MAX_BATCHED_WORD_LENGTH = 48

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the others to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_CODEPOINT_TO_BYTE = {256 + i: byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_BYTE_TO_CHAR = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]

# Configuration of tokenizers that lowercase text and split it into words, digits and runs of symbols.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin letters and common punctuation are already in NFC, and are classified the same in every Unicode version.
_NOT_LATIN = re.compile(r"[^\x00-\u017f\u2010-\u2027]")
_LETTERS, _NUMERALS = (
    "".join(c for c in map(chr, range(0x180)) if unicodedata.category(c)[0] == k)
    for k in "LN"
)
_LATIN_WORD = re.compile(
    f"[{_LETTERS}]+|{_CONTRACTIONS}|[{_NUMERALS}]|[^\t-\r \x85\xa0{_LETTERS}{_NUMERALS}]+"
)
_SPACE, _LETTER, _NUMERAL, _SIGN = range(4)


def _classify_latin_char(character: str) -> int:
    char_classes = {
        _SPACE: "\t\n\v\f\r \x85\xa0",
        _LETTER: _LETTERS,
        _NUMERAL: _NUMERALS,
    }
    return next(
        (
            char_class
            for char_class, members in char_classes.items()
            if character in members
        ),
        _SIGN,
    )


# Class of every one- or two-byte UTF-8 character. Longer characters in Latin text are all punctuation.
_CHAR_CLASSES = np.array(
    [_classify_latin_char(chr(codepoint)) for codepoint in range(0x800)], np.uint8
)


def _pretokenize_latin(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts with a vectorized equivalent of `_LATIN_WORD`. Return the flattened words and the count per text."""
    data, byte_lengths = utf8_bytes(
        pa.array([f"{text.lower()} " for text in texts], pa.large_string())
    )
    char_classes = np.frombuffer(
        bytearray(data).translate(_CHAR_CLASSES[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    two_byte_starts = non_ascii[data[non_ascii] >> 5 == 0b110]
    char_classes[non_ascii] = _SIGN
    char_classes[two_byte_starts] = char_classes[two_byte_starts + 1] = _CHAR_CLASSES[
        (data[two_byte_starts] & 0x1F).astype(np.int64) << 6
        | data[two_byte_starts + 1] & 0x3F
    ]

    is_word_start = (char_classes != np.roll(char_classes, 1)) | (
        char_classes == _NUMERAL
    )
    is_word_start[two_byte_starts + 1] = False
    apostrophes = np.flatnonzero(is_word_start & (data == ord("'")))
    for contraction in _CONTRACTIONS.encode().split(b"|"):
        matches = apostrophes
        for i, byte in enumerate(contraction):
            matches = matches[data[matches + i] == byte]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )

    is_content = char_classes != _SPACE
    content = data[is_content]
    offsets = np.append(np.flatnonzero(is_word_start[is_content]), len(content))
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return words.cast(pa.string()), np.diff(
        np.searchsorted(
            np.flatnonzero(is_word_start & is_content), lengths_to_offsets(byte_lengths)
        )
    )


def _token_to_bytes(name: str) -> bytes:
    return name.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported_options += [
        token[name] for token in spec["added_tokens"] for name in token_options
    ]
    decoder_type = (spec["decoder"] or {"type": "ByteLevel"})["type"]
    is_byte_level = (
        "ByteLevel" in str(spec["pre_tokenizer"]) and decoder_type == "ByteLevel"
    )
    if model["type"] != "BPE" or any(unsupported_options) or not is_byte_level:
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class Tokenizer:
    """A BPE tokenizer whose words, token ids and decoded text match the `tokenizers` library for the same file."""

    def __init__(self, spec: dict):
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._byte_ids, self._last_byte_ids = (
            np.array([vocabulary[char + ending] for char in _BYTE_TO_CHAR])
            for ending in ("", suffix)
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges]
        )

        to_bytes, self._separator = (
            (_token_to_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocabulary.items()
            if token not in self.special
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        self._spellings = pa.array(
            [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))], pa.binary()
        )

        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(spec))
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        steps = (spec["normalizer"] or {}).get("normalizers"), spec[
            "pre_tokenizer"
        ].get("pretokenizers")
        self._cuts_words = steps == (_WORD_NORMALIZERS, _WORD_SPLITTERS)

    def cut(self, texts: pa.Array) -> EncodedWords:
        """Pre-tokenize non-null texts as `words` does. Latin texts without special tokens take a vectorized path."""
        texts = texts.to_pylist()
        fallback_words = {
            i: self.words(text)
            for i, text in enumerate(texts)
            if not self._cuts_words
            or _NOT_LATIN.search(text)
            or self._special_pattern.search(text)
        }
        latin_words, counts = _pretokenize_latin(
            ["" if i in fallback_words else text for i, text in enumerate(texts)]
        )
        starts = lengths_to_offsets(counts)[:-1]
        fallback_indices = list(fallback_words)
        counts[fallback_indices] = [len(words) for words in fallback_words.values()]
        starts[fallback_indices] = (
            len(latin_words) + lengths_to_offsets(counts[fallback_indices])[:-1]
        )
        fallback_array = pa.array(
            [word for words in fallback_words.values() for word in words], pa.string()
        )
        encoded = pa.concat_arrays([latin_words, fallback_array]).dictionary_encode()
        return EncodedWords(
            encoded.dictionary,
            encoded.indices.to_numpy()[spans(starts, counts)],
            counts,
        )

    def words(self, text: str) -> list[str]:
        """Normalize and split a text into the words that BPE merges apply within. Each special token is one word."""
        words = []
        for i, part in enumerate(self._special_pattern.split(text)):
            words += [part] if i % 2 else self._ordinary_words(part)
        return words

    def _ordinary_words(self, text: str) -> list[str]:
        """Split text without special tokens. Non-Latin splits vary by Unicode version, so they defer to `tokenizers`."""
        if self._cuts_words and not _NOT_LATIN.search(text):
            return _LATIN_WORD.findall(text.lower())
        if self._cuts_words and " " in text:
            return [
                word for part in text.split(" ") for word in self._ordinary_words(part)
            ]
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            _token_to_bytes(word).decode()
            for word, _ in self._splitter.pre_tokenize_str(normalized)
        ]

    def merge(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to non-empty words. Return the flattened token ids and the count per word.

        The pair with the lowest rank merges first, leftmost on ties. Words of equal length are batched into
        a matrix. Those with a merge remaining shrink by one symbol and move to the next batch.
        """
        starts = lengths_to_offsets(lengths)
        symbols = self._byte_ids[data]
        symbols[starts[1:] - 1] = self._last_byte_ids[data[starts[1:] - 1]]
        merged = np.full(len(symbols), -1)
        for word_index in np.flatnonzero(lengths > MAX_BATCHED_WORD_LENGTH):
            span = slice(starts[word_index], starts[word_index + 1])
            merged[span] = self._merge_long(symbols[span].tolist())
        offsets, batch = np.empty(0, np.int64), np.empty(
            (0, MAX_BATCHED_WORD_LENGTH), np.int64
        )
        for width in range(MAX_BATCHED_WORD_LENGTH, 0, -1):
            new_offsets = starts[:-1][lengths == width]
            offsets, batch = np.append(offsets, new_offsets), np.vstack(
                [batch, symbols[new_offsets[:, None] + np.arange(width)]]
            )
            pairs = batch[:, :-1] << 32 | batch[:, 1:]
            # A pair without a merge has rank -1, which sorts last as an unsigned integer.
            ranks = np.full(batch.shape, -1)
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_rank = ranks[np.arange(len(batch)), merge_pos]
            merged[offsets[best_rank < 0, None] + np.arange(width)] = batch[
                best_rank < 0
            ]
            offsets, batch, merge_pos, best_rank = (
                values[best_rank >= 0]
                for values in (offsets, batch, merge_pos, best_rank)
            )
            batch = np.where(
                np.arange(width - 1) > merge_pos[:, None], batch[:, 1:], batch[:, :-1]
            )
            batch[np.arange(len(batch)), merge_pos] = self._merged_ids[best_rank]
        return merged[merged >= 0], np.diff(lengths_to_offsets(merged >= 0)[starts])

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one word using a heap of candidate pairs. Removed symbols are marked with -1."""
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_pair(left: int) -> None:
            has_next = left >= 0 and next_pos[left] < len(symbols)
            if (
                has_next
                and (pair := symbols[left] << 32 | symbols[next_pos[left]])
                in self._pairs
            ):
                heapq.heappush(
                    heap, (self._pairs.get_loc(pair), left, next_pos[left], pair)
                )

        for i in range(len(symbols)):
            push_pair(i)
        while heap:
            rank, left, right, pair = heapq.heappop(heap)
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = int(self._merged_ids[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        return symbols

    def spell(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        if not (is_known := ids < len(self._spellings)).all():
            ids = ids[is_known]
            counts = np.diff(lengths_to_offsets(is_known)[lengths_to_offsets(counts)])
        joined = pc.binary_join(
            list_array(self._spellings.take(ids), counts), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
