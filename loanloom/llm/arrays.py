"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of about this size to bound task memory regardless of Spark's batch size.
CHUNK_BYTES = 1024 * 1024


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded pseudo-random permutation of the 64-bit integers to each value."""
    # The increment, shifts and multipliers of the SplitMix64 generator.
    x = values.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> shift
        x *= np.uint64(multiplier)
    x ^= x >> 31
    return x.view(np.int64)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def chunk_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return the (start, length) of each chunk of about `CHUNK_BYTES`, without splitting any string."""
    starts = run_starts(
        lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
        // CHUNK_BYTES
    )
    return zip(
        starts.tolist(), np.diff(starts, append=len(values)).tolist(), strict=True
    )


def text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in chunks of about `CHUNK_BYTES`, replacing nulls with empty strings."""
    return (texts.slice(*bounds).fill_null("") for bounds in chunk_bounds(texts))


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the byte length of each string. The input must not contain nulls."""
    _, offsets_buffer, data = (strings := strings.cast(pa.large_binary())).buffers()
    if not len(strings) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(strings), np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing its 8-byte blocks, each mixed with a positional key.

    The last block is partial, possibly empty, and is terminated by a sentinel bit.
    """
    data, lengths = utf8_bytes(strings)
    sliding_windows = np.ndarray(
        len(data) + 1, "<i8", np.pad(data, (0, 8)), strides=(1,)
    )
    block_counts = (lengths >> 3) + 1
    block_offsets = lengths_to_offsets(block_counts)
    positions = spans(np.zeros_like(block_counts), block_counts)
    blocks = sliding_windows[
        np.repeat(lengths_to_offsets(lengths)[:-1], block_counts) + 8 * positions
    ]
    last_indices = block_offsets[1:] - 1
    sentinel_bit = 1 << 8 * (lengths & 7)
    blocks[last_indices] = blocks[last_indices] & (sentinel_bit - 1) | sentinel_bit
    blocks ^= mix64(np.arange(block_counts.max(initial=0)))[positions]
    return np.diff(lengths_to_offsets(mix64(blocks))[block_offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split null-free texts on ASCII whitespace. Returns the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    counts = pc.list_value_length(word_lists).to_numpy()
    is_empty = pc.binary_length(words).to_numpy() == 0
    text_indices = np.searchsorted(np.cumsum(counts), np.flatnonzero(is_empty), "right")
    return words.filter(~is_empty), counts - np.bincount(
        text_indices, minlength=len(texts)
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: flattened `codes` index into `vocabulary`; `counts` is the word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split the texts with `split_words` and dictionary-encode the result."""
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
