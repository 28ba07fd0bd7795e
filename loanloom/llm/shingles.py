"""Compute each document's shingle set and its prefixes under several global orderings, for prefix filtering.

Shingles are 64-bit hashes. They far outnumber documents, so they are never exploded into rows. Instead,
documents are partitioned into blocks, each block sends arrays of its distinct shingles to hash buckets, and
the buckets return the document frequency of those that occur in more than one document. Even a shingle that
occurs in a third of the corpus therefore costs only one entry per block.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm.arrays import (
    list_array,
    lengths_to_offsets,
    run_starts,
    mix64,
    sorted_distinct,
    spans,
    split_words,
    string_hashes,
    text_chunks,
)
from loanloom.llm.frames import (
    Materializer,
    block_number,
    limit_text_batches,
    split_by_keys,
)

BLOCK_BYTES = 4 * 1024 * 1024
# Every block sends a message to every bucket. For very large corpora the block size grows, up to the limit,
# so that each message still covers about this many bytes of text.
MESSAGE_BYTES = 200
LARGEST_BLOCK_BYTES = 128 * 1024 * 1024
# Per-document overhead in a block, excluding the text.
ROW_BYTES = 64

_PROFILE = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "other_prefixes": pa.list_(pa.list_(pa.int64())),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words, Jaccard `threshold` for a match, and number of `orders` used for prefix filtering."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    orders: int = 3

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.width < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and orders must be positive, and the threshold above 0 and at most 1"
            )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length at which two matching sets must share a shingle, under any global ordering."""
        return size - math.ceil(self.threshold * size) + 1


def shingle_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. If there are fewer than `width` words, they form one shingle."""
    doc_shingles = []
    for chunk in text_chunks(texts.combine_chunks()):
        words, word_counts = split_words(pc.ascii_lower(chunk))
        starts = lengths_to_offsets(word_counts + width)
        padded = np.zeros(starts[-1] + width, np.int64)
        padded[spans(starts[:-1], word_counts)] = string_hashes(words)
        hashes = padded[: starts[-1]]
        for shift in range(1, width):
            hashes = mix64(hashes) + padded[shift : starts[-1] + shift]
        ends = starts[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
        doc_shingles += [
            sorted_distinct(hashes[start:end])
            for start, end in zip(starts[:-1], ends, strict=True)
        ]
    return doc_shingles


def _hash_to_counters(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each shingle to a counter key, with the bucket in the high 32 bits and the slot in the low 32.

    Occasional collisions inflate a shingle's frequency. They do so equally in every block, so the result
    is still a valid global ordering.
    """
    return ((shingles >> 32) % num_buckets << 32) | (shingles & 0xFFFFFFFF)


def _pack_messages(
    sender: int, receivers: np.ndarray, slots: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one row per receiver with its slots and their counts. `receivers` must be sorted."""
    starts = run_starts(receivers)
    lengths = np.diff(starts, append=len(receivers))
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int32),
            "receiver": receivers[starts].astype(np.int32),
            "slots": list_array(slots.astype(np.int32), lengths),
            "counts": list_array(
                np.minimum(counts, 2**31 - 1).astype(np.int32), lengths
            ),
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten messages into sender, slot and count arrays, sorted by sender."""
    messages = messages.sort_by("sender")
    senders = np.repeat(
        messages["sender"].to_numpy(),
        pc.list_value_length(messages["slots"]).to_numpy(),
    )
    return (
        senders,
        pc.list_flatten(messages["slots"]).to_numpy(),
        pc.list_flatten(messages["counts"]).to_numpy(),
    )


def _count_shared_shingles(
    texts_df: DataFrame, num_buckets: int, width: int
) -> DataFrame:
    """Return messages giving each block the document frequencies of its shingles, where greater than one."""

    def count_block(block: pa.Table) -> pa.Table:
        counters = np.sort(
            _hash_to_counters(
                np.concatenate(shingle_sets(block["text"], width)), num_buckets
            )
        )
        starts = run_starts(counters)
        counts = np.diff(starts, append=len(counters))
        return _pack_messages(
            block["block"][0].as_py(), counters[starts] >> 32, counters[starts], counts
        )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        block_ids, slots, counts = _unpack_messages(bucket)
        counter_indices = np.unique(slots, return_inverse=True)[1]
        totals = np.bincount(counter_indices, counts)[counter_indices]
        is_shared = totals > 1
        return _pack_messages(
            bucket["receiver"][0].as_py(),
            block_ids[is_shared],
            slots[is_shared],
            totals[is_shared],
        )

    schema = "sender int, receiver int, slots array<int>, counts array<int>"
    return (
        texts_df.groupBy("block")
        .applyInArrow(count_block, schema)
        .groupBy("receiver")
        .applyInArrow(aggregate_bucket, schema)
    )


def _profile(
    shingles: np.ndarray, frequencies: np.ndarray, config: SimilarityConfig
) -> dict:
    """Profile one document. Shingles unique to it sort first in every ordering, but cannot match and are omitted."""
    is_shared = frequencies > 1
    shared = shingles[is_shared]
    prefix_length = config.prefix_length(len(shingles)) - (len(shingles) - len(shared))
    if prefix_length <= 0 or not len(shared):
        return {"size": len(shingles)}
    return {
        "size": len(shingles),
        "digest": hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
        "shared": shared,
        "prefix": shared[
            np.argsort(frequencies[is_shared], kind="stable")[:prefix_length]
        ],
        "other_prefixes": [
            shared[np.argsort(mix64(shared, seed))[:prefix_length]]
            for seed in range(1, config.orders)
        ],
    }


def assign_blocks(
    texts_df: DataFrame, block_bytes: int, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Assign each (`id`, `text`) row a `block` that is stable across passes. Return the rows and the block count.

    Rows are hash-partitioned. Duplicates that would overflow a block are spread across blocks individually
    instead, and that assignment is materialized. There are fewer such hot keys than blocks.
    """
    row_hash = F.xxhash64("id", "text").alias("row")
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    sizes_df = texts_df.groupBy(row_hash).agg(
        F.sum(row_size).alias("bytes"),
        (F.sum(row_size) - F.max(row_size)).alias("repeated"),
    )
    total_bytes, max_duplicate_bytes = (
        value or 1 for value in sizes_df.agg(F.sum("bytes"), F.max("repeated")).first()
    )
    block_bytes = max(
        block_bytes, min(math.sqrt(total_bytes * MESSAGE_BYTES), LARGEST_BLOCK_BYTES)
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = block_number(num_blocks, "id", "text")
    if max_duplicate_bytes <= block_bytes:
        return texts_df.withColumn("block", block_id), num_blocks
    skewed_df, remaining_df = split_by_keys(
        texts_df.select("*", row_hash),
        materialize(sizes_df.where(F.col("repeated") > block_bytes).select("row")),
    )
    skewed_df = materialize(
        skewed_df.withColumn(
            "block", block_number(num_blocks, F.monotonically_increasing_id())
        )
    )
    return (
        remaining_df.withColumn("block", block_id).unionByName(skewed_df).drop("row"),
        num_blocks,
    )


def build_shingle_profiles(
    texts_df: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the shingle set `size` and the similarity join fields for each (`id`, `text`) row.

    The fields are a `digest` of the set, its `shared` shingles, its rarest-first `prefix`, and its
    `other_prefixes` under independent random orderings. All four are null if the prefixes contain no shared
    shingle, as in most documents, because no other set can then reach the threshold.
    """
    limit_text_batches(texts_df.sparkSession)
    texts_df, num_blocks = assign_blocks(texts_df, block_bytes, materialize)

    def profile_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        doc_shingles = shingle_sets(block["text"], config.width)
        bucket_ids, slots, counts = _unpack_messages(messages)
        shared_counters = pa.array(
            (bucket_ids.astype(np.int64) << 32) | slots.view(np.uint32)
        )
        indices = (
            pc.index_in(
                _hash_to_counters(np.concatenate(doc_shingles), num_blocks),
                shared_counters,
            )
            .fill_null(len(counts))
            .to_numpy()
        )
        frequencies = np.split(
            np.append(counts, 1)[indices],
            np.cumsum([len(shingles) for shingles in doc_shingles])[:-1],
        )
        rows = zip(block["id"].to_pylist(), doc_shingles, frequencies, strict=True)
        return pa.Table.from_pylist(
            [{"id": doc_id, **_profile(*row, config)} for doc_id, *row in rows],
            _PROFILE,
        )

    frequencies_df = _count_shared_shingles(texts_df, num_blocks, config.width)
    cogrouped = texts_df.groupBy("block").cogroup(frequencies_df.groupBy("receiver"))
    return cogrouped.applyInArrow(profile_block, from_arrow_schema(_PROFILE))
