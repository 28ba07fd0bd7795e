"""Encode and decode a corpus with a pretrained BPE tokenizer.

Spark computes word counts for the corpus. The most frequent words and their token ids are compiled into a
transducer, which each node fetches once and memory-maps. Tasks look up each chunk's distinct words in it and
run BPE merges only on misses. The lexicon affects performance only, never the token ids. No text is shuffled.
"""

import itertools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.llm.arrays import (
    chunk_bounds,
    list_array,
    lengths_to_offsets,
    spans,
    text_chunks,
    utf8_bytes,
)
from loanloom.llm.expressions import to_valid_utf8
from loanloom.llm.frames import (
    limit_text_batches,
    stash_columns,
    restore_columns,
    workspace,
)
from loanloom.llm.tokenizer import Tokenizer
from loanloom.llm.transducer import Transducer, compile_transducer
from loanloom.sources import storage

LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_LENGTH = 48
ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Codec:
    """A tokenizer and the `SparkFiles` name that executors use to load its compiled lexicon."""

    tokenizer: Tokenizer
    lexicon_file: str


def load_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> Tokenizer:
    """Read a tokenizer's JSON file from any Spark-readable folder, by default the local `TOKENIZER_DIR`."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Tokenizer(storage.read_json(spark, f"{folder}/{name}"))


def word_counts(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Count the occurrences of each pre-tokenized `word` across the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in map(tokenizer.cut, text_chunks(batch.column(0))):
                yield pa.record_batch(
                    {"word": words.vocabulary, "count": np.bincount(words.codes)}
                )

    limit_text_batches(docs.sparkSession)
    partial_counts = docs.select(to_valid_utf8(text_col)).mapInArrow(
        count_words, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Array:
    """Return up to `limit` top words, dropping ties at the cutoff. The count histogram is small enough to collect."""
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    running_totals = itertools.accumulate(num_words for _, num_words in histogram)
    cutoff = next(
        (
            count
            for (count, _), total in zip(histogram, running_totals, strict=True)
            if total > limit
        ),
        0,
    )
    return counts.filter(F.col("count") > cutoff).toArrow()["word"].combine_chunks()


def compile_codec(
    docs: DataFrame,
    tokenizer: Tokenizer,
    lexicon_words: int = LEXICON_WORDS,
    text_col: str = "text",
) -> Codec:
    """Compile and distribute a lexicon of special tokens and up to `lexicon_words` of the most frequent short words."""
    spark = docs.sparkSession
    counts = word_counts(docs, tokenizer, text_col).filter(
        F.octet_length("word") <= MAX_LEXICON_WORD_LENGTH
    )
    with workspace(spark) as materialize:
        top_words = _get_most_frequent_words(materialize(counts), lexicon_words)
    ids = list_array(*tokenizer.merge(*utf8_bytes(top_words))).to_pylist()
    lexicon = dict(zip(top_words.to_pylist(), ids, strict=True)) | {
        name: [n] for name, n in tokenizer.special.items()
    }
    path = storage.qualify_path(spark, storage.scratch_path(spark, "lexicon"))
    storage.write_bytes(
        spark,
        path,
        compile_transducer({word.encode(): ids for word, ids in lexicon.items()}),
    )
    spark.sparkContext.addFile(path)
    return Codec(tokenizer, path.rpartition("/")[2])


def _encode(
    tokenizer: Tokenizer, lexicon: Transducer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the token count per text."""
    words = tokenizer.cut(texts)
    cached_ids, lengths = lexicon.look_up(*utf8_bytes(words.vocabulary))
    starts = lengths_to_offsets(lengths)[:-1]
    is_miss = lengths == 0
    merged_ids, lengths[is_miss] = tokenizer.merge(
        *utf8_bytes(words.vocabulary.filter(is_miss))
    )
    starts[is_miss] = len(cached_ids) + lengths_to_offsets(lengths[is_miss])[:-1]
    ids = np.append(cached_ids, merged_ids).astype(ID_TYPE)[
        spans(starts[words.codes], lengths[words.codes])
    ]
    return ids, np.diff(
        lengths_to_offsets(lengths[words.codes])[lengths_to_offsets(words.counts)]
    )


def _convert_column(
    df: DataFrame,
    column: str,
    output_ddl: str,
    convert: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Replace `column` with the `output_ddl` columns, emitted in small batches as they are far larger than it."""
    output_schema = StructType.fromDDL(output_ddl)
    input_df = stash_columns(df, without=column, value=column)
    schema = StructType(input_df.schema.fields[:-1] + output_schema.fields)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(*bounds) for bounds in chunk_bounds(batch["value"])
            ):
                yield pa.record_batch(
                    chunk.columns[:-1] + convert(chunk["value"].fill_null("")),
                    schema.names,
                )

    limit_text_batches(df.sparkSession)
    return restore_columns(
        input_df.mapInArrow(convert_batches, schema),
        df.drop(column),
        *output_schema.names,
    )


def encode(
    docs: DataFrame, codec: Codec, text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Replace the text column with `n_tokens` and `ids`, packed as little-endian unsigned 32-bit integers.

    If `decoded` is set, a `decoded` column holds the result of applying `decode` to the ids. Special tokens in
    the text are recognised, but none are added. Null text is treated as empty and has no tokens. Long texts are
    not truncated. Duplicate rows are preserved, empty input gives empty output, and input columns that share
    a name with an output column are overwritten.
    """

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        ids, counts = _encode(
            codec.tokenizer, Transducer(SparkFiles.get(codec.lexicon_file)), texts
        )
        packed = pa.array(
            [
                doc_tokens.tobytes()
                for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
            ],
            pa.binary(),
        )
        return [
            pa.array(counts),
            packed,
            *([codec.tokenizer.spell(ids, counts)] if decoded else []),
        ]

    output_ddl = "n_tokens bigint, ids binary" + (", decoded string" if decoded else "")
    return _convert_column(
        docs.withColumn(text_col, to_valid_utf8(text_col)),
        text_col,
        output_ddl,
        encode_chunk,
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids") -> DataFrame:
    """Replace the packed token ids with a `decoded` text column, including special tokens.

    Null or empty ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """

    def decode_chunk(packed: pa.Array) -> list[pa.Array]:
        data, byte_lengths = utf8_bytes(packed)
        if (byte_lengths % ID_TYPE.itemsize).any():
            raise ValueError(f"packed ids take {ID_TYPE.itemsize} bytes each")
        return [tokenizer.spell(data.view(ID_TYPE), byte_lengths // ID_TYPE.itemsize)]

    return _convert_column(encoded, ids_col, "decoded string", decode_chunk)
