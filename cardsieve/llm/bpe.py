"""BPE encoding and decoding, with a memory-mapped lexicon that caches the token IDs of frequent words.

A small set of frequent words makes up most of a corpus. These are counted with Spark, encoded once and
compiled into a minimal transducer that every executor memory-maps. All other words are encoded on the
fly with exact BPE, so the lexicon affects only performance, never the token IDs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from cardsieve.llm.batches import (
    lengths_to_offsets,
    concat_lists,
    group_into_lists,
    iter_batch_slices,
    split_words,
    with_kernel_columns,
)
from cardsieve.llm.bpe_vocabulary import Vocabulary
from cardsieve.llm.mapped import (
    MappedArrays,
    build_top_frequency_filter,
    broadcast_with_code,
)
from cardsieve.llm.text import column, to_valid_utf8
from cardsieve.llm.transducer import Transducer
from cardsieve.session import materialize

MAX_LEXICON_WORD_LENGTH = 64
# Bytes of text a task pre-aggregates before emitting partial word counts to Spark.
POOLED_BYTES = 8 << 20
# The words of a very long text are encoded in chunks of this many bytes.
ENCODED_BYTES = 2 << 20
_COMPILE_BATCH_SIZE = 20_000


def count_words(docs_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Return ``(word, count)`` across all texts. Words are split on ASCII whitespace and are not normalized."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], POOLED_BYTES):
                words, _ = split_words(batch["text"][rows])
                yield pa.record_batch(
                    words.value_counts().flatten(), names=["word", "count"]
                )

    partial_counts_df = docs_df.select(
        to_valid_utf8(text_column).alias("text")
    ).mapInArrow(count_partition, "word string, count bigint")
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class BpeCodec:
    """BPE codec that matches the tokenizers library, without truncating or adding or skipping special tokens.

    Rows are processed independently, regardless of their other columns. Null, empty or blank text yields
    no tokens, and text of any length is encoded in full. A special token in the text is encoded as its ID.
    """

    load_vocabulary: Callable[[], Vocabulary]
    lexicon: MappedArrays

    @classmethod
    def compile(
        cls,
        docs_df: DataFrame,
        tokenizer_file: str | Path,
        text_column: str = "text",
        lexicon_words: int = 300_000,
    ) -> "BpeCodec":
        """Load a ``tokenizer.json`` and compile a lexicon of up to ``lexicon_words`` words repeated in ``docs_df``."""
        spark = docs_df.sparkSession
        vocabulary = Vocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))
        word_counts_df = count_words(docs_df, text_column)
        repeated_df = materialize(
            word_counts_df.filter(
                f"count > 1 AND octet_length(word) <= {MAX_LEXICON_WORD_LENGTH}"
            )
        )
        frequent_words = (
            repeated_df.filter(build_top_frequency_filter(repeated_df, lexicon_words))
            .select("word")
            .toArrow()
        )

        lexicon = {}
        for batch in frequent_words.combine_chunks().to_batches(_COMPILE_BATCH_SIZE):
            words = batch["word"].to_pylist()
            lexicon.update(
                zip(
                    words,
                    map(tuple, vocabulary.encode_words(words).to_pylist()),
                    strict=True,
                )
            )
        arrays = MappedArrays.publish(
            spark, "bpe-lexicon", **vars(Transducer.compile(lexicon))
        )
        return cls(broadcast_with_code(spark, vocabulary), arrays)

    def encode(self, docs_df: DataFrame, text_column: str = "text") -> DataFrame:
        """Tokenize each text, adding the ``n_tokens`` and ``token_ids`` columns."""

        def make_kernel():
            encode = self._encoder(self.load_vocabulary())
            return lambda texts: ((ids := encode(texts)).value_lengths(), ids)

        return with_kernel_columns(
            docs_df,
            make_kernel,
            [to_valid_utf8(text_column)],
            "n_tokens bigint, token_ids array<int>",
        )

    def decode(self, encoded_df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add ``decoded``, the space-joined tokens. Null lists are treated as empty; null and unknown IDs are skipped."""

        def make_kernel():
            vocabulary = self.load_vocabulary()
            return lambda ids: (vocabulary.decode(ids),)

        ids = coalesce(column(ids_column), array()).try_cast("array<int>")
        return with_kernel_columns(encoded_df, make_kernel, [ids], "decoded string")

    def round_trip(self, docs_df: DataFrame, text_column: str = "text") -> DataFrame:
        """Encode and decode in one pass, adding the ``n_tokens``, ``packed_ids`` and ``decoded`` columns.

        Token IDs are packed as little-endian unsigned 32-bit integers, matching the training shard format.
        """

        def make_kernel():
            vocabulary = self.load_vocabulary()
            encode = self._encoder(vocabulary)
            return lambda texts: (
                (ids := encode(texts)).value_lengths(),
                _pack_token_ids(ids),
                vocabulary.decode(ids),
            )

        return with_kernel_columns(
            docs_df,
            make_kernel,
            [to_valid_utf8(text_column)],
            "n_tokens bigint, packed_ids binary, decoded string",
        )

    def _encoder(self, vocabulary: Vocabulary) -> Callable[[pa.Array], pa.ListArray]:
        lexicon = Transducer(**self.lexicon.open())

        def encode_words(words: pa.Array) -> pa.ListArray:
            words = words.dictionary_encode()
            in_lexicon, word_indices, ids = lexicon.look_up(words.dictionary)
            miss_indices = np.flatnonzero(~in_lexicon)
            fallback_ids = vocabulary.encode_words(
                words.dictionary.take(miss_indices).to_pylist()
            )
            word_indices = np.concatenate(
                [
                    word_indices,
                    np.repeat(miss_indices, fallback_ids.value_lengths().to_numpy()),
                ]
            )
            ids_by_word = group_into_lists(
                word_indices,
                np.concatenate([ids, fallback_ids.flatten().to_numpy()]),
                len(in_lexicon),
            )
            return ids_by_word.take(words.indices)

        def encode(texts: pa.Array) -> pa.ListArray:
            words, offsets = split_words(texts)
            encoded = [
                encode_words(words[rows])
                for rows in iter_batch_slices(words, ENCODED_BYTES)
            ] or [encode_words(words)]
            return concat_lists(pa.concat_arrays(encoded), offsets)

        return encode


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    values = ids.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy()) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
