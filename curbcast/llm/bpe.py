"""Encode a corpus to BPE token ids and decode them back to text.

Spark computes word counts over the corpus, and the most frequent words are compiled with their token ids into a
finite-state transducer that each executor memory-maps. Encoding looks up each distinct word of a batch in this lexicon
and runs BPE merges only on misses. Regardless of the lexicon's contents, the ids match those of the ``tokenizers``
library without special tokens, truncation or padding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from curbcast.llm.columns import named, sanitize_text
from curbcast.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from curbcast.llm.vocabulary import Vocabulary
from curbcast.llm.words import interleave, split_words
from curbcast.llm.workers import (
    with_arrow_columns,
    slice_by_bytes,
    map_batches,
    read_file,
    distribute_file,
)
from curbcast.runtime import materialize

LEXICON_WORDS = 50_000


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder that references its vocabulary and lexicon by their ``SparkFiles`` names."""

    vocabulary_file: str
    lexicon_file: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        text_col: str = "text",
        lexicon_words: int = LEXICON_WORDS,
    ) -> BpeCodec:
        """Build a codec whose lexicon holds up to ``lexicon_words`` of the most frequent words in ``docs``.

        Words tied at the cutoff are all excluded. The codec can encode any text, even if ``docs`` is empty.
        """
        spark = docs.sparkSession
        content = read_file(spark, tokenizer_path)
        vocabulary = Vocabulary(content)
        vocabulary_file = distribute_file(spark, content, ".json")
        texts = docs.select(sanitize_text(text_col).alias("text"))
        partial_counts = map_batches(
            texts, partial(_count_words, vocabulary_file), "word string, n long"
        )
        words = _select_most_frequent(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")), lexicon_words
        )
        entries = dict(
            zip(
                words.cast(pa.binary()).to_pylist(),
                vocabulary.merge(words).to_pylist(),
                strict=True,
            )
        )
        return cls(
            vocabulary_file,
            distribute_file(
                spark, compile_lexicon(entries | vocabulary.special_words), ".lexicon"
            ),
        )

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``token_ids``. All rows are preserved, and null or blank text yields an empty array."""
        return with_arrow_columns(
            docs,
            [sanitize_text(text_col)],
            "token_ids array<int>",
            lambda texts: [self._ids(texts)],
        )

    def decode(self, encoded: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add or replace ``decoded``, the space-separated tokens including special tokens.

        Unknown and null ids are skipped, and a null array decodes to an empty string.
        """
        ids = named(ids_col).cast("array<int>")
        return with_arrow_columns(
            encoded,
            [ids],
            "decoded string",
            lambda ids: [_vocabulary(self.vocabulary_file).spell(ids)],
        )

    def encode_with_digests(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Run an encode/decode round trip, adding or replacing ``token_ids`` and its verification columns.

        These are ``n_tokens``, ``ids_sha256`` (digest of the space-separated decimal ids) and ``decoded_sha256``.
        """

        def round_trip(texts: pa.Array) -> list:
            vocabulary = _vocabulary(self.vocabulary_file)
            ids = self._ids(texts)
            return [
                ids,
                ids.value_lengths(),
                _sha256(vocabulary.in_decimal(ids)),
                _sha256(vocabulary.spell(ids)),
            ]

        schema = "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
        return with_arrow_columns(docs, [sanitize_text(text_col)], schema, round_trip)

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        vocabulary = _vocabulary(self.vocabulary_file)
        chunks = split_words(texts, lower=False)
        chunk_codes, distinct_chunks = chunks.coded()
        chunk_words = vocabulary.split(distinct_chunks)
        words = chunk_words.flatten().dictionary_encode()
        in_lexicon, lexicon_ids = _load_lexicon(self.lexicon_file).look_up(
            words.dictionary
        )
        word_ids = interleave(
            in_lexicon,
            lexicon_ids,
            vocabulary.merge(words.dictionary.filter(~in_lexicon)),
        )
        chunk_ids = _concat_list_groups(
            word_ids.take(words.indices), chunk_words.offsets
        )
        return _concat_list_groups(chunk_ids.take(chunk_codes), chunks.offsets)


@lru_cache(maxsize=2)
def _vocabulary(shipped_name: str) -> Vocabulary:
    return Vocabulary(Path(SparkFiles.get(shipped_name)).read_bytes())


@lru_cache(maxsize=2)
def _load_lexicon(shipped_name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(shipped_name))


def _sha256(texts: pa.Array) -> list[str]:
    return [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts]


def _concat_list_groups(
    lists: pa.ListArray, offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive offsets into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _count_words(
    vocabulary_file: str, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for texts in slice_by_bytes(batch["text"], batch["text"]):
        chunk_codes, distinct_chunks = split_words(texts, lower=False).coded()
        chunk_words = _vocabulary(vocabulary_file).split(distinct_chunks)
        words = chunk_words.flatten().dictionary_encode()
        occurrences = np.repeat(
            np.bincount(chunk_codes), chunk_words.value_lengths().to_numpy()
        )
        counts = np.bincount(words.indices.to_numpy(), occurrences).astype(np.int64)
        within_max_length = (
            pc.binary_length(words.dictionary).to_numpy() <= MAX_WORD_BYTES
        )
        yield pa.record_batch({"word": words.dictionary, "n": counts}).filter(
            within_max_length
        )


def _select_most_frequent(counts: DataFrame, limit: int) -> pa.Array:
    """Select the top words using a histogram cutoff, since a top-k would fetch ``limit`` words per partition."""
    counts = materialize(counts)
    histogram = counts.groupBy("n").count().orderBy(desc("n")).limit(limit).collect()
    cumulative_words = accumulate(n_words for _, n_words in histogram)
    eligible_counts = [
        n
        for (n, _), n_words in zip(histogram, cumulative_words, strict=True)
        if n_words <= limit
    ]
    top_words = (
        counts.where(col("n") >= eligible_counts[-1])
        if eligible_counts
        else counts.limit(0)
    )
    return top_words.select("word").toArrow()["word"].combine_chunks()
