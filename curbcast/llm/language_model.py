"""Score texts with an n-gram language model trained on the corpus itself.

The model is unpruned, so it grows with the corpus and is never broadcast. Instead, texts are stored in blocks of
bounded size, each block receives the global counts of its own n-grams through a shuffle, and each task builds only the
automaton states reachable from its block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from curbcast.errors import InvalidSettingError
from curbcast.llm.backoff import BackoffAutomaton, NGrams, Smoothing
from curbcast.llm.columns import named, sanitize_text
from curbcast.llm.count_exchange import FAN_OUT, exchange_counts, read_replies
from curbcast.llm.workers import SLICE_BYTES, slice_by_bytes, map_batches
from curbcast.runtime import materialize

_SCORE_SCHEMA = "trains boolean, n_tokens long, n_known long, train_tokens long, unigram_score double, score double"


def score_texts(
    docs: DataFrame,
    trains: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = SLICE_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train a backoff model of the given ``order`` on the rows where ``trains`` is true, then score every row.

    Texts are split on ASCII whitespace, with ASCII letters lowercased and an end-of-text token appended. The result has
    the id, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (corpus-wide total),
    ``unigram_score`` and ``score`` (the text's log10 probability without and with context) and ``perplexity``.
    ``block_bytes`` and ``fan_out`` bound task memory without affecting results. N-grams are identified by their hashes.

    Rows with null or duplicate ids still produce one output row each and count in training; other columns are
    ignored. Null text has only the end-of-text token, and a null ``trains`` is treated as false. If there are no
    training rows, all scores are 0.
    """
    if order < 1 or fan_out < 2 or smoothing.strength <= 0:
        raise InvalidSettingError(
            "order must be at least 1, fan_out at least 2 and the smoothing strength positive"
        )
    input_df = docs.select(
        named(id_col).alias("id"),
        sanitize_text(text_col).alias("text"),
        trains.eqNullSafe(True).alias("trains"),
    )
    payloads = map_batches(
        input_df, partial(_serialize_blocks, block_bytes), "payload binary"
    )
    blocks = materialize(payloads.withColumn("block", monotonically_increasing_id()))
    replies = exchange_counts(
        blocks, blocks.count(), partial(_count_ngrams, order), _corpus_size, fan_out
    )

    def score_block(block, replies):
        return _score_block(block["payload"][0].as_py(), replies, order, smoothing)

    schema = StructType(
        [
            StructField("id", input_df.schema["id"].dataType),
            *StructType.fromDDL(_SCORE_SCHEMA),
        ]
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed("id", id_col)


def _serialize_blocks(
    block_bytes: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for block in slice_by_bytes(batch, batch["text"], block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield pa.record_batch({"payload": [sink.getvalue().to_pybytes()]})


def _deserialize_block(payload: bytes, order: int) -> tuple[pa.RecordBatch, NGrams]:
    block = pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return block, NGrams(
        block["text"], block["trains"].to_numpy(zero_copy_only=False), order
    )


def _count_ngrams(order: int, payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    _, ngrams = _deserialize_block(payload, order)
    sort_indices = np.argsort(ngrams.key)
    return ngrams.key[sort_indices], ngrams.count[sort_indices]


def _corpus_size(keys: np.ndarray, totals: np.ndarray) -> list[int]:
    """Return the total and distinct training token counts from the unigrams among ``keys``."""
    unigram_counts = totals[(keys & 1) == 1]
    return [int(unigram_counts.sum()), int(np.count_nonzero(unigram_counts))]


def _score_block(
    payload: bytes, replies: pa.Table, order: int, smoothing: Smoothing
) -> pa.Table:
    block, ngrams = _deserialize_block(payload, order)
    totals_by_key, (n_tokens, vocab_size) = read_replies(replies)
    totals = np.empty_like(totals_by_key)
    totals[np.argsort(ngrams.key)] = totals_by_key
    automaton = BackoffAutomaton(ngrams, totals, n_tokens, vocab_size, smoothing)

    text_starts = 1 + np.cumsum(ngrams.lengths) - ngrams.lengths
    return pa.table(
        {
            "id": block["id"],
            "trains": block["trains"],
            "n_tokens": ngrams.lengths,
            "n_known": np.add.reduceat(
                totals[ngrams.tokens] > 0, text_starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(block), n_tokens),
            "unigram_score": np.add.reduceat(
                automaton.root_weights(ngrams.tokens), text_starts
            ),
            "score": np.add.reduceat(automaton.traverse(ngrams.tokens), text_starts),
        }
    )
