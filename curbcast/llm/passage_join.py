"""Match texts against a benchmark that is too large to broadcast, using a shuffle join.

The benchmark is summarized in a fixed-size Bloom filter (``sieve``). Text fingerprints that pass the filter are
expanded to windows, and windows that also pass are joined to the benchmark windows on the passage text. The filter
has no false negatives, but as it saturates, more false positives are shuffled unnecessarily.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, col, explode, expr

from curbcast.llm.joins import look_up
from curbcast.llm.winnowing import (
    hash_ngrams,
    item_windows,
    window_fingerprints,
    find_covering_windows,
    winnow,
)
from curbcast.llm.words import NOT_ALPHANUMERIC, Words, hash_words, split_words
from curbcast.llm.workers import slice_by_bytes, map_batches
from curbcast.runtime import collect_small, materialize

_CELL_BITS = 64
_WINDOW_SCHEMA = (
    "item_id string, passage binary, length int, fingerprint_bit long, window_bit long"
)
_CANDIDATE_SCHEMA = "text_key string, passage binary, start int, end int"


def find_shared_passages(
    texts: DataFrame, items: DataFrame, window: int, gram: int, sieve_bytes: int
) -> DataFrame:
    """Find windows of ``items`` (item_id, text) that occur in ``texts`` (text_key, text). No column may be null.

    Returns ``text_key``, ``start``, ``end`` and ``item_id``, with one row per occurrence and matching item.
    The texts are read once and never shuffled. Frequent passages are spread across tasks to avoid skew.
    """
    cells = max(1, 8 * sieve_bytes // _CELL_BITS)
    windows = materialize(
        map_batches(items, partial(_windows, window, gram, cells), _WINDOW_SCHEMA)
    )
    lengths = [
        row.length for row in collect_small(windows.select("length").distinct(), window)
    ]
    bloom_filter = items.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows, cells)
    )
    candidates = materialize(
        map_batches(
            texts,
            partial(_find_candidates, bloom_filter, lengths, gram),
            _CANDIDATE_SCHEMA,
        ).distinct()
    )
    bloom_filter.destroy()
    matched = look_up(
        candidates, windows.select("passage", "item_id").distinct(), "passage"
    )
    return matched.where(col("item_id").isNotNull()).drop("passage")


def _build_bloom_filter(windows: DataFrame, cells: int) -> np.ndarray:
    """Aggregate the Bloom filter bits in Spark, collecting at most one row per 64-bit cell to the driver."""
    bits = windows.select(explode(array("fingerprint_bit", "window_bit")).alias("bit"))
    by_cell = bits.groupBy(expr(f"int(bit div {_CELL_BITS})").alias("cell"))
    cell_masks = by_cell.agg(
        bit_or(expr(f"shiftleft(1L, int(bit % {_CELL_BITS}))")).alias("bits")
    ).toArrow()
    bloom_filter = np.zeros(cells, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom_filter


def _bloom_bit_index(hashes: np.ndarray, cells: int) -> np.ndarray:
    return (hashes % np.uint64(cells * _CELL_BITS)).astype(np.int64)


def _might_contain(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell_index, bit_offset = np.divmod(_bloom_bit_index(hashes, len(sieve)), _CELL_BITS)
    return (sieve[cell_index] >> bit_offset) & 1 == 1


def _iter_hashed_words(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """Yield size-bounded batch slices with their words and word hashes. Hashes are consistent across tasks."""
    for chunk in slice_by_bytes(batch, batch["text"]):
        words = split_words(chunk["text"], NOT_ALPHANUMERIC)
        codes, vocabulary = words.coded()
        yield chunk, words, hash_words(vocabulary)[codes]


def _extract_passages(words: Words, starts: np.ndarray, length: int) -> pa.Array:
    parts = (words.values.take(starts + offset) for offset in range(length))
    return pc.binary_join_element_wise(*parts, pa.scalar(b" ", words.values.type)).cast(
        pa.binary()
    )


def _windows(
    window: int, gram: int, cells: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for items, words, word_hashes in _iter_hashed_words(batch):
        for length, starts in item_windows(words, window):
            yield pa.record_batch(
                {
                    "item_id": items["item_id"].take(words.owners()[starts]),
                    "passage": _extract_passages(words, starts, length),
                    "length": np.full(len(starts), length, np.int32),
                    "fingerprint_bit": _bloom_bit_index(
                        window_fingerprints(
                            word_hashes, starts, length, min(gram, length)
                        ),
                        cells,
                    ),
                    "window_bit": _bloom_bit_index(
                        hash_ngrams(word_hashes, length)[starts], cells
                    ),
                }
            )


def _find_candidates(
    sieve: Broadcast, lengths: Sequence[int], gram: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for texts, words, word_hashes in _iter_hashed_words(batch):
        row_indices = words.owners()
        for length in lengths:
            ngram_hashes = hash_ngrams(word_hashes, min(gram, length))
            width = length - min(gram, length) + 1
            selected = winnow(ngram_hashes, width)
            starts = find_covering_windows(
                selected[_might_contain(sieve.value, ngram_hashes[selected])],
                width,
                len(word_hashes) - length,
            )
            starts = starts[starts + length <= words.offsets[row_indices[starts] + 1]]
            starts = starts[
                _might_contain(sieve.value, hash_ngrams(word_hashes, length)[starts])
            ]
            relative_starts = (starts - words.offsets[row_indices[starts]]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "text_key": texts["text_key"].take(row_indices[starts]),
                    "passage": _extract_passages(words, starts, length),
                    "start": relative_starts,
                    "end": relative_starts + length,
                }
            )
