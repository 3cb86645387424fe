"""Benchmark overlap detection using winnowing.

Of every ``window - gram + 1`` consecutive n-gram hashes (``gram`` words each), only the minimum is kept as a
fingerprint. The selection depends only on those ``window`` words, so two texts that share that many consecutive words
share a fingerprint. Only fingerprint matches are expanded to full windows and verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from curbcast.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    to_list_array,
    combine_hashes,
    find_sorted,
    split_words,
)

_UNKNOWN_WORD = -1


class Overlap(NamedTuple):
    """Per-text results: word count, maximal (start, end) spans of matched words, and matched benchmark item ids."""

    n_words: np.ndarray
    spans: pa.ListArray
    items: pa.ListArray


def hash_ngrams(word_ids: np.ndarray, gram: int) -> np.ndarray:
    """Hash the n-gram of ``gram`` word ids starting at each position."""
    n_ngrams = max(0, len(word_ids) - gram + 1)
    unsigned_ids = word_ids.astype(np.uint64)
    hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(gram - 1):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += unsigned_ids[shift : shift + n_ngrams]
    return combine_hashes(hashes, unsigned_ids[gram - 1 :])


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window of ``width`` hashes.

    Hashes are compared by their upper 32 bits, and ties resolve to the leftmost position.
    """
    n_windows = max(0, len(hashes) - width + 1)
    sort_keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    min_keys = sort_keys[:n_windows].copy()
    for shift in range(1, width):
        np.minimum(min_keys, sort_keys[shift : shift + n_windows], out=min_keys)
    positions = (min_keys & 0xFFFFFFFF).view(np.int64)
    return positions[np.diff(positions, prepend=-1) > 0]


def item_windows(words: Words, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (length, start positions) for each distinct window length among the benchmark items."""
    text_indices = words.owners()
    lengths = np.minimum(words.counts, window)[text_indices]
    in_bounds = (
        np.arange(len(text_indices)) + lengths <= words.offsets[1:][text_indices]
    )
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(in_bounds & (lengths == length))


def window_fingerprints(
    word_ids: np.ndarray, starts: np.ndarray, length: int, gram: int
) -> np.ndarray:
    """Return the hash that ``winnow`` selects for each window of ``length`` word ids at ``starts``."""
    hashes = hash_ngrams(word_ids, gram)
    return hashes[
        starts
        + sliding_window_view(hashes >> 32, length - gram + 1)[starts].argmin(axis=1)
    ]


def find_covering_windows(hits: np.ndarray, width: int, last_start: int) -> np.ndarray:
    """Return the sorted start positions of all windows of ``width`` hashes that contain a position in ``hits``."""
    return np.unique(np.clip(hits[:, None] - np.arange(width), 0, last_start))


class BenchmarkIndex:
    """An index of benchmark item fingerprints and windows. An item shorter than ``window`` forms a single window."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int, gram: int):
        words = split_words(texts, NOT_ALPHANUMERIC)
        word_ids, self._vocabulary = words.coded()
        self._item_ids = item_ids.unique().sort()
        item_indices = pc.index_in(item_ids, self._item_ids).to_numpy()[words.owners()]
        self._tables = [
            _WindowTable(
                word_ids, starts, item_indices[starts], length, min(gram, length)
            )
            for length, starts in item_windows(words, window)
        ]

    def overlap(self, texts: pa.Array) -> Overlap:
        """Find all occurrences of the indexed windows in ``texts``."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(_UNKNOWN_WORD)
            .to_numpy()
        )
        is_hit = np.zeros(len(word_ids), bool)
        items_by_row: dict[int, np.ndarray] = {}
        for table in self._tables:
            starts, window_ids = table.occurrences(word_ids)
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            within_text = starts + table.length <= words.offsets[rows + 1]
            starts = starts[within_text]
            for shift in range(table.length):
                is_hit[starts + shift] = True
            for row, item_indices in table.items_by_row(
                rows[within_text], window_ids[within_text]
            ):
                items_by_row[row] = np.union1d(
                    items_by_row.get(row, item_indices), item_indices
                )

        spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        item_ids: list[list[str]] = [[] for _ in range(len(texts))]
        for row, item_indices in items_by_row.items():
            row_hits = is_hit[words.offsets[row] : words.offsets[row + 1]]
            boundaries = np.flatnonzero(
                np.diff(row_hits, prepend=False, append=False)
            ).tolist()
            spans[row] = list(zip(boundaries[::2], boundaries[1::2], strict=True))
            item_ids[row] = self._item_ids.take(item_indices).to_pylist()
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        return Overlap(
            words.counts,
            pa.array(spans, pa.list_(span_type)),
            pa.array(item_ids, pa.list_(pa.string())),
        )


class _WindowTable:
    """A lookup table of windows of one length. A window shared by multiple items is stored and compared only once."""

    def __init__(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        items: np.ndarray,
        length: int,
        gram: int,
    ):
        self.length = length
        self._gram = gram
        self._width = length - gram + 1
        self._fingerprints = np.unique(
            window_fingerprints(word_ids, starts, length, gram)
        )
        # Prefilter on the low bits: a single lookup rejects most fingerprints from uncontaminated text.
        self._low_bits = np.zeros(8 << len(self._fingerprints).bit_length(), bool)
        self._low_bits[self._fingerprints & (len(self._low_bits) - 1)] = True
        self._windows, window_ids = np.unique(
            self._as_keys(word_ids, starts), return_inverse=True
        )
        self._items = to_list_array(
            items[np.argsort(window_ids)], np.bincount(window_ids)
        )

    def occurrences(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window id of each match in ``word_ids``, ordered by position."""
        hashes = hash_ngrams(word_ids, self._gram)
        hits = winnow(hashes, self._width)
        hits = hits[self._low_bits[hashes[hits] & (len(self._low_bits) - 1)]]
        hits = hits[find_sorted(self._fingerprints, hashes[hits])[0]]
        if not len(hits):
            return hits, hits
        starts = find_covering_windows(hits, self._width, len(word_ids) - self.length)
        found, window_ids = find_sorted(self._windows, self._as_keys(word_ids, starts))
        return starts[found], window_ids[found]

    def items_by_row(
        self, rows: np.ndarray, window_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each distinct row with the items that contain any of its matched windows. ``rows`` must be sorted."""
        unique_rows, row_starts = np.unique(rows, return_index=True)
        for row, row_window_ids in zip(
            unique_rows.tolist(), np.split(window_ids, row_starts)[1:], strict=True
        ):
            yield row, self._items.take(np.unique(row_window_ids)).flatten().to_numpy()

    def _as_keys(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            sliding_window_view(word_ids, self.length)[starts]
            .view(f"S{word_ids.itemsize * self.length}")
            .ravel()
        )
