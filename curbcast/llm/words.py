"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def coded(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words and return (indices, dictionary)."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts into non-empty words on the ASCII ``separators``, lowercasing A-Z if ``lower`` is set."""
    data, text_offsets = text_bytes(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), np.bool_
    )
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = text_offsets[text_offsets < len(raw)]
    is_word_start[text_starts] = is_word_byte[text_starts]

    word_bytes = raw.translate(_LOWER_CASE if lower else None, separators)
    offsets = np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes))
    values = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)],
    )
    return Words(values, np.searchsorted(np.flatnonzero(is_word_start), text_offsets))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def combine_hashes(prefix_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next value in its sequence. Both inputs are uint64 arrays."""
    # The multipliers and shifts come from the SplitMix64 generator.
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + values
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for each key and return (found mask, positions). Positions of missing keys are unspecified."""
    if not len(sorted_values):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return sorted_values[positions] == keys, positions


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge the results for the true and false rows of ``mask`` back into the original row order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)
