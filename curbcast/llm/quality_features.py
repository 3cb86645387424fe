"""Feature extraction for the quality classifier's content and metadata views. The two feature sets are disjoint."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import zstandard

from curbcast.llm.words import combine_hashes, hash_words, split_words, text_bytes

_WORD_BUCKETS = 128
_FIELD_BUCKETS = 64

# Byte classes: lowercase, uppercase, digits, whitespace, punctuation and non-ASCII. All other bytes count as symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:?'\"()-",
    bytes(range(128, 256)),
)
_CLASS_OF_BYTE = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], np.float64
)
_CLASS_OF_BYTE = np.column_stack([_CLASS_OF_BYTE, 1 - _CLASS_OF_BYTE.sum(axis=1)])


def content_features(texts: pa.Array) -> np.ndarray:
    """Extract full-text features: character class ratios, word shapes, word repetition and a hashed bag of words."""
    data, text_offsets = text_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, text_offsets[1:-1])
        ]
    )
    class_ratios = (
        byte_counts @ _CLASS_OF_BYTE / np.maximum(np.diff(text_offsets), 1)[:, None]
    )

    words = split_words(texts, lower=False)
    row_indices, (codes, vocabulary) = words.owners(), words.coded()
    vocab_bytes, vocab_offsets = text_bytes(vocabulary)
    classes = _CLASS_OF_BYTE.argmax(axis=1)
    n_classes = _CLASS_OF_BYTE.shape[1]

    def build_histogram(word_bins: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            row_indices * n_bins + word_bins[codes], minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)

    def count_adjacent_duplicates(keys: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices[1:][keys[1:] == keys[:-1]], minlength=len(texts))

    row_word_keys = row_indices << 32 | codes
    word_counts = np.column_stack(
        [
            count_adjacent_duplicates(row_word_keys),
            count_adjacent_duplicates(np.sort(row_word_keys)),
            build_histogram(classes[vocab_bytes[vocab_offsets[:-1]]], n_classes),
            build_histogram(classes[vocab_bytes[vocab_offsets[1:] - 1]], n_classes),
            build_histogram(
                (hash_words(vocabulary) % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
            ),
        ]
    )
    return np.sqrt(
        np.hstack([class_ratios, word_counts / np.maximum(words.counts, 1)[:, None]])
    ).astype(np.float32)


def metadata_features(texts: pa.Array, *fields: pa.Array) -> np.ndarray:
    """Extract crawl metadata features: size, compression ratio, layout and hashed fields such as source and language."""
    compressor = zstandard.ZstdCompressor(level=1)
    page_stats = [
        (len(page), len(compressor.compress(page)), page.count(b"\n"), page.count(b" "))
        for page in texts.cast(pa.large_binary()).to_pylist()
    ]
    size, compressed_size, n_lines, n_words = np.array(page_stats, np.float64).T + 1
    log_size = np.log(size) / 4
    log_compression_ratio = np.log(compressed_size / size)
    log_line_length = np.log(size / n_lines) / 4
    log_word_length = np.log(size / n_words)
    layout = [log_size, log_compression_ratio, log_line_length, log_word_length]
    interactions = [
        left * right for index, left in enumerate(layout) for right in layout[index:]
    ]

    buckets = np.zeros((len(texts), _FIELD_BUCKETS))
    for field_index, field in enumerate(fields):
        hashes = combine_hashes(
            hash_words(field.cast(pa.large_binary())), np.uint64(field_index)
        )
        buckets[np.arange(len(texts)), hashes % _FIELD_BUCKETS] += 0.25
    return np.column_stack([*layout, *interactions, buckets]).astype(np.float32)
