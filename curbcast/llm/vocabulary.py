"""Pre-tokenization, merging and decoding for a byte-level BPE vocabulary with an end-of-word suffix."""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from curbcast.errors import InvalidSettingError
from curbcast.llm.words import to_list_array, find_sorted, interleave, text_bytes

# The steps a supported tokenizer file must declare. None of them depends on context across ASCII whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Equivalent pattern for printable Latin characters, which are already in NFC and stable across Unicode versions.
_LETTERS = "a-zªµºß-öø-ʯⱥⱦ"
_NUMBERS = "0-9²³¹¼½¾"
_LATIN_WORD_PATTERN = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^ {_LETTERS}{_NUMBERS}]+| "
)
_NON_LATIN_PATTERN = r"[^\x21-\x7e\xa1-\x{24f}]"

_NO_MERGE = 2**31 - 1
_SHORT_WORD_BYTES = 48


class Vocabulary:
    """A vocabulary from a ``tokenizers`` JSON file that lowercases, drops whitespace and uses an end-of-word suffix."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        _require_supported(spec)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        # Words never contain spaces, so a leading space distinguishes a special token from identical ordinary text.
        self.special_words = {
            f" {token}".encode(): [token_id]
            for token, token_id in special_tokens.items()
        }
        self._special_pattern = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        self._size = max(id_to_token) + 1
        self._spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(self._size)], pa.string()
        )

        alphabet = _byte_alphabet()
        self._byte_ids = np.array([vocab[char] for char in alphabet])
        self._last_byte_ids = np.array([vocab[char + suffix] for char in alphabet])
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._merged_ids = np.array([vocab[left + right] for left, right in merges])
        self._rank_of = {
            vocab[left] * self._size + vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs, self._ranks = np.array(sorted(self._rank_of.items())).T.copy()
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "removed", invert=True
        )

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each ASCII-whitespace-delimited chunk into normalized words and special tokens."""
        chunks = chunks.cast(pa.string())
        use_fallback = pc.match_substring_regex(
            chunks, f"{_NON_LATIN_PATTERN}|{self._special_pattern}"
        )
        fallback_words = pa.array(
            map(self._split_any, chunks.filter(use_fallback).to_pylist()),
            pa.list_(pa.string()),
        )
        return interleave(
            np.asarray(use_fallback),
            fallback_words,
            _split_latin(chunks.filter(pc.invert(use_fallback))),
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each non-empty word as token ids by repeatedly merging its lowest-rank pair, leftmost first."""
        is_long = pc.binary_length(words).to_numpy() > _SHORT_WORD_BYTES
        long_words = words.filter(is_long).cast(pa.large_binary()).to_pylist()
        long_ids = pa.array(map(self._merge_one, long_words), pa.list_(pa.int32()))
        return interleave(
            is_long, long_ids, self._merge_together(words.filter(~is_long))
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Convert each list of ids to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self._size))
        )
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        ends -= np.searchsorted(np.flatnonzero(tokens.is_null()), ends)
        return pc.binary_join(
            to_list_array(tokens.drop_null(), np.diff(ends, prepend=0)), " "
        )

    def in_decimal(self, ids: pa.ListArray) -> pa.Array:
        """Format each list of in-vocabulary ids as space-separated decimal numbers."""
        id_strings = pa.array(np.arange(self._size)).cast(pa.string())
        return pc.binary_join(
            to_list_array(
                id_strings.take(ids.flatten()), ids.value_lengths().to_numpy()
            ),
            " ",
        )

    def _split_any(self, chunk: str) -> list[str]:
        """Pre-tokenize a chunk with ``tokenizers``, as normalization and character classes vary by Unicode version."""
        words = []
        for index, part in enumerate(re.split(f"({self._special_pattern})", chunk)):
            if index % 2:
                words.append(f" {part}")
            else:
                words += (
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                )
        return words

    def _merge_together(self, words: pa.Array) -> pa.ListArray:
        """Run vectorized BPE. Each iteration applies one merge to every word that still has a mergeable pair."""
        data, offsets = text_bytes(words)
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        symbols = np.where(is_last, self._last_byte_ids[data], self._byte_ids[data])
        ranks = np.full(len(data), _NO_MERGE)
        lengths = np.diff(offsets)
        changed = np.arange(len(data))
        while len(changed):
            ranks[changed] = _NO_MERGE
            changed = changed[~is_last[changed]]
            found, pair_indices = find_sorted(
                self._pairs, symbols[changed] * self._size + symbols[changed + 1]
            )
            ranks[changed[found]] = self._ranks[pair_indices[found]]

            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), np.cumsum(lengths) - lengths
            )
            has_merge = best_pairs >> 32 != _NO_MERGE
            merge_pos = best_pairs[has_merge] & 0xFFFFFFFF
            symbols[merge_pos], is_last[merge_pos] = (
                self._merged_ids[ranks[merge_pos]],
                is_last[merge_pos + 1],
            )
            keep = np.ones(len(symbols), bool)
            keep[merge_pos + 1] = False
            symbols = symbols[keep]
            ranks = ranks[keep]
            is_last = is_last[keep]
            lengths = lengths - has_merge
            merge_pos -= np.arange(len(merge_pos))
            changed = np.concatenate([merge_pos, merge_pos - 1])
        return to_list_array(symbols.astype(np.int32), lengths)

    def _merge_one(self, word: bytes) -> list[int]:
        """Run BPE on a single n-byte word in O(n log n), using a heap of pairs over a linked list."""
        symbols = [
            *self._byte_ids[list(word[:-1])].tolist(),
            int(self._last_byte_ids[word[-1]]),
            None,
        ]
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))

        def get_merge_rank(left: int) -> int:
            if symbols[left] is None or symbols[next_pos[left]] is None:
                return _NO_MERGE
            return self._rank_of.get(
                symbols[left] * self._size + symbols[next_pos[left]], _NO_MERGE
            )

        heap = sorted((get_merge_rank(left), left) for left in range(len(word)))
        while heap[0][0] != _NO_MERGE:
            rank, left = heapq.heappop(heap)
            if rank == get_merge_rank(left):
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._merged_ids[rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for start in (prev_pos[left], left):
                    heapq.heappush(heap, (get_merge_rank(start), start))
        return [symbol for symbol in symbols if symbol is not None]


def _split_latin(chunks: pa.Array) -> pa.ListArray:
    """Pre-tokenize Latin chunks in one regex pass, using a separately matched space to mark the end of each chunk."""
    text = " ".join([*chunks.to_numpy(zero_copy_only=False), ""]).lower()
    matches = pa.array(_LATIN_WORD_PATTERN.findall(text), pa.string())
    is_word = np.asarray(pc.not_equal(matches, " "))
    return to_list_array(
        matches.filter(is_word), np.diff(np.flatnonzero(~is_word), prepend=-1) - 1
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused code point from 256."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


def _require_supported(spec: dict) -> None:
    model = spec["model"]
    special_options = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "normalizer": (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS,
        "pre_tokenizer": (spec["pre_tokenizer"] or {}).get("pretokenizers")
        == _PRE_TOKENIZERS,
        "decoder": spec["decoder"] is None,
        "model": model["type"] == "BPE" and model.get("end_of_word_suffix"),
        "model options": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "added_tokens": not any(
            token[option]
            for token in spec["added_tokens"]
            for option in special_options
        ),
    }
    if failed := [name for name, passed in checks.items() if not passed]:
        raise InvalidSettingError(
            f"not a lower-casing BPE tokenizer with word ends: unsupported {', '.join(failed)}"
        )
