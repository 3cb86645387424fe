"""Match many glob patterns at once with a bit-parallel Shift-And automaton.

``?`` matches one character other than ``/``, ``*`` matches zero or more of those, and ``**`` matches any sequence of
characters. A backslash escapes the next character. A pattern must match the entire string.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from curbcast.llm.words import text_bytes

NO_MATCH = -1

# Texts are processed in batches whose state vectors total this many 64-bit words.
_STATE_WORDS = 1 << 16

_BYTES = np.arange(256)
_NOTHING = np.zeros(256, bool)
_ANYTHING = np.ones(256, bool)
_NOT_SLASH = _BYTES != ord("/")
_IS_UTF8_CONTINUATION = (_BYTES & 0xC0) == 0x80
_LITERALS = np.eye(256, dtype=bool)
_TOKEN_PATTERN = re.compile(r"\*\*|\\.|.", re.DOTALL)


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``literal``."""
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


class GlobAutomaton:
    """Multi-pattern matcher that packs all patterns into one bit vector of as many 64-bit words as needed.

    Each pattern has a start bit and one bit per byte it consumes. Reading a byte shifts the state left by one and
    applies that byte's transition mask; a star adds a self-loop to the preceding bit. Start bits have no incoming
    transitions, so state never carries over from one pattern into the next.
    """

    def __init__(self, patterns: Sequence[str]):
        programs = [_compile_transitions(pattern) for pattern in patterns]
        lengths = np.array([len(program) for program in programs], np.int64)
        n_bits = 64 * (lengths.sum() // 64 + 1)
        entry_masks, loop_masks = np.zeros((2, 256, n_bits), bool)
        for bit, transition in enumerate(
            transition for program in programs for transition in program
        ):
            entry_masks[:, bit], loop_masks[:, bit] = transition

        self._last_bits = np.cumsum(lengths) - 1
        self._enters = _pack_bits(entry_masks)
        self._stays = _pack_bits(loop_masks)
        self._start = _pack_bits(
            np.isin(np.arange(n_bits), self._last_bits + 1 - lengths)
        )
        self._accept = _pack_bits(np.isin(np.arange(n_bits), self._last_bits))

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or ``NO_MATCH``."""
        data, offsets = text_bytes(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(1, _STATE_WORDS // len(self._start))
        for batch_start in range(0, len(texts), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            matches[rows] = self._lowest_pattern(
                self._run(data, offsets[rows], lengths[rows]) & self._accept
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths_desc: np.ndarray
    ) -> np.ndarray:
        states = np.tile(self._start, (len(starts), 1))
        for step, n_active in enumerate(
            np.searchsorted(-lengths_desc, -np.arange(lengths_desc[0]))
        ):
            state = states[:n_active]
            byte = data[starts[:n_active] + step]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stays[byte]
            state |= shifted & self._enters[byte]
        return states

    def _lowest_pattern(self, accepted: np.ndarray) -> np.ndarray:
        word_index = (accepted != 0).argmax(axis=1)
        value = accepted[np.arange(len(accepted)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(
            ~value & (value - np.uint64(1))
        )
        return np.where(
            value == 0, NO_MATCH, np.searchsorted(self._last_bits, lowest_set_bit)
        )


def _compile_transitions(pattern: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the entry and self-loop byte masks for each state bit of a pattern."""
    transitions = [(_NOTHING, _NOTHING)]
    for token in _TOKEN_PATTERN.findall(pattern):
        if token in ("*", "**"):
            entry_mask, loop_mask = transitions.pop()
            transitions.append(
                (entry_mask, loop_mask | (_NOT_SLASH if token == "*" else _ANYTHING))
            )
        elif token == "?":
            transitions.append(
                (_NOT_SLASH & ~_IS_UTF8_CONTINUATION, _IS_UTF8_CONTINUATION)
            )
        else:
            transitions += [(_LITERALS[byte], _NOTHING) for byte in token[-1].encode()]
    return transitions


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")
