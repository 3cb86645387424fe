"""A mapping from words to token ids, stored as a memory-mapped minimal acyclic finite-state transducer (FST)."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

from curbcast.llm.words import to_list_array, find_sorted, text_bytes

MAX_WORD_BYTES = 64

# Arcs are labelled with a byte or with the end-of-word marker, which leads to the single final state.
_END_OF_WORD = 256
_NUM_LABELS = 257

_Entry = tuple[tuple[int, ...], tuple[int, ...]]
_Arc = tuple[int, tuple[int, ...], int]


def compile_lexicon(words: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile words of at most ``MAX_WORD_BYTES`` and their token ids into a serialized FST.

    Each id is emitted on the earliest arc after which all words agree on it. States with identical arcs and outputs
    are then merged, so words share both prefixes and suffixes and the transducer is minimal.
    """
    if any(len(word) > MAX_WORD_BYTES for word in words):
        raise ValueError(f"a lexicon holds words of at most {MAX_WORD_BYTES} bytes")
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            branch = list(group)
            common_prefix = (
                branch[0][1]
                if len(branch) == 1
                else os.path.commonprefix([ids for _, ids in branch])
            )
            target = (
                0
                if label == _END_OF_WORD
                else build_state(branch, depth + 1, len(common_prefix))
            )
            arcs.append((label, common_prefix[n_emitted:], target))
        return states.setdefault(tuple(arcs), len(states))

    root = build_state(
        [((*word, _END_OF_WORD), tuple(words[word])) for word in sorted(words)], 0, 0
    )
    arcs = sorted(
        (src * _NUM_LABELS + label, ids, dst)
        for out_arcs, src in states.items()
        for label, ids, dst in out_arcs
    )
    sections = (
        [root, len(arcs)],
        [key for key, _, _ in arcs],
        [target for _, _, target in arcs],
        np.cumsum([0, *(len(ids) for _, ids, _ in arcs)]),
        [token for _, ids, _ in arcs for token in ids],
    )
    return b"".join(np.array(section, "<i4").tobytes() for section in sections)


class Lexicon:
    """A compiled lexicon. The file is memory-mapped, so workers on a host share one copy and need no parsing."""

    def __init__(self, path: str):
        content = np.asarray(np.memmap(path, "<i4", "r"))
        self._root, self.n_arcs = content[:2].tolist()
        split_points = np.cumsum([2, self.n_arcs, self.n_arcs, self.n_arcs + 1])
        _, self._keys, self._targets, offsets, ids = np.split(content, split_points)
        self._outputs = pa.ListArray.from_arrays(offsets, ids)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a membership mask and the token ids of the words found. All words advance one arc per iteration."""
        data, offsets = text_bytes(words)
        labels = np.insert(data.astype(np.int32), offsets[1:], _END_OF_WORD)
        in_lexicon = np.zeros(len(words), bool)
        active = np.arange(len(words))
        positions = offsets[:-1] + active
        states = np.full(len(words), self._root, np.int32)
        words_by_step = [active[:0]]
        arcs_by_step = [active[:0]]
        while len(active):
            found, arcs = find_sorted(
                self._keys, states * _NUM_LABELS + labels[positions]
            )
            active = active[found]
            positions = positions[found]
            arcs = arcs[found]
            words_by_step.append(active)
            arcs_by_step.append(arcs)
            has_next = labels[positions] != _END_OF_WORD
            in_lexicon[active[~has_next]] = True
            active = active[has_next]
            positions = positions[has_next] + 1
            states = self._targets[arcs[has_next]]

        word_indices = np.concatenate(words_by_step)
        arcs = np.concatenate(arcs_by_step)
        word_indices, arcs = (
            word_indices[in_lexicon[word_indices]],
            arcs[in_lexicon[word_indices]],
        )
        order = np.argsort(word_indices, kind="stable")
        outputs = self._outputs.take(arcs[order])
        lengths = np.bincount(
            word_indices[order], outputs.value_lengths().to_numpy(), len(words)
        ).astype(np.int64)
        return in_lexicon, to_list_array(outputs.flatten(), lengths[in_lexicon])
