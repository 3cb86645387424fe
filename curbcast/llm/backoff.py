"""N-gram indexing and a weighted backoff automaton for scoring a block of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curbcast.llm.words import combine_hashes, find_sorted, hash_words, split_words

# N-gram 0 is the empty n-gram (root state). N-gram 1 is the end-of-text token, also the context of a text's first word.
ROOT, END = 0, 1

_LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Interpolation with the next lower-order model: ``P(w|h) = (c(hw) + a P(w|h')) / (c(h) + a)``.

    ``a = strength * c(h) ** growth`` estimates the number of distinct words that follow ``h``, which by Heaps' law
    grows as a power of its count. Unigrams use add-one smoothing, with one extra pseudocount shared by all
    out-of-vocabulary words. The probabilities for any context sum to one.
    """

    strength: float = 10.0
    growth: float = 0.7

    def prior(self, counts: np.ndarray) -> np.ndarray:
        """Return the weight ``a`` of the lower-order model."""
        return self.strength * np.maximum(counts, 1) ** self.growth


class NGrams:
    """Index of the distinct n-grams in a block of texts, with ids ordered by length, context and last word.

    ``tokens`` holds the texts as unigram ids, with ``END`` before the first text and after each one. For each n-gram,
    ``context`` omits its last ``word`` and ``suffix`` omits its first. ``count`` covers only the training texts,
    selected by the ``trains`` mask. ``key`` is a hash that is stable across blocks and odd only for unigrams.
    """

    def __init__(self, texts: pa.Array, trains: np.ndarray, order: int):
        words = split_words(texts)
        codes, vocabulary = words.coded()
        self.order = order
        self.lengths = words.counts + 1
        self.tokens = np.insert(codes + 2, words.offsets, END)
        self.width = len(vocabulary) + 2
        train_mask = np.append(False, np.repeat(trains, self.lengths))

        self.word = np.arange(self.width, dtype=np.int32)
        self.context = self.suffix = np.full(self.width, ROOT, np.int32)
        self.key = np.concatenate(
            [np.array([ROOT, END], np.uint64), hash_words(vocabulary) | 1]
        )
        self.count = np.bincount(self.tokens[train_mask], minlength=self.width)
        self.levels = [slice(END, self.width)]
        ngram_ids = self.tokens
        for _ in range(order - 1):
            ngram_ids = self._add_longer(ngram_ids, train_mask)

    def _add_longer(self, ngram_ids: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
        """Given the id of the n-gram ending at each position, index the next order and return its ids by position."""
        extendable = (ngram_ids == END) | ((ngram_ids != ROOT) & (self.tokens != END))
        positions = np.flatnonzero(extendable[:-1]) + 1
        pairs, pair_indices = np.unique(
            ngram_ids[positions - 1].astype(np.int64) * self.width
            + self.tokens[positions],
            return_inverse=True,
        )
        context, word = (part.astype(np.int32) for part in np.divmod(pairs, self.width))
        suffix = np.empty(len(pairs), np.int32)
        suffix[pair_indices] = ngram_ids[positions]

        first_id = len(self.key)
        self.levels.append(slice(first_id, first_id + len(pairs)))
        self.context = np.append(self.context, context)
        self.word = np.append(self.word, word)
        self.suffix = np.append(self.suffix, suffix)
        self.key = np.append(
            self.key, combine_hashes(self.key[context], self.key[word]) << 1
        )
        self.count = np.append(
            self.count,
            np.bincount(pair_indices[train_mask[positions]], minlength=len(pairs)),
        )
        next_order_ids = np.full(len(ngram_ids), ROOT, np.int32)
        next_order_ids[positions] = first_id + pair_indices
        return next_order_ids


class BackoffAutomaton:
    """The subset of a corpus-wide n-gram model that is reachable from one block's texts.

    Every n-gram seen in training is an arc from its context state, weighted by its log10 probability. Every
    non-root state has a failure arc to its suffix, weighted by the probability mass reserved for unseen words.
    """

    def __init__(
        self,
        ngrams: NGrams,
        totals: np.ndarray,
        n_tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ):
        states = slice(0, ngrams.levels[-1].start)
        prior = smoothing.prior(totals[states])
        normalizer = totals[states] + prior
        probability = (totals + 1) / (n_tokens + vocab_size + 1)
        for level in ngrams.levels[1:]:
            context = ngrams.context[level]
            probability[level] = (
                totals[level] + prior[context] * probability[ngrams.suffix[level]]
            ) / normalizer[context]

        target = np.arange(len(totals), dtype=np.int32)
        target[ngrams.levels[-1]] = ngrams.suffix[ngrams.levels[-1]]
        target[ngrams.word == END] = target[END]
        target[totals == 0] = ROOT
        is_arc = totals > 0
        is_arc[: ngrams.width] = True

        self._width = ngrams.width
        self._memory = ngrams.order - 1
        self._arcs = (
            ngrams.context[is_arc].astype(np.int64) * ngrams.width + ngrams.word[is_arc]
        )
        self._targets = target[is_arc]
        self._weights = np.log10(probability[is_arc])
        self._failure_targets = ngrams.suffix[states]
        self._failure_weights = np.log10(prior / normalizer)

    def root_weights(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unigram log10 probability of each token."""
        return self._weights[tokens]

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its context, in a single left-to-right pass.

        The token stream is split into vectorized lanes. A state depends on at most ``order - 1`` words, so each lane
        starts that many tokens early to reach the correct state before its own first token.
        """
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        padded = np.pad(tokens, (self._memory, _LANE_TOKENS), constant_values=END)
        states = np.full(len(starts), ROOT, np.int64)
        weights = [
            self._advance(states, padded[starts + step])
            for step in range(self._memory + _LANE_TOKENS)
        ]
        return np.stack(weights[self._memory :], axis=1).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until its token matches. Return log10 probabilities."""
        log_probs = np.zeros(len(states))
        active_lanes = np.arange(len(states))
        while len(active_lanes):
            current_states = states[active_lanes]
            found, arc = find_sorted(
                self._arcs, current_states * self._width + tokens[active_lanes]
            )
            log_probs[active_lanes] += np.where(
                found, self._weights[arc], self._failure_weights[current_states]
            )
            states[active_lanes] = np.where(
                found, self._targets[arc], self._failure_targets[current_states]
            )
            active_lanes = active_lanes[~found]
        return log_probs
