import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from curbcast.llm.backoff import BackoffAutomaton, NGrams, Smoothing
from curbcast.llm.language_model import score_texts
from curbcast.llm.queries import language_model_scores
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)

END_TOKEN = None


class ReferenceModel:
    """Recursive reference implementation of the model's smoothing, using a dictionary of n-gram counts."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[i:]
            for text in texts
            for ngram in self.grams(text)
            for i in range(len(ngram))
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.distinct = len(unigram_counts)

    def grams(self, text):
        tokens = (END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + self.distinct + 1)
        context_count = self.counts[ngram[:-1]]
        prior = 10 * max(context_count, 1) ** 0.7
        return (self.counts[ngram] + prior * self.probability(ngram[1:])) / (
            context_count + prior
        )

    def describe(self, text):
        ngrams = self.grams(text)
        n_in_vocab = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        unigram_score = sum(
            math.log10(self.probability(ngram[-1:])) for ngram in ngrams
        )
        return (
            len(ngrams),
            n_in_vocab,
            self.tokens,
            unigram_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def token_weights(train_texts, eval_texts, order):
    train_mask = np.arange(len(train_texts) + len(eval_texts)) < len(train_texts)
    ngrams = NGrams(
        pa.array([*train_texts, *eval_texts], pa.string()), train_mask, order
    )
    unigram_counts = ngrams.count[ngrams.levels[0]]
    automaton = BackoffAutomaton(
        ngrams,
        ngrams.count,
        unigram_counts.sum(),
        np.count_nonzero(unigram_counts),
        Smoothing(),
    )
    return np.split(automaton.traverse(ngrams.tokens)[1:], np.cumsum(ngrams.lengths))[
        len(train_texts) : -1
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_traversal_matches_recursive_reference(order):
    train_texts = [prose(seed, 300, 12) for seed in range(4)] + ["", "one"]
    eval_texts = [prose("new", 900, 30), train_texts[0], *EDGE_CASE_TEXTS]
    model = ReferenceModel(train_texts, order)
    for text, weights in zip(
        eval_texts, token_weights(train_texts, eval_texts, order), strict=True
    ):
        assert np.allclose(
            weights,
            [math.log10(model.probability(ngram)) for ngram in model.grams(text)],
            atol=1e-12,
        )


@pytest.mark.parametrize("context", ["", "ka", "ka lo", "lo never", "never ka"])
def test_conditional_probabilities_sum_to_one(context):
    train_texts = [prose(seed, 80, 10) for seed in range(3)]
    continuations = [*set(" ".join(train_texts).split()), "unknown", ""]
    weights = token_weights(
        train_texts, [f"{context} {word}" for word in continuations], 3
    )
    assert sum(10 ** row[len(context.split())] for row in weights) == pytest.approx(1)


def test_unseen_text_scores_higher_in_order_than_shuffled():
    def make_word_sequence(seed):
        start = random.Random(seed).randrange(50)
        return [f"w{(start + step) % 50}" for step in range(200)]

    words = make_word_sequence("unseen")
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    in_order, shuffled = token_weights(
        [" ".join(make_word_sequence(seed)) for seed in range(20)], texts, 2
    )
    assert in_order.mean() > shuffled.mean() + 1


@pytest.mark.parametrize(
    "settings", [{}, {"order": 3, "block_bytes": 500, "fan_out": 3}]
)
def test_scores_match_reference_regardless_of_block_size_and_fan_out(spark, settings):
    rows = make_edge_case_rows(prose(seed) for seed in range(30))
    docs = documents(spark, rows).withColumns(
        {"score": lit("mine"), "trains": lit(0), "id": lit(1)}
    )
    scored_df = score_texts(docs, col("doc_id") % 3 != 1, **settings)
    model = ReferenceModel(
        [text for key, text in rows if key is not None and key % 3 != 1],
        settings.get("order", 2),
    )
    expected = sorted(
        (-1 if key is None else key, *model.describe(text)) for key, text in rows
    )
    actual = sorted(
        (-1 if row.doc_id is None else row.doc_id, *row[2:7])
        for row in scored_df.collect()
    )
    assert np.allclose(actual, expected, rtol=1e-12)
    assert "Broadcast" not in get_physical_plan(scored_df)


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_texts(documents(spark, [(1, "a b")]), lit(False)).collect()
    assert row == (1, False, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_texts(documents(spark, []), lit(True)).collect() == []


def test_query_holds_out_one_seventh_and_beats_unigram_baseline(
    spark, sample_dir, sample_texts
):
    held_out_ids = {
        key for key in sample_texts if zlib.crc32(str(key).encode()) % 7 == 2
    }
    model = ReferenceModel(
        [text for key, text in sample_texts.items() if key not in held_out_ids], 2
    )
    rows = language_model_scores(spark, sample_dir).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        len(rows) == len(sample_texts)
        and {row.doc_id for row in held_out_rows} == held_out_ids
    )
    expected = [model.describe(sample_texts[row.doc_id]) for row in held_out_rows]
    assert np.allclose([row[2:7] for row in held_out_rows], expected, rtol=1e-12)
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
