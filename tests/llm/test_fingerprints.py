import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from curbcast.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint_documents,
    estimate_jaccard_similarity,
    term_counts,
    compute_weighted_minhash,
)
from curbcast.llm.queries import document_fingerprints
from curbcast.runtime import create_local_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, documents, get_physical_plan, prose


def generalised_jaccard(left, right):
    left, right = Counter(left), Counter(right)
    return (left & right).total() / (left | right).total() if left or right else 1


def split_words(text):
    return (text or "").lower().encode().split()


def test_terms_are_weighted_by_their_counts(spark):
    texts = [prose(1, 500), *EDGE_CASE_TEXTS[1:]]
    result = (
        documents(spark, enumerate(texts))
        .select(term_counts(col("text"))["weight"])
        .collect()
    )
    assert [sorted(weights) for (weights,) in result] == [
        sorted(Counter(split_words(text)).values()) for text in texts
    ]


def test_minhash_collision_rate_matches_generalised_jaccard_similarity(spark):
    base = {"a": 0.3, "b": 2.0, "c": 5.0}
    sets = [
        base,
        {term: 2 * weight for term, weight in base.items()},
        {"a": 4.0, "b": 1.9, "d": 0.1},
        {"e": 1.0},
    ]
    invalid_weights = {
        "w": None,
        "x": 0.0,
        "y": float("nan"),
        "z": float("inf"),
        "v": -1.0,
    }
    trials = range(1000)
    rows = [
        (set_id, trial, f"{term}{trial}", weight)
        for set_id, weights in enumerate([*sets, base | invalid_weights])
        for trial in trials
        for term, weight in weights.items()
    ]
    terms = create_local_dataframe(
        spark, rows, "number int, trial int, term string, weight double"
    )
    result = sorted(
        compute_weighted_minhash(terms, ["number", "trial"], samples=8).collect()
    )
    signatures = np.array([row.signature for row in result]).reshape(
        len(sets) + 1, len(trials), 8
    )
    collisions = signatures == signatures[0]
    expected = [*(generalised_jaccard(base, other) for other in sets), 1]
    assert collisions.mean(axis=(1, 2)) == pytest.approx(expected, abs=0.015)
    # If the samples are independent, the collision count follows a binomial distribution.
    assert collisions[1].sum(axis=1).var() == pytest.approx(8 * 0.5 * 0.5, rel=0.15)


def test_handles_duplicate_rows_blank_texts_and_column_name_collisions(spark):
    rows = [
        (1, "a b b"),
        (1, "a b b"),
        (1, "other"),
        (2, "B a\nb"),
        (None, None),
        (3, " "),
    ]
    docs = (
        documents(spark, rows)
        .withColumnRenamed("doc_id", "term")
        .withColumn("weight", lit(0))
    )
    result = fingerprint_documents(docs, ["term"], samples=4).collect()
    keys = [
        {row.term for row in result if row.signature == target.signature}
        for target in result
    ]
    assert len(result) == 5 and set(map(frozenset, keys)) == {
        frozenset({1, 2}),
        frozenset({1}),
        frozenset({None, 3}),
    }


def test_query_estimates_document_similarity_without_python_udfs(spark, tmp_path):
    def make_text(pair, part, count):
        return " ".join(
            f"{word}{pair}" for word in prose(f"{pair} {part}", count).split()
        )

    texts = [
        f"{make_text(pair, 'shared', 5 * pair)} {make_text(pair, side, 100)}"
        for pair in range(100)
        for side in (0, 1)
    ]
    documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = document_fingerprints(spark, tmp_path)
    assert get_physical_plan(result).count("Exchange") == 1 and not re.search(
        "Python|Arrow|RDD", get_physical_plan(result)
    )

    rows = sorted(result.collect())
    assert [row.doc_id for row in rows] == list(
        range(len(texts) + len(EDGE_CASE_TEXTS))
    )
    assert all(
        row.fingerprint == np.array(row.signature, ">i4").tobytes().hex()
        for row in rows
    )
    pairs = [
        (rows[key].signature, rows[key + 1].signature)
        for key in range(0, len(texts), 2)
    ]
    estimates = create_local_dataframe(
        spark, pairs, "a array<int>, b array<int>"
    ).select(estimate_jaccard_similarity(col("a"), col("b")))
    exact = [
        generalised_jaccard(split_words(left), split_words(right))
        for left, right in zip(texts[::2], texts[1::2])
    ]
    errors = np.ravel(estimates.collect()) - exact
    assert abs(errors.mean()) < 0.025 and errors.std() < 0.6 / NUM_SAMPLES**0.5


def test_empty_table_has_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, []), samples=2).collect() == []
