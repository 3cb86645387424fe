import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from curbcast.llm.decontamination import drop_contaminated, find_contamination
from curbcast.llm.queries import benchmark_overlap
from curbcast.llm.winnowing import BenchmarkIndex, hash_ngrams, winnow
from curbcast.runtime import create_local_dataframe
from tests.llm.texts import (
    documents,
    normalize_row_order,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)

ITEM_SCHEMA = "item_id long, text string"
PASSAGE = [f"p{number}" for number in range(30)]


def words_of(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_overlap(texts, items, window=10):
    """Yield each text's word count, matched word positions and matched item IDs using a brute-force search."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        spans = [
            (start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ]
        matches = [
            (start, end)
            for start, end in spans
            if words[start:end] in item_ids_by_ngram
        ]
        item_ids = {
            item_id
            for start, end in matches
            for item_id in item_ids_by_ngram[words[start:end]]
        }
        yield len(words), covered_positions(matches), sorted(item_ids)


def covered_positions(spans):
    return sorted({position for start, end in spans for position in range(start, end)})


def test_winnowing_covers_every_window_at_expected_density():
    positions = winnow(
        hash_ngrams(np.random.default_rng(0).integers(1000, size=20_000), 5), 6
    )
    assert positions[0] < 6 and np.diff(positions).max() <= 6
    assert len(positions) / 20_000 == pytest.approx(2 / 7, abs=0.01)


WORDS = st.sampled_from(["a ", "A, ", "b\n", "é_"])
TEXTS = st.lists(st.none() | st.lists(WORDS, max_size=16).map("".join), max_size=6)


@settings(deadline=None, max_examples=400)
@given(TEXTS, TEXTS, st.integers(1, 6), st.integers(1, 7))
def test_index_overlap_matches_brute_force(texts, item_texts, window, ngram_size):
    items = [(str(i % 4 * 5), text) for i, text in enumerate(item_texts)]
    ids = pa.array([item_id for item_id, _ in items], pa.string())
    overlap = BenchmarkIndex(
        ids, pa.array(item_texts, pa.string()), window, ngram_size
    ).overlap(pa.array(texts, pa.string()))
    positions = [
        covered_positions(span.values() for span in spans)
        for spans in overlap.spans.to_pylist()
    ]
    assert list(zip(overlap.n_words, positions, overlap.items.to_pylist())) == list(
        reference_overlap(texts, items, window)
    )


@pytest.mark.parametrize("index_bytes", [10_000, 80])
def test_broadcast_and_join_strategies_handle_edge_cases(spark, index_bytes):
    items = [
        (start, " ".join(PASSAGE[start : start + 10])) for start in (0, 2, 9, 10, 19)
    ]
    items += [(2, "Two, words!"), items[0], (None, "one"), (7, None), (8, "...")]
    long_text = f"{prose(1, 5000)} {'-'.join(PASSAGE[:10])} so two words"
    rows = make_edge_case_rows(
        [" ".join(PASSAGE).upper(), " ".join(PASSAGE[:9]), long_text]
    )
    docs = documents(spark, rows).withColumns(
        {"items": lit(0), "hits": lit(1), "text_key": lit(2)}
    )
    flagged_df = find_contamination(
        docs, create_local_dataframe(spark, items, ITEM_SCHEMA), index_bytes=index_bytes
    )
    result = flagged_df.collect()
    expected = [
        (key, *overlap)
        for (key, _), overlap in zip(
            rows, reference_overlap([text for _, text in rows], items)
        )
    ]
    actual = [
        (row.doc_id, row.n_words, covered_positions(row.hit_spans), row["items"])
        for row in result
    ]
    assert normalize_row_order(actual) == normalize_row_order(expected)
    assert all(
        row.n_hit == len(covered_positions(row.hit_spans))
        and row.contaminated == (row.n_hit > 0)
        for row in result
    )
    assert ("Exchange" in get_physical_plan(flagged_df)) == (index_bytes == 80)


@pytest.mark.parametrize(
    ("window", "gram", "index_bytes"), [(10, 5, 1000), (6, 2, 0), (3, 7, 1000)]
)
def test_join_is_exact_regardless_of_prefilter_saturation(
    spark, window, gram, index_bytes
):
    rng = np.random.default_rng(window)

    def make_texts(count, low, high):
        return [
            " ".join(rng.choice(["a", "B", "é"], size))
            for size in rng.integers(low, high, count)
        ]

    items, rows = list(enumerate(make_texts(80, 5, 25))), list(
        enumerate(make_texts(150, 0, 40))
    )
    rows += rows[:1] * 50
    docs = documents(spark, rows).repartition(3)
    benchmark = create_local_dataframe(spark, items, ITEM_SCHEMA)
    joined_df = find_contamination(
        docs, benchmark, window=window, gram=gram, index_bytes=index_bytes
    )
    indexed_df = find_contamination(docs, benchmark, window=window, gram=gram)
    result = joined_df.collect()
    expected = reference_overlap([text for _, text in rows], items, window)
    actual = [
        (row.doc_id, row.n_words, covered_positions(row.hit_spans), row["items"])
        for row in result
    ]
    assert sorted(actual) == sorted(
        (key, *overlap) for (key, _), overlap in zip(rows, expected)
    )
    assert (
        "Join" in get_physical_plan(joined_df) and joined_df.dtypes == indexed_df.dtypes
    )
    assert normalize_row_order(result) == normalize_row_order(indexed_df.collect())


def test_join_handles_empty_corpus_and_items_without_words(spark):
    docs = documents(spark, [(1, "leak"), (None, None)])
    assert (
        drop_contaminated(
            docs.limit(0),
            create_local_dataframe(spark, [(1, "leak")], ITEM_SCHEMA),
            index_bytes=1,
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            docs,
            create_local_dataframe(spark, [(1, "..."), (2, None)], ITEM_SCHEMA),
            index_bytes=1,
        ).count()
        == 2
    )


def test_drop_contaminated_preserves_input_columns_and_handles_empty_tables(spark):
    docs = documents(
        spark, [(1, "leak"), (2, "fine"), (2, "fine"), (3, None)]
    ).withColumn("contaminated", lit("?"))
    benchmark = create_local_dataframe(spark, [(1, "leak")], ITEM_SCHEMA)
    assert sorted(drop_contaminated(docs, benchmark).collect()) == [
        (2, "fine", "?"),
        (2, "fine", "?"),
        (3, None, "?"),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            key,
            n_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for key, (n_words, positions, ids) in zip(
            sample_texts, reference_overlap(sample_texts.values(), items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert sorted(benchmark_overlap(spark, sample_dir).collect()) == sorted(expected)
