"""Detect training documents that share a passage with a benchmark.

Benchmark fingerprints are broadcast and joined map-side with each document's fingerprints, so the corpus is not
shuffled and even a passage found in a third of it creates no hot key. The benchmark's size is checked first: a large
one stays on the executors and is matched against the corpus by the shuffle join in ``passage_join``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    zip_with,
)

from curbcast.errors import InvalidSettingError
from curbcast.functions.numbers import evaluate_once
from curbcast.llm.columns import set_aside, unique_column_name, sanitize_text
from curbcast.llm.joins import look_up
from curbcast.llm.passage_join import find_shared_passages
from curbcast.llm.winnowing import BenchmarkIndex
from curbcast.llm.words import NOT_ALPHANUMERIC, split_words
from curbcast.llm.workers import with_arrow_columns

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Maximum benchmark size to index and broadcast. The index is about ten times as large.
INDEX_BYTES = 16 << 20

# The Bloom filter for larger benchmarks uses slightly less memory than the largest index.
_BLOOM_BYTES_PER_INDEX_BYTE = 8
_OVERLAP_SCHEMA = (
    "n_words long, hit_spans array<struct<start: int, end: int>>, items array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Flag every occurrence of ``window`` consecutive words from a ``benchmark`` (item_id, text) item.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. An item shorter than
    ``window`` counts as one window, and an item without words never matches. Adds ``n_words``, ``hit_spans`` (maximal
    spans of matched words, end exclusive), ``n_hit`` (the number of matched words), ``items`` (the distinct ids of
    matched items, as sorted strings) and ``contaminated``. The result is exact; ``gram`` and ``index_bytes`` only
    affect performance.

    All rows are preserved, including duplicates, and existing columns with the output names are replaced. Null text has
    no words, a null item id is reported as an empty string, and an empty benchmark produces no matches.
    """
    if min(window, gram) < 1:
        raise InvalidSettingError("window and gram must be at least one word")
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text("text").alias("text")
    ).distinct()
    benchmark_bytes = (
        items.agg(F.sum(octet_length("item_id") + octet_length("text"))).head()[0] or 0
    )
    if benchmark_bytes <= index_bytes:
        annotated = _mark_by_index(docs, text_col, items, window, gram)
    else:
        annotated = _mark_by_join(
            docs,
            text_col,
            items,
            window,
            gram,
            _BLOOM_BYTES_PER_INDEX_BYTE * index_bytes,
        )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return annotated.withColumns(
        {"n_hit": n_hit, "contaminated": size("hit_spans") > 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings: int
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the input columns unchanged."""
    texts, unpack_expr = set_aside(docs, text_col)
    return (
        find_contamination(texts, benchmark, text_col, **settings)
        .where(~col("contaminated"))
        .select(unpack_expr)
    )


def _mark_by_index(
    docs: DataFrame, text_col: str, items: DataFrame, window: int, gram: int
) -> DataFrame:
    item_ids, item_texts = (
        column.combine_chunks() for column in items.toArrow().columns
    )
    index = items.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(item_ids, item_texts, window, gram)
    )
    return with_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        _OVERLAP_SCHEMA,
        lambda texts: index.value.overlap(texts),
    )


def _mark_by_join(
    docs: DataFrame,
    text_col: str,
    items: DataFrame,
    window: int,
    gram: int,
    bloom_bytes: int,
) -> DataFrame:
    """Aggregate hits per distinct text and join them back to all rows with that text."""
    key_col, count_col, hits_col = (
        unique_column_name(docs, name) for name in ("text_key", "word_count", "hits")
    )
    text = sanitize_text(text_col)
    texts = docs.select(sha2(text, 256).alias("text_key"), text.alias("text"))
    hits_agg = struct(
        _merge_spans(collect_set(struct("start", "end"))).alias("hit_spans"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    hits = (
        find_shared_passages(texts, items, window, gram, bloom_bytes)
        .groupBy("text_key")
        .agg(hits_agg)
        .toDF(key_col, hits_col)
    )
    with_counts = with_arrow_columns(
        docs.withColumn(key_col, sha2(text, 256)),
        [text],
        f"{count_col} long",
        _word_counts,
    )
    hit_arrays = {
        name: coalesce(col(hits_col)[name], array()) for name in ("hit_spans", "items")
    }
    return (
        look_up(with_counts, hits, key_col)
        .withColumns({"n_words": col(count_col), **hit_arrays})
        .drop(key_col, count_col, hits_col)
    )


def _word_counts(texts: pa.Array) -> list[np.ndarray]:
    return [split_words(texts, NOT_ALPHANUMERIC, lower=False).counts]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently, so there is a gap wherever an end precedes the next start.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        new_starts = F.filter(
            starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
        )
        new_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            new_starts,
            new_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return evaluate_once(
        struct(*(sort_array(spans[field]).alias(field) for field in ("start", "end"))),
        merge,
    )
