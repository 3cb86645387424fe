"""Near-duplicate document detection using SimHash fingerprints.

Fingerprints are deduplicated before the search. Vantage-point (VP) trees partition the distinct fingerprints into
overlapping shards of bounded size. Each shard runs an exact search for close pairs and emits only a spanning forest,
and the forests are merged into connected components. Document text is not shuffled to compute the groups.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    every,
    explode,
    flatten,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from curbcast.errors import InvalidSettingError
from curbcast.llm import vantage
from curbcast.llm.columns import named, row_hash, unique_column_name, sanitize_text
from curbcast.llm.components import connected_components, union_components
from curbcast.llm.joins import look_up, with_group_minimum
from curbcast.llm.words import to_list_array, split_words, text_bytes
from curbcast.llm.workers import with_arrow_columns, map_batches
from curbcast.operators.relational import union_all
from curbcast.runtime import broadcast_if_small, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_POINTS = 1 << 16

_HASH_SEED = 42
# Cap the factor by which one tree shrinks a shard, so that each leaf is based on enough sampled points.
_MAX_REDUCTION_FACTOR = 128
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace ``fingerprint``, a 64-bit SimHash whose bits are the strict majority vote of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle is ``shingle_words`` consecutive words, joined
    by spaces and hashed with XXH64. Repeated shingles count every time. A shorter text forms a single shingle, and a
    null or blank text gets fingerprint 0.
    """
    if shingle_words < 1:
        raise InvalidSettingError("a shingle needs at least one word")
    return with_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        "fingerprint long",
        partial(_fingerprints, shingle_words),
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Map each non-root ``fingerprint`` to ``root``, the smallest fingerprint in its connected component.

    Two fingerprints are linked if their Hamming distance is at most ``max_distance``. The result is exact.
    ``shard_points`` bounds per-task memory and the size of the sample used to build each tree.
    """
    if not 0 <= max_distance <= 64:
        raise InvalidSettingError("max_distance must be from 0 to 64 bits")
    shards = _build_shards(
        fingerprints.select("fingerprint").dropna().distinct(),
        max_distance,
        shard_points,
    )
    edges = map_batches(
        shards, partial(_build_spanning_forests, max_distance), "a long, b long"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its near-duplicate group.

    Every input row produces one output row, even if its id is duplicated or null. Other columns are ignored. Null and
    blank texts form one group. ``component_id`` is null only if every id in the group is null.
    """
    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text"))
    fingerprinted = materialize(
        simhash(texts, shingle_words=shingle_words).drop("text")
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    linked = distinct.join(
        link_fingerprints(distinct, max_distance, shard_points), "fingerprint", "left"
    )
    members = materialize(linked.withColumn("root", coalesce("root", "fingerprint")))
    components = with_group_minimum(members, "root", "id", "component_id").drop(
        "root", "id"
    )
    return look_up(fingerprinted, components, "fingerprint").withColumnRenamed(
        "id", id_col
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``near_duplicate_groups``, leaving its columns unchanged.

    Null ids sort last. Ties on id are broken by a content hash, and identical rows are deduplicated.
    """
    rank_col = unique_column_name(docs, "rank")
    row_num_col = unique_column_name(docs, "copy")
    sort_keys = [
        named(id_col).isNull().alias("no_id"),
        named(id_col).alias("id"),
        row_hash(docs).alias("content"),
    ]
    ranked = docs.withColumn(rank_col, struct(*sort_keys))
    groups = near_duplicate_groups(ranked, rank_col, text_col, **settings)
    min_ranks = (
        groups.where(col(rank_col) == col("component_id")).select(rank_col).distinct()
    )
    # Spark drops duplicate rows within each task before the shuffle, and the join reuses that shuffle.
    numbered = ranked.withColumn(
        row_num_col, row_number().over(Window.partitionBy(rank_col).orderBy(rank_col))
    )
    return (
        numbered.where(col(row_num_col) == 1)
        .join(min_ranks, rank_col)
        .drop(rank_col, row_num_col)
    )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def _fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    word_bytes, byte_offsets = text_bytes(words.values)
    joined = np.insert(word_bytes, byte_offsets[1:], ord(" ")).tobytes()
    word_starts = byte_offsets + np.arange(len(byte_offsets))

    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    first_words = (
        np.arange(len(text_indices))
        + (words.offsets[:-1] - np.cumsum(n_shingles) + n_shingles)[text_indices]
    )
    starts = word_starts[first_words]
    ends = word_starts[first_words + lengths[text_indices]] - 1
    shingles = (
        joined[start:end]
        for start, end in zip(memoryview(starts), memoryview(ends), strict=True)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(text_indices)
    )

    # Counting byte values takes one eighth of the work of counting individual bits.
    bin_offsets, votes = 256 * text_indices, []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        votes.append(
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BITS_OF_BYTE
        )
    majority = 2 * np.hstack(votes) > n_shingles[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _build_shards(
    fingerprints: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Return (half, points) rows such that every close pair shares a shard for the 32-bit half where it differs less.

    An oversized shard is hash-partitioned into pieces, so each piece is an unbiased sample. A VP tree built from one
    piece partitions all of them, and its leaves become the next iteration's shards. The points that a piece assigns to
    a leaf are shuffled as one array and remain an unbiased sample. A shard that is too tightly clustered to split is
    searched as is.
    """
    pending = fingerprints.withColumn("half", explode(lit([0, 1]))).select(
        col("half").cast("string").alias("shard"),
        "half",
        xxhash64("fingerprint").alias("piece"),
        array("fingerprint").alias("points"),
        lit(True).alias("divisible"),
    )
    final_shards = []
    while True:
        n_pieces = when(every("divisible"), ceil(F.sum(size("points")) / shard_points))
        # If there are too many shards to broadcast their sizes, no single shard is a hot key.
        sizes = broadcast_if_small(
            pending.groupBy("shard").agg(greatest(n_pieces, lit(1)).alias("pieces"))
        )
        assigned = pending.join(sizes, "shard").withColumn(
            "piece", pmod("piece", col("pieces"))
        )
        points = sort_array(flatten(collect_list("points")))
        pieces = assigned.groupBy("shard", "half", "pieces", "piece").agg(
            points.alias("points")
        )
        final_shards.append(pieces.where(col("pieces") == 1).select("half", "points"))
        if sizes.where(col("pieces") > 1).isEmpty():
            return union_all(final_shards)

        large = materialize(pieces.where(col("pieces") > 1))
        samples = large.where(col("piece") == 0)
        build_fn = partial(_build_vp_trees, max_distance)
        trees = with_arrow_columns(
            samples,
            [col("points"), col("half"), col("pieces")],
            "tree string",
            build_fn,
        )
        trees = trees.select(
            "shard", "tree", explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
        )
        pending = materialize(
            map_batches(
                large.join(trees, ["shard", "piece"], "left"),
                _split_shards,
                pending.schema,
            )
        )


def _to_uint64(points: pa.ListScalar) -> np.ndarray:
    return points.values.to_numpy().view(np.uint64)


def _build_vp_trees(
    max_distance: int, samples: pa.Array, halves: pa.Array, pieces: pa.Array
) -> list[list[str]]:
    trees = []
    for sample, half, n_pieces in zip(
        samples, halves.to_pylist(), pieces.to_pylist(), strict=True
    ):
        leaf_size = max(1, len(sample) // min(2 * n_pieces, _MAX_REDUCTION_FACTOR))
        trees.append(
            json.dumps(
                vantage.build_vp_tree(_to_uint64(sample), half, max_distance, leaf_size)
            )
        )
    return [trees]


def _split_shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    columns = batch.select(["shard", "half", "piece", "points", "tree"]).columns
    for shard, half, piece, points, tree_json in zip(*columns, strict=True):
        tree = [
            node and vantage.Split(*node)
            for node in json.loads(tree_json.as_py() or "[null]")
        ]
        leaves = list(vantage.partition_by_leaf(tree, _to_uint64(points)))
        yield pa.record_batch(
            {
                "shard": [f"{shard}.{leaf_index}" for leaf_index in range(len(leaves))],
                "half": pa.repeat(half, len(leaves)),
                "piece": pa.repeat(piece, len(leaves)),
                "points": to_list_array(
                    np.concatenate(leaves).view(np.int64),
                    [len(leaf) for leaf in leaves],
                ),
                "divisible": [len(leaves) > 1] * len(leaves),
            }
        )


def _build_spanning_forests(
    max_distance: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for half, shard in zip(batch["half"].to_pylist(), batch["points"], strict=True):
        points = np.sort(_to_uint64(shard))
        roots = np.arange(len(points))
        for left, right in vantage.find_close_pairs(points, half, max_distance):
            union_components(
                roots, np.searchsorted(points, left), np.searchsorted(points, right)
            )
        signed_points = points.view(np.int64)
        is_non_root = roots != np.arange(len(points))
        yield pa.record_batch(
            {"a": signed_points[is_non_root], "b": signed_points[roots[is_non_root]]}
        )
