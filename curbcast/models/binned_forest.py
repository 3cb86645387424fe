"""Histogram-based random forests, trained level by level on millions of rows.

The algorithm is standard: 32 bins per feature, a bootstrap sample per tree, a random feature subset per node and
splits that maximize variance reduction. A grove is a sub-forest whose trees share the same bin thresholds.

Rows are binned once and cached on the executors in blocks of bounded size. At each level, every block builds partial
histograms per tree, node and bin. These are shuffled by tree and merged, and the best splits are collected to the
driver. Bootstrap samples are regenerated from their seeds, so no state is stored per row and tree.

For levels with few nodes, the merged histograms are collected too. The next level then aggregates only the smaller
child of each split and derives the larger child by histogram subtraction.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    when,
)

from curbcast.operators.features import feature_array
from curbcast.runtime import collect_small

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# A row's bins are packed into one int64: five bits plus a carry bit per feature. The high bits hold a node index.
MAX_FEATURES = 8
_BIN_WIDTH = 5
_FIELD_BITS = _BIN_WIDTH + 1
_NODE_SHIFT = MAX_FEATURES * _FIELD_BITS
MAX_DEPTH = 63 - _NODE_SHIFT
_BIN_BITS = sum((BINS - 1) << shift for shift in range(0, _NODE_SHIFT, _FIELD_BITS))

# Each block shuffles one histogram per tree, so blocks must be large to amortize that overhead.
_ROWS_PER_BLOCK = 1_000_000
# Blocks per reduce task. Merging histograms is much cheaper than building them.
_BLOCKS_PER_CHOOSER = 4
# Small enough for the arrays of one chunk to fit in the CPU cache.
_ROWS_PER_STEP = 32_768
_MAX_JOINT_CELLS = 2**18
_MAX_JOINT_FEATURES = 3
# Caps a tree's parent histograms at about 1 MB. With more nodes, masking the smaller children barely pays off.
_MAX_PARENTS = 256

Thresholds = dict[str, list[float]]
# A bitmap of the non-empty histogram cells, and the statistics (row count and pickup sum) of those cells.
SparseHistogram = tuple[np.ndarray, np.ndarray]


class TreeParams(NamedTuple):
    """Tree hyperparameters. Each node considers ``features_per_split`` of the ``features`` as split candidates."""

    features: int
    features_per_split: int
    max_depth: int
    min_leaf_rows: int
    subsample: float
    seed: int


class Tree(NamedTuple):
    """A regression tree, stored as the splits at each level and the total variance reduction per feature.

    ``means`` and ``is_open`` describe the frontier: the children of the last level. A leaf propagates to the next
    level as its own only child. During training, ``parents`` may hold the last level's histogram for all features.
    """

    levels: tuple[np.ndarray, ...]
    gains: np.ndarray
    means: np.ndarray
    is_open: np.ndarray
    parents: SparseHistogram | None = None


def compute_bin_thresholds(
    rows: DataFrame, features: Sequence[str], groves: int
) -> list[Thresholds]:
    """Compute approximately equal-frequency bin thresholds for each grove and feature.

    Thresholds are midpoints between adjacent values. If a value spans several bins, the unused bins are reassigned
    to subsequent values. Low-cardinality features get one bin per value. Thresholds are staggered across groves,
    giving the ensemble a finer resolution than any single grove.
    """
    feature_window = Window.partitionBy("grove", "feature")
    value_window = feature_window.orderBy("value")
    rank = row_number().over(value_window)
    grove_offset = (col("grove") + 0.5) / groves - 0.5
    cdf = (
        F.sum("count").over(value_window) + lead("count").over(value_window) / 2
    ) / F.sum("count").over(feature_window)
    filled_bins = when(count("*").over(feature_window) <= BINS, rank).otherwise(
        ceil(cdf * BINS - grove_offset) - 1
    )
    midpoint = (col("value") + lead("value").over(value_window)) / 2
    threshold_rows = collect_small(
        rows.select(posexplode(feature_array(features)).alias("feature", "value"))
        .groupBy("feature", "value")
        .count()
        .withColumn("grove", explode(lit(list(range(groves)))))
        .withColumns(
            {"place": rank, "spare_bins": filled_bins - rank, "midpoint": midpoint}
        )
        .withColumn(
            "bin", col("place") + least(lit(0), F.min("spare_bins").over(value_window))
        )
        .where(col("midpoint").isNotNull() & col("bin").between(1, BINS - 1))
        .groupBy("grove", "feature", "bin")
        .agg(F.min("midpoint"))
    )
    thresholds = [{name: [] for name in features} for _ in range(groves)]
    for grove, feature, _, threshold in sorted(threshold_rows):
        thresholds[grove][features[feature]].append(threshold)
    return thresholds


@contextmanager
def binned_blocks(
    rows: DataFrame, row_count: int, thresholds: Sequence[Thresholds]
) -> Iterator[RDD]:
    """Cache the training rows as an RDD of (block ID, packed bins per grove, pickups).

    Partitioning and row order depend only on the data, so training is reproducible.
    """

    def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned_batches = [
            (_pack_bins(batch.columns[1:], thresholds), np.array(batch[0]))
            for batch in batches
        ]
        if binned_batches:
            bins, pickups = map(np.hstack, zip(*binned_batches))
            order = np.lexsort((pickups, *bins))
            yield pa.record_batch(
                {
                    "bins": [bins[:, order].tobytes()],
                    "pickups": [pickups[order].tobytes()],
                }
            )

    def deserialize_blocks(
        partition_id: int, blocks: Iterator[tuple]
    ) -> Iterator[tuple]:
        for bins, pickups in blocks:
            yield partition_id, np.frombuffer(bins, np.int64).reshape(
                len(thresholds), -1
            ), np.frombuffer(pickups)

    blocks = (
        rows.repartition(math.ceil(row_count / _ROWS_PER_BLOCK), "zone_id", "ts_hour")
        .select(*(col(name).cast("double") for name in ("pickups", *thresholds[0])))
        .mapInArrow(build_block, "bins binary, pickups binary")
        .rdd.mapPartitionsWithIndex(deserialize_blocks)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def grow_grove(
    blocks: RDD, grove: int, size: int, rules: TreeParams
) -> dict[int, list[Tree]]:
    """Train ``size`` trees on a grove's bins, with one pass per level, and return a snapshot at each depth.

    Sampling is seeded by tree ID, so each snapshot is identical to training with that ``max_depth``.
    """
    root = Tree((), np.zeros(rules.features), np.zeros(1), np.ones(1, bool))
    trees = dict.fromkeys(range(grove * size, (grove + 1) * size), root)
    # Every level scans this grove's bins, so cache them separately and avoid repeated decompression.
    grove_blocks = blocks.map(
        lambda block: (block[0], block[1][grove], _narrowed(block[2]))
    )
    grove_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    trees_by_depth = {}
    try:
        for depth in range(1, rules.max_depth + 1):
            if active_trees := {
                tree_id: tree for tree_id, tree in trees.items() if tree.is_open.any()
            }:
                trees |= _grow_level(grove_blocks, active_trees, rules)
            trees_by_depth[depth] = [
                tree._replace(parents=None) for tree in trees.values()
            ]
    finally:
        grove_blocks.unpersist()
    return trees_by_depth


def mean_prediction(
    groves: Sequence[Sequence[Tree]], thresholds: Sequence[Thresholds]
) -> Column:
    """Return a column that averages the predictions of all trees on each row's features."""

    def predict(*columns: pa.Array) -> pa.Array:
        groves_with_bins = zip(groves, _pack_bins(columns, thresholds))
        total = sum(
            _take(tree.means, _route_to_nodes(bins, tree))
            for trees, bins in groves_with_bins
            for tree in trees
        )
        return pa.array(total / sum(map(len, groves)))

    return arrow_udf(predict, "double")(
        *(col(name).cast("double") for name in thresholds[0])
    )


def _grow_level(
    blocks: RDD, trees: dict[int, Tree], rules: TreeParams
) -> dict[int, Tree]:
    # Map tasks only need to know which child to aggregate, so omit the parent histograms from their closure.
    tree_specs = [
        (tree_id, tree._replace(parents=None), _is_right_smaller(tree))
        for tree_id, tree in trees.items()
    ]

    def build_partial_histograms(block: tuple) -> Iterator[tuple]:
        block_id, bins, pickups = block
        quantiles = _poisson_quantiles(rules.subsample)
        row_stats, radix = _pack_row_stats(pickups, int(quantiles.max()))
        get_right_mask = _make_right_mask_lookup(bins)
        for tree_id, tree, is_right_smaller in tree_specs:
            row_mask = None
            if is_right_smaller is not None:
                bitmap = _smaller_child_mask(
                    get_right_mask, tree.levels, is_right_smaller
                )
                row_mask = np.unpackbits(bitmap, count=len(bins)).view(bool)
            sample = _sample(
                bins,
                row_stats,
                quantiles,
                np.random.SFC64(_derive_seed(rules, tree_id, 0, block_id)),
                row_mask,
            )
            if tree.levels and row_mask is None:
                histogram = _build_histogram(
                    sample, tree, _sample_candidate_features(tree_id, tree, rules)
                )
            else:
                histogram = _build_full_histogram(sample, tree, rules.features)
            nonempty_bitmap, totals = _to_sparse_histogram(histogram)
            yield tree_id, (nonempty_bitmap, _unpack_to_complex(totals, radix))

    def find_best_splits(partial_histograms: Iterator[tuple]) -> Iterator[tuple]:
        totals = {}
        for tree_id, (nonempty_bitmap, cell_stats) in partial_histograms:
            if tree_id not in totals:
                totals[tree_id] = np.zeros(8 * len(nonempty_bitmap), complex)
            totals[tree_id][np.unpackbits(nonempty_bitmap).view(bool)] += cell_stats
        for tree_id, merged_histogram in totals.items():
            yield tree_id, tuple(
                _add_level(tree_id, trees[tree_id], merged_histogram, rules)
            )

    reducer_count = min(
        len(trees), math.ceil(blocks.getNumPartitions() / _BLOCKS_PER_CHOOSER)
    )
    updated_trees = (
        blocks.flatMap(build_partial_histograms)
        .partitionBy(reducer_count)
        .mapPartitions(find_best_splits)
    )
    return {tree_id: Tree(*fields) for tree_id, fields in updated_trees.collect()}


def _add_level(
    tree_id: int, tree: Tree, merged_histogram: np.ndarray, rules: TreeParams
) -> Tree:
    """Split the frontier using a histogram of the root, the smaller children or each node's candidate features."""
    candidates = _sample_candidate_features(tree_id, tree, rules)
    nodes = np.arange(len(tree.means))
    if tree.levels and tree.parents is None:
        return _split_nodes(tree, merged_histogram, candidates, rules)
    histogram = merged_histogram.reshape(rules.features, -1, BINS)
    if tree.levels:
        histogram = _complete_by_subtraction(histogram, tree)
    updated_tree = _split_nodes(tree, histogram[candidates, nodes], candidates, rules)
    return (
        updated_tree._replace(parents=_to_sparse_histogram(histogram))
        if len(nodes) <= _MAX_PARENTS
        else updated_tree
    )


def _to_sparse_histogram(histogram: np.ndarray) -> SparseHistogram:
    is_nonempty = histogram.real != 0
    return np.packbits(is_nonempty), histogram[is_nonempty]


def _parent_histogram(tree: Tree) -> np.ndarray:
    nonempty_bitmap, cell_stats = tree.parents
    histogram = np.zeros(8 * len(nonempty_bitmap), complex)
    histogram[np.unpackbits(nonempty_bitmap).view(bool)] = cell_stats
    return histogram.reshape(-1, len(tree.levels[-1]), BINS)


def _is_right_smaller(tree: Tree) -> np.ndarray | None:
    """Return whether each last-level split sends at most half its rows right, or None without a parent histogram."""
    if tree.parents is None:
        return None
    split_offsets = (
        tree.levels[-1] >> np.arange(0, _NODE_SHIFT, _FIELD_BITS)[:, None]
    ) & (BINS - 1)
    nodes = np.arange(split_offsets.shape[1])
    left_counts = (
        _parent_histogram(tree).real[split_offsets.argmax(axis=0), nodes].cumsum(axis=1)
    )
    return (
        2 * left_counts[nodes, BINS - 1 - split_offsets.max(axis=0)]
        >= left_counts[:, -1]
    )


def _complete_by_subtraction(smaller_histogram: np.ndarray, tree: Tree) -> np.ndarray:
    """Build the full frontier histogram, deriving each larger child as its parent minus the smaller child."""
    larger_histogram = _parent_histogram(tree) - smaller_histogram
    # Fractional pickups can leave a floating-point error in an empty bin.
    larger_histogram[larger_histogram.real == 0] = 0
    first_child = tree.levels[-1] >> _NODE_SHIFT
    is_right_smaller = _is_right_smaller(tree)
    is_split = tree.is_open[first_child]
    histogram = np.zeros((len(smaller_histogram), len(tree.means), BINS), complex)
    histogram[:, first_child + ~is_right_smaller] = larger_histogram
    histogram[:, (first_child + is_right_smaller)[is_split]] = smaller_histogram[
        :, is_split
    ]
    return histogram


def _make_right_mask_lookup(bins: np.ndarray) -> Callable[[int], np.ndarray]:
    """Return a cached lookup from a split's packed offset to a bitmap of the rows it routes to the right child."""

    @cache
    def extract_feature_bins(shift: int) -> np.ndarray:
        return (bins >> shift).astype(np.uint8) & (BINS - 1)

    @cache
    def get_right_mask(packed_offset: int) -> np.ndarray:
        shift = packed_offset.bit_length() // _FIELD_BITS * _FIELD_BITS
        return np.packbits(
            extract_feature_bins(shift) >= BINS - (packed_offset >> shift)
        )

    return get_right_mask


def _smaller_child_mask(
    get_right_mask: Callable[[int], np.ndarray],
    levels: Sequence[np.ndarray],
    is_right_smaller: np.ndarray,
    node: int = 0,
) -> np.ndarray:
    """Return a bitmap of the rows routed from ``node`` in ``levels[0]`` to the smaller child of a last-level split."""
    first_child, packed_offset = divmod(int(levels[0][node]), 2**_NODE_SHIFT)
    goes_right = get_right_mask(packed_offset)
    if not packed_offset:
        return goes_right
    if len(levels) == 1:
        return goes_right if is_right_smaller[node] else ~goes_right
    left, right = (
        _smaller_child_mask(
            get_right_mask, levels[1:], is_right_smaller, first_child + side
        )
        for side in (0, 1)
    )
    mask = left ^ right
    mask &= goes_right
    mask ^= left
    return mask


def _derive_seed(rules: TreeParams, *spawn_key: int) -> np.random.SeedSequence:
    return np.random.SeedSequence(rules.seed % 2**64, spawn_key=spawn_key)


def _poisson_quantiles(mean: float) -> np.ndarray:
    """Build an inverse Poisson CDF table that maps each random 16-bit value to a row's bootstrap weight."""
    probabilities = [math.exp(-mean) * mean**k / math.factorial(k) for k in range(16)]
    return np.searchsorted(
        np.cumsum(probabilities), (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)


def _sample_candidate_features(
    tree_id: int, tree: Tree, rules: TreeParams
) -> np.ndarray:
    """Sample candidate split features for the frontier, returning one column per node."""
    draws = np.random.default_rng(
        _derive_seed(rules, tree_id, 1, len(tree.levels))
    ).random((rules.features, len(tree.means)))
    return draws.argsort(axis=0)[: rules.features_per_split]


def _pack_bins(
    columns: Sequence[pa.Array], thresholds: Sequence[Thresholds]
) -> np.ndarray:
    """Pack each row's bin indices per grove, with one binary search per value over all groves' merged thresholds."""
    packed = np.zeros((len(thresholds), len(columns[0])), np.int64)
    for feature_index, (name, column) in enumerate(
        zip(thresholds[0], columns, strict=True)
    ):
        merged_thresholds = np.unique(
            np.concatenate([grove_thresholds[name] for grove_thresholds in thresholds])
        )
        merged_bins = np.searchsorted(merged_thresholds, column.to_numpy())
        for bins, grove_thresholds in zip(packed, thresholds, strict=True):
            bin_lookup = np.append(
                np.searchsorted(grove_thresholds[name], merged_thresholds),
                len(grove_thresholds[name]),
            )
            bins |= _take(bin_lookup << (feature_index * _FIELD_BITS), merged_bins)
    return packed


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for in-bounds indices. NumPy's "wrap" mode is twice as fast as "raise"."""
    return values.take(indices, mode="wrap")


def _narrowed(pickups: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned dtype that fits. Return any other values unchanged."""
    are_counts = np.all(
        (pickups >= 0) & (pickups < 2**32) & (pickups == np.floor(pickups))
    )
    return (
        pickups.astype(np.min_scalar_type(int(pickups.max())))
        if are_counts
        else pickups
    )


def _pack_row_stats(
    pickups: np.ndarray, max_weight: int
) -> tuple[np.ndarray, int | None]:
    """Pack each row's count and pickups into one number, so a single addition accumulates both.

    Returns the integers ``1 + radix * pickups`` and the radix, which exceeds any weighted row count. If the pickups
    are not counts or their sum could overflow, they become the imaginary part of a complex number and the radix is None.
    """
    radix = len(pickups) * max_weight + 1
    if (
        pickups.dtype.kind == "u"
        and (int(pickups.sum()) * max_weight + 1) * radix < 2**63
    ):
        return 1 + radix * pickups.astype(np.int64), radix
    return 1 + 1j * pickups.astype(complex), None


def _unpack_to_complex(totals: np.ndarray, radix: int | None) -> np.ndarray:
    if radix is None:
        return totals
    pickups = totals // radix
    return totals - radix * pickups + 1j * pickups


def _sample(
    bins: np.ndarray,
    amounts: np.ndarray,
    quantiles: np.ndarray,
    bits: np.random.BitGenerator,
    wanted: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a bootstrap sample in chunks: the sampled rows' bins, and their ``amounts`` times their bootstrap weights.

    ``wanted`` is a row mask that filters the sample without changing the random draws. It rarely selects more than
    a third of the rows, so larger chunks are used with it.
    """
    min_sampled_draw = len(quantiles) - int(np.count_nonzero(quantiles))
    # Each random 64-bit word covers four rows, so chunks must align with word boundaries.
    words_per_chunk = math.ceil(_ROWS_PER_STEP / 4) * (1 if wanted is None else 3)
    for start in range(0, len(bins), 4 * words_per_chunk):
        draws = bits.random_raw(words_per_chunk).view(np.uint16)[: len(bins) - start]
        is_sampled = draws >= min_sampled_draw
        if wanted is not None:
            is_sampled &= wanted[start : start + len(draws)]
        (sampled_indices,) = is_sampled.nonzero()
        weighted_stats = _take(amounts[start:], sampled_indices)
        weighted_stats *= _take(quantiles, _take(draws, sampled_indices))
        yield _take(bins[start:], sampled_indices), weighted_stats


def _route_to_nodes(bins: np.ndarray, tree: Tree) -> np.ndarray:
    """Return the index of the frontier node that each row reaches.

    A split encodes its left child's index and, in its feature's bit field, an offset. Adding that offset to a bin
    above the threshold sets the carry bit, which is propagated into the node index to select the right child.
    """
    if not tree.levels:
        return np.zeros(len(bins), np.int64)
    nodes = bins + tree.levels[0][0]
    for depth, splits in enumerate(tree.levels):
        if depth:
            nodes = _take(splits, nodes)
            nodes += bins
        nodes &= ~_BIN_BITS
        nodes += 2**_NODE_SHIFT - 1
        nodes >>= _NODE_SHIFT
    return nodes


def _build_histogram(
    sample: Iterator[tuple[np.ndarray, np.ndarray]], tree: Tree, candidates: np.ndarray
) -> np.ndarray:
    """Sum the sampled rows' statistics per candidate feature, node and bin.

    With few nodes, several features share a joint histogram that takes one update per row and is then marginalized.
    """
    node_count = len(tree.means)
    sizes = range(1, _MAX_JOINT_FEATURES + 1)
    group_size = max(
        (size for size in sizes if node_count * BINS**size <= _MAX_JOINT_CELLS),
        default=1,
    )
    groups = [
        candidates[start : start + group_size]
        for start in range(0, len(candidates), group_size)
    ]
    padding_bits = (group_size - 1) * _BIN_WIDTH
    shifts = [
        group * _FIELD_BITS + padding_bits - _BIN_WIDTH * np.arange(len(group))[:, None]
        for group in groups
    ]
    histograms = []
    for bins, row_stats in sample:
        histograms = histograms or [
            np.zeros(node_count * BINS ** len(group), row_stats.dtype)
            for group in groups
        ]
        nodes = _route_to_nodes(bins, tree)
        padded_bins = bins << padding_bits if padding_bits else bins
        node_offsets = {
            size: nodes << (size * _BIN_WIDTH) for size in set(map(len, groups))
        }
        for histogram, group_shifts in zip(histograms, shifts, strict=True):
            cells = node_offsets[len(group_shifts)]
            for position, node_shifts in enumerate(group_shifts):
                field = _take(node_shifts, nodes)
                np.right_shift(padded_bins, field, out=field)
                field &= (BINS - 1) << (position * _BIN_WIDTH)
                cells = np.bitwise_or(field, cells, out=field)
            np.add.at(histogram, cells, row_stats)
    return np.array(
        [
            np.einsum(
                "nhbl->nb", histogram.reshape(node_count, -1, BINS, BINS**position)
            )
            for histogram, group in zip(histograms, groups, strict=True)
            for position in range(len(group))
        ]
    )


def _build_full_histogram(
    sample: Iterator[tuple[np.ndarray, np.ndarray]], tree: Tree, features: int
) -> np.ndarray:
    """Like ``_build_histogram``, but for all features and the last level's nodes (the root if there are no levels).

    With few nodes, the bit fields of two adjacent features are extracted and aggregated together.
    """
    parent_tree = tree._replace(levels=tree.levels[:-1])
    node_count = len(tree.levels[-1]) if tree.levels else 1
    group_size = (
        2 if node_count << (_FIELD_BITS + _BIN_WIDTH) <= _MAX_JOINT_CELLS else 1
    )
    width = group_size * _FIELD_BITS - 1
    shifts = range(0, features * _FIELD_BITS, group_size * _FIELD_BITS)
    histograms = []
    for bins, row_stats in sample:
        histograms = histograms or [
            np.zeros(node_count << width, row_stats.dtype) for _ in shifts
        ]
        node_offsets = _route_to_nodes(bins, parent_tree) << width
        for histogram, shift in zip(histograms, shifts, strict=True):
            cells = bins >> shift
            cells &= 2**width - 1
            cells |= node_offsets
            np.add.at(histogram, cells, row_stats)
    if group_size == 2:
        joint_histograms = [
            histogram.reshape(node_count, BINS, -1)[..., :BINS]
            for histogram in histograms
        ]
        histograms = [
            np.einsum(subscripts, joint)
            for joint in joint_histograms
            for subscripts in ("nhl->nl", "nhl->nh")
        ]
    return np.reshape(histograms[:features], (features, node_count, BINS))


def _mean(amounts: np.ndarray) -> np.ndarray:
    return amounts.imag / np.maximum(amounts.real, 1)


def _split_nodes(
    tree: Tree, histogram: np.ndarray, candidates: np.ndarray, rules: TreeParams
) -> Tree:
    """Add a level by applying each open node's best split. A node becomes a leaf if no split reduces variance."""
    left = np.hstack(histogram.reshape(*candidates.shape, BINS).cumsum(axis=2))
    totals = left[:, -1:]
    right = totals - left
    gains = (
        left.real
        * right.real
        / np.maximum(totals.real, 1)
        * (_mean(left) - _mean(right)) ** 2
    )
    gains *= tree.is_open[:, None] & (
        np.minimum(left.real, right.real) >= rules.min_leaf_rows
    )

    nodes = np.arange(len(gains))
    best = gains.argmax(axis=1)
    gain = gains[nodes, best]
    feature = candidates[best // BINS, nodes]
    last_left_bin = best % BINS
    is_split = gain > 0
    child_counts = 1 + is_split
    first_child = child_counts.cumsum() - child_counts
    split_offsets = is_split * (BINS - 1 - last_left_bin)
    splits = (first_child << _NODE_SHIFT) | (split_offsets << (feature * _FIELD_BITS))

    means = _mean(totals[:, 0]).repeat(child_counts)
    for offset, side in enumerate((left, right)):
        means[first_child[is_split] + offset] = _mean(side[nodes, best])[is_split]
    feature_gains = tree.gains + np.bincount(feature, gain, rules.features)
    return Tree(
        (*tree.levels, splits), feature_gains, means, is_split.repeat(child_counts)
    )
