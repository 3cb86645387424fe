"""Vantage-point (VP) trees over 64-bit fingerprints, with overlapping leaves so that no close pair is separated.

Each node computes the Hamming distance from every point to its vantage point. By the triangle inequality, two points
within ``reach`` of each other differ by at most ``reach`` in that distance. Points beyond the node's radius go to the
outer child and points within the radius plus ``reach`` go to the inner child, so every close pair shares at least one
child.

Distances between hashes concentrate around their mean, so a reach of three bits would replicate a third of the points
to both children of every node. Two trees are used instead, one for each 32-bit half: points at most three bits apart
are at most one bit apart in one of the halves. This reduces the overlap to a seventh. A node can fall back to the
other half, at the full reach, when its own half no longer separates the points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)

_LEAF_POINTS = 256
_NUM_VANTAGE_CANDIDATES = 8
_SPLIT_SAMPLE_SIZE = 512
_MAX_SPLIT_FRACTION = 0.9
_TILE_DISTANCES = 1 << 21


class Split(NamedTuple):
    """An internal VP tree node. Hamming distances use only the bits selected by ``mask``."""

    mask: int
    vantage: int
    radius: int
    reach: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (inner, outer) points. Points at most ``reach`` beyond the radius appear in both."""
        distances = np.bitwise_count(
            (points ^ np.uint64(self.vantage)) & np.uint64(self.mask)
        )
        return (
            points[distances <= self.radius + self.reach],
            points[distances > self.radius],
        )


def choose_split(points: np.ndarray, half: int, max_distance: int) -> Split | None:
    """Search sampled vantage points and all radii for the split that minimizes the size of the larger child.

    Returns None if every candidate split is too unbalanced.
    """
    sample = points[
        np.random.default_rng(len(points)).integers(
            len(points), size=_SPLIT_SAMPLE_SIZE
        )
    ]
    candidates = sample[:_NUM_VANTAGE_CANDIDATES]
    for mask, reach in (
        (HALF_MASKS[half], max_distance // 2),
        (HALF_MASKS[1 - half], max_distance),
    ):
        distances = np.bitwise_count((candidates[:, None] ^ sample) & np.uint64(mask))
        n_bins = 33 + reach
        bin_indices = (distances + n_bins * np.arange(len(candidates))[:, None]).ravel()
        cum_counts = (
            np.bincount(bin_indices, minlength=n_bins * len(candidates))
            .reshape(-1, n_bins)
            .cumsum(axis=1)
        )
        max_child_sizes = np.maximum(
            cum_counts[:, reach:], len(sample) - cum_counts[:, : n_bins - reach]
        )
        best_index, radius = np.unravel_index(
            max_child_sizes.argmin(), max_child_sizes.shape
        )
        if max_child_sizes[best_index, radius] <= _MAX_SPLIT_FRACTION * len(sample):
            return Split(mask, int(candidates[best_index]), int(radius), reach)
    return None


def build_vp_tree(
    points: np.ndarray, half: int, max_distance: int, leaf_size: int
) -> list[Split | None]:
    """Build a VP tree with the target ``leaf_size`` and return its nodes in preorder, with None for each leaf."""
    nodes, stack = [], [points]
    while stack:
        subset = stack.pop()
        nodes.append(
            split := (
                choose_split(subset, half, max_distance)
                if len(subset) > leaf_size
                else None
            )
        )
        stack += split.sides(subset) if split else []
    return nodes


def partition_by_leaf(
    tree: Sequence[Split | None], points: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the points routed to each leaf, in leaf order. They can differ from the points used to build the tree."""
    stack = [points]
    for split in tree:
        if split:
            stack += split.sides(stack.pop())
        else:
            yield stack.pop()


def find_close_pairs(
    points: np.ndarray, half: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs within Hamming distance ``max_distance``. A pair may appear more than once.

    Every such pair that differs by at most ``max_distance // 2`` bits in the given ``half`` is guaranteed to be found.
    """
    for leaf in partition_by_leaf(
        build_vp_tree(points, half, max_distance, _LEAF_POINTS), points
    ):
        tile_rows = max(1, _TILE_DISTANCES // max(1, len(leaf)))
        for start in range(0, len(leaf), tile_rows):
            tile = leaf[start : start + tile_rows]
            rest = leaf[start:]
            left, right = np.divmod(
                np.flatnonzero(np.bitwise_count(tile[:, None] ^ rest) <= max_distance),
                len(rest),
            )
            if (upper_triangle := left < right).any():
                yield tile[left[upper_triangle]], rest[right[upper_triangle]]
