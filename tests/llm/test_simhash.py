from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from curbcast.llm import vantage
from curbcast.llm.components import connected_components
from curbcast.llm.queries import near_duplicates
from curbcast.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from curbcast.runtime import create_local_dataframe
from tests.llm.texts import documents, normalize_row_order, make_edge_case_rows, prose


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(points, max_distance=3):
    """Return the member indices of each point's connected component, using the full Hamming distance matrix."""
    points = np.array(points, np.uint64)
    adjacency = np.bitwise_count(points[:, None] ^ points) <= max_distance
    components = {}
    for start in range(len(points)):
        if start not in components:
            members = adjacency[start]
            while (reachable := adjacency[members].any(axis=0)).sum() > members.sum():
                members = reachable
            components |= dict.fromkeys(
                np.flatnonzero(members).tolist(), np.flatnonzero(members)
            )
    return [components[i] for i in range(len(points))]


def reference_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    for (key, _), fingerprint, members in zip(
        rows, fingerprints, reference_components(fingerprints)
    ):
        yield key, fingerprint, min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )


def make_clustered_points(count):
    """Generate random points, a neighbour within five bits of each, a dense cluster, and points with equal low bits."""
    rng = np.random.default_rng(count)
    centres = rng.integers(2**64, size=count, dtype=np.uint64).tolist()
    neighbours = [
        centre ^ sum(1 << int(bit) for bit in rng.permutation(64)[: 1 + centre % 5])
        for centre in centres
    ]
    cluster = [
        centres[0] ^ 1 << bit_a ^ 1 << bit_b
        for bit_a, bit_b in combinations(range(0, 64, 2), 2)
    ]
    return np.unique(
        np.array(
            [
                *centres,
                *neighbours,
                *cluster,
                *(centre >> 46 << 46 for centre in centres[:400]),
            ],
            np.uint64,
        )
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_vp_tree_pairs_match_brute_force(max_distance):
    points = make_clustered_points(1500)
    left, right = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    batches = [
        batch
        for half in (0, 1)
        for batch in vantage.find_close_pairs(points, half, max_distance)
    ]
    assert {pair for batch in batches for pair in zip(*batch)} == set(
        zip(points[left], points[right])
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    sizes = np.array(
        [
            len(leaf)
            for leaf in vantage.partition_by_leaf(
                vantage.build_vp_tree(points, 0, 3, 256), points
            )
        ]
    )
    assert sizes.max() <= 256 and (sizes**2).sum() < 0.02 * len(points) ** 2


def test_recursive_sharding_preserves_connected_components(spark):
    points = make_clustered_points(600)
    signed = points.view(np.int64)
    fingerprints_df = create_local_dataframe(
        spark,
        [(point,) for point in [*signed.tolist(), int(signed[0]), None]],
        "fingerprint long",
    )
    roots = [
        (int(point), int(signed[members].min()))
        for point, members in zip(signed, reference_components(points))
    ]
    expected = [(point, root) for point, root in roots if point != root]
    assert sorted(
        link_fingerprints(fingerprints_df, shard_points=200).collect()
    ) == sorted(expected)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (100, 999),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 400), 999]),
    ]
    assert (
        sorted(
            connected_components(
                create_local_dataframe(spark, edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark):
    long_text = prose(1, 2000)
    rows = make_edge_case_rows(
        [prose(2), prose(3), long_text.upper(), f"{long_text} more", *[prose(4)] * 20]
    )
    result = near_duplicate_groups(
        documents(spark, rows).withColumn("fingerprint", lit("mine"))
    ).collect()
    assert normalize_row_order(
        (key, fingerprint % 2**64, min_id) for key, fingerprint, min_id in result
    ) == normalize_row_order(reference_groups(rows))
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c = map(prose, "abc")
    rows = [
        (2, a),
        (1, a),
        (1, a),
        (None, a),
        (1, b),
        (None, c),
        (None, c),
        (8, ""),
        (7, None),
    ]
    docs = documents(spark, rows).withColumns(
        {"rank": lit("mine"), "component_id": lit(0)}
    )
    expected = [(*row, "mine", 0) for row in [(1, a), (1, b), (None, c), (7, None)]]
    assert normalize_row_order(
        drop_near_duplicates(docs).collect()
    ) == normalize_row_order(expected)


def test_query_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    expected = [
        (key, f"{fingerprint:016x}", min_id)
        for key, fingerprint, min_id in reference_groups(list(sample_texts.items()))
    ]
    assert sorted(near_duplicates(spark, sample_dir).collect()) == sorted(expected)
