import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit

from curbcast.errors import InvalidSettingError
from curbcast.llm.queries import document_shards
from curbcast.llm.sharding import (
    ShardGroup,
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.texts import documents, normalize_row_order, make_edge_case_rows, prose

NUM_KEYS = 30_000


def compute_shard_assignments(spark, *trees):
    columns = (
        shard_for_key(col("id"), tree).alias(f"tree{i}") for i, tree in enumerate(trees)
    )
    return [
        column.to_numpy()
        for column in spark.range(NUM_KEYS).select(*columns).toArrow().columns
    ]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights_at_any_depth(spark):
    rack = ShardGroup("rack", (Shard(0, 1), Shard(1, 3), Shard(2, 0)))
    tree = ShardGroup(
        "all",
        (
            ShardGroup("east", (rack, Shard(3, 2))),
            ShardGroup("closed", ()),
            Shard(4, 4),
        ),
    )
    (shards,) = compute_shard_assignments(spark, tree)
    assert np.bincount(shards) / NUM_KEYS == pytest.approx(
        [0.1, 0.3, 0, 0.2, 0.4], abs=0.01
    )
    assert 2 not in shards


def test_rows_move_only_into_subtrees_that_gained_weight(spark):
    tree = build_uniform_tree(16)
    reweighted_tree = tree.with_shard(["region-0", "rack-0"], Shard(0, 3))
    before, reweighted, expanded = compute_shard_assignments(
        spark, tree, reweighted_tree, build_uniform_tree(17)
    )
    for width, parent_width in ((8, 16), (4, 8), (1, 4)):
        same_parent = before // parent_width == reweighted // parent_width
        moved = same_parent & (before // width != reweighted // width)
        assert set(reweighted[moved] // width) == {0}
    assert np.mean(reweighted == 0) == pytest.approx(3 / 18, abs=0.01)
    assert set(expanded[expanded != before]) == {16} and np.mean(
        expanded == 16
    ) == pytest.approx(1 / 17, abs=0.01)


def test_pinned_weight_limits_rebalancing_to_its_group(spark):
    tree = ShardGroup(
        "all",
        (
            ShardGroup("east", (Shard(0), Shard(1)), pinned_weight=2),
            ShardGroup("west", (Shard(2), Shard(3))),
        ),
    )
    before, after = compute_shard_assignments(
        spark, tree, tree.with_shard(["east"], Shard(4))
    )
    assert set(before[before != after]) == {0, 1} and set(after[before != after]) == {4}


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, 0),), (Shard(0, 2), Shard(1, -1)), (Shard(0), Shard(0))]
)
def test_rejects_invalid_trees(spark, shards):
    with pytest.raises(InvalidSettingError):
        shard_for_key(col("id"), ShardGroup("all", shards))


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    rows = make_edge_case_rows(prose(seed, 3) for seed in range(200)) + [
        (None, prose(seed)) for seed in range(100)
    ]
    extra_cols = {
        "slot": lit("mine"),
        "block": lit(1),
        "count": lit(2),
        "part": create_map(lit(1), lit(2)),
    }
    docs = documents(spark, rows).withColumns(extra_cols)
    tree = build_uniform_tree(3)
    sharded_df = assign_shards(docs, tree)
    result = sharded_df.collect()
    assert normalize_row_order(row[:2] for row in result) == normalize_row_order(rows)
    assert normalize_row_order(
        assign_shards(docs.repartition(3), tree).collect()
    ) == normalize_row_order(result)
    assert_contiguous_slots(result)
    assert len({row.shard for row in result if row.doc_id is None}) == 1
    assert assign_shards(docs.limit(0), tree).collect() == []

    write_shards(sharded_df, tmp_path / "shards", rows_per_file=50)
    file_slots = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.glob("shards/*/*/*.parquet")
    ]
    assert sum(map(len, file_slots)) == len(rows)
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) and len(slots) <= 50
        for slots in file_slots
    )


def test_query_assigns_sample_corpus_to_shards(spark, sample_dir, sample_texts):
    rows = document_shards(spark, sample_dir).collect()
    expected = [
        (key, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for key, text in sample_texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
