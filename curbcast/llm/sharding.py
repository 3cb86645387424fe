"""Assign rows to shards using hierarchical weighted rendezvous hashing.

At each level (region, rack, shard), every child gets an exponentially distributed score from a hash of the key and
its name, divided by its weight. The lowest score is selected, so children receive rows in proportion to their weights.
Scores are independent of siblings, so reweighting only moves rows into or out of subtrees whose weight changed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    floor,
    lit,
    log,
    row_number,
    shiftright,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from curbcast.errors import InvalidSettingError
from curbcast.functions.numbers import evaluate_once
from curbcast.llm.columns import (
    literal_array,
    named,
    row_hash,
    hash_to_unit_interval,
    unique_column_name,
)

# Number each shard's rows in 2**12 independent hash ranges so that no task sorts an entire shard.
_RANGE_BITS = 12


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A weight of 0 drains the shard."""

    number: int
    weight: float = 1.0

    @property
    def name(self) -> str:
        """The name used to seed this shard's rendezvous hash."""
        return f"shard-{self.number}"


@dataclass(frozen=True)
class ShardGroup:
    """A rack, a region or the whole cluster. Its weight is the sum of its children's weights.

    ``pinned_weight`` overrides that sum, so changes within the group never move rows into or out of it.
    """

    name: str
    children: tuple[ShardGroup | Shard, ...]
    pinned_weight: float | None = None

    @property
    def weight(self) -> float:
        """The group's weight relative to its siblings, or 0 if none of its shards can accept rows."""
        total = sum(child.weight for child in self.children)
        return self.pinned_weight if total and self.pinned_weight is not None else total

    def with_shard(self, path: Sequence[str], shard: Shard) -> ShardGroup:
        """Return a copy with ``shard`` added or reweighted in the group at ``path``, creating the group if needed."""
        children = {child.name: child for child in self.children}
        updated = (
            children.get(path[0], ShardGroup(path[0], ())).with_shard(path[1:], shard)
            if path
            else shard
        )
        return replace(
            self, children=tuple((children | {updated.name: updated}).values())
        )

    def shards(self) -> Iterator[Shard]:
        """Yield all shards in this subtree."""
        for child in self.children:
            yield from child.shards() if isinstance(child, ShardGroup) else [child]


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> ShardGroup:
    """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order.

    Adding a shard only moves rows into its region. If it starts a new region, rows only move to the new shard.
    """
    tree = ShardGroup("cluster", ())
    for shard_id in range(n_shards):
        rack = shard_id // shards_per_rack
        tree = tree.with_shard(
            [f"region-{rack // racks_per_region}", f"rack-{rack}"], Shard(shard_id)
        )
    return tree


def shard_for_key(key: Column, tree: ShardGroup) -> Column:
    """Return the shard number for ``key``. Keys are hashed as strings, and null is a valid key."""
    shard_ids = [shard.number for shard in tree.shards()]
    if len(set(shard_ids)) < len(shard_ids):
        raise InvalidSettingError("a shard number occurs twice in the tree")
    if (
        not all(0 <= shard.weight < math.inf for shard in tree.shards())
        or not tree.weight > 0
    ):
        raise InvalidSettingError(
            "weights must be finite and not negative, and one must be positive"
        )

    # Flatten the positive-weight nodes breadth-first. A shard is its own only child, so branches may differ in depth.
    nodes: list[tuple[tuple[str, ...], ShardGroup | Shard]] = [((), tree)]
    child_indices: list[list[int]] = []
    for index, (path, node) in enumerate(nodes):
        active_children = (
            [child for child in node.children if child.weight > 0]
            if isinstance(node, ShardGroup)
            else []
        )
        child_indices.append(
            list(range(len(nodes), len(nodes) + len(active_children))) or [index]
        )
        nodes += [((*path, child.name), child) for child in active_children]
    children_by_node = literal_array(child_indices, "array<int>")
    seeds = literal_array(
        [xxh64_intdigest("/".join(path)) >> 1 for path, _ in nodes], "long"
    )
    weights = literal_array([node.weight for _, node in nodes], "double")
    shard_id_by_node = literal_array(
        [node.number if isinstance(node, Shard) else None for _, node in nodes], "int"
    )

    def select_shard(key_hash: Column) -> Column:
        def score_child(child: Column) -> Column:
            exponential = -log(hash_to_unit_interval(xxhash64(key_hash, seeds[child])))
            return struct(
                (exponential / weights[child]).alias("draw"), child.alias("node")
            )

        node = lit(0)
        for _ in nodes[-1][0]:
            node = array_min(transform(children_by_node[node], score_child))["node"]
        return shard_id_by_node[node]

    return evaluate_once(xxhash64(key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame, tree: ShardGroup, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, determined only by the key and tree, and ``slot``, a contiguous 0-based index within the shard.

    Slots are ordered by row hash, giving each shard a pseudorandom training order that is independent of partitioning.
    All rows are preserved: equal keys (including nulls) share a shard, and duplicate rows get adjacent slots.
    Existing ``shard`` and ``slot`` columns are replaced. ``df`` is read twice and shuffled once.
    """
    df = df.drop("shard", "slot")
    hash_col, range_col, offset_col = (
        unique_column_name(df, name) for name in ("position", "block", "before")
    )
    sharded = df.withColumns(
        {"shard": shard_for_key(named(key_col), tree), hash_col: row_hash(df)}
    )
    sharded = sharded.withColumn(range_col, shiftright(hash_col, 64 - _RANGE_BITS))

    preceding_ranges = (
        Window.partitionBy("shard")
        .orderBy(range_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_counts = sharded.groupBy("shard", range_col).count()
    offsets = range_counts.select(
        "shard",
        range_col,
        coalesce(F.sum("count").over(preceding_ranges), lit(0)).alias(offset_col),
    )
    rank = row_number().over(Window.partitionBy("shard", range_col).orderBy(hash_col))
    numbered = sharded.withColumn("slot", rank - 1).join(
        offsets, ["shard", range_col], "left"
    )
    return numbered.select(
        *map(named, df.columns), "shard", (col(offset_col) + col("slot")).alias("slot")
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output to a new directory as ``shard=<n>/part=<m>`` partitions of consecutive slots."""
    part_col = unique_column_name(df, "part")
    partitioned = df.withColumn(
        part_col, floor(col("slot") / rows_per_file)
    ).repartition("shard", part_col)
    partitioned.sortWithinPartitions("shard", part_col, "slot").write.partitionBy(
        "shard", part_col
    ).parquet(str(path))
