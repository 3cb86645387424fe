"""Aggregate key counts across a corpus and return to each block the global totals for its keys.

This is a grouped sum joined back to its input. There are nearly as many keys as words, so keys are shuffled as
compressed arrays, one packet per block and key range, and replies contain only the totals. Regardless of key skew, a
group receives at most about one block's worth of keys: with more than ``fan_out`` blocks, each group pre-aggregates its
packets and forwards the partial sums to the next level. The full key table is never collected, and the totals do not
depend on the number of levels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from curbcast.llm.workers import map_batches

FAN_OUT = 1024

CountFn = Callable[[bytes], tuple[np.ndarray, np.ndarray]]
SummaryFn = Callable[[np.ndarray, np.ndarray], list[int]]

_PACKET_SCHEMA = "sender long, key_range long, payload binary"
_REPLY_SCHEMA = "block long, key_range long, totals binary, summary array<long>"


def exchange_counts(
    blocks: DataFrame,
    n_blocks: int,
    tally: CountFn,
    summary_fn: SummaryFn,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return replies for ``blocks`` (block, payload), to be grouped by ``block`` and decoded with ``read_replies``.

    ``tally`` maps a payload to sorted, uniformly distributed 64-bit keys and their counts. ``summary_fn`` maps distinct
    keys and their totals to additive statistics, which every block receives summed over all keys.
    """
    return _exchange_level(
        blocks.withColumn("key_range", lit(0)), n_blocks, 1, tally, summary_fn, fan_out
    )


def read_replies(replies: pa.Table) -> tuple[np.ndarray, list[int]]:
    """Decode one block's replies into its global totals, in key order, and the corpus-wide summary."""
    replies = replies.sort_by("key_range")
    totals = np.concatenate(
        [_decompress_integers(reply) for reply in replies["totals"].to_pylist()]
    )
    return (
        totals.view(np.int64),
        np.sum(replies["summary"].to_pylist(), axis=0).tolist(),
    )


def _exchange_level(
    blocks: DataFrame,
    blocks_per_range: int,
    ranges: int,
    tally: CountFn,
    summary_fn: SummaryFn,
    fan_out: int,
) -> DataFrame:
    """Run one aggregation level on keys already partitioned into ``ranges`` ranges of ``blocks_per_range`` blocks."""
    parts = max(1, min(blocks_per_range, fan_out))
    n_groups = max(1, math.ceil(blocks_per_range / parts))
    packets = map_batches(
        blocks, partial(_split, tally, parts, ranges * parts), _PACKET_SCHEMA
    )
    receiver = col("key_range") * n_groups + pmod(xxhash64("sender"), lit(n_groups))
    grouped_packets = packets.withColumn("receiver", receiver).groupBy("receiver")

    def aggregate_and_reply(packets):
        keys, totals, key_indices = _sum_counts_by_key(packets)
        return _build_replies(packets, totals, key_indices, summary_fn(keys, totals))

    def pre_aggregate(packets):
        keys, totals, _ = _sum_counts_by_key(packets)
        first = packets.slice(0, 1)
        return pa.table(
            {
                "block": first["receiver"],
                "key_range": first["key_range"],
                "payload": [_encode_counts(keys, totals)],
            }
        )

    def propagate_replies(packets, replies):
        totals, summary = read_replies(replies)
        return _build_replies(packets, totals, _sum_counts_by_key(packets)[2], summary)

    if n_groups == 1:
        return grouped_packets.applyInArrow(aggregate_and_reply, _REPLY_SCHEMA)
    partial_sums = grouped_packets.applyInArrow(
        pre_aggregate, "block long, key_range long, payload binary"
    )
    replies = _exchange_level(
        partial_sums, n_groups, ranges * parts, _decode_counts, summary_fn, fan_out
    )
    return grouped_packets.cogroup(replies.groupBy("block")).applyInArrow(
        propagate_replies, _REPLY_SCHEMA
    )


def _split(
    tally: CountFn, parts: int, ranges: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit one packet per block and key subrange. Empty packets are included, as their replies carry a summary."""
    for block, key_range, payload in zip(
        batch["block"], batch["key_range"], batch["payload"], strict=True
    ):
        keys, counts = tally(payload.as_py())
        subranges = range(key_range.as_py() * parts, (key_range.as_py() + 1) * parts)
        split_points = np.searchsorted(
            keys,
            np.array([(index << 64) // ranges for index in subranges[1:]], np.uint64),
        )
        payloads = list(
            map(
                _encode_counts,
                np.split(keys, split_points),
                np.split(counts, split_points),
            )
        )
        yield pa.record_batch(
            {
                "sender": pa.repeat(block, parts),
                "key_range": list(subranges),
                "payload": payloads,
            }
        )


def _sum_counts_by_key(
    packets: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each packet's indices into the distinct keys."""
    keys, counts = zip(
        *map(_decode_counts, packets["payload"].to_pylist()), strict=True
    )
    split_points = np.cumsum([len(packet_keys) for packet_keys in keys])[:-1]
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    keys, key_indices = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, key_indices, counts)
    return keys, totals, np.split(key_indices, split_points)


def _build_replies(
    packets: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    summary: list[int],
) -> pa.Table:
    return pa.table(
        {
            "block": packets["sender"],
            "key_range": packets["key_range"],
            "totals": [_compress_integers(totals[indices]) for indices in key_indices],
            "summary": pa.array([summary] * len(key_indices), pa.list_(pa.int64())),
        }
    )


def _encode_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    return _compress_integers(
        np.concatenate([np.diff(keys, prepend=np.uint64(0)), counts.astype(np.uint64)])
    )


def _decode_counts(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = np.split(_decompress_integers(payload), 2)
    return np.cumsum(deltas), counts.astype(np.int64)


def _compress_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that the zero high bytes of small values compress well."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_integers(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return byte_planes.T.flatten().view("<u8")
