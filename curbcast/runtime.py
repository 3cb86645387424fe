"""Cluster runtime helpers: shared storage, size-checked broadcasts and concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbcast.errors import InvalidSettingError, RowCountError

# Cutoff, weight and label tables have at most a few rows per month, so they stay well below this limit.
SMALL_TABLE_MAX_ROWS = 100_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that ``spark.checkpoint.dir`` names.

    A local session without that setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise InvalidSettingError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="curbcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/curbcast-{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so it can be reused without recomputation.

    Unlike a cache, a checkpoint survives executor loss and holds no memory that the caller must release.
    """
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_by_keys(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a stage that is compute-intensive relative to its input size.

    Hourly counts compress to a few bytes per row, so AQE's size-based partition coalescing would leave
    cores idle. Coalescing is therefore only allowed when there are more shuffle partitions than cores.
    """
    spark = frame.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    if num_partitions > spark.sparkContext.defaultParallelism:
        return frame.repartition(*keys)
    return frame.repartition(num_partitions, *keys)


def collect_if_small(
    frame: DataFrame, max_rows: int = SMALL_TABLE_MAX_ROWS
) -> DataFrame:
    """Collect a DataFrame into a local relation, or return it unchanged if it exceeds ``max_rows``."""
    if frame.isLocal():
        return frame
    head = frame.limit(max_rows + 1).toArrow()
    return (
        frame
        if head.num_rows > max_rows
        else frame.sparkSession.createDataFrame(head, frame.schema)
    )


def broadcast_if_small(
    frame: DataFrame, max_rows: int = SMALL_TABLE_MAX_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``collect_if_small`` returns a local relation.

    Larger DataFrames are returned unchanged for a shuffle join, where Spark splits skewed partitions.
    """
    candidate = collect_if_small(frame, max_rows)
    return broadcast(candidate) if candidate.isLocal() else candidate


def collect_small(frame: DataFrame, max_rows: int = SMALL_TABLE_MAX_ROWS) -> list[Row]:
    """Collect a per-month control table to the driver. Raise ``RowCountError`` if it exceeds ``max_rows``."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise RowCountError(
            f"expected at most {max_rows} rows of {', '.join(frame.columns)}"
        )
    return rows


def collect_month_labels(frame: DataFrame) -> list[str]:
    """Return a DataFrame's distinct month labels in sorted order."""
    return sorted(row.month for row in collect_small(frame.select("month").distinct()))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run the Spark jobs of ``func(item)`` on up to ``at_once`` threads and return the results in input order."""
    pool = ThreadPoolExecutor(max_workers=at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
