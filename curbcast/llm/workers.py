"""Utilities for running vectorized code on executors: file distribution and size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import hashlib
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from curbcast.llm.columns import unique_column_name
from curbcast.runtime import new_scratch_folder
from curbcast.sources.files import Folder

# Target bytes of text per slice. Vectorized code needs about 20x its input size for temporary arrays.
SLICE_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_distributed_files: WeakKeyDictionary[SparkContext, set[str]] = WeakKeyDictionary()
_distribution_lock = threading.Lock()


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute ``content`` to all current and future executors and return its ``SparkFiles`` name."""
    context = spark.sparkContext
    name = f"curbcast-{hashlib.sha256(content).hexdigest()[:32]}{suffix}"
    with _distribution_lock:
        if name not in _distributed_files.setdefault(context, set()):
            folder = Folder(spark, new_scratch_folder(spark, "files"))
            folder.create_bytes(name, content)
            (context.addPyFile if suffix == ".zip" else context.addFile)(
                f"{folder.path}/{name}"
            )
            _distributed_files[context].add(name)
    return name


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a vocabulary, from any file system that Spark can access."""
    folder, _, name = str(path).rpartition("/")
    return Folder(spark, folder or ".").read_bytes(name)


def with_arrow_columns(
    df: DataFrame, inputs: Sequence[Column], schema: str, func: Callable[..., Sequence]
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` without a shuffle, replacing existing columns of the same name.

    ``func`` takes one Arrow array per input and returns one array per new column. Only the inputs are serialized
    to Python, where they are sliced based on the byte size of the first input.
    """
    _prepare_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch, batch.field(0)):
                columns = zip(func(*batch_slice.flatten()), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [_as_arrow(*column) for column in columns], fields=fields
                )
        _release_memory()

    input_struct = struct(
        *(value.alias(f"input{index}") for index, value in enumerate(inputs))
    )
    result_column = unique_column_name(df, "result")
    result_df = df.withColumn(
        result_column, arrow_udf(compute_columns, return_type)(input_struct)
    )
    return result_df.withColumns(
        {name: col(result_column)[name] for name in return_type.names}
    ).drop(result_column)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and return the output as a DataFrame."""
    _prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def slice_by_bytes(batch, values: pa.Array, limit: int = SLICE_BYTES) -> Iterator:
    """Slice ``batch`` on row boundaries so each slice has about ``limit`` bytes of ``values`` (strings or lists)."""
    if pa.types.is_list(values.type):
        sizes = 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    for start, length in zip(starts, np.diff(starts, append=len(sizes)), strict=True):
        yield batch.slice(start, length)


def _prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on executors and cap the Arrow batch size unless it is already configured."""
    distribute_file(spark, _build_library_archive(), ".zip")
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def _release_memory() -> None:
    """Release unused memory. Spark reuses Python workers, which would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _as_arrow(values, field: pa.Field) -> pa.Array:
    return (
        values.cast(field.type)
        if isinstance(values, pa.Array)
        else pa.array(values, field.type)
    )


@cache
def _build_library_archive() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                zipfile.ZipInfo(source.relative_to(package_dir.parent).as_posix()),
                source.read_bytes(),
            )
    return buffer.getvalue()
