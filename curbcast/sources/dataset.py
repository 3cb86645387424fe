"""Helpers for the directory of named Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.keys import SeriesKey
from curbcast.runtime import new_scratch_folder
from curbcast.sources.layers import Lake
from curbcast.sources.monthly import LabelledTables
from curbcast.sources.results import ResultStore


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def open_raw_tables(spark: SparkSession, data_dir: str, *names: str) -> LabelledTables:
    """Open the named trip tables as a single monthly data source."""
    return LabelledTables({name: read_table(spark, data_dir, name) for name in names})


def create_scratch_lake(spark: SparkSession, key: SeriesKey = SeriesKey()) -> Lake:
    """Create an empty data lake in the shared folder."""
    return Lake(spark, new_scratch_folder(spark, "lake"), key=key)


def create_scratch_store(
    spark: SparkSession, key_type: str | None = None
) -> ResultStore:
    """Create an empty result store in the shared folder."""
    return ResultStore(spark, new_scratch_folder(spark, "results"), key_type=key_type)
