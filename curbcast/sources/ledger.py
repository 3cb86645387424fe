"""An append-only table that deduplicates by key and supports incremental reads."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from curbcast.functions.months import label_from_partition
from curbcast.runtime import broadcast_if_small
from curbcast.sources.files import (
    WRITE_ID,
    Folder,
    append_by_month,
    month_partition_name,
)

_SCHEMA_FILE = "_SCHEMA"


class Ledger:
    """A table partitioned by month, with one row per ``key``. Retrying a failed write appends the missing rows.

    A month's *position* is its offset: the number of writes appended to it. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._folder = Folder(spark, path)
        self._key = key

    def months(self) -> list[str]:
        """Return the months that have entries."""
        return self._folder.months()

    def position(self, month: str) -> int:
        """Return a month's end offset, or 0 if it has no entries."""
        return len(self._writes(month))

    def add(self, df: DataFrame, months: Sequence[str]) -> None:
        """Append rows whose key is new in ``months``. ``df`` must be distinct; if small, no stored rows are shuffled."""
        if not self._folder.has(_SCHEMA_FILE):
            self._folder.create_text(_SCHEMA_FILE, df.schema.toNullable().json())
        if (existing_df := self.entries(dict.fromkeys(months, 0))) is not None:
            duplicates_df = existing_df.join(
                broadcast_if_small(df.select(self._key)), self._key, "semi"
            )
            df = df.join(duplicates_df, self._key, "anti")
        # Write IDs sort chronologically.
        write_id = f"x{sum(map(self.position, self.months())):012}{uuid.uuid4().hex}"
        append_by_month(
            df.to(self._schema()), "parquet", write_id, path=self._folder.path
        )

    def entries(self, after: Mapping[str, int]) -> DataFrame | None:
        """Return the rows appended to each month after the given offset, or None if there are none."""
        root = self._folder.path
        spark = self._folder.spark
        writes = (
            (month, name)
            for month, offset in after.items()
            for name in self._writes(month)[offset:]
        )
        paths = [
            f"{root}/{month_partition_name(month)}/{name}" for month, name in writes
        ]
        if not paths:
            return None
        schema = self._schema()
        df = spark.read.schema(schema).option("basePath", root).parquet(*paths)
        return df.select(schema.names).withColumn(
            "month", label_from_partition(col("month"))
        )

    def _writes(self, month: str) -> list[str]:
        return [
            name
            for name in (self._folder / month_partition_name(month)).names()
            if name.startswith(WRITE_ID)
        ]

    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._folder.read_text(_SCHEMA_FILE)))
