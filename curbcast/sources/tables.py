"""Parquet tables written in batches, with sequential batch IDs starting at 0.

Each batch has its own directory, which becomes visible once its commit marker is written. A batch replayed after
a failure overwrites only that directory, which gives these sinks exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from curbcast.runtime import create_local_dataframe
from curbcast.sources.files import Folder

_COMMIT_MARKER = "_COMPLETE"


class BatchTable:
    """An append-only table written one batch at a time."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self._folder = folder
        self._schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()

    def write(self, df: DataFrame, batch_id: int, commit_metadata: str = "") -> None:
        """Write a batch and its commit metadata, overwriting any previous attempt at the same batch."""
        batch_folder = self._folder / f"batch={batch_id}"
        df.to(self._schema).write.mode("overwrite").parquet(batch_folder.path)
        batch_folder.create_text(_COMMIT_MARKER, commit_metadata)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``, as needed to replay that batch."""
        return self.rows_of(range(self.batch_count() if before is None else before))

    def rows_of(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return the rows written by the given batches."""
        return self._scan(batch_ids).drop("batch")

    def note_of(self, batch_id: int) -> str:
        """Return a batch's commit metadata."""
        return self._folder.read_text(f"batch={batch_id}/{_COMMIT_MARKER}")

    def batch_count(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        return self._folder.first_missing(f"batch={{}}/{_COMMIT_MARKER}")

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        spark = self._folder.spark
        root = self._folder.path
        schema = StructType(list(self._schema)).add("batch", "long")
        if not batch_ids:
            return create_local_dataframe(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(f"{root}/batch={batch_id}" for batch_id in batch_ids))


class UpsertTable(BatchTable):
    """A merge-on-read table with one current row per key.

    A batch writes only changed rows, so its cost does not grow with the table; readers select the latest row
    per key. Every ``snapshot_every``-th batch writes a full snapshot instead, and readers never scan or list
    earlier batches. ``snapshot_every`` must not change for the lifetime of the table.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        super().__init__(folder, schema)
        self.keys = keys
        self._snapshot_every = snapshot_every
        self._settled = folder / "_snapshots"

    def write(self, df: DataFrame, batch_id: int, commit_metadata: str = "") -> None:
        """Upsert ``df``, which must not contain duplicate keys."""
        snapshot_index, batches_since_snapshot = divmod(batch_id, self._snapshot_every)
        if snapshot_index and not batches_since_snapshot:
            changes_df = df.to(self._schema).withColumn("batch", lit(batch_id))
            df = self._newest_rows(
                self._scan(self._live_batches(batch_id)).unionByName(changes_df)
            )
        # A snapshot is never replayed once a later batch has started, so it can then be marked as finalized.
        finalized_index = (batch_id - 1) // self._snapshot_every
        if finalized_index > 0 and not self._settled.has(str(finalized_index)):
            self._settled.create_text(str(finalized_index))
        super().write(df, batch_id, commit_metadata)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the file scan."""
        batch_ids = self._live_batches(self.batch_count() if before is None else before)
        versions_df = self._scan(batch_ids)
        return (
            self._newest_rows(versions_df)
            if len(batch_ids) > 1
            else versions_df.drop("batch")
        )

    def batch_count(self) -> int:
        return self._folder.first_missing(
            f"batch={{}}/{_COMMIT_MARKER}", self._last_settled_snapshot()
        )

    def superseded_folders(self) -> list[str]:
        """Return the batch directories that new readers and replays no longer need. The caller may delete them."""
        snapshot_batch_id = self._last_settled_snapshot()
        batch_names = (
            name for name in self._folder.names() if name.startswith("batch=")
        )
        return [
            f"{self._folder.path}/{name}"
            for name in batch_names
            if int(name.removeprefix("batch=")) < snapshot_batch_id
        ]

    def _last_settled_snapshot(self) -> int:
        return (self._settled.first_missing("{}", 1) - 1) * self._snapshot_every

    def _live_batches(self, before: int) -> range:
        return range(
            max(0, before - 1) // self._snapshot_every * self._snapshot_every, before
        )

    def _newest_rows(self, versions_df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.keys).orderBy(desc("batch"))
        return (
            versions_df.withColumn("age", row_number().over(latest_first))
            .where("age = 1")
            .drop("age", "batch")
        )
