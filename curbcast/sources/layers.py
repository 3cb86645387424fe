"""Data lake layers stored as Parquet, with one ``month=<label>`` partition per month.

A partition is complete only once it has a ``_COMPLETE`` marker, which is written after Spark commits the data.
A failed job therefore leaves either the old partition or an incomplete one, which is never read or silently skipped.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from curbcast.functions.months import label_from_partition
from curbcast.operators.keys import SeriesKey
from curbcast.operators.relational import join_null_safe, union_all
from curbcast.runtime import collect_small, run_in_parallel, create_local_dataframe
from curbcast.sources.files import Folder, month_partition_name
from curbcast.sources.ledger import Ledger
from curbcast.sources.monthly import Layout, MonthSelection, MonthlyData
from curbcast.sources.tables import UpsertTable

_COMMIT_MARKER = "_COMPLETE"
_UPSERTS_FOLDER = "_upserts"
_UPSERT_LAYOUT_FILE = f"{_UPSERTS_FOLDER}/_LAYOUT"


class Layer(MonthlyData):
    """A lake table partitioned by month. Each partition records its own schema and *source* (lineage metadata).

    A partition is either overwritten in full as plain Parquet, or upserted. Upserts are stored alongside the base
    files until the partition is overwritten or compacted, and are merged only by ``read``.
    """

    def __init__(self, spark: SparkSession, path: str, run_id: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.name = self.folder.path
        self._run_id = run_id
        # Lets a job with no months to build read back its empty result with the correct schema.
        self._last_schema: StructType | None = None

    def months(self) -> list[str]:
        return [
            month
            for month in self.folder.months()
            if self.folder.has(f"{month_partition_name(month)}/{_COMMIT_MARKER}")
        ]

    def interrupted_months(self) -> list[str]:
        return sorted(set(self.folder.months()) - set(self.months()))

    def layouts(self, months: Sequence[str]) -> list[Layout]:
        if not months and self._last_schema is not None:
            return [
                Layout(
                    self.name,
                    (),
                    create_local_dataframe(self.spark, [], self._last_schema),
                )
            ]
        months_by_schema = defaultdict(list)
        for month in months:
            months_by_schema[self._marker(month)["schema"]].append(month)
        return [
            Layout(self.name, tuple(group), self._scan(group, schema))
            for schema, group in months_by_schema.items()
        ]

    def stored_rows(self, months: Sequence[str]) -> list[DataFrame]:
        """Return one DataFrame per schema for ``months``, skipping months that are not stored."""
        stored_months = sorted(set(months) & set(self.months()))
        return (
            [layout.rows for layout in self.layouts(stored_months)]
            if stored_months
            else []
        )

    def row_counts(self, months: Sequence[str]) -> dict[str, int]:
        """Return the row count for each of ``months``, skipping months that are not stored."""
        counts = dict.fromkeys(sorted(set(months) & set(self.months())), 0)
        if counts:
            labels_df = union_all(df.select("month") for df in self.stored_rows(months))
            counts |= dict(collect_small(labels_df.groupBy("month").count()))
        return counts

    def replace(
        self,
        rows: DataFrame,
        months: Sequence[str],
        sources: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the ``months`` partitions with ``rows`` in a single pass, leaving other partitions untouched.

        A listed month with no rows becomes empty. ``rows`` may be derived from the partitions being overwritten,
        because Spark swaps the directories only after every task has finished. There is no shuffle, so a large
        month is written in parallel by all the tasks that hold its rows.
        """
        schema = self._last_schema = rows.schema.toNullable()
        marker = {
            "schema": schema.json(),
            "run_id": self._run_id,
            "write": uuid.uuid4().hex,
        }
        folders = [self.folder / month_partition_name(month) for month in months]
        old_files = [folder.any_data_file() for folder in folders]

        writer = rows.where(col("month").isin(*months)).write.partitionBy("month")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path
        )

        for month, folder, old_file in zip(months, folders, old_files, strict=True):
            # Dynamic overwrite skips partitions with no new rows, and Spark never reuses a file name.
            no_rows_written = (
                folder.has(old_file) if old_file else folder.any_data_file() is None
            )
            if no_rows_written:
                create_local_dataframe(self.spark, [], schema).drop("month").write.mode(
                    "overwrite"
                ).parquet(folder.path)
            folder.create_text(
                _COMMIT_MARKER,
                json.dumps(marker | {"source": (sources or {}).get(month)}),
            )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], sources: Mapping[str, object]
    ) -> None:
        """Upsert ``rows`` into the stored months listed in ``sources``, without rewriting existing files.

        Each month's rows and source metadata are committed atomically. ``rows`` is read once per month.
        """

        def upsert_month(month: str) -> None:
            folder = self.folder / month_partition_name(month)
            if not folder.has(_UPSERT_LAYOUT_FILE):
                (folder / _UPSERTS_FOLDER).create()
                folder.create_text(
                    _UPSERT_LAYOUT_FILE,
                    json.dumps({"schema": rows.schema.jsonValue(), "keys": keys}),
                )
            table = self._upserts(month)
            table.write(
                rows.where(col("month") == month),
                table.batch_count(),
                json.dumps(sources[month]),
            )

        run_in_parallel(self.spark, upsert_month, self.resolve(list(sources)))

    def compact(self, months: MonthSelection = None) -> list[str]:
        """Rewrite months that have upserts as plain Parquet, so that external readers see the merged data."""
        upserted_months = [
            month for month in self.resolve(months) if self._upserts(month)
        ]
        if upserted_months:
            self.replace(
                self.read(upserted_months),
                upserted_months,
                {month: self.source_of(month) for month in upserted_months},
            )
        return upserted_months

    def source_of(self, month: str) -> object:
        """Return the source metadata of a month's latest write, or None if it has none or the month is not stored."""
        if not self.folder.has(f"{month_partition_name(month)}/{_COMMIT_MARKER}"):
            return None
        upserts = self._upserts(month)
        batch_count = upserts.batch_count() if upserts else 0
        return (
            json.loads(upserts.note_of(batch_count - 1))
            if batch_count
            else self._marker(month).get("source")
        )

    def version(self, month: str) -> str:
        """Return a stored month's version identifier, which changes on every write."""
        upserts = self._upserts(month)
        return f"{self._marker(month).get('write')}+{upserts.batch_count() if upserts else 0}"

    def upserted_since(self, month: str, version: str | None) -> DataFrame | None:
        """Return a superset of the rows upserted since ``version``; None if the month was replaced or has no upserts."""
        write_id, _, start_batch_id = (version or "").partition("+")
        upserts = self._upserts(month)
        if upserts is None or write_id != self._marker(month).get("write"):
            return None
        return upserts.rows_of(range(int(start_batch_id), upserts.batch_count()))

    def unfinished(self, months: Sequence[str]) -> list[str]:
        """Return the ``months`` that the current run has not written yet, or all of them if there is no run ID."""
        if self._run_id is None:
            return list(months)
        stored_months = self.months()
        return [
            month
            for month in months
            if month not in stored_months
            or self._marker(month)["run_id"] != self._run_id
        ]

    def _marker(self, month: str) -> dict:
        return json.loads(
            self.folder.read_text(f"{month_partition_name(month)}/{_COMMIT_MARKER}")
        )

    def _upserts(self, month: str) -> UpsertTable | None:
        if not self.folder.has(
            layout_file := f"{month_partition_name(month)}/{_UPSERT_LAYOUT_FILE}"
        ):
            return None
        layout = json.loads(self.folder.read_text(layout_file))
        folder = self.folder / f"{month_partition_name(month)}/{_UPSERTS_FOLDER}"
        return UpsertTable(
            folder, StructType.fromJson(layout["schema"]), layout["keys"]
        )

    def _scan(self, months: Sequence[str], schema_json: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        paths = [
            f"{self.folder.path}/{month_partition_name(month)}" for month in months
        ]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        if "" in months:
            df = df.withColumn("month", label_from_partition(col("month")))
        df = df.to(schema)
        if upsert_tables := [table for table in map(self._upserts, months) if table]:
            upserts_df = union_all(table.read() for table in upsert_tables)
            df = union_all(
                [
                    join_null_safe(df, upserts_df, upsert_tables[0].keys, "anti"),
                    upserts_df,
                ]
            )
        return df


class Lake:
    """The data lake layers under a single root directory.

    Pass the same ``run_id`` to every attempt of a scheduled run so that retries skip completed work.
    ``key`` is the grouping key of the fact and downstream layers, and must not change for the lifetime of the lake.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: str | None = None,
        key: SeriesKey = SeriesKey(),
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.run_id = run_id
        self.key = key
        self.silver = self._layer("silver")
        self.quarantine = self._layer("quarantine")
        self.fact = self._layer("fact")
        self.gold = self._layer("gold")
        self.gold_lag = self._layer("gold_lag")
        self.training_set = self._layer("training_set")
        self.linear_models = self._layer("linear_models")
        self.late_reports = Ledger(spark, f"{self.root}/late_reports", key="report_id")

    def _layer(self, name: str) -> Layer:
        return Layer(self.spark, f"{self.root}/{name}", self.run_id)
