"""Streaming jobs for trips and late reports. None uses a watermark, because late trips must always be counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from curbcast.errors import InvalidSettingError
from curbcast.functions.clock import add_hours
from curbcast.functions.months import label_from_partition
from curbcast.operators.demand import FACT_KEY, build_hourly_fact, filter_valid_hours
from curbcast.operators.features import (
    HISTORY_FEATURES,
    MODEL_WARM_UP,
    next_row_history_features,
)
from curbcast.operators.late import ensure_late_columns
from curbcast.plans.etl import write_fact
from curbcast.plans.late_trips import merge_into_fact
from curbcast.runtime import cached, collect_month_labels, repartition_by_keys
from curbcast.sources.layers import Lake
from curbcast.sources.monthly import MonthlyData
from curbcast.sources.tables import UpsertTable
from curbcast.streaming.job import StreamJob


class IngestStream(StreamJob):
    """Appends every incoming trip, unchanged, to a silver table partitioned by month.

    Spark's file sink logs the files of each batch, so readers never see output from a failed or replayed batch.
    """

    def writer(self) -> DataStreamWriter:
        return (
            self.source.writeStream.format("parquet")
            .partitionBy("month")
            .option("path", self._silver())
        )

    def result(self) -> DataFrame:
        silver = self.spark.read.schema(self.source.schema).parquet(self._silver())
        return silver.withColumn("month", label_from_partition(col("month"))).select(
            self.source.columns
        )

    def _silver(self) -> str:
        return f"{self.folder.path}/silver"


class DemandStream(StreamJob):
    """Maintains the hourly fact table. Each micro-batch upserts the new totals of the affected hours."""

    def __init__(self, trips: DataFrame, folder: str):
        super().__init__(trips, folder)
        self._counts = build_hourly_fact(trips)
        self.fact = UpsertTable(self.folder / "fact", self._counts.schema, FACT_KEY)

    def writer(self) -> DataStreamWriter:
        return self._counts.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, changed_hours: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of changed fact rows."""
        self.fact.write(changed_hours, batch_id)

    def result(self) -> DataFrame:
        return self.fact.read()

    def publish(self, lake: Lake) -> None:
        """Overwrite the streamed months in a lake's fact table with their current counts and its late reports."""
        if not lake.key.follows_zone:
            raise InvalidSettingError(
                f"counts per zone cannot be published to a lake that counts by {lake.key.name}"
            )
        fact = self.fact.read()
        write_fact(lake, lake.key.regroup(fact), collect_month_labels(fact))


class LateReportStream(StreamJob):
    """Merges incoming late reports into the lake's fact layer.

    Applied reports are tracked in the lake's ledger rather than in streaming state. A report is therefore counted
    once, however late it is resent and even if a batch job has already merged it. Each micro-batch writes only the
    rows that it changes.
    """

    def __init__(
        self, late_reports: DataFrame, folder: str, silver: MonthlyData, lake: Lake
    ):
        super().__init__(late_reports, folder)
        self._silver = silver
        self._lake = lake

    def writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(self.apply)

    def apply(self, late_reports: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of reports. The merge is idempotent, so the batch id is not needed."""
        merge_into_fact(self._silver, self._lake, late_reports)

    def result(self) -> DataFrame:
        """Return the fact rows that include late pickups."""
        return ensure_late_columns(self._lake.fact.read()).where(
            col("late_pickups") > 0
        )


class NextHourFeatureStream(StreamJob):
    """Maintains one row per zone with the lag and rolling mean features for its next forecast.

    The row also holds the zone's latest 168 active hours, which is the only state needed: hours are never
    removed, so an hour that falls outside the latest 168 cannot affect the features again.
    """

    _COLUMNS = """
        last_hour timestamp_ntz, next_hour timestamp_ntz, lag1 bigint, lag24 bigint, lag168 bigint,
        roll24_mean double, roll168_mean double, recent array<struct<ts_hour: timestamp_ntz, pickups: bigint>>
    """

    def __init__(self, trips: DataFrame, folder: str):
        super().__init__(trips, folder)
        key_type = dict(build_hourly_fact(trips).dtypes)["zone_id"]
        self._features = UpsertTable(
            self.folder / "features",
            f"zone_id {key_type}, {self._COLUMNS}",
            ["zone_id"],
        )

    def writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(self.apply)

    def apply(self, trips: DataFrame, batch_id: int) -> None:
        """Aggregate a micro-batch of trips and recompute the features of the affected zones."""
        with cached(
            filter_valid_hours(build_hourly_fact(trips)).drop("month")
        ) as incoming:
            stored = self._features.read(before=batch_id).join(
                incoming, "zone_id", "semi"
            )
            hourly_counts = stored.select("zone_id", inline("recent")).unionByName(
                incoming
            )
            self._features.write(_compute_next_hour_features(hourly_counts), batch_id)

    def result(self) -> DataFrame:
        return self._features.read().select(
            "zone_id", "last_hour", "next_hour", *HISTORY_FEATURES
        )


def _compute_next_hour_features(hourly_counts: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("zone_id").orderBy(desc("ts_hour"))
    return (
        repartition_by_keys(hourly_counts, "zone_id")
        .groupBy("zone_id", "ts_hour")
        .agg(F.sum("pickups").alias("pickups"))
        .withColumn("age", row_number().over(recency_window))
        .where(col("age") <= MODEL_WARM_UP)
        .groupBy("zone_id")
        .agg(
            F.max("ts_hour").alias("last_hour"),
            sort_array(collect_list(struct("ts_hour", "pickups")), asc=False).alias(
                "recent"
            ),
        )
        .withColumns(
            {
                "next_hour": add_hours(col("last_hour"), 1),
                **next_row_history_features(col("recent.pickups")),
            }
        )
    )
