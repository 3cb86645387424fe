"""Next-hour forecasts that are emitted as hours close and are never revised.

An hour closes once the stream has reached an hour that begins ``grace_hours`` or more after its end. Spark's built-in
watermark would do the same, but it silently drops late rows, advances in the middle of a backlog, and can be pushed
forward by one taxi meter with a fast clock. This job therefore tracks event time itself and stores rejected rows.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    col,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbcast.functions.clock import HOURS_PER_WEEK, epoch_hours, from_epoch_hours
from curbcast.functions.months import in_labelled_month
from curbcast.functions.numbers import array_mean
from curbcast.operators.demand import build_hourly_fact
from curbcast.operators.features import LAG_OFFSETS
from curbcast.operators.layouts import pickup_time_and_zone
from curbcast.runtime import cached, collect_small, repartition_by_keys
from curbcast.sources.tables import BatchTable, UpsertTable
from curbcast.streaming.job import StreamJob

_KEY = ["zone_id", "ts_hour"]


class _EventTimeClock(NamedTuple):
    """The first hour of the stream's history and the first hour that is still open, both in epoch hours."""

    first_hour: int
    open_from: int


class LiveForecastStream(StreamJob):
    """Emits every zone's forecast for the next hour as soon as an hour closes.

    The event-time clock advances only after all pending files are processed, so neither file order nor batch size
    makes a trip late. The stream has *reached* an hour once it has at least ``min_trips`` trips and ``min_share`` of
    a typical recent hour's count. Isolated trips with bad timestamps are counted, but do not advance the clock.

    The forecast is the mean of the hour just closed and of the target hour one day and one week earlier, where
    history is available. It needs no training. A zone gets a row for every hour after its first trip, however
    long it has been inactive. Rejected trips are stored in ``set_aside`` with a ``reason``.
    """

    def __init__(
        self,
        trips: DataFrame,
        folder: str,
        grace_hours: int = 1,
        min_trips: int = 3,
        min_share: float = 0.05,
    ):
        super().__init__(trips, folder)
        self._grace_hours = grace_hours
        self._min_trips = min_trips
        self._min_share = min_share
        self._clocks = self.folder / "clock"
        counts = build_hourly_fact(trips, keys=["zone_id"])
        forecasts = counts.select(
            *_KEY,
            *(col("pickups").alias(name) for name in LAG_OFFSETS),
            lit(0.0).alias("y_hat"),
        )
        self.counts = UpsertTable(self.folder / "counts", counts.schema, _KEY)
        self.set_aside = BatchTable(
            self.folder / "set_aside",
            StructType(list(trips.schema)).add("reason", "string"),
        )
        # One batch per clock version.
        self.forecasts = BatchTable(self.folder / "forecasts", forecasts.schema)

    def writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(self.apply)

    def apply(self, trips: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's valid trips to the hourly counts and write rejected trips to ``set_aside``."""
        clock = self._clock(self._clocks.first_missing("{}") - 1)
        classified = trips.withColumn("reason", _rejection_reason(trips, clock))
        self.set_aside.write(classified.where(col("reason").isNotNull()), batch_id)

        with cached(
            build_hourly_fact(
                classified.where(col("reason").isNull()), keys=["zone_id"]
            )
        ) as incoming:
            stored = _filter_recent_counts(
                self.counts.read(before=batch_id), clock
            ).join(incoming, _KEY, "semi")
            totals = (
                stored.unionByName(incoming)
                .groupBy(_KEY)
                .agg(F.sum("pickups").alias("pickups"))
            )
            self.counts.write(totals, batch_id)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Run ``catch_up`` at an interval such as ``"5 minutes"``. Without one, only count the available trips."""
        if interval is None:
            return super().start()
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.foreachBatch(lambda *_: self.catch_up())
        return (
            writer.option("checkpointLocation", f"{self.folder.path}/ticks")
            .trigger(processingTime=interval)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available files, then advance the clock and forecast from the newly closed hours."""
        super().catch_up()
        num_versions = self._clocks.first_missing("{}")
        old_clock = self._clock(num_versions - 1)
        if (new_clock := self._advance(old_clock)) != old_clock:
            # Persist the clock first. Closed hours' counts are then final, so a restart emits the same forecasts.
            self._clocks.create_text(str(num_versions), json.dumps(new_clock))
            num_versions += 1
        for version in range(self.forecasts.batch_count(), num_versions):
            zones = (
                self.forecasts.rows_of([version - 1] if version else [])
                .select("zone_id")
                .distinct()
            )
            self.forecasts.write(
                _forecast_from_closed_hours(
                    self.counts.read(),
                    zones,
                    self._clock(version - 1),
                    self._clock(version),
                ),
                version,
            )

    def result(self) -> DataFrame:
        return self.forecasts.read()

    def _clock(self, version: int) -> _EventTimeClock | None:
        """Load the given clock version, or return None if the version is negative."""
        return (
            _EventTimeClock(*json.loads(self._clocks.read_text(str(version))))
            if version >= 0
            else None
        )

    def _advance(self, clock: _EventTimeClock | None) -> _EventTimeClock | None:
        recent = _filter_recent_counts(self.counts.read(), clock, HOURS_PER_WEEK)
        totals = dict(
            collect_small(
                recent.groupBy(epoch_hours(col("ts_hour"))).agg(F.sum("pickups"))
            )
        )
        # Weight the mean hourly count by trips, so that nearly empty hours do not skew it.
        weighted_mean = sum(count**2 for count in totals.values()) / max(
            1, sum(totals.values())
        )
        reached = [
            hour
            for hour, count in totals.items()
            if count >= max(self._min_trips, self._min_share * weighted_mean)
        ]
        if not reached:
            return clock
        current = clock or _EventTimeClock(
            min(totals), max(reached) - self._grace_hours
        )
        return _EventTimeClock(
            min(current.first_hour, *totals),
            max(current.open_from, max(reached) - self._grace_hours),
        )


def _filter_recent_counts(
    counts: DataFrame, clock: _EventTimeClock | None, lookback_hours: int = 0
) -> DataFrame:
    """Filter the counts to the open hours and the last ``lookback_hours`` closed hours."""
    return (
        counts
        if clock is None
        else counts.where(
            col("ts_hour") >= from_epoch_hours(clock.open_from - lookback_hours)
        )
    )


def _rejection_reason(trips: DataFrame, clock: _EventTimeClock | None) -> Column:
    time, zone = pickup_time_and_zone(trips)
    reason = (
        when(time.isNull(), "no_time")
        .when(zone.isNull(), "no_zone")
        .when(~in_labelled_month(col("month"), time), "outside_month")
    )
    return (
        reason
        if clock is None
        else reason.when(time < from_epoch_hours(clock.open_from), "too_late")
    )


def _forecast_from_closed_hours(
    counts: DataFrame,
    known_zones: DataFrame,
    old_clock: _EventTimeClock | None,
    new_clock: _EventTimeClock,
) -> DataFrame:
    """Forecast from each hour that closed between two clock versions, for every zone that had a trip by then."""
    first_closed = new_clock.first_hour if old_clock is None else old_clock.open_from
    last_closed = new_clock.open_from - 1
    sentinel_hour = first_closed - HOURS_PER_WEEK
    hour = col("hour")
    zone_window = Window.partitionBy("zone_id").orderBy("hour")
    history = (
        counts.where(
            col("ts_hour").between(
                from_epoch_hours(sentinel_hour + 1), from_epoch_hours(last_closed)
            )
        )
        .select("zone_id", epoch_hours(col("ts_hour")).alias("hour"), "pickups")
        .union(known_zones.select("zone_id", lit(sentinel_hour), lit(0)))
    )

    # Zero-fill the newly closed hours that are missing between each row and the next.
    gap_start = greatest(hour + 1, lit(first_closed))
    gap_end = least(lead(hour).over(zone_window) - 1, lit(last_closed))
    gap_hours = when(gap_start <= gap_end, sequence(gap_start, gap_end)).otherwise(
        array()
    )
    filled_history = (
        repartition_by_keys(history, "zone_id")
        .withColumn("hours", array_prepend(gap_hours, hour))
        .select("zone_id", "pickups", posexplode("hours").alias("place", "hour"))
        .withColumn("pickups", when(col("place") == 0, col("pickups")).otherwise(0))
    )

    def lag(lag_hours: int) -> Column:
        offset = 1 - lag_hours
        pickups = F.sum("pickups").over(zone_window.rangeBetween(offset, offset))
        return when(hour + offset >= new_clock.first_hour, zeroifnull(pickups))

    return (
        filled_history.withColumns(
            {name: lag(lag_hours) for name, lag_hours in LAG_OFFSETS.items()}
        )
        .where(hour >= first_closed)
        .select(
            "zone_id",
            from_epoch_hours(hour + 1).alias("ts_hour"),
            *LAG_OFFSETS,
            array_mean(array_compact(array(*LAG_OFFSETS))).alias("y_hat"),
        )
    )
