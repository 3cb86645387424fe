"""Aggregate trips into hourly time series.

Counting is the only step that processes trip-level data, and it uses partial aggregation before the shuffle. After
that a series has at most one row per hour, however busy its zone, so windows over a series cannot be skewed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from curbcast.errors import require_columns
from curbcast.functions.clock import add_hours, floor_hour
from curbcast.functions.months import hour_of_month, hours_in_month, in_labelled_month
from curbcast.operators.layouts import to_pickup_events, parse_local_timestamp
from curbcast.operators.relational import union_all
from curbcast.runtime import repartition_by_keys

SERIES_KEY = ("month", "zone_id")
FACT_KEY = (*SERIES_KEY, "ts_hour")
FACT_COLUMNS = (*FACT_KEY, "pickups")


def series_window(keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a window partitioned by series and ordered by hour, with null timestamps first."""
    return Window.partitionBy(*keys).orderBy(col("ts_hour").asc_nulls_first())


def repartition_by_series(df: DataFrame) -> DataFrame:
    """Repartition by series key, so that downstream per-series windows and aggregations share one shuffle."""
    return repartition_by_keys(df, *SERIES_KEY)


def with_pickup_hour(events: DataFrame) -> DataFrame:
    """Replace ``pickup_ts`` with ``ts_hour``, the timestamp truncated to the hour."""
    return events.withColumn("ts_hour", floor_hour(col("pickup_ts"))).drop("pickup_ts")


def count_hourly(events: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Count ``pickups`` per key and hour, including duplicates and null keys. Hours without events have no row."""
    return (
        with_pickup_hour(events)
        .groupBy(*keys, "ts_hour")
        .agg(count("*").alias("pickups"))
    )


def build_hourly_fact(
    trips: DataFrame | Iterable[DataFrame], keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate one or more trip tables, whose schemas may differ, into hourly counts."""
    trip_tables = [trips] if isinstance(trips, DataFrame) else trips
    return count_hourly(
        union_all(to_pickup_events(table) for table in trip_tables), keys
    )


def build_event_fact(
    events: DataFrame, time_column: str, key_column: str, period: str = "all"
) -> DataFrame:
    """Build a fact table from any event table, using ``key_column`` as the zone and ``period`` as the month label."""
    require_columns(events.columns, [time_column, key_column], "the event table")
    event_time = parse_local_timestamp(events, time_column)
    key = col(key_column)
    return count_hourly(
        events.select(
            lit(period).alias("month"),
            event_time.alias("pickup_ts"),
            key.alias("zone_id"),
        )
    )


def filter_valid_hours(fact: DataFrame) -> DataFrame:
    """Keep the fact rows that have a non-null zone and fall within their labelled calendar month."""
    # Referencing the count blocks predicate pushdown, so the month check runs once per hour rather than once per trip.
    in_month_pickups = when(
        in_labelled_month(col("month"), col("ts_hour")), col("pickups")
    )
    return fact.where(col("zone_id").isNotNull() & (in_month_pickups >= 0))


def fill_missing_hours(
    fact: DataFrame, count_columns: Sequence[str] = ("pickups",)
) -> DataFrame:
    """Apply ``filter_valid_hours``, then add each series' missing hours of the month with ``count_columns`` set to 0.

    Each observed hour is exploded to fill the gap after it, and the first also fills the gap before it. This
    avoids joining a calendar table and preserves the partitioning.
    """
    window = series_window()
    ts_hour = col("ts_hour")
    hour_index = hour_of_month(ts_hour)
    start_offset = when(row_number().over(window) == 1, -hour_index).otherwise(0)
    end_offset = (
        coalesce(lead(hour_index).over(window), hours_in_month(ts_hour))
        - hour_index
        - 1
    )
    return (
        filter_valid_hours(fact)
        .withColumn("steps", sequence(start_offset, end_offset))
        .withColumn("step", explode("steps"))
        .select(
            *SERIES_KEY,
            add_hours(ts_hour, col("step")).alias("ts_hour"),
            *(
                when(col("step") == 0, col(name)).otherwise(0).alias(name)
                for name in count_columns
            ),
        )
    )


def to_monthly_arrays(fact: DataFrame) -> DataFrame:
    """Return one row per series with its ``last_hour`` and up to 744 ``counts``, zero-filled like ``fill_missing_hours``."""
    ts_hour = col("ts_hour")
    observed = col("observed")

    def fill_preceding_gap(entry: Column, index: Column) -> Column:
        previous_hour_index = coalesce(get(observed, index - 1)["place"], lit(-1))
        return array_append(
            array_repeat(lit(0.0), entry["place"] - previous_hour_index - 1),
            entry["pickups"],
        )

    observation = struct(
        hour_of_month(ts_hour).alias("place"),
        col("pickups").cast("double").alias("pickups"),
    )
    remaining_hours = hours_in_month(ts_hour) - hour_of_month(ts_hour) - 1
    counts = concat(
        flatten(transform(observed, fill_preceding_gap)),
        array_repeat(lit(0.0), remaining_hours),
    )
    return (
        filter_valid_hours(fact)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(ts_hour).alias("ts_hour"),
            sort_array(collect_list(observation)).alias("observed"),
        )
        .select(
            *SERIES_KEY,
            add_hours(ts_hour, remaining_hours).alias("last_hour"),
            counts.alias("counts"),
        )
    )
