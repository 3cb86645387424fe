"""Point-in-time features as of each hour's forecast deadline, reconstructed from trip arrival times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    timestamp_add,
)

from curbcast.errors import require_columns
from curbcast.functions.clock import add_hours, hours_between
from curbcast.functions.months import hour_of_month, in_labelled_month
from curbcast.operators.demand import (
    FACT_COLUMNS,
    FACT_KEY,
    SERIES_KEY,
    repartition_by_series,
    fill_missing_hours,
    with_pickup_hour,
)
from curbcast.operators.features import LAG_OFFSETS, ROLLING_WINDOWS, MODEL_WARM_UP
from curbcast.operators.layouts import to_pickup_events

DUE_MINUTES = 10


def build_point_in_time_features(
    feed: DataFrame, due_minutes: int = DUE_MINUTES
) -> DataFrame:
    """Build time-based lags and rolling means for every zone and hour after the first week of each month.

    Features include only trips that arrived before ``due_minutes`` past the row's hour. ``pickups`` counts all trips
    in the hour, and ``unseen_pickups`` counts the past week's trips that had not yet arrived. Each ``trip_id`` is
    counted once, provided it has a zone and a pickup time within its labelled month and no later than its arrival.

    A trip affects many feature rows, but updates the running totals only twice: at its pickup hour and at the first
    hour it is available. This avoids joining trips to the feature rows they contribute to.
    """
    require_columns(feed.columns, ["trip_id", "arrived_at"], "the feed")
    pickup_ts = col("pickup_ts")
    delay_hours = col("wait")
    is_valid = (
        col("zone_id").isNotNull()
        & (pickup_ts <= col("arrived_at"))
        & in_labelled_month(col("month"), pickup_ts)
    )
    trips = with_pickup_hour(
        to_pickup_events(feed, keep=["trip_id", "arrived_at"])
        .where(is_valid)
        .distinct()
    )
    hours_late = hours_between(
        timestamp_add("MINUTE", lit(due_minutes), "ts_hour"), col("arrived_at")
    )
    trips_with_delay = trips.withColumn(
        "wait", least(greatest(hours_late, lit(0)), lit(MODEL_WARM_UP)) + 1
    )

    # For each lookback n, count trips available within n hours: by pickup hour (timely) and availability hour (learnt).
    lookbacks = sorted({*LAG_OFFSETS.values(), *ROLLING_WINDOWS.values()})
    count_columns = [
        "pickups",
        *(f"timely{n}" for n in lookbacks),
        *(f"learnt{n}" for n in lookbacks),
    ]
    on_time_flags = [(delay_hours <= n).cast("int") for n in lookbacks]
    zeros = [lit(0)] * len(lookbacks)

    def build_delta(hour: Column, *values: Column) -> Column:
        return struct(
            hour.alias("ts_hour"),
            *(
                value.alias(name)
                for name, value in zip(count_columns, values, strict=True)
            ),
        )

    pickup_delta = build_delta(col("ts_hour"), lit(1), *on_time_flags, *zeros)
    availability_delta = build_delta(
        add_hours(col("ts_hour"), delay_hours), lit(0), *zeros, *on_time_flags
    )
    deltas = trips_with_delay.select(
        *SERIES_KEY, inline(array(pickup_delta, availability_delta))
    )
    hourly_counts = repartition_by_series(
        deltas.groupBy(*FACT_KEY).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
    )

    window = Window.partitionBy(*SERIES_KEY).orderBy("ts_hour")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def get_running_total(name: str, hours_ago: int = 0) -> Column:
        return lag(f"total_{name}", hours_ago, 0).over(window)

    def count_available_pickups(lookback: int) -> Column:
        return get_running_total(f"learnt{lookback}") - get_running_total(
            f"timely{lookback}", lookback + 1
        )

    past_week_pickups = get_running_total("pickups", 1) - get_running_total(
        "pickups", MODEL_WARM_UP + 1
    )
    return (
        fill_missing_hours(hourly_counts, count_columns)
        .withColumns(
            {
                f"total_{name}": F.sum(name).over(cumulative_window)
                for name in count_columns
            }
        )
        .select(
            *FACT_COLUMNS,
            *(
                lag(f"timely{n}", n).over(window).alias(name)
                for name, n in LAG_OFFSETS.items()
            ),
            *(
                (count_available_pickups(n) / n).alias(name)
                for name, n in ROLLING_WINDOWS.items()
            ),
            (past_week_pickups - count_available_pickups(MODEL_WARM_UP)).alias(
                "unseen_pickups"
            ),
        )
        .where(hour_of_month(col("ts_hour")) >= MODEL_WARM_UP)
    )
