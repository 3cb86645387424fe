"""Exploratory demand analysis: gaps, seasonality, peaks and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    get,
    grouping,
    least,
    lit,
    map_from_entries,
    max_by,
    median,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from curbcast.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    add_hours,
    epoch_hours,
    weekend_flag,
)
from curbcast.functions.months import hour_of_month, hours_in_month
from curbcast.functions.numbers import array_sum, sum_if
from curbcast.operators.demand import (
    SERIES_KEY,
    fill_missing_hours,
    filter_valid_hours,
    series_window,
)
from curbcast.operators.features import (
    trailing_sum_and_count,
    add_calendar_features,
    add_running_totals,
)
from curbcast.operators.zones import join_zone_details
from curbcast.runtime import (
    broadcast_if_small,
    collect_month_labels,
    create_local_dataframe,
    materialize,
    repartition_by_keys,
)


def build_gap_report(
    fact: DataFrame, lags: Sequence[int] = (HOURS_PER_DAY, HOURS_PER_WEEK)
) -> DataFrame:
    """Report the gaps in each series and how often a lag of N rows differs from a lag of N hours."""
    timestamped = fact.where(col("ts_hour").isNotNull()).withColumn(
        "clock", epoch_hours(col("ts_hour"))
    )
    lag_distances = {
        f"back{lag}": col("clock") - F.lag("clock", lag).over(series_window())
        for lag in (1, *lags)
    }
    lag_counts = []
    for lag in lags:
        distance = col(f"back{lag}")
        lag_counts += [
            count(distance).alias(f"lag{lag}_rows"),
            count_if(distance != lag).alias(f"lag{lag}_off"),
        ]
    return (
        timestamped.withColumns(lag_distances)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("active_hours"),
            count_if(col("back1") > 1).alias("gaps"),
            zeroifnull(F.max("back1") - 1).alias("longest_gap"),
            *lag_counts,
        )
    )


def compute_weekly_profile(fact: DataFrame) -> DataFrame:
    """Compute each zone's demand statistics for all 168 hours of the week, counting missing hours as zero."""
    # Gap filling and grouping share one shuffle by zone. Each median covers at most five values per month.
    return (
        add_calendar_features(fill_missing_hours(repartition_by_keys(fact, "zone_id")))
        .groupBy("zone_id", "dow", "hour")
        .agg(
            count("*").alias("hours"),
            count_if(col("pickups") > 0).alias("active_hours"),
            avg("pickups").alias("mean_pickups"),
            median("pickups").alias("median_pickups"),
            F.max("pickups").alias("max_pickups"),
        )
    )


def rank_top_zones(
    hourly_counts: DataFrame, zones: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each hour's ``top_n`` busiest zones and their share of its pickups, given counts per zone and hour.

    Hourly totals use a separate aggregation because a window sum would move all of an hour's zones to one
    task. With only the ranking in the window, Spark can limit each task to its top rows before the shuffle.
    """
    valid_counts = hourly_counts.where(
        col("zone_id").isNotNull() & col("ts_hour").isNotNull()
    )
    rank_window = Window.partitionBy("ts_hour").orderBy(desc("pickups"), "zone_id")
    top_zones = valid_counts.withColumn(
        "position", row_number().over(rank_window)
    ).where(col("position") <= top_n)
    hourly_totals = valid_counts.groupBy("ts_hour").agg(
        F.sum("pickups").alias("hour_pickups")
    )
    return (
        join_zone_details(
            top_zones.join(hourly_totals, "ts_hour"), zones, "zone_name", "borough"
        )
        .withColumn("share", col("pickups") / col("hour_pickups"))
        .select(
            "ts_hour", "position", "zone_id", "zone_name", "borough", "pickups", "share"
        )
    )


def roll_up_demand(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute monthly demand and the peak hour per zone, per borough and overall."""
    level = (
        when(grouping("borough") == 1, "all")
        .when(grouping("zone_id") == 1, "borough")
        .otherwise("zone")
    )
    keys = ["month", "ts_hour", "borough", "zone_id"]
    hourly_rollup = (
        join_zone_details(fact, zones, "borough")
        .groupingSets([keys, keys[:3], keys[:2]], *keys)
        .agg(level.alias("level"), F.sum("pickups").alias("pickups"))
    )
    ts_hour = col("ts_hour")
    timestamped_pickups = when(ts_hour.isNotNull(), col("pickups"))
    peak_sort_key = struct(timestamped_pickups, -epoch_hours(ts_hour))
    return hourly_rollup.groupBy("month", "level", "borough", "zone_id").agg(
        F.sum("pickups").alias("pickups"),
        sum_if(weekend_flag(ts_hour) == 1, "pickups").alias("weekend_pickups"),
        max_by(ts_hour, peak_sort_key).alias("peak_hour"),
        F.max(timestamped_pickups).alias("peak_pickups"),
    )


def detect_spikes(
    fact: DataFrame,
    factor: int = 3,
    trailing_rows: int = HOURS_PER_WEEK,
    min_history: int = HOURS_PER_DAY,
) -> DataFrame:
    """Find periods of consecutive hours in which a zone's pickups exceed ``factor`` times its trailing mean."""
    window = series_window()
    trailing_sum, trailing_count = trailing_sum_and_count(trailing_rows, window)
    # Use integer arithmetic so that a count exactly at the threshold is not flagged as a spike.
    is_spike = (col("earlier_rows") >= min_history) & (
        col("pickups") * trailing_count > factor * trailing_sum
    )
    spikes = (
        add_running_totals(fact, window)
        .withColumn("is_spike", is_spike)
        .where("is_spike")
    )
    return (
        spikes.withColumn(
            "episode", epoch_hours(col("ts_hour")) - row_number().over(window)
        )
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            F.min("ts_hour").alias("start_hour"),
            F.max("ts_hour").alias("end_hour"),
            count("*").alias("hours"),
            F.sum("pickups").alias("pickups"),
            F.max("pickups").alias("peak_pickups"),
        )
        .drop("episode")
    )


def detect_outages(fact: DataFrame, min_expected: int = 10) -> DataFrame:
    """Find gaps between two active hours in which a zone was expected to have at least ``min_expected`` trips.

    An hour's expected count is the zone's monthly mean for that hour of the day, so quiet nights are not flagged.
    With ten trips expected, the probability of observing none by chance is about 1 in 22,000.

    Empty hours are never materialized as rows. Each series is reduced to its active hours (at most 744) and
    cumulative totals by hour of day. A gap's expected count comes from the difference between the totals at its ends.
    """
    ts_hour = col("ts_hour")
    hour_index = col("place")
    gap_start = col("start")
    next_active = col("resumed")
    cumulative_totals = (
        sum_if(col("hour") < hour, "pickups") for hour in range(HOURS_PER_DAY + 1)
    )
    series = (
        filter_valid_hours(fact)
        .where(col("pickups") > 0)
        .withColumns({"place": hour_of_month(ts_hour), "hour": F.hour(ts_hour)})
        .groupBy(*SERIES_KEY)
        .agg(
            F.min(ts_hour).alias("ts_hour"),
            sort_array(collect_list(hour_index)).alias("places"),
            array(*cumulative_totals).alias("day_totals"),
        )
    )

    def get_total_before(hour: Column) -> Column:
        full_days_total = floor(hour / HOURS_PER_DAY) * get("day_totals", HOURS_PER_DAY)
        return full_days_total + get("day_totals", hour % HOURS_PER_DAY)

    days_in_month = hours_in_month(ts_hour) / HOURS_PER_DAY
    return (
        series.select("*", posexplode("places").alias("number", "place"))
        .withColumns(
            {"start": hour_index + 1, "resumed": get("places", col("number") + 1)}
        )
        .where(next_active > gap_start)
        .select(
            *SERIES_KEY,
            add_hours(ts_hour, gap_start - hour_of_month(ts_hour)).alias("start_hour"),
            add_hours(ts_hour, next_active - 1 - hour_of_month(ts_hour)).alias(
                "end_hour"
            ),
            (next_active - gap_start).cast("long").alias("hours"),
            (
                (get_total_before(next_active) - get_total_before(gap_start))
                / days_in_month
            ).alias("expected_pickups"),
        )
        .where(col("expected_pickups") >= min_expected)
    )


def compute_daily_profiles(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``pickups`` with a non-null zone and time per key, with their hour-of-day shares in ``profile``.

    Takes pickup events rather than a fact table, because aggregating directly into 24 buckets shuffles far less data.
    """
    hourly_counts = (
        events.where(col("zone_id").isNotNull() & col("pickup_ts").isNotNull())
        .groupBy(*keys, F.hour("pickup_ts").alias("hour"))
        .agg(count("*").alias("pickups"))
    )
    per_key = hourly_counts.groupBy(*keys).agg(
        F.sum("pickups").alias("pickups"),
        map_from_entries(collect_list(struct("hour", "pickups"))).alias("by_hour"),
    )

    def compute_share(hour: Column) -> Column:
        return coalesce(try_element_at("by_hour", hour), lit(0)) / col("pickups")

    profile = transform(sequence(lit(0), lit(HOURS_PER_DAY - 1)), compute_share)
    return per_key.select(*keys, "pickups", profile.alias("profile"))


def compute_monthly_drift(events: DataFrame) -> DataFrame:
    """Compare each zone's volume and daily profile with the previous loaded month, given pickup events."""
    profiles = materialize(compute_daily_profiles(events, SERIES_KEY))
    months = collect_month_labels(profiles)
    month_pairs = create_local_dataframe(
        events.sparkSession,
        zip(months, months[1:]),
        "previous_month string, month string",
    )
    month_pairs = broadcast_if_small(month_pairs)
    prev_profiles = profiles.withColumnsRenamed(
        {name: f"previous_{name}" for name in ("month", "pickups", "profile")}
    )
    overlap = array_sum(
        zip_with(
            "profile",
            "previous_profile",
            lambda share, prev_share: least(share, prev_share),
        )
    )
    return (
        profiles.join(month_pairs, "month")
        .join(
            prev_profiles.join(month_pairs, "previous_month"),
            [*SERIES_KEY, "previous_month"],
            "full",
        )
        .fillna(0, ["pickups", "previous_pickups"])
        .select(
            *SERIES_KEY,
            "previous_month",
            "pickups",
            "previous_pickups",
            try_divide("pickups", "previous_pickups").alias("volume_ratio"),
            overlap.alias("rhythm_overlap"),
        )
    )
