"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from curbcast.errors import InvalidSettingError
from curbcast.operators.demand import with_pickup_hour
from curbcast.operators.features import add_calendar_features
from curbcast.operators.relational import union_all

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000
# 2 ** 14 hashes: exact below that many distinct values, with a standard error of 0.8% above.
_DISTINCT_SKETCH_BITS = 14
# Enough counters to keep the error in a zone's count below 0.1% of the month's trips.
_MAX_TRACKED_ZONES = 4_096
_MIN_SUPPORTED_SHARE = 0.001

DEMAND_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_demand_quantiles(fact: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of zone-hour pickups, by weekend flag and hour of day."""
    quantiles = percentile_approx(
        "pickups", list(DEMAND_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        add_calendar_features(fact.where(col("ts_hour").isNotNull()))
        .groupBy("is_weekend", "hour")
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DEMAND_QUANTILES)
            ),
            F.max("pickups").alias("max_pickups"),
        )
    )


def estimate_panel_size(events: DataFrame) -> DataFrame:
    """Estimate distinct zone and zone-hour counts per month. The row with a null month covers all months.

    Theta sketches depend only on the set of values, so duplicates and row order do not affect the estimates.
    """
    zone_id = col("zone_id")
    ts_hour = col("ts_hour")
    key_hashes = {
        "zone_count": when(zone_id.isNotNull(), xxhash64(zone_id)),
        "zone_hours": when(
            zone_id.isNotNull() & ts_hour.isNotNull(), xxhash64(zone_id, ts_hour)
        ),
    }
    bits = _DISTINCT_SKETCH_BITS
    sketches = (
        theta_sketch_agg(key_hash, bits).alias(name)
        for name, key_hash in key_hashes.items()
    )
    monthly = (
        with_pickup_hour(events)
        .groupBy("month")
        .agg(count("*").alias("trip_rows"), *sketches)
    )
    merged_sketches = (theta_union_agg(name, bits).alias(name) for name in key_hashes)
    overall = monthly.agg(
        zeroifnull(F.sum("trip_rows")).alias("trip_rows"), *merged_sketches
    )
    return union_all([monthly, overall]).withColumns(
        {name: theta_sketch_estimate(name) for name in key_hashes}
    )


def find_heavy_hitter_zones(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find zones with at least ``min_share`` of a month's trips. Zones just below the threshold may be included.

    The sketch never undercounts, so it cannot miss a zone with a share above 0.1%. A lower ``min_share`` is rejected.
    """
    if min_share < _MIN_SUPPORTED_SHARE:
        raise InvalidSettingError(
            f"the sketch could miss zones below a share of {_MIN_SUPPORTED_SHARE}; count those exactly"
        )
    top_zones = expr(
        f"approx_top_k(zone_id, {_MAX_TRACKED_ZONES}, {_MAX_TRACKED_ZONES})"
    )
    return (
        events.where(col("zone_id").isNotNull())
        .groupBy("month")
        .agg(count("*").alias("month_trips"), top_zones.alias("frequent"))
        .select("month", inline("frequent").alias("zone_id", "pickups"), "month_trips")
        .where(col("pickups") / col("month_trips") >= min_share)
    )
