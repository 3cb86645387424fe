"""Exact and approximate (sketch-based) demand analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.clusters import cluster_zones
from curbcast.operators import patterns, sketches
from curbcast.operators.demand import count_hourly
from curbcast.queries.inputs import (
    read_trip_events,
    build_trip_fact,
    build_trip_series,
    read_zone_lookup,
)


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each zone's series and how often its 24- and 168-row lags are misaligned with clock time."""
    return patterns.build_gap_report(build_trip_series(spark, data_dir))


def zone_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's demand profile by hour of week, treating missing hours as zero."""
    return patterns.compute_weekly_profile(build_trip_fact(spark, data_dir))


def busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five zones by pickups for each hour, with their share of the hourly total."""
    hourly_counts = count_hourly(read_trip_events(spark, data_dir), keys=["zone_id"])
    return patterns.rank_top_zones(hourly_counts, read_zone_lookup(spark, data_dir))


def borough_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly demand, weekend demand and peak hour by zone, by borough and overall."""
    return patterns.roll_up_demand(
        build_trip_fact(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive hours in which a zone's demand exceeds three times its trailing weekly mean."""
    return patterns.detect_spikes(build_trip_series(spark, data_dir))


def demand_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a zone reported no trips despite high expected demand, such as closures or meter outages."""
    return patterns.detect_outages(build_trip_series(spark, data_dir))


def monthly_demand_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each zone's volume and hour-of-day profile, as a signal for retraining."""
    return patterns.compute_monthly_drift(read_trip_events(spark, data_dir))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into four groups by their daily demand profiles."""
    return cluster_zones(read_trip_events(spark, data_dir))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of zone-level pickups by hour of day, separately for weekdays and weekends."""
    return sketches.estimate_demand_quantiles(build_trip_fact(spark, data_dir))


def approx_panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct zone and zone-hour counts per month, for sizing the feature and training jobs."""
    return sketches.estimate_panel_size(read_trip_events(spark, data_dir))


def approx_heavy_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter zones that account for roughly 1% or more of a month's trips."""
    return sketches.find_heavy_hitter_zones(read_trip_events(spark, data_dir))
