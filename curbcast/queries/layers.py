"""Queries that build the hourly layers and update them with late-arriving trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.demand import FACT_COLUMNS
from curbcast.operators.features import HISTORY_FEATURES
from curbcast.operators.late import (
    compute_daily_completeness,
    merge_outcome,
    ensure_late_columns,
)
from curbcast.plans import etl, late_trips
from curbcast.queries.inputs import read_all_trips
from curbcast.sources.dataset import open_raw_tables, read_table, create_scratch_lake


def build_hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact layer: pickup counts per month, zone and hour."""
    lake = create_scratch_lake(spark)
    return lake.fact.read(
        etl.build_fact(open_raw_tables(spark, data_dir, "trips"), lake)
    )


def build_fact_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single fact layer from trip tables whose time and zone columns differ in name and type."""
    lake = create_scratch_lake(spark)
    return lake.fact.read(etl.build_fact(read_all_trips(spark, data_dir), lake))


def build_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold layer: the fact table with hour of day, day of week and a weekend flag."""
    lake = create_scratch_lake(spark)
    etl.build_fact(open_raw_tables(spark, data_dir, "trips"), lake)
    return lake.gold.read(etl.build_gold(lake))


def build_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold_lag layer: the fact table with calendar, lag and rolling-mean features."""
    lake = create_scratch_lake(spark)
    etl.build_fact(open_raw_tables(spark, data_dir, "trips"), lake)
    return lake.gold_lag.read(etl.build_gold_lag(lake))


def monthly_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL for all published months and return monthly counts for each of the four layers."""
    lake = create_scratch_lake(spark)
    return etl.summarise_layer_counts(
        lake, etl.run_etl(open_raw_tables(spark, data_dir, "trips", "trips_text"), lake)
    )


def rebuild_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the months with late trips and return each month's fact table counts before and after."""
    trips = open_raw_tables(spark, data_dir, "trips")
    lake = create_scratch_lake(spark)
    etl.build_fact(trips, lake)
    return late_trips.rebuild_fact(
        trips, lake, read_table(spark, data_dir, "late_trips")
    )


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late reports into the fact table and return it with each row's merge outcome."""
    trips = open_raw_tables(spark, data_dir, "trips")
    lake = create_scratch_lake(spark)
    etl.build_fact(trips, lake)
    late_trips.merge_into_fact(trips, lake, read_table(spark, data_dir, "late_trips"))
    return ensure_late_columns(lake.fact.read()).select(
        *FACT_COLUMNS, "late_pickups", merge_outcome().alias("change")
    )


def refresh_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored features with late trips and return the inserted or updated rows."""
    trips = open_raw_tables(spark, data_dir, "trips")
    lake = create_scratch_lake(spark)
    etl.build_fact(trips, lake)
    etl.build_gold_lag(lake)
    changes = late_trips.refresh_features(
        trips, lake, read_table(spark, data_dir, "late_trips")
    )
    return changes.select(*FACT_COLUMNS, *HISTORY_FEATURES, "change")


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's completeness as of each day late reports arrived, to help decide when to rebuild."""
    return compute_daily_completeness(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "late_trips")
    )
