"""Derived input tables shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.demand import repartition_by_series, build_hourly_fact
from curbcast.operators.features import build_feature_table
from curbcast.operators.forecasts import get_current_forecasts
from curbcast.operators.late import deduplicate_reports
from curbcast.operators.layouts import to_pickup_events
from curbcast.operators.relational import union_all
from curbcast.operators.splits import Split, split_features
from curbcast.sources.dataset import open_raw_tables, read_table
from curbcast.sources.monthly import DerivedMonthlyData, LabelledTables
from curbcast.sources.results import ResultStore

TRIP_TABLES = ("trips", "trips_text", "late_trips")


def read_all_trips(spark: SparkSession, data_dir: str) -> LabelledTables:
    """Read the published trips in both schemas, plus the deduplicated late reports."""
    tables = {name: read_table(spark, data_dir, name) for name in TRIP_TABLES}
    return LabelledTables(
        tables | {"late_trips": deduplicate_reports(tables["late_trips"])}
    )


def read_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the month, timestamp and zone of each pickup in ``trips``."""
    return to_pickup_events(read_table(spark, data_dir, "trips"))


def build_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``trips`` into hourly pickup counts per month and zone."""
    return build_hourly_fact(read_table(spark, data_dir, "trips"))


def build_trip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the output of ``build_trip_fact`` by series key for per-series operations."""
    return repartition_by_series(build_trip_fact(spark, data_dir))


def build_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from ``trips``."""
    return build_feature_table(build_trip_series(spark, data_dir))


def build_trip_split(spark: SparkSession, data_dir: str) -> Split:
    """Build the train/test split of the ``trips`` model inputs, using the default train fraction."""
    return split_features(build_trip_features(spark, data_dir))


def monthly_fact_source(spark: SparkSession, data_dir: str) -> DerivedMonthlyData:
    """Return a monthly source equivalent to ``build_trip_series``, for jobs that expect a layer."""
    return DerivedMonthlyData(
        open_raw_tables(spark, data_dir, "trips"),
        lambda trips: repartition_by_series(build_hourly_fact(trips)),
    )


def monthly_feature_source(spark: SparkSession, data_dir: str) -> DerivedMonthlyData:
    """Return a monthly source equivalent to ``build_trip_features``, for jobs that expect a layer."""
    return DerivedMonthlyData(
        monthly_fact_source(spark, data_dir),
        lambda facts: build_feature_table(union_all(facts)),
    )


def read_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current random forest and linear forecasts from the result store in ``data_dir``."""
    return get_current_forecasts(ResultStore(spark, data_dir).predictions())


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of zone names and boroughs."""
    return read_table(spark, data_dir, "taxi_zones")
