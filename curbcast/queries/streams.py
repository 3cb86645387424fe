"""Streaming queries, each run until all available input in the data directory is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from curbcast.operators.layouts import to_pickup_events
from curbcast.plans.etl import build_fact
from curbcast.runtime import new_scratch_folder
from curbcast.sources import schemas
from curbcast.sources.dataset import open_raw_tables, create_scratch_lake, table_path
from curbcast.streaming.job import read_file_stream
from curbcast.streaming.live import LiveForecastStream
from curbcast.streaming.predictions import (
    ComparisonStream,
    ForecastErrorStream,
    read_prediction_stream,
)
from curbcast.streaming.scoring import ScoringStream
from curbcast.streaming.trips import (
    DemandStream,
    IngestStream,
    LateReportStream,
    NextHourFeatureStream,
)


def _read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, "trips"), schemas.TRIPS)


def _new_stream_folder(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "stream")


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into the silver layer and summarize it by month and zone."""
    silver = IngestStream(
        _read_trip_stream(spark, data_dir), _new_stream_folder(spark)
    ).drain()
    return (
        to_pickup_events(silver)
        .groupBy("month", "zone_id")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("pickup_ts")).alias("untimed_rows"),
            F.min("pickup_ts").alias("first_pickup"),
            F.max("pickup_ts").alias("last_pickup"),
        )
    )


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trip stream into the hourly fact table."""
    return DemandStream(
        _read_trip_stream(spark, data_dir), _new_stream_folder(spark)
    ).drain()


def stream_late_trip_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving trip reports into the fact table and return the updated or inserted rows."""
    trips = open_raw_tables(spark, data_dir, "trips")
    lake = create_scratch_lake(spark)
    build_fact(trips, lake)
    late_reports = read_file_stream(
        spark, table_path(data_dir, "late_trips"), schemas.LATE_TRIPS
    )
    return LateReportStream(
        late_reports, _new_stream_folder(spark), trips, lake
    ).drain()


def stream_next_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's next-hour lag and rolling mean features from the trip stream."""
    return NextHourFeatureStream(
        _read_trip_stream(spark, data_dir), _new_stream_folder(spark)
    ).drain()


def stream_linear_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model on the first month and score the later months as a stream."""
    trips = open_raw_tables(spark, data_dir, "trips")
    first_month = trips.months()[:1]
    later_trips = _read_trip_stream(spark, data_dir).where(
        ~col("month").isin(first_month)
    )
    return ScoringStream(
        later_trips, _new_stream_folder(spark), history=trips.read(first_month)
    ).drain()


def stream_live_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-hour forecasts emitted per zone as each hourly window of the trip stream closes."""
    return LiveForecastStream(
        _read_trip_stream(spark, data_dir), _new_stream_folder(spark)
    ).drain()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for each run from the prediction stream."""
    return ForecastErrorStream(
        read_prediction_stream(spark, data_dir), _new_stream_folder(spark)
    ).drain()


def stream_forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest random forest and linear forecasts from the prediction stream."""
    return ComparisonStream(
        read_prediction_stream(spark, data_dir), _new_stream_folder(spark)
    ).drain()
