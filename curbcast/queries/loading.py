"""Queries that profile raw trips, ingest them into the silver layer and validate the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.layouts import profile_columns, normalise_schema
from curbcast.operators.relational import union_all
from curbcast.plans import etl
from curbcast.plans.cleaning import ingest_clean
from curbcast.queries.inputs import TRIP_TABLES, read_all_trips, read_zone_lookup
from curbcast.sources.dataset import open_raw_tables, read_table, create_scratch_lake


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns per month, reporting each one's role (time, zone or other) and null count."""
    tables = {name: read_table(spark, data_dir, name) for name in TRIP_TABLES}
    for name, table in tables.items():
        etl.show_preview(name, table)
    return union_all(profile_columns(table, name) for name, table in tables.items())


def harmonise_trip_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise all raw trip tables to a common schema and flag unparseable timestamps."""
    return union_all(
        normalise_schema(read_table(spark, data_dir, name), name)
        for name in TRIP_TABLES
    )


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every month of trips into silver, preserving all rows and columns, and return the layer."""
    lake = create_scratch_lake(spark)
    return lake.silver.read(etl.ingest(open_raw_tables(spark, data_dir, "trips"), lake))


def load_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process month load requests and return the status of each: loaded, skipped or missing."""
    raw = open_raw_tables(spark, data_dir, "trips", "trips_text")
    return etl.process_load_requests(
        raw, create_scratch_lake(spark), read_table(spark, data_dir, "month_requests")
    )


def reconcile_raw_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly raw and silver row counts when late trips have arrived since the silver load."""
    lake = create_scratch_lake(spark)
    etl.ingest(
        open_raw_tables(spark, data_dir, "trips", "trips_text"), lake, preview=False
    )
    return etl.reconcile(read_all_trips(spark, data_dir), lake)


def clean_trips_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trips into silver and return monthly counts of clean rows and of quarantined rows by reason."""
    raw = open_raw_tables(spark, data_dir, "trips")
    return ingest_clean(
        raw, read_zone_lookup(spark, data_dir), create_scratch_lake(spark)
    )
