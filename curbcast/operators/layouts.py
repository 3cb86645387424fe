"""Resolve the pickup time and zone columns in trip files, whose column names and types vary by year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from curbcast.errors import MissingColumnError
from curbcast.functions.clock import parse_time
from curbcast.operators.relational import union_all

# Accepted column names for the pickup time and pickup zone, in priority order.
TIME_COLUMNS = ("tpep_pickup_datetime", "pickup_datetime", "pickup_datetime_ts")
ZONE_COLUMNS = ("PULocationID", "pu_location_id", "PUlocationID", "pickup_zone_id")

# Struct column added when layouts are unioned. Holds the time and zone resolved from each row's source layout.
RESOLVED_PICKUP = "resolved_pickup"

_TYPE_CATEGORIES = {
    "integer": IntegralType,
    "float": FractionalType,
    "text": StringType,
    "timestamp": (TimestampNTZType, TimestampType),
}


def _find_first_column(trips: DataFrame, candidates: Sequence[str]) -> str | None:
    return next((name for name in candidates if name in trips.columns), None)


def match_key_columns(columns: Sequence[str]) -> dict[str, Sequence[str]]:
    """Map the preferred pickup time and zone columns in ``columns`` to all accepted names for their roles."""
    matches = {
        candidates: [name for name in candidates if name in columns]
        for candidates in (TIME_COLUMNS, ZONE_COLUMNS)
    }
    return {found[0]: candidates for candidates, found in matches.items() if found}


def resolve_pickup_columns(
    trips: DataFrame, zone_columns: Sequence[str] = ZONE_COLUMNS
) -> tuple[str, str]:
    """Return the names of a layout's time and zone columns, matched case-sensitively.

    Each column is chosen once for the whole layout; nulls are never filled from a lower-priority column.
    """
    time_column = _find_first_column(trips, TIME_COLUMNS)
    zone_column = _find_first_column(trips, zone_columns)
    if time_column and zone_column:
        return time_column, zone_column
    raise MissingColumnError(
        f"trips need a pickup time (one of {', '.join(TIME_COLUMNS)}) and a pickup zone "
        f"(one of {', '.join(zone_columns)}); these have {', '.join(trips.columns)}"
    )


def parse_local_timestamp(df: DataFrame, column_name: str) -> Column:
    """Convert a time column of any type to a local (wall-clock) timestamp. Unparseable strings become null."""
    if isinstance(df.schema[column_name].dataType, StringType):
        return parse_time(col(column_name))
    return col(column_name).cast("timestamp_ntz")


def pickup_time_and_zone(
    trips: DataFrame, zone_columns: Sequence[str] = ZONE_COLUMNS
) -> tuple[Column, Column]:
    """Return the ``pickup_ts`` and ``zone_id`` expressions for trips in any supported layout."""
    time_column, zone_column = resolve_pickup_columns(trips, zone_columns)
    pickup_ts = parse_local_timestamp(trips, time_column)
    zone_id = col(zone_column)
    if RESOLVED_PICKUP in trips.columns:
        resolved = col(RESOLVED_PICKUP)
        pickup_ts = resolved["pickup_ts"]
        zone_id = resolved["zone_id"] if zone_columns == ZONE_COLUMNS else zone_id
    return pickup_ts.alias("pickup_ts"), zone_id.alias("zone_id")


def to_pickup_events(
    trips: DataFrame,
    keep: Sequence[str] = (),
    zone_columns: Sequence[str] = ZONE_COLUMNS,
) -> DataFrame:
    """Project trips to ``month, pickup_ts, zone_id`` plus the ``keep`` columns. Supports streaming DataFrames."""
    return trips.select("month", *pickup_time_and_zone(trips, zone_columns), *keep)


def union_layouts(trip_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union trips with different layouts, preserving all columns and each row's resolved pickup time and zone."""
    if len(trip_dfs) == 1:
        return trip_dfs[0]
    return union_all(
        trips.withColumn(RESOLVED_PICKUP, struct(*pickup_time_and_zone(trips)))
        for trips in trip_dfs
    )


def normalise_schema(trips: DataFrame, source: str) -> DataFrame:
    """Convert all trips to the common schema, adding a ``time_status`` of ok, missing or malformed."""
    time_column, _ = resolve_pickup_columns(trips)
    status = (
        when(col(time_column).isNull(), "missing")
        .when(col("pickup_ts").isNull(), "malformed")
        .otherwise("ok")
    )
    return to_pickup_events(trips, keep=[time_column]).select(
        lit(source).alias("source"),
        "month",
        "pickup_ts",
        "zone_id",
        status.alias("time_status"),
    )


def profile_columns(trips: DataFrame, source: str) -> DataFrame:
    """Profile each column's role, type category and null count per month in a single scan."""
    roles = {
        _find_first_column(trips, TIME_COLUMNS): "time",
        _find_first_column(trips, ZONE_COLUMNS): "zone",
    }

    def profile_field(field: StructField) -> Column:
        categories = (
            category
            for category, types in _TYPE_CATEGORIES.items()
            if isinstance(field.dataType, types)
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(roles.get(field.name, "other")).alias("role"),
            lit(next(categories, field.dataType.typeName())).alias("kind"),
            count("*").alias("row_count"),
            count_if(isnull(f"`{field.name}`")).alias("null_count"),
        )

    column_profiles = array(
        *(profile_field(field) for field in trips.schema if field.name != "month")
    )
    by_month = trips.groupBy("month").agg(column_profiles.alias("columns"))
    return by_month.select(lit(source).alias("source"), "month", inline("columns"))
