"""Validate and deduplicate trips so that bad records do not distort hourly demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from curbcast.functions.months import in_labelled_month
from curbcast.operators.layouts import to_pickup_events, pickup_time_and_zone
from curbcast.runtime import SMALL_TABLE_MAX_ROWS, collect_if_small

CLEAN = "clean"
DUPLICATE = "repeat"

_COPIES_PER_CHUNK = 10_000
_TRIPS_PER_SALT = 100_000


def count_trips_per_zone(trips: DataFrame) -> DataFrame:
    """Return the ``row_count`` per month and zone, reading only two columns."""
    return (
        to_pickup_events(trips)
        .groupBy("month", "zone_id")
        .agg(count("*").alias("row_count"))
    )


def validate_trips(
    trips: DataFrame,
    zones: DataFrame,
    zone_counts: DataFrame | None = None,
    max_broadcast: int = SMALL_TABLE_MAX_ROWS,
) -> DataFrame:
    """Return each distinct trip with its first applicable ``verdict`` and its number of ``copies``.

    A clean trip has one copy; any duplicates are counted in a second row. If the output of
    ``count_trips_per_zone`` is available, pass it as ``zone_counts`` to avoid an extra scan of the trips.
    """
    pickup_time, zone = pickup_time_and_zone(trips)
    first_failed_check = (
        when(pickup_time.isNull(), "no_time")
        .when(zone.isNull(), "no_zone")
        .when(col("unlisted_zone").isNotNull(), "unknown_zone")
        .when(~in_labelled_month(col("month"), pickup_time), "outside_month")
    )
    deduplicated = trips.groupBy(*trips.columns).agg(count("*").alias("copies"))
    zone_counts = count_trips_per_zone(trips) if zone_counts is None else zone_counts
    flagged = _flag_unmatched_zones(deduplicated, zones, zone_counts, max_broadcast)

    def build_result(verdict: Column | str, copies: Column | int) -> Column:
        return struct(
            lit(verdict).alias("verdict"), lit(copies).cast("long").alias("copies")
        )

    failure_reason = col("fault")
    copies = col("copies")
    valid_results = array(build_result(CLEAN, 1), build_result(DUPLICATE, copies - 1))
    results = when(failure_reason.isNull(), valid_results).otherwise(
        array(build_result(failure_reason, copies))
    )
    return (
        flagged.withColumn("fault", first_failed_check)
        .select(*trips.columns, inline(results))
        .where(copies > 0)
    )


def _flag_unmatched_zones(
    trips: DataFrame, zones: DataFrame, zone_counts: DataFrame, max_broadcast: int
) -> DataFrame:
    """Add ``unlisted_zone``: the trip's zone if it is missing from the lookup table, otherwise null.

    The lookup grows with the data, so trips are joined to the unmatched zones, which are usually few enough to
    broadcast. Otherwise the join is salted with a hash of the whole row to avoid skew, and each unmatched zone is
    replicated once per salt value used by its trips.
    """
    _, zone = pickup_time_and_zone(trips)
    observed_zones = (
        zone_counts.select(col("zone_id").alias("unlisted_zone")).dropna().distinct()
    )
    unmatched_zones = collect_if_small(
        observed_zones.join(
            zones, col("unlisted_zone") == zones["location_id"], "anti"
        ),
        max_broadcast,
    )
    if unmatched_zones.isLocal():
        return trips.join(
            broadcast(unmatched_zones), zone == col("unlisted_zone"), "left"
        )

    max_zone_trips = (
        zone_counts.groupBy("zone_id")
        .agg(F.sum("row_count").alias("trips"))
        .agg(F.max("trips"))
        .head()[0]
    )
    num_salts = max(
        max_zone_trips // _TRIPS_PER_SALT,
        trips.sparkSession.sparkContext.defaultParallelism,
    )
    salt = pmod(xxhash64(*trips.columns), lit(num_salts))
    salted_keys = trips.select(
        zone.alias("unlisted_zone"), salt.alias("salt")
    ).distinct()
    unmatched_keys = salted_keys.join(unmatched_zones, "unlisted_zone", "semi")
    return trips.join(
        unmatched_keys, (zone == col("unlisted_zone")) & (salt == col("salt")), "left"
    )


def get_clean_trips(validated_trips: DataFrame) -> DataFrame:
    """Return the deduplicated trips that passed validation."""
    return validated_trips.where(col("verdict") == CLEAN).drop("copies", "verdict")


def get_quarantined_trips(
    validated_trips: DataFrame, chunk_size: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Return the rejected rows with their ``verdict``: all copies of invalid trips and the duplicates of clean ones.

    Copies are exploded back into rows without a shuffle. Only rows with more than ``chunk_size`` copies are first
    split into chunks and repartitioned, to avoid skew.
    """
    rejected = validated_trips.where(col("verdict") != CLEAN)
    copies = col("copies")
    skewed_rows = rejected.where(copies > chunk_size)
    chunks = skewed_rows.withColumn(
        "restored", explode(sequence(lit(0), copies - 1, lit(chunk_size)))
    )
    chunks = chunks.withColumn(
        "copies", least(copies - col("restored"), lit(chunk_size))
    )
    bounded_rows = rejected.where(copies <= chunk_size).unionByName(
        chunks.repartition(*chunks.columns).drop("restored")
    )
    return bounded_rows.withColumn("copies", explode(sequence(lit(1), copies))).drop(
        "copies"
    )


def count_by_verdict(validation_results: DataFrame) -> DataFrame:
    """Rows and distinct zones per month and verdict, from rows of ``month, zone_id, verdict, copies``."""
    return validation_results.groupBy("month", "verdict").agg(
        F.sum("copies").alias("row_count"),
        count_distinct("zone_id").alias("zone_count"),
    )
