"""Join rows to the zone lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_zone_details(
    df: DataFrame, zones: DataFrame, *lookup_columns: str
) -> DataFrame:
    """Left join lookup columns on ``zone_id``. They are null for zones missing from the lookup.

    The lookup grows with the data, so Spark decides whether to broadcast it based on its size. Call this on
    data aggregated hourly or coarser, which is not skewed by zone.
    """
    return df.join(
        zones.select(col("location_id").alias("zone_id"), *lookup_columns),
        "zone_id",
        "left",
    )
