"""Explicit schemas for streams and the result store. Only raw batch files rely on schema inference."""

TRIPS = """
    month string, vendor_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count int, trip_distance double, store_and_fwd_flag string, pu_location_id bigint,
    do_location_id bigint, payment_type int, fare_amount double, tip_amount double, total_amount double
"""

LATE_TRIPS = """
    report_id bigint, month string, received_at timestamp_ntz, pickup_datetime_ts timestamp_ntz,
    pickup_zone_id bigint, trip_distance double, fare_amount double
"""

METRICS = """
    run_id string, run_ts timestamp_ntz, month string, split_q double, rmse double, model string,
    used_rolling boolean
"""


def predictions(key_type: str = "bigint") -> str:
    """Return the predictions schema. ``month`` is last, like any partition column, so streams can start on an empty table."""
    return f"""
        zone_id {key_type}, ts_hour timestamp_ntz, y double, y_hat double, split_q double, model string,
        run_id string, run_ts timestamp_ntz, month string
    """
