"""DuckDB reference SQL for the loading queries."""

from curbcast.queries.inputs_sql import TEXT_TIME

RAW_COLUMN_PROFILE = """
WITH cells AS (
    SELECT 'trips' AS source, * FROM (
        UNPIVOT (SELECT month, (typeof(COLUMNS(* EXCLUDE month)), COLUMNS(* EXCLUDE month) IS NULL) FROM trips)
        ON COLUMNS(* EXCLUDE month))
    UNION ALL
    SELECT 'trips_text', * FROM (
        UNPIVOT (SELECT month, (typeof(COLUMNS(* EXCLUDE month)), COLUMNS(* EXCLUDE month) IS NULL) FROM trips_text)
        ON COLUMNS(* EXCLUDE month))
    UNION ALL
    SELECT 'late_trips', * FROM (
        UNPIVOT (SELECT month, (typeof(COLUMNS(* EXCLUDE month)), COLUMNS(* EXCLUDE month) IS NULL) FROM late_trips)
        ON COLUMNS(* EXCLUDE month)))
SELECT source, month, name AS column_name,
       CASE WHEN name IN ('tpep_pickup_datetime', 'pickup_datetime', 'pickup_datetime_ts') THEN 'time'
            WHEN name = if(source = 'late_trips', 'pickup_zone_id', 'pu_location_id') THEN 'zone'
            ELSE 'other' END AS role,
       CASE value[1] WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'timestamp'
            ELSE 'integer' END AS kind,
       count(*) AS row_count, count(*) FILTER (value[2]) AS null_count
FROM cells GROUP BY ALL
"""

HARMONISE_TRIP_LAYOUTS = f"""
SELECT * EXCLUDE (missing),
       CASE WHEN missing THEN 'missing' WHEN pickup_ts IS NULL THEN 'malformed' ELSE 'ok' END AS time_status
FROM (
    SELECT 'trips' AS source, month, tpep_pickup_datetime AS pickup_ts, pu_location_id AS zone_id,
           tpep_pickup_datetime IS NULL AS missing
    FROM trips
    UNION ALL
    SELECT 'trips_text', month, {TEXT_TIME}, pu_location_id, pickup_datetime IS NULL FROM trips_text
    UNION ALL
    SELECT 'late_trips', month, pickup_datetime_ts, pickup_zone_id, pickup_datetime_ts IS NULL FROM late_trips)
"""

INGEST_TRIPS = "SELECT * FROM trips"

LOAD_MISSING_MONTHS = r"""
WITH trimmed AS (
    SELECT request_id, regexp_replace(month_arg, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS typed FROM month_requests),
requests AS (SELECT request_id, if(contains(typed, '_'), typed, replace(typed, '-', '_')) AS month FROM trimmed),
sources AS (
    SELECT month, count(*) AS source_rows
    FROM (SELECT month FROM trips UNION ALL SELECT month FROM trips_text) GROUP BY month)
SELECT request_id, month,
       CASE WHEN source_rows IS NULL THEN 'missing'
            WHEN request_id = min(request_id) OVER (PARTITION BY month) THEN 'loaded'
            ELSE 'skipped' END AS status,
       coalesce(source_rows, 0) AS silver_rows
FROM requests LEFT JOIN sources USING (month)
"""

RECONCILE_RAW_SILVER = """
SELECT month, count(*) AS raw_count, count(*) FILTER (loaded) AS silver_count, bool_and(loaded) AS same
FROM (
    SELECT month, true AS loaded FROM trips
    UNION ALL SELECT month, true FROM trips_text
    UNION ALL SELECT any_value(month), false FROM late_trips GROUP BY report_id)
GROUP BY month
"""

CLEAN_TRIPS_WITH_QUARANTINE = """
SELECT month, verdict, count(*) AS row_count, count(DISTINCT pu_location_id) AS zone_count
FROM (
    SELECT month, pu_location_id,
           CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_time'
                WHEN pu_location_id IS NULL THEN 'no_zone'
                WHEN pu_location_id NOT IN (SELECT location_id FROM taxi_zones) THEN 'unknown_zone'
                WHEN strftime(tpep_pickup_datetime, '%Y_%m') <> month THEN 'outside_month'
                WHEN row_number() OVER (PARTITION BY trip) > 1 THEN 'repeat'
                ELSE 'clean' END AS verdict
    FROM trips AS trip)
GROUP BY ALL
"""
