"""DuckDB reference SQL for the exact demand queries."""

from curbcast.queries.inputs_sql import DENSE_SERIES_CTE, FACT_CTE, TYPED_PICKUPS

SERIES_GAP_REPORT = f"""
WITH {FACT_CTE},
distances AS (
    SELECT month, zone_id, date_diff('hour', lag(ts_hour, 1) OVER series, ts_hour) AS back1,
           date_diff('hour', lag(ts_hour, 24) OVER series, ts_hour) AS back24,
           date_diff('hour', lag(ts_hour, 168) OVER series, ts_hour) AS back168
    FROM fact WHERE ts_hour IS NOT NULL WINDOW series AS (PARTITION BY month, zone_id ORDER BY ts_hour))
SELECT month, zone_id, count(*) AS active_hours, count(*) FILTER (back1 > 1) AS gaps,
       coalesce(max(back1) - 1, 0) AS longest_gap,
       count(back24) AS lag24_rows, count(*) FILTER (back24 <> 24) AS lag24_off,
       count(back168) AS lag168_rows, count(*) FILTER (back168 <> 168) AS lag168_off
FROM distances GROUP BY ALL
"""

ZONE_WEEKLY_PROFILE = f"""
WITH {DENSE_SERIES_CTE}
SELECT zone_id, (dayofweek(ts_hour) + 1)::INT AS dow, hour(ts_hour)::INT AS hour, count(*) AS hours,
       count(*) FILTER (pickups > 0) AS active_hours, avg(pickups) AS mean_pickups,
       median(pickups::DOUBLE) AS median_pickups, max(pickups) AS max_pickups
FROM clock_series GROUP BY ALL
"""

BUSIEST_ZONES = f"""
WITH {FACT_CTE},
pooled AS (
    SELECT ts_hour, zone_id, sum(pickups)::BIGINT AS pickups FROM fact
    WHERE ts_hour IS NOT NULL AND zone_id IS NOT NULL GROUP BY ALL)
SELECT ts_hour, (row_number() OVER (PARTITION BY ts_hour ORDER BY pickups DESC, zone_id))::INT AS position,
       zone_id, zone_name, borough, pickups, pickups / sum(pickups) OVER (PARTITION BY ts_hour) AS share
FROM pooled LEFT JOIN taxi_zones ON location_id = zone_id QUALIFY position <= 5
"""

BOROUGH_DEMAND_ROLLUP = f"""
WITH {FACT_CTE},
located AS (SELECT fact.*, borough FROM fact LEFT JOIN taxi_zones ON location_id = zone_id),
hourly AS (
    SELECT month, 'zone' AS level, borough, zone_id, ts_hour, pickups AS n FROM located
    UNION ALL SELECT month, 'borough', borough, NULL, ts_hour, sum(pickups) FROM located GROUP BY ALL
    UNION ALL SELECT month, 'all', NULL, NULL, ts_hour, sum(pickups) FROM located GROUP BY ALL)
SELECT month, level, borough, zone_id, sum(n)::BIGINT AS pickups,
       sum(if(dayofweek(ts_hour) IN (0, 6), n, 0))::BIGINT AS weekend_pickups,
       first(ts_hour ORDER BY n DESC, ts_hour) FILTER (ts_hour IS NOT NULL) AS peak_hour,
       (max(n) FILTER (ts_hour IS NOT NULL))::BIGINT AS peak_pickups
FROM hourly GROUP BY ALL
"""

DEMAND_SPIKES = f"""
WITH {FACT_CTE},
spikes AS (
    SELECT * FROM fact
    WINDOW week AS (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST
                    ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER week >= 24 AND pickups * count(*) OVER week > 3 * sum(pickups) OVER week),
starts AS (
    SELECT *, lag(ts_hour) OVER (PARTITION BY month, zone_id ORDER BY ts_hour)
              IS DISTINCT FROM ts_hour - INTERVAL 1 HOUR AS is_start
    FROM spikes)
SELECT month, zone_id, min(ts_hour) AS start_hour, max(ts_hour) AS end_hour, count(*) AS hours,
       sum(pickups)::BIGINT AS pickups, max(pickups) AS peak_pickups
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY month, zone_id ORDER BY ts_hour) AS episode FROM starts)
GROUP BY month, zone_id, episode
"""

DEMAND_OUTAGES = f"""
WITH {DENSE_SERIES_CTE},
usual AS (SELECT month, zone_id, hour(ts_hour) AS slot, sum(pickups) AS total, count(*) AS days
          FROM clock_series GROUP BY ALL),
empty_hours AS (
    SELECT month, zone_id, resumed, unnest(range(ts_hour + INTERVAL 1 HOUR, resumed, INTERVAL 1 HOUR)) AS empty_hour
    FROM (SELECT *, lead(ts_hour) OVER (PARTITION BY month, zone_id ORDER BY ts_hour) AS resumed FROM placed))
SELECT month, zone_id, min(empty_hour) AS start_hour, max(empty_hour) AS end_hour, count(*) AS hours,
       sum(total) / max(days) AS expected_pickups
FROM (SELECT *, hour(empty_hour) AS slot FROM empty_hours) JOIN usual USING (month, zone_id, slot)
GROUP BY month, zone_id, resumed HAVING expected_pickups >= 10
"""

MONTHLY_DEMAND_DRIFT = f"""
WITH kept AS (FROM ({TYPED_PICKUPS}) WHERE zone_id IS NOT NULL AND pickup_ts IS NOT NULL),
neighbours AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS previous_month FROM (SELECT DISTINCT month FROM kept)
    QUALIFY previous_month IS NOT NULL),
slots AS (
    SELECT n.month, zone_id, previous_month,
           count(*) FILTER (kept.month = n.month) AS later, count(*) FILTER (kept.month <> n.month) AS earlier
    FROM neighbours AS n JOIN kept ON kept.month IN (n.month, previous_month)
    GROUP BY n.month, zone_id, previous_month, hour(pickup_ts)),
totals AS (
    SELECT *, (sum(later) OVER zone)::BIGINT AS pickups, (sum(earlier) OVER zone)::BIGINT AS previous_pickups
    FROM slots WINDOW zone AS (PARTITION BY month, zone_id))
SELECT month, zone_id, previous_month, pickups, previous_pickups,
       pickups / nullif(previous_pickups, 0) AS volume_ratio,
       sum(least(later / nullif(pickups, 0), earlier / nullif(previous_pickups, 0)))
           FILTER (pickups > 0 AND previous_pickups > 0) AS rhythm_overlap
FROM totals GROUP BY ALL
"""
