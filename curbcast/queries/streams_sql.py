"""DuckDB reference SQL for each streaming query's output after all input is processed."""

from curbcast.queries.inputs_sql import (
    DENSE_SERIES_CTE,
    FACT_CTE,
    MODEL_ROWS_CTE,
    PREDICTIONS_CTE,
    TYPED_PICKUPS,
    hourly_counts_sql,
    least_squares_ctes,
)

STREAM_INGEST_TRIPS = f"""
SELECT month, zone_id, count(*) AS row_count, count(*) - count(pickup_ts) AS untimed_rows,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM ({TYPED_PICKUPS}) GROUP BY ALL
"""

STREAM_HOURLY_DEMAND = hourly_counts_sql(TYPED_PICKUPS)

STREAM_LATE_TRIP_UPSERTS = f"""
WITH {FACT_CTE},
late AS (
    SELECT month, pickup_zone_id AS zone_id, date_trunc('hour', pickup_datetime_ts) AS ts_hour,
           count(DISTINCT report_id) AS late_pickups, max(received_at) AS last_received
    FROM late_trips GROUP BY ALL)
SELECT late.month, late.zone_id, late.ts_hour, coalesce(fact.pickups, 0) + late_pickups AS pickups,
       late_pickups, last_received
FROM late LEFT JOIN fact
  ON late.month = fact.month AND late.zone_id IS NOT DISTINCT FROM fact.zone_id
 AND late.ts_hour IS NOT DISTINCT FROM fact.ts_hour
"""

STREAM_NEXT_HOUR_FEATURES = f"""
WITH {DENSE_SERIES_CTE}
SELECT zone_id, max(ts_hour) AS last_hour, last_hour + INTERVAL 1 HOUR AS next_hour,
       max(pickups) FILTER (age = 1) AS lag1, max(pickups) FILTER (age = 24) AS lag24,
       max(pickups) FILTER (age = 168) AS lag168,
       avg(pickups) FILTER (age <= 24) AS roll24_mean, avg(pickups) FILTER (age <= 168) AS roll168_mean
FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ts_hour DESC) AS age FROM placed)
GROUP BY zone_id
"""

STREAM_LINEAR_SCORING = f"""
WITH {MODEL_ROWS_CTE},
history AS (FROM model_rows WHERE month = (SELECT min(month) FROM trips)),
{least_squares_ctes("SELECT month AS model, x, pickups AS y FROM history")}
SELECT month, zone_id, ts_hour, pickups::DOUBLE AS y, list_dot_product(x, weights) AS y_hat
FROM model_rows JOIN fitted ON month <> model
"""

# Live forecasts depend on which trips arrive late. This query assumes there is no late data.
ON_TIME_LIVE_FORECASTS = f"""
WITH {DENSE_SERIES_CTE},
totals AS (SELECT ts_hour, sum(pickups) AS trips FROM placed GROUP BY ts_hour),
span AS (
    SELECT min(ts_hour) AS first_hour, max(ts_hour) FILTER (trips >= quorum) - INTERVAL 1 HOUR AS open_from
    FROM totals, (SELECT greatest(3, 0.05 * sum(trips * trips) / sum(trips)) AS quorum FROM totals)),
targets AS (
    SELECT zone_id, unnest(generate_series(min(ts_hour) + INTERVAL 1 HOUR, open_from, INTERVAL 1 HOUR)) AS target
    FROM placed, span GROUP BY zone_id, open_from),
looked_up AS (
    SELECT targets.zone_id, target, back, coalesce(pickups, 0) AS pickups
    FROM targets CROSS JOIN span CROSS JOIN (VALUES (1), (24), (168)) AS b(back)
    LEFT JOIN placed ON placed.zone_id = targets.zone_id AND ts_hour = target - to_hours(back)
    WHERE target <= open_from AND target - to_hours(back) >= first_hour)
SELECT zone_id, target AS ts_hour, max(pickups) FILTER (back = 1) AS lag1,
       max(pickups) FILTER (back = 24) AS lag24, max(pickups) FILTER (back = 168) AS lag168, avg(pickups) AS y_hat
FROM looked_up GROUP BY ALL
"""

STREAM_FORECAST_ERRORS = f"""
WITH {PREDICTIONS_CTE}
SELECT model, run_id, ts_hour::DATE AS forecast_day, count(*) AS row_count,
       sqrt(avg((y - y_hat) ** 2)) AS rmse, max(abs(y - y_hat)) AS worst_miss
FROM (SELECT DISTINCT * FROM predictions WHERE isfinite(y) AND isfinite(y_hat)) GROUP BY ALL
"""

STREAM_FORECAST_COMPARISON = f"""
WITH {PREDICTIONS_CTE},
newest AS (
    FROM predictions WHERE zone_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model, month, split_q, zone_id, ts_hour
                               ORDER BY run_ts DESC, run_id DESC) = 1)
SELECT month, split_q, zone_id, ts_hour, rf.y AS y_true, rf.y_hat AS y_pred_rf, lr.y_hat AS y_pred_lr,
       rf.run_id AS rf_run_id, lr.run_id AS lr_run_id
FROM (FROM newest WHERE model = 'rf') AS rf
LEFT JOIN (FROM newest WHERE model = 'lr') AS lr USING (month, split_q, zone_id, ts_hour)
"""
