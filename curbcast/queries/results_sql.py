"""DuckDB reference SQL for the queries over stored forecasts."""

from curbcast.queries.inputs_sql import (
    CURRENT_FORECASTS_CTE,
    PREDICTIONS_CTE,
    train_test_split_sql,
)

# Cast via VARCHAR to round the double's shortest decimal representation. Very large doubles have no fractional part.
_LEADERBOARD_CTE = """
leaderboard AS (
    SELECT month, model, split_q,
           CASE WHEN NOT isfinite(rmse) THEN NULL
                WHEN hundredths IS NULL THEN rmse
                WHEN abs(hundredths % 2) = 0.5 THEN trunc(hundredths) / 100
                ELSE round(hundredths) / 100 END AS rmse,
           used_rolling, run_id
    FROM (SELECT *, try_cast(rmse::VARCHAR AS DECIMAL(35, 20)) * 100 AS hundredths FROM run_metrics)
    QUALIFY row_number() OVER (PARTITION BY month, model ORDER BY split_q DESC, run_ts DESC, run_id DESC) = 1)"""

MODEL_LEADERBOARD = f"WITH {_LEADERBOARD_CTE} SELECT * FROM leaderboard"

PREDICTION_SLICES = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT model, month, zone_id, ts_hour,
       (row_number() OVER (PARTITION BY model, month, zone_id ORDER BY ts_hour))::INT AS position,
       y AS y_true, y_hat AS y_pred, split_q, run_id
FROM chosen
"""

FORECAST_COMPARISON_REPORT = f"""
WITH {CURRENT_FORECASTS_CTE}, {_LEADERBOARD_CTE}
SELECT compared.*, rf.rmse AS rmse_rf, lr.rmse AS rmse_lr
FROM compared
LEFT JOIN leaderboard AS rf ON rf.month = compared.month AND rf.model = 'RandomForestRegressor'
LEFT JOIN leaderboard AS lr ON lr.month = compared.month AND lr.model = 'LinearRegression'
"""

FORECAST_VALUE_RANGE = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT month, zone_id, count(DISTINCT ts_hour) AS hours,
       min(value) FILTER (NOT isnan(value)) AS lo, max(value) FILTER (NOT isnan(value)) AS hi
FROM (SELECT *, unnest([y_true, y_pred_rf, y_pred_lr]) AS value FROM compared) GROUP BY ALL
"""

FORECAST_COVERAGE = f"""
WITH {CURRENT_FORECASTS_CTE},
wanted AS (
    SELECT month, location_id AS zone_id FROM (SELECT DISTINCT month FROM predictions), taxi_zones
    UNION SELECT month, zone_id FROM chosen)
SELECT month, zone_id, zone_id IN (SELECT location_id FROM taxi_zones) AS in_lookup,
       count(*) FILTER (model = 'rf') AS rf_hours, count(*) FILTER (model = 'lr') AS lr_hours,
       count(ts_hour) - count(DISTINCT ts_hour) AS shared_hours,
       CASE WHEN rf_hours > 0 AND lr_hours > 0 THEN 'ok' WHEN lr_hours > 0 THEN 'no_rf'
            WHEN rf_hours > 0 THEN 'no_lr' ELSE 'none' END AS status
FROM wanted LEFT JOIN chosen USING (month, zone_id) GROUP BY month, zone_id
"""

AUDIT_RESULT_STORE = f"""
WITH {PREDICTIONS_CTE},
entries AS (
    SELECT *, true AS is_prediction FROM predictions
    UNION ALL BY NAME SELECT run_id, false AS is_prediction FROM run_metrics)
SELECT run_id, count(*) FILTER (NOT is_prediction) AS metric_rows, count(*) FILTER (is_prediction) AS prediction_rows,
       prediction_rows - count(DISTINCT (model, zone_id, ts_hour)) FILTER (is_prediction) AS repeated_rows,
       count(DISTINCT zone_id) AS zone_count,
       prediction_rows - count(*) FILTER (isfinite(y) AND isfinite(y_hat)) AS unusable_rows,
       CASE WHEN prediction_rows = 0 THEN 'no_predictions' WHEN metric_rows = 0 THEN 'no_metrics'
            WHEN metric_rows > 1 OR repeated_rows > 0 THEN 'repeats' ELSE 'ok' END AS status
FROM entries GROUP BY run_id
"""

COMPACT_PREDICTION_STORE = f"""
WITH {PREDICTIONS_CTE}
SELECT DISTINCT model, month, split_q, zone_id, ts_hour, y, y_hat, run_id, run_ts FROM predictions
QUALIFY rank() OVER (PARTITION BY model, month, split_q, zone_id ORDER BY run_ts DESC, run_id DESC) = 1
"""

ZONE_FORECAST_ERRORS = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT model, month, zone_id, zone_name, count(*) AS hours, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae, avg(error) AS bias,
       sum(error * error) / nullif(sum(sum(error * error)) OVER (PARTITION BY model, month), 0) AS error_share
FROM usable LEFT JOIN taxi_zones ON location_id = zone_id GROUP BY model, month, zone_id, zone_name
"""

BEST_MODEL_PER_ZONE = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT month, zone_id, count(*) AS hours, sqrt(avg(rf * rf)) AS rmse_rf, sqrt(avg(lr * lr)) AS rmse_lr,
       count(*) FILTER (rf < lr) AS rf_closer, count(*) FILTER (lr < rf) AS lr_closer,
       if(rmse_rf < rmse_lr, 'rf', 'lr') AS winner
FROM (SELECT *, abs(y_pred_rf - y_true) AS rf, abs(y_pred_lr - y_true) AS lr FROM pairs) GROUP BY month, zone_id
"""

HOUR_OF_WEEK_ERRORS = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT model, (dayofweek(ts_hour) + 1)::INT AS dow, hour(ts_hour)::INT AS hour, count(*) AS row_count,
       avg(y) AS mean_actual, avg(y_hat) AS mean_forecast, sqrt(avg(error * error)) AS rmse,
       count(*) FILTER (y_hat < y) AS under_rows
FROM usable GROUP BY ALL
"""

LARGEST_FORECAST_MISSES = f"""
WITH {CURRENT_FORECASTS_CTE},
misses AS (SELECT *, if(y_hat > y, 'over', 'under') AS direction, abs(error) AS miss FROM usable WHERE y_hat <> y)
SELECT model, month, direction,
       (row_number() OVER (PARTITION BY model, month, direction ORDER BY miss DESC, zone_id, ts_hour))::INT
           AS position,
       zone_id, ts_hour, y, y_hat, miss
FROM misses QUALIFY position <= 20
"""

FORECAST_SCATTER_GRID = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT month, model,
       if(hi = lo, 0, least(floor((50 * (y - lo)) / (hi - lo)), 49))::INT AS actual_cell,
       if(hi = lo, 0, least(floor((50 * (y_hat - lo)) / (hi - lo)), 49))::INT AS forecast_cell,
       count(*) AS points, lo, hi
FROM (SELECT *, min(least(y, y_hat)) OVER (PARTITION BY month) AS lo,
                max(greatest(y, y_hat)) OVER (PARTITION BY month) AS hi
      FROM usable)
GROUP BY ALL
"""

BOROUGH_FORECAST_TOTALS = f"""
WITH {CURRENT_FORECASTS_CTE}
SELECT model, month, borough, ts_hour, count(*) AS zone_count, sum(y) AS actual, sum(y_hat) AS forecast
FROM usable LEFT JOIN taxi_zones ON location_id = zone_id GROUP BY ALL
"""

FORECAST_BLEND = f"""
WITH {CURRENT_FORECASTS_CTE},
split AS ({train_test_split_sql("pairs", "0.5")}),
weights AS (
    SELECT month, count(*) AS train_rows,
           greatest(0, least(1, coalesce(sum((y_pred_rf - y_pred_lr) * (y_true - y_pred_lr))
                                         / nullif(sum((y_pred_rf - y_pred_lr) ** 2), 0), 0.5))) AS weight_rf
    FROM split WHERE NOT is_test GROUP BY month)
SELECT month, train_rows, count(*) AS test_rows, weight_rf,
       sqrt(avg((weight_rf * y_pred_rf + (1 - weight_rf) * y_pred_lr - y_true) ** 2)) AS rmse_blend,
       sqrt(avg((y_pred_rf - y_true) ** 2)) AS rmse_rf, sqrt(avg((y_pred_lr - y_true) ** 2)) AS rmse_lr
FROM split JOIN weights USING (month) WHERE is_test GROUP BY month, train_rows, weight_rf
"""
