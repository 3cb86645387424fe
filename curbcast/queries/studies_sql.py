"""DuckDB reference SQL for the model studies with deterministic results."""

from curbcast.queries.inputs_sql import (
    DENSE_SERIES_CTE,
    LINEAR_SCORES_CTE,
    MODEL_ROWS_CTE,
    SPLIT_CTE,
    REGRESSION_TERMS,
    TEXT_PICKUPS,
    TYPED_PICKUPS,
    hourly_counts_sql,
    least_squares_ctes,
    features_query,
    train_test_split_sql,
)

_LINEAR_RMSE = "sqrt(avg((pickups - list_dot_product(x, weights)) ** 2))"

EVENT_SERIES_BACKTEST = f"""
WITH fact AS ({hourly_counts_sql("SELECT 'all' AS month, event_type AS zone_id, ts AS pickup_ts FROM events")}),
features AS (SELECT *, {REGRESSION_TERMS} AS x FROM ({features_query("fact")})),
remaining AS (
    SELECT *, 'naive' AS model FROM features WHERE lag24 IS NOT NULL
    UNION ALL SELECT *, 'lr' FROM features WHERE lag168 IS NOT NULL),
split AS MATERIALIZED ({train_test_split_sql("remaining", "0.8", "model")}),
{least_squares_ctes("SELECT model, x, pickups AS y FROM split WHERE model = 'lr' AND NOT is_test")},
scored AS (
    SELECT model, cut, is_test, pickups - lag24 AS error FROM split WHERE model = 'naive'
    UNION ALL SELECT model, cut, is_test, pickups - list_dot_product(x, weights) FROM split JOIN fitted USING (model))
SELECT model, cut, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
       sqrt(avg(error ** 2) FILTER (is_test)) AS rmse
FROM scored GROUP BY model, cut HAVING test_rows > 0
"""

BASELINE_SKILL = f"""
WITH {LINEAR_SCORES_CTE},
skills AS (
    SELECT month, forecaster, count(*) AS test_rows, sqrt(avg((y - forecast) ** 2)) AS rmse,
           avg(abs(y - forecast)) AS mae
    FROM (SELECT month, y, unnest(['lr', 'lag1', 'lag24', 'lag168', 'roll24_mean']) AS forecaster,
                 unnest([y_hat, lag1, lag24, lag168, roll24_mean]) AS forecast
          FROM scored WHERE is_test)
    GROUP BY ALL)
SELECT *, rmse / nullif(max(rmse) FILTER (forecaster = 'lag24') OVER (PARTITION BY month), 0) AS rmse_ratio
FROM skills
"""

LINEAR_FEATURE_SETS = f"""
WITH {SPLIT_CTE},
masked AS MATERIALIZED (
    SELECT month, feature_set, rolling = 1 AS used_rolling, (month, feature_set) AS model, pickups, is_test,
           [1, hour * calendar, dow * calendar, is_weekend * calendar, lag1, lag24, lag168,
            roll24_mean * rolling, roll168_mean * rolling] AS x
    FROM split, (VALUES ('lags', 0, 0), ('calendar_lags', 1, 0), ('lags_rolling', 0, 1), ('all', 1, 1))
                AS sets(feature_set, calendar, rolling)),
{least_squares_ctes("SELECT model, x, pickups AS y FROM masked WHERE NOT is_test")}
SELECT month, feature_set, used_rolling, count(*) AS test_rows, {_LINEAR_RMSE} AS rmse
FROM masked JOIN fitted USING (model) WHERE is_test GROUP BY ALL
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH {MODEL_ROWS_CTE},
repeated AS (FROM model_rows, (VALUES (0.5), (0.6), (0.7), (0.8), (0.9)) AS s(share)),
ended AS (
    SELECT * EXCLUDE (cut, is_test), is_test AS beyond
    FROM ({train_test_split_sql("repeated", "(share + 0.1)", "month, share")})),
folds AS MATERIALIZED (
    SELECT *, (month, share) AS model FROM ({train_test_split_sql("ended", "share", "month, share")}) WHERE NOT beyond),
{least_squares_ctes("SELECT model, x, pickups AS y FROM folds WHERE NOT is_test")}
SELECT month, share::DOUBLE AS split_q, cut,
       count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
       sqrt(avg((pickups - list_dot_product(x, weights)) ** 2) FILTER (is_test)) AS rmse
FROM folds JOIN fitted USING (model) GROUP BY month, share, cut HAVING test_rows > 0
"""

CROSS_MONTH_BACKTEST = f"""
WITH fact AS ({hourly_counts_sql(f"{TYPED_PICKUPS} UNION ALL {TEXT_PICKUPS}")}),
model_rows AS MATERIALIZED (SELECT *, {REGRESSION_TERMS} AS x FROM ({features_query("fact")}) WHERE lag168 IS NOT NULL),
{least_squares_ctes("SELECT month AS model, x, pickups AS y FROM model_rows")},
sizes AS (SELECT month AS model, count(*) AS train_rows FROM model_rows GROUP BY month)
SELECT model AS train_month, month AS test_month, train_rows, count(*) AS test_rows, {_LINEAR_RMSE} AS rmse
FROM fitted JOIN sizes USING (model) JOIN model_rows ON model < month GROUP BY ALL
"""

PER_ZONE_LINEAR_BACKTEST = f"""
WITH {SPLIT_CTE},
long_enough AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY month, zone_id) AS model FROM split
    QUALIFY count(*) FILTER (NOT is_test) OVER (PARTITION BY month, zone_id) >= 9),
{least_squares_ctes("SELECT model, x, pickups AS y FROM long_enough WHERE NOT is_test", ridge=1)}
SELECT month, zone_id, ts_hour, pickups::DOUBLE AS y, list_dot_product(x, weights) AS y_hat
FROM long_enough JOIN fitted USING (model) WHERE is_test
"""

FORECAST_INTERVALS = f"""
WITH {LINEAR_SCORES_CTE},
residuals AS (SELECT month, list_sort(list(y - y_hat)) AS sorted FROM scored WHERE NOT is_test GROUP BY month),
margins AS (
    SELECT month, sorted[ceil(0.1 * len(sorted))::BIGINT] AS below, sorted[ceil(0.9 * len(sorted))::BIGINT] AS above
    FROM residuals)
SELECT month, zone_id, ts_hour, y, y_hat, y_hat + below AS y_low, y_hat + above AS y_high
FROM scored JOIN margins USING (month) WHERE is_test
"""

FORECAST_INTERVAL_COVERAGE = f"""
SELECT month, if(y_hat >= 1, 2 ** floor(log2(greatest(y_hat, 1))), 0)::BIGINT AS forecast_from,
       count(*) FILTER (y < y_low) AS below_rows, count(*) FILTER (y BETWEEN y_low AND y_high) AS inside_rows,
       count(*) FILTER (y > y_high) AS above_rows, inside_rows / count(*) AS coverage
FROM ({FORECAST_INTERVALS}) GROUP BY month, forecast_from
"""

SEASONAL_SMOOTHING_BACKTEST = f"""
WITH RECURSIVE {DENSE_SERIES_CTE},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY month, zone_id ORDER BY ts_hour) AS place,
           ceil(0.8 * count(*) OVER (PARTITION BY month, zone_id)) AS train_hours
    FROM clock_series),
smoothed AS (
    SELECT month, zone_id, 24::BIGINT AS place, level, list_transform(first_day, lambda p: p - level) AS seasons,
           NULL::DOUBLE AS test_error
    FROM (SELECT month, zone_id, avg(pickups) AS level, list(pickups ORDER BY place) AS first_day
          FROM numbered WHERE place <= 24 GROUP BY ALL)
    UNION ALL
    SELECT month, zone_id, place, level + 0.2 * error,
           list_transform(seasons, lambda season, i: if(i = slot, season + 0.1 * error, season)),
           if(place > train_hours, error, NULL)
    FROM (SELECT n.*, level, seasons, hour(ts_hour) + 1 AS slot, pickups - level - seasons[slot] AS error
          FROM smoothed AS s JOIN numbered AS n
            ON n.month = s.month AND n.zone_id = s.zone_id AND n.place = s.place + 1))
SELECT month, zone_id, count(test_error) AS test_hours, sqrt(avg(test_error ** 2)) AS rmse,
       avg(abs(test_error)) AS mae
FROM smoothed GROUP BY ALL
"""

RECURSIVE_DAY_AHEAD_FORECAST = f"""
WITH RECURSIVE {DENSE_SERIES_CTE},
model_rows AS (SELECT *, {REGRESSION_TERMS} AS x FROM ({features_query("clock_series")}) WHERE lag168 IS NOT NULL),
{least_squares_ctes("SELECT month AS model, x, pickups AS y FROM model_rows")},
extended AS (
    SELECT month, zone_id, 0 AS horizon, max(ts_hour) AS ts_hour, list(pickups::DOUBLE ORDER BY ts_hour) AS counts
    FROM clock_series GROUP BY month, zone_id
    UNION ALL
    SELECT month, zone_id, horizon + 1, coming,
           list_append(counts, list_dot_product(weights, [
               1, hour(coming), dayofweek(coming) + 1, (dayofweek(coming) IN (0, 6))::INT,
               counts[-1], counts[-24], counts[-168], list_avg(counts[-24:]), list_avg(counts[-168:])]))
    FROM (SELECT *, ts_hour + INTERVAL 1 HOUR AS coming FROM extended WHERE horizon < 24)
    JOIN fitted ON model = month)
SELECT month, zone_id, horizon, ts_hour, counts[-1] AS y_hat FROM extended WHERE horizon > 0
"""
