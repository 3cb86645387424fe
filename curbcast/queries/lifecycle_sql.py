"""DuckDB reference SQL for the model lifecycle queries, excluding random forest results."""

from curbcast.queries.inputs_sql import LATE_PICKUPS, LINEAR_SCORES_CTE, TYPED_PICKUPS


def _linear_forecasts_sql(pickups_sql: str) -> str:
    """Return SQL for the linear backtest's test-set forecasts, reading from ``pickups_sql`` instead of ``trips``."""
    scores_cte = LINEAR_SCORES_CTE.replace(TYPED_PICKUPS, pickups_sql)
    return f"WITH {scores_cte} SELECT month, zone_id, ts_hour, y, y_hat FROM scored WHERE is_test"


POINT_IN_TIME_TRAINING_SET = """
WITH kept AS (
    SELECT DISTINCT trip_id, month, pu_location_id AS zone_id, arrived_at,
                    date_trunc('hour', tpep_pickup_datetime) AS picked
    FROM trip_feed
    WHERE zone_id IS NOT NULL AND tpep_pickup_datetime <= arrived_at AND strftime(picked, '%Y_%m') = month),
hours AS (
    SELECT month, zone_id,
           unnest(range(first_hour + INTERVAL 7 DAY, first_hour + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS ts_hour
    FROM (SELECT DISTINCT month, zone_id, date_trunc('month', picked)::TIMESTAMP AS first_hour FROM kept)),
seen AS (
    SELECT month, zone_id, picked + to_hours(age) AS ts_hour, age, arrived_at < ts_hour + INTERVAL 10 MINUTE AS known
    FROM kept, range(169) AS ages(age))
SELECT month, zone_id, ts_hour, count(*) FILTER (age = 0) AS pickups,
       count(*) FILTER (known AND age = 1) AS lag1,
       count(*) FILTER (known AND age = 24) AS lag24,
       count(*) FILTER (known AND age = 168) AS lag168,
       count(*) FILTER (known AND age BETWEEN 1 AND 24) / 24 AS roll24_mean,
       count(*) FILTER (known AND age > 0) / 168 AS roll168_mean,
       count(*) FILTER (NOT known AND age > 0) AS unseen_pickups
FROM hours LEFT JOIN seen USING (month, zone_id, ts_hour) GROUP BY ALL
"""

RETRAIN_AFTER_LATE_TRIPS = f"""
SELECT *, run_no = max(run_no) OVER (PARTITION BY month) AS is_current
FROM (SELECT 1 AS run_no, * FROM ({_linear_forecasts_sql(TYPED_PICKUPS)})
      UNION ALL
      SELECT 2, * FROM ({_linear_forecasts_sql(f"{TYPED_PICKUPS} UNION ALL {LATE_PICKUPS}")})
      WHERE month IN (SELECT month FROM late_trips))
"""

MONTHLY_MODEL_PROMOTION = f"""
WITH RECURSIVE {LINEAR_SCORES_CTE},
errors AS MATERIALIZED (
    SELECT month, dense_rank() OVER (ORDER BY month) AS turn, model, count(*) AS test_rows,
           sqrt(avg((pickups - list_dot_product(x, weights)) ** 2)) AS rmse
    FROM split, fitted WHERE is_test GROUP BY month, model),
decided AS (
    SELECT turn, month, test_rows, rmse AS candidate_rmse, NULL::VARCHAR AS incumbent_month,
           NULL::DOUBLE AS incumbent_rmse, true AS promoted
    FROM errors WHERE turn = 1 AND model = month
    UNION ALL
    SELECT own.turn, own.month, own.test_rows, own.rmse, rival.model, rival.rmse, own.rmse < rival.rmse
    FROM decided
    JOIN errors AS own ON own.turn = decided.turn + 1 AND own.model = own.month
    JOIN errors AS rival ON rival.turn = own.turn AND rival.model = if(promoted, decided.month, incumbent_month))
SELECT * EXCLUDE (turn) FROM decided
"""

_BOROUGH_PICKUPS = """
    SELECT month, borough AS zone_id, tpep_pickup_datetime AS pickup_ts
    FROM trips LEFT JOIN taxi_zones ON location_id = pu_location_id"""

BOROUGH_LINEAR_FORECASTS = f"""
SELECT month, zone_id AS borough, ts_hour, y AS y_true, y_hat AS y_pred_lr
FROM ({_linear_forecasts_sql(_BOROUGH_PICKUPS)}) WHERE zone_id IS NOT NULL
"""
