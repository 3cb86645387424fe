"""DuckDB common table expressions (CTEs) for the derived input tables shared across queries.

Each CTE constant is a list of ``name AS (...)`` definitions for a ``WITH`` clause. They deliberately use simple
full-partition windows and joins, so they validate the Spark code independently of its implementation.
"""

TEXT_TIME = r"""
    CASE WHEN regexp_full_match(trim(pickup_datetime, ' '),
                                '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?')
              AND NOT starts_with(trim(pickup_datetime, ' '), '0000')
         THEN try_cast(trim(pickup_datetime, ' ') AS TIMESTAMP) END"""

TYPED_PICKUPS = "SELECT month, pu_location_id AS zone_id, tpep_pickup_datetime AS pickup_ts FROM trips"
TEXT_PICKUPS = (
    f"SELECT month, pu_location_id AS zone_id, {TEXT_TIME} AS pickup_ts FROM trips_text"
)
LATE_PICKUPS = """
    SELECT month, pickup_zone_id AS zone_id, pickup_datetime_ts AS pickup_ts
    FROM (SELECT DISTINCT ON (report_id) * FROM late_trips)"""


def hourly_counts_sql(pickups_sql: str) -> str:
    """Return SQL that aggregates ``pickups_sql`` into hourly counts per month and zone."""
    return f"""
    SELECT month, zone_id, date_trunc('hour', pickup_ts) AS ts_hour, count(*) AS pickups
    FROM ({pickups_sql}) GROUP BY ALL"""


def features_query(table: str, series: str = "month, zone_id") -> str:
    """Return SQL that adds calendar, lag and rolling-mean features to a table of hourly counts."""
    return f"""
    SELECT *, hour(ts_hour)::INT AS hour, (dayofweek(ts_hour) + 1)::INT AS dow,
           coalesce(dayofweek(ts_hour) IN (0, 6), false)::INT AS is_weekend,
           lag(pickups, 1) OVER series AS lag1,
           lag(pickups, 24) OVER series AS lag24,
           lag(pickups, 168) OVER series AS lag168,
           avg(pickups) OVER (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll24_mean,
           avg(pickups) OVER (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll168_mean
    FROM {table} WINDOW series AS (PARTITION BY {series} ORDER BY ts_hour NULLS FIRST)"""


def train_test_split_sql(
    table: str, train_fraction: str, partition_by: str = "month"
) -> str:
    """Return SQL that adds each partition's cutoff (``cut``) at a decimal train fraction, and an ``is_test`` flag."""
    return f"""
    SELECT * EXCLUDE (at_cut), max(ts_hour) FILTER (at_cut) OVER (PARTITION BY {partition_by}) AS cut,
           ts_hour > cut AS is_test
    FROM (SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY ts_hour)
                    = ceil({train_fraction} * count(*) OVER (PARTITION BY {partition_by})) AS at_cut
          FROM {table})"""


def least_squares_ctes(training_sql: str, ridge: int = 0) -> str:
    """Return CTEs that fit a least-squares regression per model, ending in ``fitted(model, weights)``.

    ``training_sql`` must select ``model, x, y`` with nine terms in ``x``. The normal equations are stored as
    ``(i, j, cell)`` rows and solved by Gauss-Jordan elimination, one term per recursive step.
    """
    return f"""
    normal AS MATERIALIZED (
        SELECT model, i, j, fsum(x[i] * list_append(x, y)[j]) + if(i = j AND i > 1, {ridge}, 0) AS cell
        FROM ({training_sql}), range(1, 10) AS a(i), range(1, 11) AS b(j) GROUP BY model, i, j),
    fitted AS MATERIALIZED (
        WITH RECURSIVE eliminated AS (
            SELECT 1 AS k, model, i, j, cell, cell AS original FROM normal
            UNION ALL
            SELECT k + 1, model, i, j,
                   CASE WHEN i = k THEN cell * inverse ELSE cell - beside * inverse * above END, original
            FROM (SELECT *,
                         max(CASE WHEN cell > 1e-11 * original THEN 1 / cell ELSE 0 END) FILTER (i = k AND j = k)
                             OVER (PARTITION BY model) AS inverse,
                         max(cell) FILTER (j = k) OVER (PARTITION BY model, i) AS beside,
                         max(cell) FILTER (i = k) OVER (PARTITION BY model, j) AS above
                  FROM eliminated WHERE k <= 9))
        SELECT model, list(cell ORDER BY i) AS weights FROM eliminated WHERE k = 10 AND j = 10 GROUP BY model)"""


REGRESSION_TERMS = "[1, hour, dow, is_weekend, lag1, lag24, lag168, roll24_mean, roll168_mean]::DOUBLE[]"

FACT_CTE = f"fact AS ({hourly_counts_sql(TYPED_PICKUPS)})"

FEATURES_CTE = f"{FACT_CTE}, features AS ({features_query('fact')})"

MODEL_ROWS_CTE = f"{FEATURES_CTE}, model_rows AS (SELECT *, {REGRESSION_TERMS} AS x FROM features WHERE lag168 IS NOT NULL)"

SPLIT_CTE = f"{MODEL_ROWS_CTE}, split AS MATERIALIZED ({train_test_split_sql('model_rows', '0.8')})"

LINEAR_SCORES_CTE = f"""{SPLIT_CTE},
    {least_squares_ctes("SELECT month AS model, x, pickups AS y FROM split WHERE NOT is_test")},
    scored AS (
        SELECT split.*, pickups::DOUBLE AS y, list_dot_product(x, weights) AS y_hat
        FROM split JOIN fitted ON model = month)"""

DENSE_SERIES_CTE = f"""{FACT_CTE},
    placed AS (SELECT * FROM fact WHERE zone_id IS NOT NULL AND strftime(ts_hour, '%Y_%m') = month),
    clock_hours AS (
        SELECT month, zone_id, unnest(range(first_hour, first_hour + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS ts_hour
        FROM (SELECT DISTINCT month, zone_id, date_trunc('month', ts_hour)::TIMESTAMP AS first_hour FROM placed)),
    clock_series AS (
        SELECT month, zone_id, ts_hour, coalesce(pickups, 0) AS pickups
        FROM clock_hours LEFT JOIN placed USING (month, zone_id, ts_hour))"""

PREDICTIONS_CTE = """
    predictions AS (
        SELECT * REPLACE ('lr' AS model) FROM readings_pred_lr
        UNION ALL BY NAME
        SELECT * REPLACE ('rf' AS model) FROM readings_pred_rf)"""

CURRENT_FORECASTS_CTE = f"""{PREDICTIONS_CTE},
    chosen AS (
        SELECT DISTINCT * FROM predictions WHERE zone_id IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY model, month, zone_id ORDER BY split_q DESC, run_ts DESC, run_id DESC) = 1),
    usable AS (SELECT *, y_hat - y AS error FROM chosen WHERE isfinite(y) AND isfinite(y_hat)),
    compared AS (
        SELECT month, zone_id, ts_hour, rf.y AS y_true, rf.y_hat AS y_pred_rf, lr.y_hat AS y_pred_lr
        FROM (FROM chosen WHERE model = 'rf') AS rf
        LEFT JOIN (FROM chosen WHERE model = 'lr') AS lr USING (month, zone_id, ts_hour)
        WHERE EXISTS (FROM chosen AS c WHERE c.model = 'lr' AND c.month = rf.month AND c.zone_id = rf.zone_id)),
    pairs AS (FROM compared WHERE isfinite(y_true) AND isfinite(y_pred_rf) AND isfinite(y_pred_lr))"""
