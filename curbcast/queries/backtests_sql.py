"""DuckDB reference SQL for the backtest queries that do not use a random forest."""

from curbcast.queries.inputs_sql import (
    FEATURES_CTE,
    LINEAR_SCORES_CTE,
    train_test_split_sql,
)

NAIVE_BACKTEST = f"""
WITH {FEATURES_CTE}, remaining AS (FROM features WHERE lag24 IS NOT NULL)
SELECT month, 0.8::DOUBLE AS split_q, cut,
       count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
       sqrt(avg((pickups - lag24) ** 2) FILTER (is_test)) AS rmse
FROM ({train_test_split_sql("remaining", "0.8")}) GROUP BY month, cut
"""

# Run ids are excluded because they differ on every run.
APPENDED_NAIVE_PREDICTIONS = f"""
WITH {FEATURES_CTE},
remaining AS (FROM features, (VALUES (1, 0.8), (2, 0.9), (3, 0.8)) AS runs(run_no, share) WHERE lag24 IS NOT NULL)
SELECT run_no, month, zone_id, ts_hour, pickups::DOUBLE AS y, lag24::DOUBLE AS y_hat, share::DOUBLE AS split_q,
       'naive' AS model
FROM ({train_test_split_sql("remaining", "share", "month, run_no")}) WHERE is_test
"""

LINEAR_BACKTEST = f"""
WITH {LINEAR_SCORES_CTE}
SELECT month, zone_id, ts_hour, y, y_hat, 0.8::DOUBLE AS split_q, 'lr' AS model FROM scored WHERE is_test
"""

LINEAR_MODEL_EXPORT = f"""
WITH {LINEAR_SCORES_CTE}
SELECT month,
       unnest(['intercept', 'hour', 'dow', 'is_weekend', 'lag1', 'lag24', 'lag168', 'roll24_mean', 'roll168_mean'])
           AS term,
       unnest(weights) AS coefficient, train_rows
FROM fitted JOIN (SELECT month, count(*) AS train_rows FROM split WHERE NOT is_test GROUP BY month) ON model = month
"""
