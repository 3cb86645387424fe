"""DuckDB reference SQL for the feature queries."""

from curbcast.queries.inputs_sql import (
    DENSE_SERIES_CTE,
    FACT_CTE,
    MODEL_ROWS_CTE,
    SPLIT_CTE,
    features_query,
    train_test_split_sql,
)

MODEL_INPUT_SPLIT = f"""
WITH {SPLIT_CTE}
SELECT month, zone_id, ts_hour, pickups::DOUBLE AS pickups_d, x[2:] AS features, is_test FROM split
"""

SPLIT_CUTS = f"""
WITH {FACT_CTE},
remaining AS (
    SELECT month, ts_hour, warm_up, share
    FROM fact, (VALUES (24), (168)) AS w(warm_up), (VALUES (0.5), (0.7), (0.8), (0.9)) AS s(share)
    QUALIFY row_number() OVER (PARTITION BY month, zone_id, warm_up, share ORDER BY ts_hour NULLS FIRST) > warm_up)
SELECT month, warm_up, share::DOUBLE AS split_q, cut, epoch(cut)::BIGINT AS cut_epoch,
       count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows
FROM ({train_test_split_sql("remaining", "share", "month, warm_up, share")}) GROUP BY ALL
"""

CLOCK_LAG_FEATURES = f"""
WITH {DENSE_SERIES_CTE}
SELECT * EXCLUDE (hour, dow, is_weekend) FROM ({features_query("clock_series")})
"""

CROSS_MONTH_LAG_FEATURES = f"""
WITH {FACT_CTE}, pooled AS (SELECT zone_id, ts_hour, sum(pickups)::BIGINT AS pickups FROM fact GROUP BY ALL)
SELECT * EXCLUDE (hour, dow, is_weekend) FROM ({features_query("pooled", series="zone_id")})
"""

FEATURE_CORRELATIONS = f"""
WITH {MODEL_ROWS_CTE},
cells AS (
    SELECT month, pickups, unnest(x[2:]) AS value,
           unnest(['hour', 'dow', 'is_weekend', 'lag1', 'lag24', 'lag168', 'roll24_mean', 'roll168_mean']) AS feature
    FROM model_rows)
SELECT month, feature, count(*) AS row_count, avg(value) AS mean_value, stddev_pop(value) AS std_value,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT pickups) > 1
            THEN corr(value, pickups) END AS correlation
FROM cells GROUP BY month, feature
"""
