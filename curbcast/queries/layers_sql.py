"""DuckDB reference SQL for the layer queries."""

from curbcast.queries.inputs_sql import (
    FACT_CTE,
    FEATURES_CTE,
    LATE_PICKUPS,
    TEXT_PICKUPS,
    TYPED_PICKUPS,
    hourly_counts_sql,
    features_query,
)

_MERGED_CTE = (
    f"merged AS ({hourly_counts_sql(f'{TYPED_PICKUPS} UNION ALL {LATE_PICKUPS}')})"
)

BUILD_HOURLY_FACT = hourly_counts_sql(TYPED_PICKUPS)

BUILD_FACT_MIXED_LAYOUTS = hourly_counts_sql(
    f"{TYPED_PICKUPS} UNION ALL {TEXT_PICKUPS} UNION ALL {LATE_PICKUPS}"
)

BUILD_CALENDAR_FEATURES = f"""
WITH {FEATURES_CTE}
SELECT month, zone_id, ts_hour, pickups, hour, dow, is_weekend FROM features
"""

BUILD_LAG_FEATURES = f"WITH {FEATURES_CTE} SELECT * FROM features"

MONTHLY_ETL = f"""
WITH fact AS ({hourly_counts_sql(f"{TYPED_PICKUPS} UNION ALL {TEXT_PICKUPS}")}), features AS ({features_query("fact")})
SELECT month, sum(pickups)::BIGINT AS silver_rows,
       count(*) AS fact_rows, count(*) AS gold_rows, count(*) AS gold_lag_rows,
       sum(pickups)::BIGINT AS pickups,
       sum(if(ts_hour IS NULL, pickups, 0))::BIGINT AS untimed_pickups,
       sum(pickups * is_weekend)::BIGINT AS weekend_pickups,
       count(lag168) AS warm_rows
FROM features GROUP BY month
"""

REBUILD_CHANGED_MONTHS = f"""
WITH {FACT_CTE}, {_MERGED_CTE}
SELECT month, month IN (SELECT month FROM late_trips) AS rebuilt,
       count(*) FILTER (is_old) AS rows_before, sum(if(is_old, pickups, 0))::BIGINT AS pickups_before,
       count(*) FILTER (NOT is_old) AS rows_after, sum(if(is_old, 0, pickups))::BIGINT AS pickups_after
FROM (SELECT *, true AS is_old FROM fact UNION ALL SELECT *, false FROM merged)
GROUP BY month
"""

MERGE_LATE_TRIPS = f"""
WITH {FACT_CTE}, {_MERGED_CTE}
SELECT merged.*, merged.pickups - coalesce(fact.pickups, 0) AS late_pickups,
       CASE WHEN fact.pickups IS NULL THEN 'inserted' WHEN late_pickups > 0 THEN 'updated' ELSE 'kept' END AS change
FROM merged LEFT JOIN fact
  ON merged.month = fact.month AND merged.zone_id IS NOT DISTINCT FROM fact.zone_id
 AND merged.ts_hour IS NOT DISTINCT FROM fact.ts_hour
"""

REFRESH_LAG_FEATURES = f"""
WITH {FEATURES_CTE}, {_MERGED_CTE}, changed AS (FROM ({features_query("merged")}) EXCEPT FROM features)
SELECT changed.* EXCLUDE (hour, dow, is_weekend), if(fact.pickups IS NULL, 'inserted', 'updated') AS change
FROM changed LEFT JOIN fact
  ON changed.month = fact.month AND changed.zone_id IS NOT DISTINCT FROM fact.zone_id
 AND changed.ts_hour IS NOT DISTINCT FROM fact.ts_hour
"""

MONTH_COMPLETENESS = """
WITH days AS (
    SELECT month, received_at::DATE AS received_day, count(DISTINCT report_id) AS reports FROM late_trips GROUP BY ALL)
SELECT month, received_day, reports, (published + so_far)::BIGINT AS known_trips,
       known_trips / (published + in_all) AS known_share
FROM (SELECT *, (SELECT count(*) FROM trips WHERE trips.month = d.month) AS published,
                (SELECT sum(reports) FROM days WHERE month = d.month AND received_day <= d.received_day) AS so_far,
                (SELECT sum(reports) FROM days WHERE month = d.month) AS in_all
      FROM days AS d)
"""
