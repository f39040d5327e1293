"""DuckDB SQL equivalents of the delivery jobs, using their default dates."""

from refinery.plans.integration_sql import UNIFIED_TABLE
from refinery.plans.refresh_sql import PAIR_JOIN_CONDITION, after_deliveries_sql

# A pair's latest_review_date never decreases, so a version is opened when the pair first appears and
# whenever that timestamp increases, unless it is null in the pair's first version and cannot be compared.
HISTORY_SCD2_DELIVERIES = f"""
WITH days AS (
    SELECT batch_date AS day FROM business_updates
    UNION SELECT batch_date FROM user_updates UNION SELECT batch_date FROM review_updates
), snapshots AS (
    SELECT *, DATE '2024-01-01' AS start_date FROM ({UNIFIED_TABLE})
    UNION ALL
    SELECT u.*, d.day FROM (FROM days WHERE day > DATE '2024-01-01') d,
         LATERAL ({after_deliveries_sql(UNIFIED_TABLE, "d.day")}) u
), starts AS (
    SELECT * FROM (SELECT DISTINCT user_id, business_id, start_date, latest_review_date AS latest FROM snapshots)
    WINDOW pair AS (PARTITION BY user_id, business_id ORDER BY start_date)
    QUALIFY row_number() OVER pair = 1 OR (latest > lag(latest) OVER pair AND first_value(latest) OVER pair IS NOT NULL)
), periods AS (
    SELECT *, lead(start_date) OVER (PARTITION BY user_id, business_id ORDER BY start_date) AS next_start FROM starts
)
SELECT s.*, coalesce(next_start, DATE '9999-12-31') AS end_date, next_start IS NULL AS flag
FROM snapshots s JOIN periods t ON {PAIR_JOIN_CONDITION} AND s.start_date = t.start_date"""

HISTORY_AS_OF = f"""
SELECT * FROM ({HISTORY_SCD2_DELIVERIES}) WHERE start_date <= DATE '2024-01-15' AND end_date > DATE '2024-01-15'"""

HISTORY_RUN_SUMMARY = f"""
WITH history AS ({HISTORY_SCD2_DELIVERIES})
SELECT run_date,
       count(DISTINCT [user_id, business_id]) FILTER (start_date = run_date) AS versions_opened,
       count(DISTINCT [user_id, business_id]) FILTER (end_date = run_date) AS versions_closed,
       count(*) FILTER (start_date = run_date) AS rows_opened, count(*) FILTER (end_date = run_date) AS rows_closed
FROM (SELECT DISTINCT start_date AS run_date FROM history) JOIN history ON run_date IN (start_date, end_date)
GROUP BY run_date"""
