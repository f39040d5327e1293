"""DuckDB SQL reference queries for the history jobs, using their default dates."""

from refinery.plans.integration_sql import UNIFIED_TABLE
from refinery.plans.refresh_sql import HISTORY_DETECT_CHANGES, PAIR_JOIN_CONDITION

HISTORY_INITIAL_LOAD = f"""
SELECT *, DATE '2024-01-01' AS start_date, DATE '9999-12-31' AS end_date, true AS flag FROM ({UNIFIED_TABLE})"""


def _merge_sql(inserted_types: str) -> str:
    return f"""
WITH changes AS ({HISTORY_DETECT_CHANGES}), marked AS (
    SELECT *, EXISTS (FROM changes s WHERE {PAIR_JOIN_CONDITION}) AS closes FROM ({HISTORY_INITIAL_LOAD}) t
)
SELECT * EXCLUDE (closes) REPLACE (if(closes, DATE '2024-02-01', end_date) AS end_date, NOT closes AS flag) FROM marked
UNION ALL
SELECT * EXCLUDE (change_type), DATE '2024-02-01', DATE '9999-12-31', true
FROM changes WHERE change_type IN ({inserted_types})"""


def _summary_sql(backup_date: str, history_query: str) -> str:
    return f"""
SELECT DATE '{backup_date}' AS backup_date, count(*) AS num_rows, count(*) FILTER (flag) AS current_rows,
       count(*) FILTER (NOT flag) AS closed_rows, count(DISTINCT [user_id, business_id]) AS num_pairs,
       max(latest_review_date) AS latest_review_date
FROM ({history_query})"""


HISTORY_MERGE = _merge_sql("'new'")
HISTORY_SCD2_APPLY = _merge_sql("'new', 'changed'")

HISTORY_BACKUP_RESTORE = f"""
{_summary_sql("2024-01-01", HISTORY_INITIAL_LOAD)} UNION ALL {_summary_sql("2024-02-01", HISTORY_SCD2_APPLY)}"""
