"""DuckDB SQL equivalents of the refresh jobs, written as full rebuilds."""

from refinery.plans.integration_sql import UNIFIED_TABLE

PAIR_JOIN_CONDITION = "s.user_id IS NOT DISTINCT FROM t.user_id AND s.business_id IS NOT DISTINCT FROM t.business_id"


def _upsert_sql(dataset: str, cutoff_date: str) -> str:
    key = f"{dataset}_id"
    filtered_updates = (
        f"{dataset}_updates WHERE {key} IS NOT NULL AND batch_date <= {cutoff_date}"
    )
    return f"""
    SELECT * FROM {dataset}_raw WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM {filtered_updates})
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, batch_date) FROM {filtered_updates}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_date DESC, update_id DESC) = 1"""


def after_deliveries_sql(query: str, cutoff_date: str = "DATE '9999-12-31'") -> str:
    """Wrap ``query`` so that it reads the raw tables with deliveries applied up to and including ``cutoff_date``."""
    return f"""
WITH businesses_now AS ({_upsert_sql("business", cutoff_date)}), users_now AS ({_upsert_sql("user", cutoff_date)}), reviews_now AS (
    SELECT * FROM review_raw
    UNION ALL BY NAME SELECT * EXCLUDE (update_id, batch_date) FROM review_updates WHERE batch_date <= {cutoff_date}
)
SELECT * FROM (
    WITH business_raw AS (FROM businesses_now), user_raw AS (FROM users_now), review_raw AS (FROM reviews_now)
    SELECT * FROM ({query})
)"""


REVIEW_UNION_DELIVERIES = """
SELECT *, NULL::DATE AS batch_date FROM review_raw UNION ALL BY NAME SELECT * EXCLUDE (update_id) FROM review_updates"""

UNIFIED_REFRESH = after_deliveries_sql(UNIFIED_TABLE)

HISTORY_DETECT_CHANGES = f"""
SELECT s.*, CASE WHEN t.known THEN 'changed' ELSE 'new' END AS change_type
FROM ({UNIFIED_REFRESH}) s
LEFT JOIN (SELECT DISTINCT user_id, business_id, latest_review_date, true AS known FROM ({UNIFIED_TABLE})) t
       ON {PAIR_JOIN_CONDITION}
WHERE t.known IS NULL OR s.latest_review_date > t.latest_review_date"""

_TRACKED_COLUMNS = """user_id, business_id,
    business_name, city, state, postal_code, stars, categories, latest_review_date, user_name"""

HISTORY_TRACKED_CHANGES = f"""
WITH source AS (SELECT {_TRACKED_COLUMNS} FROM ({UNIFIED_REFRESH})), target AS (SELECT {_TRACKED_COLUMNS} FROM ({UNIFIED_TABLE})),
differences AS (
    SELECT user_id, business_id, count(*) FILTER (is_added) AS added, count(*) FILTER (NOT is_added) AS removed
    FROM (SELECT *, true AS is_added FROM (FROM source EXCEPT FROM target)
          UNION ALL SELECT *, false FROM (FROM target EXCEPT FROM source))
    GROUP BY ALL
)
SELECT user_id, business_id,
       CASE WHEN NOT EXISTS (FROM target t WHERE {PAIR_JOIN_CONDITION}) THEN 'new'
            WHEN NOT EXISTS (FROM source t WHERE {PAIR_JOIN_CONDITION}) THEN 'gone' ELSE 'changed' END AS change_type,
       added, removed
FROM differences s"""
