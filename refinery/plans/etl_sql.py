"""DuckDB SQL equivalent of the manifest returned by a full ETL run."""

from refinery.plans import cleaning_sql, history_sql, integration_sql, refresh_sql

SAVED_TABLES = {
    "business_clean": cleaning_sql.BUSINESS_CLEAN,
    "checkin_clean": cleaning_sql.CHECKIN_CLEAN,
    "review_clean": cleaning_sql.REVIEW_CLEAN,
    "reviewed_user_count": cleaning_sql.REVIEWED_USER_COUNT,
    "tip_clean": cleaning_sql.TIP_CLEAN,
    "tip_count": cleaning_sql.TIP_COUNT,
    "user_clean": cleaning_sql.USER_CLEAN,
    "unified_table": integration_sql.UNIFIED_TABLE,
    "history_detect_changes": refresh_sql.HISTORY_DETECT_CHANGES,
    "history_scd2_apply": history_sql.HISTORY_SCD2_APPLY,
}


def _table_stats_sql(table_name: str) -> str:
    business_id_expr = "NULL" if table_name == "user_clean" else "business_id"
    return f"""
SELECT '{table_name}' AS table_name, count(*) AS num_rows, count(DISTINCT {business_id_expr}) AS num_businesses
FROM ({SAVED_TABLES[table_name]})"""


ETL_FULL_RUN = " UNION ALL ".join(_table_stats_sql(name) for name in SAVED_TABLES)
