"""DuckDB SQL reference queries for the export jobs."""

from refinery.plans import cleaning_sql
from refinery.plans.deliveries_sql import HISTORY_SCD2_DELIVERIES

REVIEW_SORTED_EXPORT = f"""
SELECT review_id, business_id, review_date, rank() OVER (ORDER BY business_id NULLS FIRST) AS first_position
FROM ({cleaning_sql.REVIEW_CLEAN})"""


def _key_positions_sql(table_name: str, query: str, key: str = "business_id") -> str:
    return f"""
SELECT '{table_name}' AS table_name, {key} AS sort_id, count(*) AS num_rows,
       min(place) AS first_position, max(place) AS last_position
FROM (SELECT {key}, row_number() OVER (ORDER BY {key} NULLS FIRST) AS place FROM ({query})) GROUP BY {key}"""


CLEAN_TABLES_SORTED_EXPORT = " UNION ALL ".join(
    [
        _key_positions_sql("business_clean", cleaning_sql.BUSINESS_CLEAN),
        _key_positions_sql("checkin_clean", cleaning_sql.CHECKIN_CLEAN),
        _key_positions_sql("reviewed_user_count", cleaning_sql.REVIEWED_USER_COUNT),
        _key_positions_sql("tip_clean", cleaning_sql.TIP_CLEAN),
        _key_positions_sql("tip_count", cleaning_sql.TIP_COUNT),
        _key_positions_sql("user_clean", cleaning_sql.USER_CLEAN, "user_id"),
    ]
)

HISTORY_PUBLISH = f"""
WITH publications AS (
    SELECT DATE '2024-01-01' AS publish_date UNION SELECT batch_date FROM business_updates
    UNION SELECT batch_date FROM user_updates UNION SELECT batch_date FROM review_updates
), published AS (
    SELECT * REPLACE (if(end_date > publish_date, DATE '9999-12-31', end_date) AS end_date,
                      end_date > publish_date AS flag)
    FROM publications JOIN ({HISTORY_SCD2_DELIVERIES}) ON start_date <= publish_date
)
SELECT publish_date, start_date, end_date, flag, count(*) AS num_rows,
       count(DISTINCT [user_id, business_id]) AS num_pairs, max(latest_review_date) AS latest_review_date
FROM published GROUP BY ALL"""
