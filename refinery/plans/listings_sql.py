"""DuckDB SQL equivalents of the listing history jobs."""

from refinery.plans.cleaning_sql import strip_non_alphanumeric_sql
from refinery.plans.upserts_sql import REVIEW_UPSERT

_TRACKED_COLUMNS = "name, address, city, stars, is_open, categories"
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER w, '{name}', NULL)"
    for name in _TRACKED_COLUMNS.split(", ")
)
_VERSION_WINDOW = "WINDOW w AS (PARTITION BY business_id ORDER BY start_date)"

BUSINESS_HISTORY = f"""
WITH first_records AS (
    SELECT DISTINCT {strip_non_alphanumeric_sql("business_id")} AS business_id, {_TRACKED_COLUMNS} FROM business_raw
), states AS (
    SELECT *, DATE '2024-01-01' AS start_date, NULL AS update_id FROM first_records
    QUALIFY count(*) OVER (PARTITION BY business_id) = 1
    UNION ALL SELECT {strip_non_alphanumeric_sql("business_id")}, {_TRACKED_COLUMNS}, batch_date, update_id FROM business_updates
), daily AS (
    SELECT * FROM states WHERE business_id <> ''
    QUALIFY row_number() OVER (PARTITION BY business_id, start_date ORDER BY update_id DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM daily {_VERSION_WINDOW} QUALIFY row_number() OVER w = 1 OR concat_ws('', {_CHANGED_COLUMN_EXPRS}) <> ''
)
SELECT business_id, {_TRACKED_COLUMNS}, start_date, coalesce(lead(start_date) OVER w, DATE '9999-12-31') AS end_date,
       lead(start_date) OVER w IS NULL AS flag
FROM starts {_VERSION_WINDOW}"""

BUSINESS_CHANGE_LOG = f"""
SELECT business_id, start_date AS change_date, concat_ws(', ', {_CHANGED_COLUMN_EXPRS}) AS changed_columns,
       lag(stars) OVER w AS old_stars, stars AS new_stars, (start_date - lag(start_date) OVER w)::INT AS days_valid
FROM ({BUSINESS_HISTORY}) {_VERSION_WINDOW} QUALIFY row_number() OVER w > 1"""

REVIEW_BUSINESS_AS_OF = f"""
WITH versions AS (SELECT *, row_number() OVER w = 1 AS is_first FROM ({BUSINESS_HISTORY}) {_VERSION_WINDOW})
SELECT r.review_id, r.business_id, r.review_date, r.stars,
       v.start_date AS version_start, v.name AS business_name, v.city, v.stars AS business_stars
FROM ({REVIEW_UPSERT}) r
LEFT JOIN versions v ON v.business_id = r.business_id AND r.review_date::DATE < v.end_date
                    AND (v.is_first OR v.start_date <= r.review_date::DATE)"""
