"""DuckDB SQL reference queries for the flattening jobs."""

from refinery.plans.cleaning_sql import to_timestamp_sql, strip_non_alphanumeric_sql

CHECKIN_EVENTS = f"""
WITH items AS (
    SELECT {strip_non_alphanumeric_sql("business_id")} AS business_id, unnest(string_split(date, ', ')) AS item FROM checkin_raw
)
SELECT DISTINCT business_id, {to_timestamp_sql("item")} AS checkin_date
FROM items WHERE business_id <> '' AND checkin_date IS NOT NULL"""

USER_ELITE_YEARS = f"""
WITH items AS (
    SELECT {strip_non_alphanumeric_sql("user_id")} AS user_id, trim(unnest(string_split(elite, ',')), ' ') AS item FROM user_raw
)
SELECT DISTINCT user_id, item::INT AS elite_year
FROM items WHERE user_id <> '' AND regexp_full_match(item, '[0-9]{{4}}')"""

BUSINESS_HOURS_FLAT = f"""
SELECT DISTINCT {strip_non_alphanumeric_sql("business_id")} AS business_id,
       week->>'Monday' AS Monday_hours, week->>'Tuesday' AS Tuesday_hours, week->>'Wednesday' AS Wednesday_hours,
       week->>'Thursday' AS Thursday_hours, week->>'Friday' AS Friday_hours, week->>'Saturday' AS Saturday_hours,
       week->>'Sunday' AS Sunday_hours
FROM (SELECT business_id, TRY_CAST(hours AS JSON) AS week FROM business_raw)"""
