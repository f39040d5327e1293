"""DuckDB SQL reference queries for the integration jobs."""

from refinery.plans.cleaning_sql import (
    BUSINESS_CLEAN,
    CHECKIN_CLEAN,
    REVIEW_CLEAN,
    REVIEWED_USER_COUNT,
    TIP_COUNT,
    USER_CLEAN,
    strip_non_alphanumeric_sql,
)

REVIEW_PAIR_SUMMARY = f"""
SELECT user_id, business_id, avg(stars) AS avg_stars_single_user, max(review_date) AS latest_review_date
FROM ({REVIEW_CLEAN}) GROUP BY ALL"""

UNIFIED_TABLE = f"""
SELECT DISTINCT p.user_id, t.business_id, tip_count, checkin_count, num_of_user_who_reviewed,
       b.name AS business_name, city, state, postal_code, stars, review_count, categories,
       avg_stars_single_user, latest_review_date, user_name, member_since
FROM ({TIP_COUNT}) t
LEFT JOIN ({CHECKIN_CLEAN}) c ON c.business_id = t.business_id
LEFT JOIN ({REVIEWED_USER_COUNT}) n ON n.business_id = t.business_id
LEFT JOIN ({BUSINESS_CLEAN}) b ON b.business_id = t.business_id
LEFT JOIN ({REVIEW_PAIR_SUMMARY}) p ON p.business_id = t.business_id
LEFT JOIN (SELECT DISTINCT user_id, user_name, member_since FROM ({USER_CLEAN})) u ON u.user_id = p.user_id"""

STAR_OVERRIDE = f"""
WITH corrections AS (
    SELECT {strip_non_alphanumeric_sql("user_id")} AS user_id, {strip_non_alphanumeric_sql("business_id")} AS business_id,
           arg_max(stars, correction_id) AS stars
    FROM star_corrections WHERE stars IS NOT NULL GROUP BY 1, 2
)
SELECT u.* REPLACE (coalesce(c.stars, u.stars) AS stars), c.stars IS NOT NULL AS corrected
FROM ({UNIFIED_TABLE}) u LEFT JOIN corrections c ON c.user_id = u.user_id AND c.business_id = u.business_id"""
