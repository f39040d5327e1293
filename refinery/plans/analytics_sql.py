"""DuckDB SQL reference queries for the analytics jobs."""

from refinery.plans.cleaning_sql import (
    BUSINESS_CLEAN,
    CHECKIN_CLEAN,
    REVIEW_CLEAN,
    REVIEWED_USER_COUNT,
    TIP_CLEAN,
    TIP_COUNT,
    USER_CLEAN,
)
from refinery.plans.flattening_sql import CHECKIN_EVENTS
from refinery.plans.integration_sql import UNIFIED_TABLE

BUSINESS_STATED_VS_OBSERVED = f"""
SELECT b.business_id, b.stars AS stated_stars, b.review_count AS stated_reviews,
       count(r.business_id) AS observed_reviews, avg(r.stars) AS observed_stars,
       b.review_count - count(r.business_id) AS review_gap
FROM (SELECT DISTINCT business_id, stars, review_count FROM ({BUSINESS_CLEAN}) WHERE business_id <> '') b
LEFT JOIN ({REVIEW_CLEAN}) r ON r.business_id = b.business_id
GROUP BY 1, 2, 3"""

BUSINESS_ENGAGEMENT = f"""
WITH listed AS (SELECT business_id, count(DISTINCT nullif(categories, '')) AS n FROM ({BUSINESS_CLEAN}) GROUP BY ALL)
SELECT business_id, n IS NOT NULL AS is_listed, coalesce(n, 0)::INT AS num_categories,
       coalesce(tip_count, 0) AS tip_count, coalesce(checkin_count, 0) AS checkin_count,
       coalesce(num_of_user_who_reviewed, 0) AS num_of_user_who_reviewed
FROM listed FULL JOIN ({TIP_COUNT}) USING (business_id) FULL JOIN ({CHECKIN_CLEAN}) USING (business_id)
FULL JOIN ({REVIEWED_USER_COUNT}) USING (business_id)
WHERE business_id <> ''"""

USER_ACTIVITY = f"""
WITH events AS (
    SELECT user_id, business_id, stars, review_date AS time, 'review' AS kind FROM ({REVIEW_CLEAN})
    UNION ALL SELECT user_id, business_id, NULL, tip_date, 'tip' FROM ({TIP_CLEAN})
    UNION ALL SELECT user_id, NULL, NULL, NULL, 'profile' FROM ({USER_CLEAN})
)
SELECT user_id, bool_or(kind = 'profile') AS has_profile, count(*) FILTER (kind = 'review') AS num_reviews,
       count(*) FILTER (kind = 'tip') AS num_tips, count(DISTINCT nullif(business_id, '')) AS num_businesses,
       avg(stars) AS avg_stars, min(time) AS first_active, max(time) AS last_active
FROM events WHERE user_id <> '' GROUP BY user_id"""

CATEGORY_CITY_RATINGS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY state, city, categories, business_id) = 1 AS first_of_business,
           row_number() OVER (PARTITION BY state, city, categories, business_id, user_id) = 1 AS first_of_pair
    FROM ({UNIFIED_TABLE}) WHERE categories <> ''
)
SELECT state, city, categories, count(DISTINCT business_id) AS num_businesses, count(DISTINCT user_id) AS num_reviewers,
       coalesce(sum(tip_count) FILTER (first_of_business), 0)::BIGINT AS num_tips,
       coalesce(sum(checkin_count) FILTER (first_of_business), 0)::BIGINT AS num_checkins,
       avg(avg_stars_single_user) FILTER (first_of_pair AND user_id IS NOT NULL) AS avg_stars
FROM numbered GROUP BY state, city, categories"""

TOP_BUSINESSES = f"""
WITH ratings AS (
    SELECT business_id, count(*) AS num_reviews, sum(stars) / count(*) AS avg_stars
    FROM ({REVIEW_CLEAN}) WHERE stars BETWEEN 1 AND 5 GROUP BY ALL HAVING count(*) >= 5
)
SELECT state, categories,
       row_number() OVER (
           PARTITION BY state, categories ORDER BY avg_stars DESC, num_reviews DESC, business_id
       )::INT AS place,
       business_id, num_reviews, avg_stars
FROM (SELECT DISTINCT state, categories, business_id FROM ({BUSINESS_CLEAN})) JOIN ratings USING (business_id)
WHERE state <> '' AND categories <> '' AND business_id <> ''
QUALIFY place <= 10"""

BUSINESS_MONTHLY_RATINGS = f"""
SELECT DISTINCT business_id, month_start, count(*) OVER that_month AS num_reviews,
       sum(stars) OVER that_month / num_reviews AS avg_stars, count(*) OVER so_far AS reviews_to_date,
       sum(stars) OVER so_far / reviews_to_date AS stars_to_date
FROM (SELECT *, date_trunc('month', review_date)::DATE AS month_start FROM ({REVIEW_CLEAN}))
WHERE stars BETWEEN 1 AND 5 AND review_date IS NOT NULL AND business_id <> ''
WINDOW that_month AS (PARTITION BY business_id, month_start),
       so_far AS (PARTITION BY business_id ORDER BY month_start)"""

CHECKIN_PEAK_HOURS = f"""
SELECT categories, isodow(checkin_date)::INT AS weekday, hour(checkin_date)::INT AS hour_of_day,
       count(*) AS num_checkins, count(*) / sum(count(*)) OVER category AS share,
       count(*) = max(count(*)) OVER category AS is_peak
FROM ({CHECKIN_EVENTS}) JOIN (SELECT DISTINCT business_id, categories FROM ({BUSINESS_CLEAN})) USING (business_id)
WHERE categories <> '' GROUP BY 1, 2, 3 WINDOW category AS (PARTITION BY categories)"""
