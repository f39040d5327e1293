"""DuckDB reference queries for the upsert jobs."""

from refinery.plans.cleaning_sql import valid_reviews_sql

USER_UPSERT = """
WITH source AS (
    SELECT * EXCLUDE (update_id, batch_date) FROM user_updates WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_date DESC, update_id DESC) = 1
)
SELECT t.user_id, s.name, s.review_count, t.member_since, t.useful, t.funny, t.cool, s.elite, s.friends, s.fans,
       s.average_stars, 'updated' AS merge_action
FROM user_raw t JOIN source s USING (user_id)
UNION ALL SELECT *, 'kept' FROM user_raw ANTI JOIN source USING (user_id)
UNION ALL SELECT *, 'inserted' FROM source ANTI JOIN user_raw USING (user_id)"""

REVIEW_UPSERT = f"""
SELECT * EXCLUDE (update_id)
FROM ({valid_reviews_sql("(FROM review_raw UNION ALL BY NAME FROM review_updates)", "batch_date, update_id")})
WHERE review_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY batch_date DESC NULLS LAST, update_id DESC NULLS LAST, review_date DESC NULLS LAST, useful DESC,
             funny DESC, cool DESC, stars DESC, text DESC NULLS LAST, user_id DESC NULLS LAST,
             business_id DESC NULLS LAST
) = 1"""
