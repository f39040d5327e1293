"""DuckDB reference queries for the repair jobs."""

from refinery.plans.cleaning_sql import (
    REVIEW_CLEAN,
    strip_non_alphanumeric_sql,
    cast_businesses_sql,
)


def _lower_median_sql(column: str, window: str) -> str:
    values = f"list({column}) FILTER ({column} IS NOT NULL) OVER ({window})"
    return f"list_sort({values})[(count({column}) OVER ({window}) + 1) // 2]"


def _filled(column: str) -> str:
    state_median = f"CASE WHEN state IS NOT NULL THEN {_lower_median_sql(column, 'PARTITION BY state')} END"
    return f"coalesce({column}, {state_median}, {_lower_median_sql(column, '')})"


def _within_limit_sql(vote: str) -> str:
    return f"{vote} <= (SELECT list({vote} ORDER BY {vote})[(count(*) * 999 + 999) // 1000] FROM reviews)"


BUSINESS_CLEAN_LENIENT = f"""
SELECT DISTINCT * FROM ({cast_businesses_sql("coalesce(string_split(categories, ','), [NULL])")})
WHERE coalesce(stars, 0) >= 0 AND coalesce(review_count, 0) >= 0"""

BUSINESS_FILL_MISSING = f"""
WITH listings AS (
    SELECT DISTINCT {strip_non_alphanumeric_sql("business_id")} AS business_id, {strip_non_alphanumeric_sql("state")} AS state, stars, review_count
    FROM business_raw
), valid AS (
    SELECT business_id, state, CASE WHEN stars BETWEEN 1 AND 5 THEN stars END AS s,
           CASE WHEN review_count BETWEEN 0 AND 2147483647 THEN review_count END AS n
    FROM listings
)
SELECT business_id, state, {_filled("s")} AS stars, {_filled("n")}::INT AS review_count,
       s IS NULL AS stars_filled, n IS NULL AS review_count_filled
FROM valid"""

REVIEW_OUTLIER_FILTER = f"""
WITH reviews AS ({REVIEW_CLEAN})
SELECT * FROM reviews
WHERE stars BETWEEN 1 AND 5 AND {_within_limit_sql("useful")} AND {_within_limit_sql("funny")} AND {_within_limit_sql("cool")}"""
