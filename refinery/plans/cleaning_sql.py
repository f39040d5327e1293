"""DuckDB SQL equivalents of the cleaning jobs."""


def strip_non_alphanumeric_sql(column: str) -> str:
    """Return SQL that strips non-alphanumeric characters from a string column."""
    return f"regexp_replace({column}, '[^a-zA-Z0-9]', '', 'g')"


def to_timestamp_sql(column: str) -> str:
    """Return SQL that parses a string column as a timestamp, yielding null for invalid values."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    is_valid_format = (
        f"regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_valid_format} THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"


def to_boolean_sql(column: str) -> str:
    """Return SQL that parses a string column as a boolean, yielding null for invalid values."""
    token = rf"lower(regexp_extract({column}, '^[\s\v]*(\w+)[\s\v]*$', 1))"
    return f"""CASE WHEN {token} IN ('true', 't', 'yes', 'y', '1') THEN true
                    WHEN {token} IN ('false', 'f', 'no', 'n', '0') THEN false END"""


def cast_reviews_sql(table: str, extra_columns: str = "") -> str:
    """Return SQL that selects typed, unvalidated rows from a table of raw reviews."""
    return f"""
SELECT {strip_non_alphanumeric_sql("review_id")} AS review_id, {strip_non_alphanumeric_sql("user_id")} AS user_id,
       {strip_non_alphanumeric_sql("business_id")} AS business_id, stars, TRY_CAST(useful AS INT) AS useful,
       TRY_CAST(funny AS INT) AS funny, TRY_CAST(cool AS INT) AS cool, text,
       {to_timestamp_sql("date")} AS review_date, {extra_columns}
FROM {table}"""


def valid_reviews_sql(table: str, extra_columns: str = "") -> str:
    """Return SQL that selects typed reviews with valid stars and votes, without deduplicating."""
    return f"FROM ({cast_reviews_sql(table, extra_columns)}) WHERE stars >= 0 AND useful >= 0 AND funny >= 0 AND cool >= 0"


def _quality_report_sql(rows: str, *columns: str) -> str:
    negative_counts = [
        f"count(*) FILTER ({name} < 0) AS {name}_negative_count" for name in columns
    ]
    null_counts = [
        f"count(*) FILTER ({name} IS NULL) AS {name}_null_count" for name in columns
    ]
    return f"SELECT {', '.join(negative_counts + null_counts)} FROM ({rows})"


def cast_businesses_sql(categories_expr: str) -> str:
    """Return SQL that selects typed listings, one row per element of the list expression ``categories_expr``."""
    return f"""
SELECT {strip_non_alphanumeric_sql("business_id")} AS business_id, name, address, {strip_non_alphanumeric_sql("city")} AS city,
       {strip_non_alphanumeric_sql("state")} AS state, {strip_non_alphanumeric_sql("postal_code")} AS postal_code, stars,
       TRY_CAST(review_count AS INT) AS review_count, {strip_non_alphanumeric_sql(f"unnest({categories_expr})")} AS categories,
       {to_boolean_sql("attributes.ByAppointmentOnly")} AS ByAppointmentOnly
FROM business_raw"""


_TYPED_BUSINESSES = cast_businesses_sql("string_split(categories, ', ')")

_TYPED_TIPS = f"""
SELECT {strip_non_alphanumeric_sql("user_id")} AS user_id, {strip_non_alphanumeric_sql("business_id")} AS business_id, text,
       {to_timestamp_sql("date")} AS tip_date, TRY_CAST(compliment_count AS INT) AS compliment_count
FROM (SELECT DISTINCT * FROM tip_raw)"""

_TYPED_USERS = f"""
SELECT {strip_non_alphanumeric_sql("user_id")} AS user_id, name AS user_name, TRY_CAST(review_count AS INT) AS user_review_count,
       ({to_timestamp_sql("member_since")})::DATE AS member_since, average_stars AS user_average_stars, elite,
       {strip_non_alphanumeric_sql("friend")} AS friends, TRY_CAST(fans AS INT) AS fans
FROM (SELECT DISTINCT user_id, name, review_count, member_since, average_stars, e.item AS elite, friend, fans
      FROM user_raw, unnest(string_split(elite, ', ')) e(item), unnest(string_split(friends, ', ')) f(friend))"""

BUSINESS_CLEAN = f"SELECT DISTINCT * FROM ({_TYPED_BUSINESSES}) WHERE stars >= 0 AND review_count >= 0"

CHECKIN_CLEAN = f"""
SELECT business_id, count(DISTINCT item)::INT AS checkin_count
FROM (SELECT {strip_non_alphanumeric_sql("business_id")} AS business_id, unnest(string_split(date, ', ')) AS item FROM checkin_raw)
GROUP BY business_id"""

REVIEW_CLEAN = f"SELECT DISTINCT * FROM ({valid_reviews_sql('review_raw')})"

TIP_CLEAN = f"SELECT * FROM ({_TYPED_TIPS}) WHERE compliment_count >= 0"

USER_CLEAN = f"SELECT * FROM ({_TYPED_USERS}) WHERE user_review_count >= 0 AND user_average_stars >= 0 AND fans >= 0"

REVIEWED_USER_COUNT = f"""
SELECT business_id, count(DISTINCT user_id)::INT AS num_of_user_who_reviewed FROM ({REVIEW_CLEAN}) GROUP BY ALL"""

TIP_COUNT = f"SELECT business_id, count(user_id)::INT AS tip_count FROM ({TIP_CLEAN}) GROUP BY ALL"

BUSINESS_QUALITY_REPORT = _quality_report_sql(
    _TYPED_BUSINESSES, "stars", "review_count"
)
REVIEW_QUALITY_REPORT = _quality_report_sql(
    cast_reviews_sql("review_raw"), "stars", "useful", "funny", "cool"
)
TIP_QUALITY_REPORT = _quality_report_sql(_TYPED_TIPS, "compliment_count")
USER_QUALITY_REPORT = _quality_report_sql(
    _TYPED_USERS, "user_review_count", "user_average_stars", "fans"
)
