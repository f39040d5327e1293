"""DuckDB SQL reference queries for the audit jobs."""

from refinery.plans.cleaning_sql import (
    BUSINESS_CLEAN,
    REVIEW_CLEAN,
    TIP_COUNT,
    USER_CLEAN,
    to_boolean_sql,
    to_timestamp_sql,
    strip_non_alphanumeric_sql,
)
from refinery.plans.integration_sql import UNIFIED_TABLE
from refinery.schemas import DATASET_SCHEMAS, REAL, WHOLE


def _union_all(*statements: str) -> str:
    return " UNION ALL ".join(
        f"SELECT * FROM ({statement})" for statement in statements
    )


def _inventory_sql(dataset: str) -> str:
    return f"""
SELECT '{dataset.capitalize()} Dataset' AS dataset_name, count(*) AS num_rows,
       (SELECT string_agg(column_name, ', ') FROM (DESCRIBE {dataset}_raw)) AS column_names
FROM {dataset}_raw"""


def _cast_failures_sql(table: str, column: str, target_type: str) -> str:
    value = "attributes.ByAppointmentOnly" if target_type == "boolean" else column
    converted = {
        "int": f"TRY_CAST({value} AS INT)",
        "boolean": to_boolean_sql(value),
    }.get(target_type, to_timestamp_sql(value))
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{target_type}' AS target_type,
       count(*) FILTER (before IS NULL) AS null_before,
       count(*) FILTER (before IS NOT NULL AND after IS NULL) AS failed, count(after) AS converted
FROM (SELECT {value} AS before, {converted} AS after FROM {table})"""


def _id_collisions_sql(dataset: str) -> str:
    key = f"{dataset}_id"
    return f"""
SELECT '{dataset}_raw' AS table_name, {strip_non_alphanumeric_sql(key)} AS clean_id, count(DISTINCT {key}) AS raw_ids,
       count(*) AS num_rows, min({key}) AS first_raw_id, max({key}) AS last_raw_id
FROM {dataset}_raw GROUP BY clean_id HAVING raw_ids > 1"""


def _duplicates_sql(table: str, id_columns: list[str], keys: list[str]) -> str:
    replacements = ", ".join(
        f"{strip_non_alphanumeric_sql(name)} AS {name}" for name in id_columns
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"""
WITH cleaned AS (SELECT DISTINCT * REPLACE ({replacements}) FROM {table})
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS num_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(*) FROM cleaned) AS distinct_after_cleaning, count(*) AS conflicting_keys
FROM (SELECT 1 FROM cleaned WHERE {keys_not_null} GROUP BY {", ".join(keys)} HAVING count(*) > 1)"""


def _orphans_sql(table: str, parent: str) -> str:
    key = strip_non_alphanumeric_sql(f"{parent}_id")
    return f"""
SELECT '{table}' AS table_name, '{parent}_id' AS column_name, count(*) AS num_rows,
       count(*) FILTER (coalesce(id, '') = '') AS missing_rows,
       count(*) FILTER (id <> '' AND known IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (id <> '' AND known IS NULL) AS orphan_ids
FROM (SELECT {key} AS id FROM {table}) LEFT JOIN (SELECT DISTINCT {key} AS known FROM {parent}_raw) ON id = known"""


def _column_profile_sql(table: str, column: str, is_numeric: bool) -> str:
    column = column.replace("attributes", "attributes.ByAppointmentOnly")
    empty_count, max_length = (
        ("NULL", "NULL")
        if is_numeric
        else (f"count(*) FILTER ({column} = '')", f"max(length({column}))")
    )
    negative_count = f"count(*) FILTER ({column} < 0)" if is_numeric else "NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_count,
       count(DISTINCT {column}) AS distinct_count, ({empty_count})::BIGINT AS empty_count, ({max_length})::BIGINT AS max_length,
       ({negative_count})::BIGINT AS negative_count, count({column}) = 0 AS all_null
FROM {table}"""


def _key_check_sql(key_name: str, *keys: str) -> str:
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    return f"""
SELECT '{key_name}' AS key_name, (SELECT count(*) FROM unified) AS num_rows,
       (SELECT count(*) FROM unified WHERE {has_null_key}) AS null_key_rows, count(*) AS num_keys,
       count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows_per_key, repeated_keys = 0 AS is_unique
FROM (SELECT count(*) AS n FROM unified GROUP BY {", ".join(keys)})"""


DATASET_INVENTORY = _union_all(
    *(_inventory_sql(dataset) for dataset in DATASET_SCHEMAS)
)

CAST_FAILURE_REPORT = _union_all(
    _cast_failures_sql("business_raw", "review_count", "int"),
    _cast_failures_sql("business_raw", "ByAppointmentOnly", "boolean"),
    *(
        _cast_failures_sql("review_raw", vote, "int")
        for vote in ("useful", "funny", "cool")
    ),
    _cast_failures_sql("review_raw", "date", "timestamp"),
    _cast_failures_sql("tip_raw", "compliment_count", "int"),
    _cast_failures_sql("tip_raw", "date", "timestamp"),
    _cast_failures_sql("user_raw", "review_count", "int"),
    _cast_failures_sql("user_raw", "fans", "int"),
    _cast_failures_sql("user_raw", "member_since", "date"),
)

ID_COLLISION_REPORT = _union_all(
    _id_collisions_sql("business"),
    _id_collisions_sql("review"),
    _id_collisions_sql("user"),
)

DUPLICATE_REPORT = _union_all(
    _duplicates_sql("business_raw", ["business_id"], ["business_id"]),
    _duplicates_sql("checkin_raw", ["business_id"], ["business_id"]),
    _duplicates_sql(
        "review_raw", ["review_id", "user_id", "business_id"], ["review_id"]
    ),
    _duplicates_sql(
        "tip_raw", ["user_id", "business_id"], ["user_id", "business_id", "date"]
    ),
    _duplicates_sql("user_raw", ["user_id"], ["user_id"]),
)

ORPHAN_REPORT = _union_all(
    *(
        _orphans_sql(table, "business")
        for table in ("review_raw", "tip_raw", "checkin_raw")
    ),
    *(_orphans_sql(table, "user") for table in ("review_raw", "tip_raw")),
)

COLUMN_PROFILE = _union_all(
    *(
        _column_profile_sql(
            f"{dataset}_raw", field.name, field.dataType in (REAL, WHOLE)
        )
        for dataset, schema in DATASET_SCHEMAS.items()
        for field in schema
    )
)

MERGE_KEY_CHECK = f"""
WITH unified AS ({UNIFIED_TABLE})
{_key_check_sql("user_business", "user_id", "business_id")}
UNION ALL {_key_check_sql("user_business_category", "user_id", "business_id", "categories")}"""

UNIFY_COVERAGE = f"""
WITH outcomes AS (
    SELECT business_id, CASE
        WHEN business_id IS NULL THEN 'no_business_id'
        WHEN NOT EXISTS (FROM ({TIP_COUNT}) t WHERE t.business_id = r.business_id) THEN 'no_tips'
        WHEN NOT EXISTS (FROM ({BUSINESS_CLEAN}) b WHERE b.business_id = r.business_id) THEN 'no_business_record'
        WHEN NOT EXISTS (FROM ({USER_CLEAN}) u WHERE u.user_id = r.user_id) THEN 'no_user_record'
        ELSE 'complete' END AS outcome
    FROM ({REVIEW_CLEAN}) r
)
SELECT outcome, count(*) AS num_reviews, count(DISTINCT business_id) AS num_businesses,
       count(*) / (SELECT count(*) FROM outcomes) AS share
FROM outcomes GROUP BY outcome"""
