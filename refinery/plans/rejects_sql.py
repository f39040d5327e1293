"""DuckDB SQL equivalents of the jobs that save rejected rows."""


def _numeric_reason_sql(column: str, is_int: bool = True) -> str:
    return f"""CASE WHEN {column} IS NULL THEN '{column}:null'
                    WHEN {is_int} AND TRY_CAST({column} AS INT) IS NULL THEN '{column}:overflow'
                    WHEN {column} < 0 THEN '{column}:negative' END"""


def _null_reason_sql(column: str) -> str:
    return f"CASE WHEN {column} IS NULL THEN '{column}:null' END"


def _rejects_sql(table: str, *reason_exprs: str) -> str:
    return f"SELECT *, concat_ws(', ', {', '.join(reason_exprs)}) AS reasons FROM {table} WHERE reasons <> ''"


BUSINESS_REJECTS = _rejects_sql(
    "business_raw",
    _numeric_reason_sql("stars", False),
    _numeric_reason_sql("review_count"),
    _null_reason_sql("categories"),
)

REVIEW_REJECTS = _rejects_sql(
    "review_raw",
    _numeric_reason_sql("stars", False),
    _numeric_reason_sql("useful"),
    _numeric_reason_sql("funny"),
    _numeric_reason_sql("cool"),
)

TIP_REJECTS = _rejects_sql("tip_raw", _numeric_reason_sql("compliment_count"))

USER_REJECTS = _rejects_sql(
    "user_raw",
    _numeric_reason_sql("review_count"),
    _numeric_reason_sql("average_stars", False),
    _numeric_reason_sql("fans"),
    _null_reason_sql("elite"),
    _null_reason_sql("friends"),
)
