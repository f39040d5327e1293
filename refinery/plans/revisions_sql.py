"""DuckDB reference queries for the revision jobs, using their default dates."""

from refinery.plans.history_sql import HISTORY_INITIAL_LOAD
from refinery.plans.integration_sql import STAR_OVERRIDE, UNIFIED_TABLE
from refinery.plans.refresh_sql import (
    HISTORY_TRACKED_CHANGES,
    PAIR_JOIN_CONDITION,
    UNIFIED_REFRESH,
)


def _scd2_merge_sql(source_sql: str) -> str:
    return f"""
WITH revised AS ({source_sql}), marked AS (
    SELECT *, EXISTS (FROM revised s WHERE {PAIR_JOIN_CONDITION}) AS closes FROM ({HISTORY_INITIAL_LOAD}) t
)
SELECT * EXCLUDE (closes) REPLACE (if(closes, DATE '2024-02-01', end_date) AS end_date, NOT closes AS flag) FROM marked
UNION ALL
SELECT *, DATE '2024-02-01', DATE '9999-12-31', true FROM revised"""


HISTORY_TRACKED_APPLY = _scd2_merge_sql(
    f"FROM ({UNIFIED_REFRESH}) s WHERE EXISTS (FROM ({HISTORY_TRACKED_CHANGES}) t WHERE {PAIR_JOIN_CONDITION})"
)

HISTORY_STAR_CORRECTIONS = _scd2_merge_sql(
    f"""
SELECT DISTINCT * EXCLUDE (corrected) FROM ({STAR_OVERRIDE}) s
WHERE corrected AND EXISTS (FROM ({UNIFIED_TABLE}) t WHERE {PAIR_JOIN_CONDITION} AND t.stars IS DISTINCT FROM s.stars)"""
)
