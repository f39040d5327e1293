"""Key-based merge operations: latest-record deduplication, upserts and column overrides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from refinery.errors import DataCheckError
from refinery.functions.logic import all_of
from refinery.operators.joins import join_on


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result is deterministic across task retries. Partial
    aggregation means each task shuffles at most one row per key.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DataCheckError`` on duplicate keys. Rows with a null in any key column are ignored."""
    non_null_rows = df.filter(all_of(col(key).isNotNull() for key in keys))
    duplicate = non_null_rows.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise DataCheckError(
            f"a merge source must not repeat a key, but has {duplicate.asDict()}"
        )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target``, tagging each row with a ``merge_action`` of 'updated', 'inserted' or 'kept'.

    Matched target rows take the source's ``update_columns`` (all non-key columns by default), including
    nulls. Unmatched source rows are inserted in full. Null keys never match, and duplicate source keys
    raise ``DataCheckError``.

    Updates and inserts use separate joins because a full outer join supports neither broadcast nor skew splitting.
    """
    require_unique_keys(source, keys)
    if update_columns is None:
        update_columns = [name for name in target.columns if name not in keys]
    updates = source.select(*keys, struct(*update_columns).alias("_offer"))
    is_matched = col("_offer").isNotNull()
    assignments = {
        name: when(is_matched, col("_offer")[name]).otherwise(col(name))
        for name in update_columns
    }
    assignments["merge_action"] = when(is_matched, "updated").otherwise("kept")
    existing = (
        join_on(target, updates, keys, "left").withColumns(assignments).drop("_offer")
    )
    inserts = join_on(
        source.select(*target.columns),
        target.select(*keys).distinct(),
        keys,
        "left_anti",
    )
    return existing.unionByName(inserts.withColumn("merge_action", lit("inserted")))


def filter_newer_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return source rows strictly newer by ``order_by`` than all target rows with the same key. Nulls sort lowest."""
    target_versions = target.select(*keys, struct(*order_by).alias("_saved"))
    return join_on(
        source,
        target_versions,
        keys,
        "left_anti",
        where=col("_saved") >= struct(*order_by),
    )


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all source rows plus the target rows whose key is not in the source. Null keys never match."""
    unmatched_target = join_on(
        target, source.select(*keys).distinct(), keys, "left_anti"
    )
    return unmatched_target.unionByName(source.select(*target.columns))


def override_column(
    df: DataFrame, overrides: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Overwrite ``column`` from ``overrides`` (one row per key) where the key matches, and add a ``corrected`` flag."""
    updates = overrides.select(*keys, struct(column).alias("_offer"))
    is_matched = col("_offer").isNotNull()
    value = when(is_matched, col("_offer")[column]).otherwise(col(column))
    return (
        join_on(df, updates, keys, "left")
        .withColumns({column: value, "corrected": is_matched})
        .drop("_offer")
    )
