"""Globally sorted exports: reading the files in name order yields the rows in ascending key order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, struct, xxhash64

from refinery.errors import DataCheckError
from refinery.operators.joins import join_on
from refinery.sources.scratch import materialize
from refinery.sources.tables import Table


def write_sorted(df: DataFrame, table: Table, sort_key: str) -> DataFrame:
    """Overwrite the table in ascending ``sort_key`` order, nulls first, committing only if the order is verified.

    Returns each key's ``num_rows``, ``first_position`` and ``last_position``, computed from the written files.
    """
    # Adding the row hash to the range partitioning lets a skewed key span several files.
    sorted_df = df.repartitionByRange(
        sort_key, xxhash64(*df.columns)
    ).sortWithinPartitions(sort_key)
    version = table.prepare_overwrite(sorted_df)
    key_ranges = materialize(compute_key_ranges(table.read(version), sort_key))
    check_sort_order(key_ranges, sort_key)
    table.publish(version)
    return key_ranges.groupBy(sort_key).agg(
        F.sum("size").alias("num_rows"),
        F.min("position").alias("first_position"),
        F.max(col("position") + col("size") - 1).alias("last_position"),
    )


def export_sorted(df: DataFrame, table: Table, sort_key: str) -> DataFrame:
    """Run ``write_sorted`` and read the rows back, each with the ``first_position`` of its key."""
    positions = write_sorted(df, table, sort_key).select(sort_key, "first_position")
    return join_on(table.read(), positions, [sort_key], match_nulls=True)


def compute_key_ranges(exported_df: DataFrame, sort_key: str) -> DataFrame:
    """Return the start ``position``, ``size`` and ``in_order`` flag for each file and key of a Parquet scan.

    ``position`` is a 1-based row number across the files in name order. The windows run only over aggregates
    (the keys of one file, or one summary row per file), never over individual rows.
    """
    row_index = col("_metadata.row_index")
    # Inside a struct, null compares as the lowest value instead of as unknown.
    null_safe_key = struct(sort_key)
    key_ranges = exported_df.groupBy(
        col("_metadata.file_name").alias("file"), sort_key
    ).agg(F.min(row_index).alias("first_row"), count("*").alias("size"))
    file_stats = key_ranges.groupBy("file").agg(
        F.sum("size").alias("size"),
        F.min(null_safe_key).alias("low"),
        F.max(null_safe_key).alias("high"),
    )
    file_window = Window.orderBy("file")
    file_offsets = file_stats.select(
        "file",
        (F.sum("size").over(file_window) - col("size")).alias("offset"),
        coalesce(lag("high").over(file_window) <= col("low"), lit(True)).alias(
            "follows_previous"
        ),
    )
    expected_first_row = F.sum("size").over(
        Window.partitionBy("file").orderBy(sort_key)
    ) - col("size")
    return key_ranges.join(file_offsets, "file").select(
        "file",
        sort_key,
        "size",
        (col("offset") + col("first_row") + 1).alias("position"),
        (col("follows_previous") & (col("first_row") == expected_first_row)).alias(
            "in_order"
        ),
    )


def check_sort_order(key_ranges: DataFrame, sort_key: str) -> None:
    """Raise ``DataCheckError`` if any range from ``compute_key_ranges`` is out of order, within or across files."""
    violation = key_ranges.filter(~col("in_order")).first()
    if violation is not None:
        raise DataCheckError(
            f"{violation.file} is out of order at {sort_key} {violation[sort_key]!r}"
        )
