"""Rankings, running totals and quantiles over groups that may be too large for a single task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from refinery.operators.joins import join_on
from refinery.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the row-number limit before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``running``, the group's cumulative sum of ``weight`` including the current row, and ``group_total``.

    A window over the whole group would run in a single task. Instead, the rows are range-partitioned
    into similar sizes; each partition is summed independently and offset by the preceding partitions' totals.
    """
    # Range boundaries are sampled, so materialize once to give both uses below the same partition ids.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_by, "_range"]
    group_window = Window.partitionBy(*group_by)
    partition_sums = partitioned.groupBy(*range_keys).agg(F.sum(weight).alias("_sum"))
    offsets = partition_sums.select(
        *range_keys,
        (F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")).alias(
            "_offset"
        ),
        F.sum("_sum").over(group_window).alias("group_total"),
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = join_on(partitioned, offsets, range_keys, match_nulls=True)
    return joined.withColumn(
        "running", col("_offset") + F.sum(weight).over(running_window)
    ).drop("_range", "_offset")


def exact_quantile(
    df: DataFrame, group_by: Sequence[str], column: str, quantile: Fraction
) -> DataFrame:
    """Return each group's smallest value whose cumulative share of non-null values is at least ``quantile``.

    Only the histogram of distinct values is sorted, and the comparison uses integer arithmetic.
    """
    histogram = df.filter(col(column).isNotNull()).groupBy(*group_by, column).count()
    cumulative_counts = add_running_totals(histogram, group_by, [column], col("count"))
    reaches_quantile = (
        col("running") * quantile.denominator >= col("group_total") * quantile.numerator
    )
    return (
        cumulative_counts.filter(reaches_quantile)
        .groupBy(*group_by)
        .agg(F.min(column).alias(column))
    )
