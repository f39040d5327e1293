"""Running counts of tips, check-ins and data quality issues. Each micro-batch upserts only the groups it changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from refinery.functions.logic import any_of
from refinery.functions.times import utc_day
from refinery.plans.cleaning import (
    REVIEW_NUMERIC_COLUMNS,
    count_tips,
    cast_reviews,
    get_valid_tips,
)
from refinery.plans.flattening import parse_visits
from refinery.schemas import TIP_SCHEMA
from refinery.sources.tables import BucketedTable
from refinery.streaming.repeats import (
    deduplicate_with_map_side_combine,
    deduplicate_stream,
)
from refinery.streaming.sinks import (
    Trigger,
    for_each_batch,
    get_stream_table_path,
    upsert_aggregates,
)

# A review written more than this many days before its delivery is late.
LATE_AFTER_DAYS = 7


def tip_counts_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    """Return the output table of ``keep_tip_counts``."""
    return BucketedTable(
        spark, get_stream_table_path(out_dir, "tip_count"), ["business_id"]
    )


def keep_tip_counts(
    raw_tips: DataFrame, out_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain the number of valid tips per business. Duplicate raw tips count once.

    The output table holds the running totals, so streaming state is needed only for deduplication.
    """
    table = tip_counts_table(raw_tips.sparkSession, out_dir)
    tips = get_valid_tips(
        deduplicate_stream(raw_tips.select(*TIP_SCHEMA.names))
    ).select("business_id", "user_id")
    return for_each_batch(
        tips,
        lambda batch_df, batch_id: table.add_once(count_tips(batch_df), batch_id),
        table.location,
        trigger,
    )


def daily_checkins_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    """Return the output table of ``keep_daily_checkins``."""
    return BucketedTable(
        spark,
        get_stream_table_path(out_dir, "checkin_daily"),
        ["business_id", "checkin_day"],
    )


def keep_daily_checkins(
    raw_checkins: DataFrame, out_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain distinct check-in counts per business and UTC day. Check-in lists may span years and overlap.

    The output table holds the running totals, so streaming state is needed only for deduplication.
    """
    visits = deduplicate_with_map_side_combine(parse_visits(raw_checkins)).distinct()
    partial_aggregates = visits.select(
        "business_id",
        utc_day("checkin_date").alias("checkin_day"),
        lit(1).cast("bigint").alias("num_checkins"),
        col("checkin_date").alias("first_checkin"),
        col("checkin_date").alias("last_checkin"),
    )
    agg_exprs = [
        F.sum("num_checkins").alias("num_checkins"),
        F.min("first_checkin").alias("first_checkin"),
        F.max("last_checkin").alias("last_checkin"),
    ]
    return upsert_aggregates(
        partial_aggregates,
        daily_checkins_table(raw_checkins.sparkSession, out_dir),
        trigger,
        agg_exprs,
    )


def delivery_faults_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    """Return the output table of ``watch_delivery_faults``."""
    return BucketedTable(
        spark, get_stream_table_path(out_dir, "review_delivery_faults"), ["batch_date"]
    )


def watch_delivery_faults(
    delivered_reviews: DataFrame, out_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """After each micro-batch, upsert per-delivery counts of rows with negative or null values, and undated or late rows."""
    has_negative = any_of(col(name) < 0 for name in REVIEW_NUMERIC_COLUMNS)
    has_null = any_of(col(name).isNull() for name in REVIEW_NUMERIC_COLUMNS)
    is_late = datediff("batch_date", utc_day("review_date")) > LATE_AFTER_DAYS
    by_batch_date = cast_reviews(delivered_reviews, "batch_date").groupBy("batch_date")
    counts = by_batch_date.agg(
        count("*").alias("num_rows"),
        count_if(has_negative).alias("negative_rows"),
        count_if(has_null).alias("null_rows"),
        count_if(has_negative | has_null).alias("dropped_rows"),
        count_if(col("review_date").isNull()).alias("undated_rows"),
        count_if(is_late).alias("late_rows"),
    )
    return upsert_aggregates(
        counts, delivery_faults_table(delivered_reviews.sparkSession, out_dir), trigger
    )
