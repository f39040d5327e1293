"""Streaming job entry points over a folder of input tables, each a landing folder for Parquet files."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from refinery.plans.cleaning import clean_businesses, get_valid_accounts
from refinery.plans.history import FIRST_RUN_DATE
from refinery.sources.inputs import read_input, read_inputs, read_input_stream
from refinery.streaming import counts, listings, reviews
from refinery.streaming.sinks import Trigger


def review_clean(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Clean, deduplicate and append reviews from the ``review_raw`` stream."""
    return reviews.clean_arriving_reviews(
        read_input_stream(spark, data_dir, "review_raw"), out_dir, trigger
    )


def tip_count(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain tip counts per business from the ``tip_raw`` stream."""
    return counts.keep_tip_counts(
        read_input_stream(spark, data_dir, "tip_raw"), out_dir, trigger
    )


def checkin_daily(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain check-in counts per business and day from the ``checkin_raw`` stream."""
    return counts.keep_daily_checkins(
        read_input_stream(spark, data_dir, "checkin_raw"), out_dir, trigger
    )


def quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Monitor each delivery in ``review_updates`` for negative or null values, and undated or late rows."""
    return counts.watch_delivery_faults(
        read_input_stream(spark, data_dir, "review_updates"), out_dir, trigger
    )


def pair_summary(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain the average stars and latest review per user and business from the ``review_updates`` stream."""
    initial_df = read_input(spark, data_dir, "review_raw")
    updates_df = read_input_stream(spark, data_dir, "review_updates")
    return reviews.keep_pair_summaries(initial_df, updates_df, out_dir, trigger)


def review_enrich(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Enrich the ``review_updates`` stream with business and user attributes."""
    raw_businesses, raw_users = read_inputs(spark, data_dir, "business_raw", "user_raw")
    updates_df = read_input_stream(spark, data_dir, "review_updates")
    return reviews.enrich_arriving_reviews(
        updates_df,
        clean_businesses(raw_businesses),
        get_valid_accounts(raw_users),
        out_dir,
        trigger,
    )


def business_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    trigger: Trigger = None,
    run_date: date = FIRST_RUN_DATE,
) -> StreamingQuery:
    """Maintain the SCD Type 2 history of listings from the ``business_updates`` stream."""
    initial_df = read_input(spark, data_dir, "business_raw")
    updates_df = read_input_stream(spark, data_dir, "business_updates")
    return listings.keep_listing_history(
        initial_df, updates_df, out_dir, run_date, trigger
    )
