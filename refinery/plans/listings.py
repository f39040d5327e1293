"""SCD Type 2 history of business listings, with its change log and point-in-time join.

Each record is the state of a business on a given date. Versions are derived from the states in date
order, so the result is independent of arrival order.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct

from refinery.functions.strings import alphanumeric, is_present
from refinery.functions.times import utc_day
from refinery.operators.cleaning import strip_non_alphanumeric
from refinery.operators.combine import union_sparse
from refinery.operators.history import (
    attach_version,
    check_periods,
    versions_from_states,
    with_previous_version,
)
from refinery.operators.joins import join_on
from refinery.operators.merge import latest_per_key
from refinery.plans.history import FIRST_RUN_DATE
from refinery.plans.upserts import get_reviews_after_deliveries
from refinery.session import run_concurrently
from refinery.sources.inputs import read_inputs
from refinery.sources.scratch import resolve_output_folder
from refinery.sources.tables import Table

BUSINESS_KEY = ("business_id",)
TRACKED_LISTING_COLUMNS = ("name", "address", "city", "stars", "is_open", "categories")


def get_initial_states(raw: DataFrame, start_date: date) -> DataFrame:
    """Return a state dated ``start_date`` for each business whose initial records match on the tracked columns."""
    consistent = _aggregate_initial_records(raw).filter("agreed")
    null_update_id = lit(None).cast("bigint")
    return consistent.select(
        *BUSINESS_KEY,
        "state.*",
        lit(start_date).alias("start_date"),
        null_update_id.alias("update_id"),
    )


def get_delivered_states(updates: DataFrame) -> DataFrame:
    """Return a state for each update that has a business id, effective from its batch date."""
    return _clean_and_filter_ids(updates).select(
        *BUSINESS_KEY,
        *TRACKED_LISTING_COLUMNS,
        col("batch_date").alias("start_date"),
        "update_id",
    )


def get_latest_daily_states(states: DataFrame) -> DataFrame:
    """Return the latest state per business and day. Updates take precedence over the initial state."""
    return latest_per_key(states, [*BUSINESS_KEY, "start_date"], ["update_id"])


def build_listing_versions(states: DataFrame) -> DataFrame:
    """Build one row per listing version from the latest daily states."""
    return versions_from_states(
        get_latest_daily_states(states), BUSINESS_KEY, TRACKED_LISTING_COLUMNS
    )


def build_listing_history(
    raw: DataFrame, updates: DataFrame, initial_date: date
) -> DataFrame:
    """Build the version history of all listings from the initial export and later updates."""
    return build_listing_versions(
        get_initial_states(raw, initial_date).unionByName(get_delivered_states(updates))
    )


def get_rejected_records(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return rejected records unchanged, with a ``reason`` of 'no_id' or 'conflicting_first_records'."""
    clean_id = alphanumeric("business_id")
    missing_id_records = (
        union_sparse(raw, updates)
        .withColumn("_id", clean_id)
        .filter(~is_present("_id"))
    )
    conflicting_ids = (
        _aggregate_initial_records(raw)
        .filter(~col("agreed"))
        .select(col("business_id").alias("_id"))
    )
    conflicting_records = join_on(
        raw.withColumn("_id", clean_id), conflicting_ids, ["_id"], "left_semi"
    )
    return union_sparse(
        missing_id_records.withColumn("reason", lit("no_id")),
        conflicting_records.withColumn("reason", lit("conflicting_first_records")),
    ).drop("_id")


def build_change_log(versions: DataFrame) -> DataFrame:
    """Return one row per version change: the changed columns, old and new stars, and days since the prior version."""
    return with_previous_version(
        versions, BUSINESS_KEY, TRACKED_LISTING_COLUMNS
    ).select(
        *BUSINESS_KEY,
        col("start_date").alias("change_date"),
        "changed_columns",
        col("previous.stars").alias("old_stars"),
        col("stars").alias("new_stars"),
        datediff("start_date", "previous.start_date").alias("days_valid"),
    )


def join_listings_as_of(reviews: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each review to its business's name, city and stars as of the UTC review date."""
    reviews = reviews.select("review_id", *BUSINESS_KEY, "review_date", "stars")
    return attach_version(
        reviews, versions, BUSINESS_KEY, utc_day("review_date")
    ).select(
        *reviews.columns,
        col("version.start_date").alias("version_start"),
        col("version.name").alias("business_name"),
        col("version.city").alias("city"),
        col("version.stars").alias("business_stars"),
    )


def _clean_and_filter_ids(records: DataFrame) -> DataFrame:
    return strip_non_alphanumeric(records, BUSINESS_KEY).filter(
        is_present(*BUSINESS_KEY)
    )


def _aggregate_initial_records(raw: DataFrame) -> DataFrame:
    """Return one tracked ``state`` per business, with ``agreed`` set if all its records match that state."""
    state = struct(*TRACKED_LISTING_COLUMNS)
    is_consistent = F.min(state) == F.max(state)
    return (
        _clean_and_filter_ids(raw)
        .groupBy(*BUSINESS_KEY)
        .agg(F.min(state).alias("state"), is_consistent.alias("agreed"))
    )


def business_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Write the listing history, quarantine rejected records, and return the saved history.

    The history is published only if each business has exactly one current version and no gaps.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    raw, updates = read_inputs(spark, data_dir, "business_raw", "business_updates")
    table = Table(spark, f"{out_dir}/business_history")
    version, _ = run_concurrently(
        spark,
        lambda: table.prepare_overwrite(build_listing_history(raw, updates, run_date)),
        lambda: Table(spark, f"{out_dir}/business_quarantine").overwrite(
            get_rejected_records(raw, updates)
        ),
    )
    check_periods(table.read(version), BUSINESS_KEY)
    return table.read(table.publish(version))


def business_change_log(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_RUN_DATE
) -> DataFrame:
    """Return the changes between consecutive versions of each listing."""
    return build_change_log(
        build_listing_history(
            *read_inputs(spark, data_dir, "business_raw", "business_updates"), run_date
        )
    )


def review_business_as_of(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_RUN_DATE
) -> DataFrame:
    """Join the latest version of each review to the business version in effect on its review date."""
    tables = ("review_raw", "review_updates", "business_raw", "business_updates")
    initial_reviews, review_updates, initial_listings, listing_updates = read_inputs(
        spark, data_dir, *tables
    )
    versions = build_listing_history(initial_listings, listing_updates, run_date)
    return join_listings_as_of(
        get_reviews_after_deliveries(initial_reviews, review_updates), versions
    )
