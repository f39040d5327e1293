"""Cleaning jobs for the five raw datasets.

Every dataset goes through the same steps: explode lists, cast types, strip non-alphanumeric characters
from IDs, report and then drop rows with negative or null numeric values, and deduplicate. Tips and users
are deduplicated before cleaning, so any duplicates that cleaning creates are kept; the other datasets
are deduplicated afterwards. Output is not sorted, since no downstream step would preserve the order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from refinery.functions.digests import text_digest
from refinery.functions.strings import LIST_SEPARATOR, alphanumeric
from refinery.operators.cleaning import (
    cast_columns,
    drop_negative,
    explode_list,
    strip_non_alphanumeric,
)
from refinery.operators.quality import negative_null_report
from refinery.schemas import REVIEW_SCHEMA, TIP_SCHEMA
from refinery.sources.inputs import read_input
from refinery.sources.scratch import resolve_output_folder
from refinery.sources.tables import save_tables

# Target types for each dataset, keyed by raw column name.
BUSINESS_TYPES = {"review_count": "int", "ByAppointmentOnly": "boolean"}
REVIEW_TYPES = {"useful": "int", "funny": "int", "cool": "int", "date": "timestamp"}
TIP_TYPES = {"compliment_count": "int", "date": "timestamp"}
USER_TYPES = {"review_count": "int", "fans": "int", "member_since": "date"}

# Numeric columns that must be non-null and non-negative, by cleaned column name.
VOTE_COLUMNS = ("useful", "funny", "cool")
BUSINESS_NUMERIC_COLUMNS = ("stars", "review_count")
REVIEW_NUMERIC_COLUMNS = ("stars", *VOTE_COLUMNS)
TIP_NUMERIC_COLUMNS = ("compliment_count",)
USER_NUMERIC_COLUMNS = ("user_review_count", "user_average_stars", "fans")

# Raw names of the numeric user columns. The other datasets' numeric columns are not renamed by cleaning.
RAW_USER_NUMERIC_COLUMNS = ("review_count", "average_stars", "fans")

# Minimum and maximum star rating, inclusive.
STAR_SCALE = (1, 5)


def is_valid_star_rating() -> Column:
    """Return a predicate that checks whether ``stars`` is within ``STAR_SCALE``.

    Cleaning keeps out-of-range positive values, so rankings must apply this filter themselves.
    """
    return col("stars").between(*STAR_SCALE)


def cast_businesses(
    raw: DataFrame,
    *extra_columns: str,
    separator: str = LIST_SEPARATOR,
    keep_uncategorised: bool = False,
) -> DataFrame:
    """Return one typed, unvalidated row per listing and category, with ``extra_columns`` appended."""
    location_columns = ["city", "state", "postal_code"]
    columns = [
        "business_id",
        "name",
        "address",
        *location_columns,
        *BUSINESS_NUMERIC_COLUMNS,
        "categories",
    ]
    listings = raw.select(*columns, "attributes.ByAppointmentOnly", *extra_columns)
    listings = strip_non_alphanumeric(
        cast_columns(listings, BUSINESS_TYPES), ["business_id", *location_columns]
    )
    exploded = explode_list(
        listings, "categories", separator, keep_null=keep_uncategorised
    )
    return strip_non_alphanumeric(exploded, ["categories"])


def clean_businesses(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct business-category rows with valid stars and review counts."""
    return drop_negative(
        cast_businesses(raw, *extra_columns), BUSINESS_NUMERIC_COLUMNS
    ).distinct()


def report_business_quality(raw: DataFrame) -> DataFrame:
    """Count the negative and null values that ``clean_businesses`` drops, once per category."""
    return negative_null_report(cast_businesses(raw), BUSINESS_NUMERIC_COLUMNS)


def count_checkins(raw: DataFrame) -> DataFrame:
    """Count distinct check-ins per business, comparing the list entries as strings."""
    checkins = explode_list(
        raw.select(alphanumeric("business_id").alias("business_id"), "date"), "date"
    )
    return checkins.groupBy("business_id").agg(
        count_distinct("date").cast("int").alias("checkin_count")
    )


def cast_reviews(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one typed, unvalidated row per raw review, with ``extra_columns`` appended."""
    reviews = cast_columns(
        raw.select(*REVIEW_SCHEMA.names, *extra_columns), REVIEW_TYPES
    )
    reviews = strip_non_alphanumeric(reviews, ["review_id", "user_id", "business_id"])
    return reviews.withColumnRenamed("date", "review_date")


def get_valid_reviews(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean reviews without deduplicating, which avoids a shuffle when duplicates don't matter."""
    return drop_negative(cast_reviews(raw, *extra_columns), REVIEW_NUMERIC_COLUMNS)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Return the distinct reviews with valid stars and votes."""
    return get_valid_reviews(raw).distinct()


def hash_review_text(reviews: DataFrame) -> DataFrame:
    """Replace the review text with a digest, which is much smaller but still supports deduplication."""
    return reviews.withColumn("text", text_digest("text")).withColumnRenamed(
        "text", "text_digest"
    )


def build_review_facts(raw: DataFrame) -> DataFrame:
    """Return the rows of ``clean_reviews`` with hashed text, so jobs that don't need the text avoid shuffling it."""
    return hash_review_text(get_valid_reviews(raw)).distinct()


def report_review_quality(raw: DataFrame) -> DataFrame:
    """Count the negative and null values that ``clean_reviews`` drops, including those in duplicate rows."""
    return negative_null_report(cast_reviews(raw), REVIEW_NUMERIC_COLUMNS)


def count_reviewing_users(reviews: DataFrame) -> DataFrame:
    """Return the exact number of distinct reviewers per business."""
    reviewer_count = count_distinct("user_id").cast("int")
    return reviews.groupBy("business_id").agg(
        reviewer_count.alias("num_of_user_who_reviewed")
    )


def cast_tips(raw: DataFrame) -> DataFrame:
    """Return one typed, unvalidated row per input tip."""
    tips = strip_non_alphanumeric(
        cast_columns(raw.select(*TIP_SCHEMA.names), TIP_TYPES),
        ["user_id", "business_id"],
    )
    return tips.withColumnRenamed("date", "tip_date")


def get_valid_tips(raw: DataFrame) -> DataFrame:
    """Cast tips and keep those with a valid compliment count."""
    return drop_negative(cast_tips(raw), TIP_NUMERIC_COLUMNS)


def clean_tips(raw: DataFrame) -> DataFrame:
    """Return one row per distinct raw tip with a valid compliment count."""
    return get_valid_tips(raw.select(*TIP_SCHEMA.names).distinct())


def report_tip_quality(raw: DataFrame) -> DataFrame:
    """Count the negative and null values that ``clean_tips`` drops, once per distinct raw tip."""
    return negative_null_report(
        cast_tips(raw.select(*TIP_SCHEMA.names).distinct()), TIP_NUMERIC_COLUMNS
    )


def count_tips(tips: DataFrame) -> DataFrame:
    """Count the tips with a non-null ``user_id`` per business."""
    return tips.groupBy("business_id").agg(
        count("user_id").cast("int").alias("tip_count")
    )


def cast_users(raw: DataFrame) -> DataFrame:
    """Return one typed, unvalidated row per distinct combination of raw account, elite entry and friend."""
    exploded = explode_list(
        explode_list(_select_account_columns(raw), "friends"), "elite"
    ).distinct()
    return strip_non_alphanumeric(_cast_accounts(exploded), ["friends"])


def clean_users(raw: DataFrame) -> DataFrame:
    """Return users exploded by elite entry and friend, keeping rows with valid counts and average stars."""
    return drop_negative(cast_users(raw), USER_NUMERIC_COLUMNS)


def get_valid_accounts(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the accounts that ``clean_users`` keeps, without exploding ``elite`` and ``friends``."""
    with_both_lists = _select_account_columns(raw, *extra_columns).filter(
        col("elite").isNotNull() & col("friends").isNotNull()
    )
    return drop_negative(
        _cast_accounts(with_both_lists.drop("elite", "friends")), USER_NUMERIC_COLUMNS
    )


def report_user_quality(raw: DataFrame) -> DataFrame:
    """Count the negative and null values that ``clean_users`` drops, once per exploded row."""
    return negative_null_report(cast_users(raw), USER_NUMERIC_COLUMNS)


def _select_account_columns(raw: DataFrame, *extra_columns: str) -> DataFrame:
    columns = [
        "user_id",
        "name",
        "review_count",
        "member_since",
        "average_stars",
        "elite",
        "friends",
        "fans",
    ]
    return raw.select(*columns, *extra_columns)


def _cast_accounts(accounts: DataFrame) -> DataFrame:
    typed = strip_non_alphanumeric(cast_columns(accounts, USER_TYPES), ["user_id"])
    return typed.withColumnsRenamed(
        {name: f"user_{name}" for name in ("name", "review_count", "average_stars")}
    )


def business_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return cleaned listings, one row per business and category, and save the data quality report."""
    raw = read_input(spark, data_dir, "business_raw")
    save_tables(
        spark,
        resolve_output_folder(spark, out_dir),
        {"business_quality_report": report_business_quality(raw)},
    )
    return clean_businesses(raw)


def checkin_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct check-ins per business."""
    return count_checkins(read_input(spark, data_dir, "checkin_raw"))


def review_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return cleaned reviews, and save the data quality report and the reviewer count per business."""
    raw = read_input(spark, data_dir, "review_raw")
    side_outputs = {
        "review_quality_report": report_review_quality(raw),
        "reviewed_user_count": count_reviewing_users(get_valid_reviews(raw)),
    }
    save_tables(spark, resolve_output_folder(spark, out_dir), side_outputs)
    return clean_reviews(raw)


def tip_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return cleaned tips, and save the data quality report and the tip count per business."""
    raw = read_input(spark, data_dir, "tip_raw")
    tips = clean_tips(raw)
    side_outputs = {
        "tip_quality_report": report_tip_quality(raw),
        "tip_count": count_tips(tips),
    }
    save_tables(spark, resolve_output_folder(spark, out_dir), side_outputs)
    return tips


def user_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return cleaned accounts, one row per user, elite entry and friend, and save the data quality report."""
    raw = read_input(spark, data_dir, "user_raw")
    save_tables(
        spark,
        resolve_output_folder(spark, out_dir),
        {"user_quality_report": report_user_quality(raw)},
    )
    return clean_users(raw)


def reviewed_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reviewers per business."""
    return count_reviewing_users(
        get_valid_reviews(read_input(spark, data_dir, "review_raw"))
    )


def tip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned tips per business."""
    return count_tips(clean_tips(read_input(spark, data_dir, "tip_raw")))


def business_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative and null stars and review counts in listings."""
    return report_business_quality(read_input(spark, data_dir, "business_raw"))


def review_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative and null stars and votes in reviews."""
    return report_review_quality(read_input(spark, data_dir, "review_raw"))


def tip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative and null compliment counts in tips."""
    return report_tip_quality(read_input(spark, data_dir, "tip_raw"))


def user_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative and null review counts, average stars and fans in accounts."""
    return report_user_quality(read_input(spark, data_dir, "user_raw"))
