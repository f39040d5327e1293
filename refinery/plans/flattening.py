"""Flatten delimited lists and JSON strings in the raw datasets into typed rows and columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from refinery.functions.json_text import parse_object
from refinery.functions.strings import alphanumeric, is_present
from refinery.functions.times import parse_time
from refinery.operators.cleaning import explode_list, strip_non_alphanumeric
from refinery.schemas import TEXT, record
from refinery.sources.inputs import read_input

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_visits(raw_checkins: DataFrame) -> DataFrame:
    """Return one row per check-in with a business ID and a valid timestamp, keeping duplicates."""
    checkins = strip_non_alphanumeric(raw_checkins, ["business_id"]).filter(
        is_present("business_id")
    )
    visits = explode_list(checkins, "date").select(
        "business_id", parse_time(col("date")).alias("checkin_date")
    )
    return visits.filter(col("checkin_date").isNotNull())


def get_distinct_visits(raw_checkins: DataFrame) -> DataFrame:
    """Return valid check-ins, deduplicated by business and timestamp."""
    return parse_visits(raw_checkins).distinct()


def explode_elite_years(raw_users: DataFrame) -> DataFrame:
    """Return one row per distinct user and four-digit elite year, ignoring spaces around each year."""
    users = strip_non_alphanumeric(raw_users, ["user_id"]).filter(is_present("user_id"))
    years = explode_list(users, "elite", ",").filter(
        col("elite").rlike(r"\A *\d{4} *\z")
    )
    return years.select(
        "user_id", col("elite").try_cast("int").alias("elite_year")
    ).distinct()


def flatten_hours(raw_businesses: DataFrame) -> DataFrame:
    """Return each business's distinct opening hours with one column per weekday, all null if parsing fails."""
    hours_schema = record(**dict.fromkeys(WEEKDAYS, TEXT))
    listings = raw_businesses.select(
        alphanumeric("business_id").alias("business_id"),
        parse_object(col("hours"), hours_schema).alias("hours"),
    )
    return listings.select(
        "business_id", *(col("hours")[day].alias(f"{day}_hours") for day in WEEKDAYS)
    ).distinct()


def checkin_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per distinct check-in event."""
    return get_distinct_visits(read_input(spark, data_dir, "checkin_raw"))


def user_elite_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and year of elite status."""
    return explode_elite_years(read_input(spark, data_dir, "user_raw"))


def business_hours_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business listing's opening hours, with one column per weekday."""
    return flatten_hours(read_input(spark, data_dir, "business_raw"))
