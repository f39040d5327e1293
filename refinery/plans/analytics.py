"""Aggregate metrics for businesses, users, locations and categories.

Reviews and visits are pre-aggregated to a few rows per business before being joined to categories,
so popular businesses do not skew the join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    nullif,
    trunc,
)

from refinery.functions.logic import total
from refinery.functions.strings import is_present
from refinery.functions.times import utc_day, utc_hour, utc_weekday
from refinery.operators.combine import union_sparse
from refinery.operators.joins import join_on
from refinery.operators.ranking import top_n_per_group
from refinery.plans.cleaning import (
    clean_businesses,
    clean_tips,
    count_checkins,
    count_reviewing_users,
    count_tips,
    is_valid_star_rating,
    build_review_facts,
    get_valid_accounts,
    get_valid_reviews,
)
from refinery.plans.flattening import get_distinct_visits
from refinery.plans.integration import PAIR_KEY, UnifiedParts
from refinery.sources.inputs import RawData, read_input, read_inputs


def reconcile_with_reviews(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each distinct stated rating and review count of a business with those computed from its reviews."""
    stated = businesses.filter(is_present("business_id")).select(
        "business_id",
        col("stars").alias("stated_stars"),
        col("review_count").alias("stated_reviews"),
    )
    observed = reviews.groupBy("business_id").agg(
        F.count("*").alias("observed_reviews"), avg("stars").alias("observed_stars")
    )
    return (
        join_on(stated.distinct(), observed, ["business_id"], "left")
        .fillna({"observed_reviews": 0})
        .withColumn("review_gap", col("stated_reviews") - col("observed_reviews"))
    )


def compute_engagement(
    businesses: DataFrame,
    tip_counts: DataFrame,
    checkin_counts: DataFrame,
    user_counts: DataFrame,
) -> DataFrame:
    """Return one row of engagement counts per business found in any input, with missing counts set to 0."""
    categories = businesses.select(
        "business_id", "categories", lit(True).alias("listed")
    ).distinct()
    count_columns = ("tip_count", "checkin_count", "num_of_user_who_reviewed")
    combined = union_sparse(categories, tip_counts, checkin_counts, user_counts).filter(
        is_present("business_id")
    )
    return combined.groupBy("business_id").agg(
        (F.count("listed") > 0).alias("is_listed"),
        count_if(is_present("categories")).cast("int").alias("num_categories"),
        *(total(name).cast("int").alias(name) for name in count_columns),
    )


def summarise_users(users: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Return one row of activity metrics per user with a profile, a review or a tip."""
    events = union_sparse(
        reviews.select(*PAIR_KEY, "stars", col("review_date").alias("time")),
        tips.select(*PAIR_KEY, col("tip_date").alias("time"), lit(True).alias("tip")),
        users.select("user_id", lit(True).alias("profile")),
    ).filter(is_present("user_id"))
    return events.groupBy("user_id").agg(
        (F.count("profile") > 0).alias("has_profile"),
        F.count("stars").alias("num_reviews"),
        F.count("tip").alias("num_tips"),
        count_distinct(nullif("business_id", lit(""))).alias("num_businesses"),
        avg("stars").alias("avg_stars"),
        F.min("time").alias("first_active"),
        F.max("time").alias("last_active"),
    )


def aggregate_ratings_by_location(parts: UnifiedParts) -> DataFrame:
    """Aggregate the unified table by state, city and category.

    Using its component tables, where each business and each user-business pair occurs once, avoids
    fanning out the metrics only to deduplicate them again.
    """
    group_by = ["state", "city", "categories"]
    locations = (
        parts.listings.filter(is_present("categories"))
        .select("business_id", *group_by)
        .distinct()
    )
    # Use a plain join here so the next join can split partitions skewed by a popular business's pairs.
    business_counts = locations.join(
        parts.counts.select("business_id", "tip_count", "checkin_count"), "business_id"
    )
    pairs = parts.pairs.filter(col("user_id").isNotNull())
    ratings = join_on(
        pairs, business_counts.select("business_id", *group_by), ["business_id"]
    )
    return (
        union_sparse(business_counts, ratings)
        .groupBy(*group_by)
        .agg(
            F.count("tip_count").alias("num_businesses"),
            count_distinct("user_id").alias("num_reviewers"),
            total("tip_count").alias("num_tips"),
            total("checkin_count").alias("num_checkins"),
            avg("avg_stars_single_user").alias("avg_stars"),
        )
    )


def rank_businesses(
    businesses: DataFrame, reviews: DataFrame, n: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Return the ``n`` top-rated businesses per state and category that have at least ``min_reviews`` reviews."""
    group_by = ["state", "categories"]
    ratings = reviews.filter(is_valid_star_rating()).groupBy("business_id")
    ratings = ratings.agg(
        F.count("*").alias("num_reviews"), avg("stars").alias("avg_stars")
    )
    listings = (
        businesses.filter(is_present(*group_by, "business_id"))
        .select(*group_by, "business_id")
        .distinct()
    )
    candidates = join_on(
        listings, ratings.filter(col("num_reviews") >= min_reviews), ["business_id"]
    )
    ranked = top_n_per_group(
        candidates, group_by, [desc("avg_stars"), desc("num_reviews"), "business_id"], n
    )
    return ranked.select(*group_by, "place", "business_id", "num_reviews", "avg_stars")


def compute_monthly_ratings(reviews: DataFrame) -> DataFrame:
    """Compute monthly and cumulative average ratings for each business and UTC month with a review."""
    valid_reviews = reviews.filter(
        is_valid_star_rating()
        & is_present("business_id")
        & col("review_date").isNotNull()
    )
    monthly = valid_reviews.groupBy(
        "business_id", trunc(utc_day("review_date"), "month").alias("month_start")
    )
    monthly = monthly.agg(
        F.count("*").alias("num_reviews"), F.sum("stars").alias("stars")
    )
    running_window = Window.partitionBy("business_id").orderBy("month_start")
    reviews_to_date = F.sum("num_reviews").over(running_window)
    return monthly.select(
        "business_id",
        "month_start",
        "num_reviews",
        (col("stars") / col("num_reviews")).alias("avg_stars"),
        reviews_to_date.alias("reviews_to_date"),
        (F.sum("stars").over(running_window) / reviews_to_date).alias("stars_to_date"),
    )


def find_peak_hours(businesses: DataFrame, visits: DataFrame) -> DataFrame:
    """Count visits per category, UTC weekday and hour, and flag each category's peak hours.

    Each window partition has at most 168 rows, one per hour of the week.
    """
    time_keys = ["weekday", "hour_of_day"]
    bucketed = visits.withColumns(
        {
            "weekday": utc_weekday("checkin_date"),
            "hour_of_day": utc_hour("checkin_date"),
        }
    )
    categories = (
        businesses.filter(is_present("categories"))
        .select("business_id", "categories")
        .distinct()
    )
    business_counts = join_on(
        bucketed.groupBy("business_id", *time_keys).count(), categories, ["business_id"]
    )
    hourly_counts = business_counts.groupBy("categories", *time_keys).agg(
        F.sum("count").alias("num_checkins")
    )
    category_window = Window.partitionBy("categories")
    count = col("num_checkins")
    return hourly_counts.withColumns(
        {
            "share": count / F.sum(count).over(category_window),
            "is_peak": count == F.max(count).over(category_window),
        }
    )


def business_stated_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listing's stated rating and review count with its cleaned reviews."""
    business, review = read_inputs(spark, data_dir, "business_raw", "review_raw")
    return reconcile_with_reviews(
        clean_businesses(business), build_review_facts(review)
    )


def business_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips, check-ins and reviewers for every business, including those omitted from the unified table."""
    table_names = ("business_raw", "checkin_raw", "review_raw", "tip_raw")
    business, checkin, review, tip = read_inputs(spark, data_dir, *table_names)
    return compute_engagement(
        clean_businesses(business),
        count_tips(clean_tips(tip)),
        count_checkins(checkin),
        count_reviewing_users(get_valid_reviews(review)),
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's reviews and tips in one row."""
    review, tip, user = read_inputs(
        spark, data_dir, "review_raw", "tip_raw", "user_raw"
    )
    return summarise_users(
        get_valid_accounts(user), build_review_facts(review), clean_tips(tip)
    )


def category_city_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the unified table's businesses, reviewers, tips, check-ins and ratings by location and category."""
    return aggregate_ratings_by_location(
        UnifiedParts.from_raw(RawData.read(spark, data_dir))
    )


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated businesses in each state and category."""
    business, review = read_inputs(spark, data_dir, "business_raw", "review_raw")
    return rank_businesses(clean_businesses(business), build_review_facts(review))


def business_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's monthly and cumulative average ratings."""
    return compute_monthly_ratings(
        build_review_facts(read_input(spark, data_dir, "review_raw"))
    )


def checkin_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins by business category, weekday and hour, and flag the peak hours."""
    business, checkin = read_inputs(spark, data_dir, "business_raw", "checkin_raw")
    return find_peak_hours(clean_businesses(business), get_distinct_visits(checkin))
