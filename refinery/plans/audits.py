"""Data quality audits of the raw datasets and of the effects of cleaning and joining them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from refinery.functions.logic import total
from refinery.operators import quality
from refinery.operators.combine import union_labelled
from refinery.operators.joins import join_on
from refinery.plans import cleaning
from refinery.plans.integration import PAIR_KEY, unify
from refinery.sources.inputs import RawData, read_inputs

_ID_COLUMNS = ("review_id", "user_id", "business_id")

# The expected primary key of each raw table.
RECORD_KEYS = {
    "business_raw": ("business_id",),
    "checkin_raw": ("business_id",),
    "review_raw": ("review_id",),
    "tip_raw": (*PAIR_KEY, "date"),
    "user_raw": ("user_id",),
}

CANDIDATE_MERGE_KEYS = {
    "user_business": PAIR_KEY,
    "user_business_category": (*PAIR_KEY, "categories"),
}


def list_datasets(raw: RawData) -> DataFrame:
    """Return the row count and column names of each raw dataset."""
    names = ("business", "tip", "checkin", "user", "review")
    return quality.build_inventory(
        {f"{name.capitalize()} Dataset": getattr(raw, name) for name in names}
    )


def compute_review_coverage(
    reviews: DataFrame, tips: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the distinct reviews that are complete, incomplete or dropped in the unified table, by reason.

    ``tips``, ``businesses`` and ``users`` are cleaned tables; only their id columns are used.
    """

    def add_match_flag(
        df: DataFrame, lookup: DataFrame, key: str, flag_column: str
    ) -> DataFrame:
        return join_on(
            df,
            lookup.select(key, lit(True).alias(flag_column)).distinct(),
            [key],
            "left",
        )

    counts = (
        add_match_flag(reviews, users, "user_id", "has_user")
        .groupBy("business_id", "has_user")
        .count()
    )
    counts = add_match_flag(
        add_match_flag(counts, tips, "business_id", "has_tips"),
        businesses,
        "business_id",
        "has_listing",
    )
    outcome_rules = {
        "no_business_id": col("business_id").isNull(),
        "no_tips": col("has_tips").isNull(),
        "no_business_record": col("has_listing").isNull(),
        "no_user_record": col("has_user").isNull(),
        "complete": lit(True),
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in outcome_rules.items())
    )
    business_counts = counts.groupBy(outcome.alias("outcome"), "business_id").agg(
        F.sum("count").alias("count")
    )

    def build_outcome_metrics(name: str) -> Column:
        has_outcome = col("outcome") == name
        num_reviews = total(when(has_outcome, col("count")))
        return struct(
            lit(name).alias("outcome"),
            num_reviews.alias("num_reviews"),
            count(when(has_outcome, col("business_id"))).alias("num_businesses"),
            try_divide(num_reviews, F.sum("count")).alias("share"),
        )

    outcomes = business_counts.agg(
        array(*(build_outcome_metrics(name) for name in outcome_rules)).alias(
            "outcomes"
        )
    )
    return outcomes.select(inline("outcomes")).filter(col("num_reviews") > 0)


def dataset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw dataset with its row count and column names."""
    return list_datasets(RawData.read(spark, data_dir))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that become null in each cast performed by the cleaning jobs."""
    business, review, tip, user = read_inputs(
        spark, data_dir, "business_raw", "review_raw", "tip_raw", "user_raw"
    )
    reports = {
        "business_raw": quality.count_cast_failures(
            business.select("*", "attributes.*"), cleaning.BUSINESS_TYPES
        ),
        "review_raw": quality.count_cast_failures(review, cleaning.REVIEW_TYPES),
        "tip_raw": quality.count_cast_failures(tip, cleaning.TIP_TYPES),
        "user_raw": quality.count_cast_failures(user, cleaning.USER_TYPES),
    }
    return union_labelled(reports, "table_name")


def id_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct raw business, review and user ids that collide after cleaning."""
    table_names = ("business_raw", "review_raw", "user_raw")
    tables = zip(table_names, read_inputs(spark, data_dir, *table_names), strict=True)
    reports = {
        name: quality.find_id_collisions(df, *RECORD_KEYS[name]) for name, df in tables
    }
    return union_labelled(reports, "table_name")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicates, duplicates after id cleaning, and conflicting records for each raw table."""
    reports = {
        name: quality.count_duplicates(
            df,
            [column for column in _ID_COLUMNS if column in df.columns],
            RECORD_KEYS[name],
        )
        for name, df in RawData.read(spark, data_dir).by_table_name().items()
    }
    return union_labelled(reports, "table_name")


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews, tips and check-ins that reference a nonexistent business or user."""
    raw = RawData.read(spark, data_dir)
    parents = {"business_id": raw.business, "user_id": raw.user}

    def build_report(df: DataFrame) -> DataFrame:
        orphan_counts = {
            key: quality.count_orphans(df, parents[key], key)
            for key in parents
            if key in df.columns
        }
        return union_labelled(orphan_counts, "column_name")

    reports = {
        "review_raw": build_report(raw.review),
        "tip_raw": build_report(raw.tip),
        "checkin_raw": build_report(raw.checkin),
    }
    return union_labelled(reports, "table_name")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, distinct values, empty strings and negatives in every raw column, and flag all-null columns."""
    tables = RawData.read(spark, data_dir).by_table_name()
    return union_labelled(
        {name: quality.profile_columns(df) for name, df in tables.items()}, "table_name"
    )


def merge_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each candidate merge key of the unified table for nulls and duplicates."""
    unified = unify(RawData.read(spark, data_dir))
    reports = {
        name: quality.profile_merge_key(unified, keys)
        for name, keys in CANDIDATE_MERGE_KEYS.items()
    }
    return union_labelled(reports, "key_name")


def unify_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of cleaned reviews that are complete in the unified table, and why the rest are not."""
    business, review, tip, user = read_inputs(
        spark, data_dir, "business_raw", "review_raw", "tip_raw", "user_raw"
    )
    return compute_review_coverage(
        cleaning.build_review_facts(review),
        cleaning.get_valid_tips(tip),
        cleaning.clean_businesses(business),
        cleaning.get_valid_accounts(user),
    )
