"""Join the cleaned datasets into one wide table of businesses, categories and reviewers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from refinery.functions.logic import all_of
from refinery.operators.cleaning import strip_non_alphanumeric
from refinery.operators.combine import union_sparse
from refinery.operators.joins import join_on, left_join_many
from refinery.operators.merge import latest_per_key, override_column
from refinery.plans.cleaning import (
    clean_businesses,
    clean_tips,
    count_checkins,
    count_reviewing_users,
    count_tips,
    build_review_facts,
    get_valid_accounts,
    get_valid_reviews,
)
from refinery.session import run_concurrently
from refinery.sources.inputs import RawData, read_input
from refinery.sources.scratch import materialize

PAIR_KEY = ("user_id", "business_id")
_COUNT_COLUMNS = ("tip_count", "checkin_count", "num_of_user_who_reviewed")
_LISTING_COLUMNS = (
    "business_name",
    "city",
    "state",
    "postal_code",
    "stars",
    "review_count",
    "categories",
)
_PROFILE_COLUMNS = ("user_name", "member_since")
PAIR_SUMMARY_COLUMNS = ("avg_stars_single_user", "latest_review_date")
UNIFIED_COLUMNS = (
    *PAIR_KEY,
    *_COUNT_COLUMNS,
    *_LISTING_COLUMNS,
    *PAIR_SUMMARY_COLUMNS,
    *_PROFILE_COLUMNS,
)


def summarise_pairs(reviews: DataFrame) -> DataFrame:
    """Aggregate deduplicated reviews into the average rating and latest review date per user-business pair."""
    return reviews.groupBy(*PAIR_KEY).agg(
        avg("stars").alias("avg_stars_single_user"),
        F.max("review_date").alias("latest_review_date"),
    )


def join_counts(tip_counts: DataFrame, *other_counts: DataFrame) -> DataFrame:
    """Left-join other per-business counts onto the tip counts. Each input must have one row per business."""
    for counts in other_counts:
        tip_counts = tip_counts.join(counts, "business_id", "left")
    return tip_counts


def count_tips_and_checkins(raw: RawData) -> DataFrame:
    """Count tips and check-ins for each business with a tip. These counts do not depend on reviews."""
    return join_counts(count_tips(clean_tips(raw.tip)), count_checkins(raw.checkin))


def count_activity(raw: RawData) -> DataFrame:
    """Count tips, check-ins and reviewers for each business with a tip."""
    return join_counts(
        count_tips_and_checkins(raw),
        count_reviewing_users(get_valid_reviews(raw.review)),
    )


def select_listing_details(businesses: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the unified table's columns from cleaned listings, normally one row per business and category."""
    return (
        businesses.withColumnRenamed("name", "business_name")
        .select("business_id", *_LISTING_COLUMNS, *extra_columns)
        .distinct()
    )


def select_profile_details(users: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the unified table's columns from cleaned accounts, normally one row per user."""
    return users.select("user_id", *_PROFILE_COLUMNS, *extra_columns).distinct()


def add_unreviewed_businesses(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return pairs with a non-null business ID, plus a null-padded row for each unreviewed business in ``counts``."""
    return union_sparse(
        _drop_null_business_ids(pairs), _filter_unreviewed(counts).select("business_id")
    )


@dataclass(frozen=True)
class UnifiedParts:
    """The four inputs to the unified table, each deduplicated before the joins fan out."""

    counts: DataFrame
    listings: DataFrame
    pairs: DataFrame
    profiles: DataFrame

    @classmethod
    def from_raw(cls, raw: RawData) -> "UnifiedParts":
        """Clean and aggregate the raw datasets, reading and shuffling only what the unified table needs."""
        return cls.with_details(
            raw, count_activity(raw), summarise_pairs(build_review_facts(raw.review))
        )

    @classmethod
    def with_details(
        cls, raw: RawData, counts: DataFrame, pairs: DataFrame
    ) -> "UnifiedParts":
        """Combine precomputed counts and pairs with business listings and user profiles from the raw datasets."""
        listings = select_listing_details(clean_businesses(raw.business))
        profiles = select_profile_details(get_valid_accounts(raw.user))
        return cls(counts, listings, pairs, profiles)

    def unify(self) -> DataFrame:
        """Return one row per business, category and reviewer for businesses with a tip. Missing values are null.

        This is equivalent to left-joining businesses to their pairs. It is implemented as an inner join
        unioned with the unreviewed businesses, because Spark can't split a popular business's skewed
        partition on the right side of a left outer join. The inputs are already deduplicated, so the wide
        result is distinct without a shuffle.
        """
        # Join user profiles before the fan-out, while there is still one narrow row per pair.
        pairs, businesses = run_concurrently(
            self.pairs.sparkSession,
            lambda: self._with_profiles(_drop_null_business_ids(self.pairs)),
            self.business_side,
        )
        # Filter null IDs from the pairs only, so both uses of the businesses reuse the same shuffles.
        reviewed = join_on(pairs, businesses, ["business_id"], match_nulls=True)
        return union_sparse(
            reviewed.select(*UNIFIED_COLUMNS), _filter_unreviewed(businesses)
        )

    def business_side(self) -> DataFrame:
        """Return the unified table's business-level columns, with one row per business and listing."""
        return left_join_many(self.counts, materialize(self.listings), ["business_id"])

    def pair_side(self) -> DataFrame:
        """Return the pair-level columns, one row per pair and profile. Unreviewed businesses get a null-padded row.

        A null-safe join with ``business_side`` produces the unified table.
        """
        return self._with_profiles(add_unreviewed_businesses(self.pairs, self.counts))

    def _with_profiles(self, pairs: DataFrame) -> DataFrame:
        return left_join_many(pairs, materialize(self.profiles), ["user_id"])


def unify(raw: RawData) -> DataFrame:
    """Build the unified table from the raw datasets."""
    return UnifiedParts.from_raw(raw).unify()


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest manual correction per pair of cleaned IDs, ignoring rows with a null ID or rating."""
    valid_corrections = corrections.filter(
        all_of(col(name).isNotNull() for name in (*PAIR_KEY, "stars"))
    )
    return latest_per_key(
        strip_non_alphanumeric(valid_corrections, PAIR_KEY), PAIR_KEY, ["correction_id"]
    )


def apply_star_corrections(unified: DataFrame, corrections: DataFrame) -> DataFrame:
    """Override ``stars`` with values from ``get_latest_corrections`` and flag those rows as ``corrected``."""
    return override_column(
        unified, get_latest_corrections(corrections), PAIR_KEY, "stars"
    )


def _drop_null_business_ids(pairs: DataFrame) -> DataFrame:
    return pairs.filter(col("business_id").isNotNull())


def _filter_unreviewed(businesses: DataFrame) -> DataFrame:
    return businesses.filter(col("num_of_user_who_reviewed").isNull())


def review_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's average rating and latest review date for each business they reviewed."""
    return summarise_pairs(
        build_review_facts(read_input(spark, data_dir, "review_raw"))
    )


def unified_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and join the five datasets into one row per business, category and reviewer."""
    return unify(RawData.read(spark, data_dir))


def star_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unified table with the manual ``star_corrections`` applied."""
    return apply_star_corrections(
        unified_table(spark, data_dir), read_input(spark, data_dir, "star_corrections")
    )
