"""A compact snapshot of a full export, computed once and saved with the history for incremental loads."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from refinery.operators.distinct import drop_sparse_duplicates
from refinery.plans.cleaning import (
    clean_businesses,
    hash_review_text,
    get_valid_accounts,
    get_valid_reviews,
)
from refinery.plans.integration import (
    UnifiedParts,
    count_activity,
    select_listing_details,
    select_profile_details,
    summarise_pairs,
)
from refinery.sources.inputs import RawData
from refinery.sources.tables import Table, save_tables

# Deliveries are upserted on the raw (uncleaned) ID, so the detail tables retain it.
RAW_ID = "raw_id"


def listings_by_raw_id(raw: DataFrame, *carried: str) -> DataFrame:
    """Clean raw listings and return their details per raw ID (see ``select_listing_details``)."""
    listings = clean_businesses(
        raw.withColumn(RAW_ID, col("business_id")), RAW_ID, *carried
    )
    return select_listing_details(listings, RAW_ID, *carried)


def profiles_by_raw_id(raw: DataFrame, *carried: str) -> DataFrame:
    """Clean raw accounts and return their details per raw ID (see ``select_profile_details``)."""
    accounts = get_valid_accounts(
        raw.withColumn(RAW_ID, col("user_id")), RAW_ID, *carried
    )
    return select_profile_details(accounts, RAW_ID, *carried)


@dataclass(frozen=True)
class Baseline:
    """An export snapshot that omits free text, tips, check-ins and friend lists.

    ``reviews`` holds the output of ``hash_review_text`` and may contain duplicates.
    """

    counts: DataFrame
    listings: DataFrame
    reviews: DataFrame
    profiles: DataFrame

    @classmethod
    def of(cls, raw: RawData) -> "Baseline":
        """Build a lazily evaluated baseline from the raw datasets."""
        reviews = hash_review_text(get_valid_reviews(raw.review))
        return cls(
            count_activity(raw),
            listings_by_raw_id(raw.business),
            reviews,
            profiles_by_raw_id(raw.user),
        )

    @classmethod
    def find(cls, spark: SparkSession, location: str) -> "Baseline | None":
        """Load the baseline at ``location``, or return None if any of its tables is not published."""
        tables = {
            field.name: Table(spark, f"{location}/{field.name}")
            for field in fields(cls)
        }
        if not all(table.exists() for table in tables.values()):
            return None
        return cls(**{name: table.read() for name, table in tables.items()})

    def save(self, location: str) -> "Baseline":
        """Write the four tables under ``location`` and return a baseline that reads from them."""
        return Baseline(**save_tables(self.counts.sparkSession, location, vars(self)))

    def unify(self, pairs: DataFrame | None = None) -> DataFrame:
        """Build the export's unified table, reusing the precomputed review summary ``pairs`` if given."""
        if pairs is None:
            pairs = summarise_pairs(drop_sparse_duplicates(self.reviews))
        return UnifiedParts(
            self.counts,
            select_listing_details(self.listings),
            pairs,
            select_profile_details(self.profiles),
        ).unify()
