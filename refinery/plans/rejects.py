"""Save raw rows rejected during cleaning, unchanged and with rejection reasons, to prevent silent data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from refinery.errors import DataCheckError
from refinery.functions.logic import total
from refinery.operators.combine import count_rows
from refinery.operators.quality import get_rejected_rows
from refinery.plans.cleaning import (
    BUSINESS_NUMERIC_COLUMNS,
    BUSINESS_TYPES,
    RAW_USER_NUMERIC_COLUMNS,
    REVIEW_NUMERIC_COLUMNS,
    REVIEW_TYPES,
    TIP_NUMERIC_COLUMNS,
    TIP_TYPES,
    USER_TYPES,
    hash_review_text,
    get_valid_reviews,
)
from refinery.schemas import BUSINESS_SCHEMA, REVIEW_SCHEMA, TIP_SCHEMA, USER_SCHEMA
from refinery.session import run_concurrently
from refinery.sources.inputs import read_input
from refinery.sources.scratch import resolve_output_folder
from refinery.sources.tables import Table


def get_rejected_businesses(raw: DataFrame) -> DataFrame:
    """Return raw businesses rejected for invalid numeric values or a null category list, with ``reasons``."""
    return get_rejected_rows(
        raw.select(*BUSINESS_SCHEMA.names),
        BUSINESS_NUMERIC_COLUMNS,
        BUSINESS_TYPES,
        lists=["categories"],
    )


def get_rejected_tips(raw: DataFrame) -> DataFrame:
    """Return raw tips rejected for an invalid compliment count, with ``reasons``."""
    return get_rejected_rows(
        raw.select(*TIP_SCHEMA.names), TIP_NUMERIC_COLUMNS, TIP_TYPES
    )


def get_rejected_users(raw: DataFrame) -> DataFrame:
    """Return raw users rejected for invalid numeric values or a null elite or friend list, with ``reasons``."""
    return get_rejected_rows(
        raw.select(*USER_SCHEMA.names),
        RAW_USER_NUMERIC_COLUMNS,
        USER_TYPES,
        lists=["elite", "friends"],
    )


def reject_reviews(raw: DataFrame) -> DataFrame:
    """Return rejected raw reviews unchanged, with ``reasons`` such as 'stars:null, cool:negative'."""
    return get_rejected_rows(
        raw.select(*REVIEW_SCHEMA.names), REVIEW_NUMERIC_COLUMNS, REVIEW_TYPES
    )


def check_review_reconciliation(raw: DataFrame, rejected: DataFrame) -> None:
    """Raise ``DataCheckError`` unless the rejected, duplicate and clean review counts sum to the raw count."""
    valid_reviews = hash_review_text(get_valid_reviews(raw))
    occurrence_counts = valid_reviews.groupBy(*valid_reviews.columns).count()
    valid_totals = occurrence_counts.agg(
        count("*").alias("clean"), total(col("count") - 1).alias("repeated")
    )
    counts, (clean_count, duplicate_count) = run_concurrently(
        raw.sparkSession,
        lambda: count_rows({"raw": raw, "rejected": rejected}),
        valid_totals.first,
    )
    if counts["rejected"] + duplicate_count + clean_count != counts["raw"]:
        raise DataCheckError(
            f"reviews went missing: {counts}, {duplicate_count} repeated and {clean_count} clean"
        )


def business_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save businesses rejected during cleaning, with their rejection reasons."""
    rejected = get_rejected_businesses(read_input(spark, data_dir, "business_raw"))
    return Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/business_rejects"
    ).overwrite(rejected)


def review_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save reviews rejected during cleaning, with their rejection reasons, and reconcile the row counts."""
    raw = read_input(spark, data_dir, "review_raw")
    rejected = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/review_rejects"
    ).overwrite(reject_reviews(raw))
    check_review_reconciliation(raw, rejected)
    return rejected


def tip_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save tips rejected during cleaning, with their rejection reasons."""
    rejected = get_rejected_tips(read_input(spark, data_dir, "tip_raw"))
    return Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/tip_rejects"
    ).overwrite(rejected)


def user_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save users rejected during cleaning, with their rejection reasons."""
    rejected = get_rejected_users(read_input(spark, data_dir, "user_raw"))
    return Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/user_rejects"
    ).overwrite(rejected)
