"""Streaming queries that clean, enrich and aggregate reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from refinery.functions.digests import row_digest
from refinery.operators.joins import left_join_many
from refinery.plans.cleaning import (
    build_review_facts,
    hash_review_text,
    get_valid_reviews,
)
from refinery.plans.integration import PAIR_KEY, summarise_pairs
from refinery.sources.tables import BucketedTable, Table
from refinery.streaming.repeats import (
    deduplicate_with_map_side_combine,
    deduplicate_stream,
)
from refinery.streaming.sinks import (
    BatchTable,
    Trigger,
    append_to_parquet,
    for_each_batch,
    read_appended_rows,
    get_stream_table_path,
    upsert_aggregates,
)


def clean_arriving_reviews(
    raw_reviews: DataFrame, out_dir: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append each distinct cleaned review exactly once, including late and undated reviews."""
    return append_to_parquet(
        deduplicate_stream(get_valid_reviews(raw_reviews)),
        get_stream_table_path(out_dir, "review_clean"),
        trigger,
    )


def read_clean_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the reviews that ``clean_arriving_reviews`` has committed so far."""
    return read_appended_rows(spark, get_stream_table_path(out_dir, "review_clean"))


def enrich_arriving_reviews(
    delivered_reviews: DataFrame,
    businesses: DataFrame,
    users: DataFrame,
    out_dir: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Left join each valid incoming review to the cleaned business and user data, and append the result.

    The lookup tables are snapshotted on the first run, so they stay consistent across restarts. They are
    bucketed by id, and each micro-batch reads only the buckets that contain its join keys.
    """
    spark = businesses.sparkSession
    dimensions = {
        "business": businesses.select(
            "business_id", col("name").alias("business_name"), "city", "state"
        ),
        "user": users.select("user_id", "user_name"),
    }
    lookups = [
        BucketedTable(
            spark, get_stream_table_path(out_dir, f"{name}_details"), [f"{name}_id"]
        )
        for name in dimensions
    ]
    for lookup, dimension_df in zip(lookups, dimensions.values(), strict=True):
        if not lookup.exists():
            lookup.overwrite(dimension_df.distinct())
    enriched_table = enriched_reviews_table(spark, out_dir)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = batch_df
        for lookup in lookups:
            enriched_df = left_join_many(
                enriched_df, lookup.read_buckets_of(batch_df), lookup.keys
            )
        enriched_table.append_once(enriched_df, batch_id)

    valid_df = get_valid_reviews(delivered_reviews, "update_id")
    columns = ["update_id", "review_id", *PAIR_KEY, "stars", "review_date"]
    return for_each_batch(
        valid_df.select(*columns), enrich_batch, enriched_table.location, trigger
    )


def enriched_reviews_table(spark: SparkSession, out_dir: str) -> BatchTable:
    """Return the table that ``enrich_arriving_reviews`` appends to."""
    return BatchTable(spark, get_stream_table_path(out_dir, "review_enriched"))


def pair_summaries_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    """Return the table that ``keep_pair_summaries`` maintains."""
    return BucketedTable(
        spark, get_stream_table_path(out_dir, "review_pair_summary"), PAIR_KEY
    )


def keep_pair_summaries(
    first_reviews: DataFrame,
    arriving_reviews: DataFrame,
    out_dir: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Incrementally update each pair's mean stars and latest review time, starting from the initial export.

    The state store holds each pair's sum, count and latest timestamp, plus a digest of every review, so
    duplicates are ignored while edited reviews are counted. The initial export is loaded into state in the
    first micro-batch and is never read again.
    """
    spark = first_reviews.sparkSession
    initial_table = Table(spark, get_stream_table_path(out_dir, "first_ratings"))
    summary_table = pair_summaries_table(spark, out_dir)
    if not initial_table.exists():
        initial_table.overwrite(_select_ratings(build_review_facts(first_reviews)))
    if not summary_table.exists():
        summary_table.overwrite(summarise_pairs(initial_table.read()))
    incoming_df = _select_ratings(
        deduplicate_with_map_side_combine(
            hash_review_text(get_valid_reviews(arriving_reviews))
        )
    )
    ratings_df = (
        spark.readStream.schema(incoming_df.schema)
        .parquet(*initial_table.paths())
        .unionByName(incoming_df)
    )
    return upsert_aggregates(
        summarise_pairs(ratings_df.dropDuplicates(["digest"])), summary_table, trigger
    )


def _select_ratings(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        *PAIR_KEY, "stars", "review_date", row_digest(reviews.schema).alias("digest")
    )
