"""Approximate aggregations using Spark's mergeable sketches, which shuffle far less data than exact ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    nanvl,
    spark_partition_id,
    struct,
    when,
)

from refinery.functions.strings import is_present
from refinery.operators.combine import union_labelled
from refinery.operators.joins import join_on
from refinery.operators.terms import explode_terms
from refinery.plans.cleaning import (
    BUSINESS_NUMERIC_COLUMNS,
    RAW_USER_NUMERIC_COLUMNS,
    REVIEW_NUMERIC_COLUMNS,
    TIP_NUMERIC_COLUMNS,
    clean_businesses,
    clean_reviews,
    get_valid_reviews,
)
from refinery.plans.integration import PAIR_KEY
from refinery.sources.inputs import read_inputs

PERCENTILES = (1, 25, 50, 75, 95, 99)

# The raw columns that cleaning checks for negative and null values.
NUMERIC_COLUMNS_BY_TABLE = {
    "business_raw": BUSINESS_NUMERIC_COLUMNS,
    "review_raw": REVIEW_NUMERIC_COLUMNS,
    "tip_raw": TIP_NUMERIC_COLUMNS,
    "user_raw": RAW_USER_NUMERIC_COLUMNS,
}

# A HyperLogLog (HLL) sketch with 2**14 buckets takes at most 16 KiB and has a standard error of about 0.8%.
_LOG_SKETCH_BUCKETS = 14

# Each partition produces a sketch of a few hundred kilobytes. Merging them into this many groups first caps
# the number of sketches the final merge task receives, regardless of the number of input partitions.
_SKETCH_GROUPS = 256


def estimate_reviewing_users(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per state and category, per state (null categories) and overall (both null).

    One HLL sketch is built per business and merged into every group that the business belongs to.
    """
    user_sketch = hll_sketch_agg("user_id", _LOG_SKETCH_BUCKETS)
    sketches = (
        reviews.filter(is_present(*PAIR_KEY))
        .groupBy("business_id")
        .agg(user_sketch.alias("users"))
    )
    eligible_businesses = businesses.filter(is_present("state", "categories"))
    grouping_sets = [
        ["business_id", "state", "categories"],
        ["business_id", "state"],
        ["business_id"],
    ]
    business_groups = (
        eligible_businesses.groupingSets(grouping_sets, *grouping_sets[0])
        .count()
        .drop("count")
    )
    return (
        join_on(business_groups, sketches, ["business_id"])
        .groupBy("state", "categories")
        .agg(
            count("*").alias("num_businesses"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_reviewers"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = 16_384,
) -> DataFrame:
    """Estimate the given percentiles of each column using KLL sketches.

    Each estimate is an actual value from the column, with a rank error of at most about ``3 / sketch_size``.
    """

    def build_sketch(name: str) -> Column:
        return kll_sketch_agg_double(
            nanvl(col(name).cast("double"), lit(None)), sketch_size
        ).alias(name)

    def summarise_column(name: str) -> Column:
        merged_sketch = kll_merge_agg_double(name, sketch_size)
        num_values = kll_sketch_get_n_double(merged_sketch)
        quantiles = kll_sketch_get_quantile_double(
            merged_sketch, lit([percentile / 100 for percentile in percentiles])
        )
        values = when(num_values > 0, quantiles)
        return struct(
            lit(name).alias("column_name"),
            num_values.alias("num_values"),
            values.alias("values"),
        )

    partial_sketches = _group_for_sketching(df.select(*columns)).agg(
        *map(build_sketch, columns)
    )
    aggregated = partial_sketches.agg(
        array(*map(summarise_column, columns)).alias("summaries")
    )
    summaries = aggregated.select(inline("summaries"))
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percentiles)), "values")
    ).alias("percent", "quantile_value")
    return summaries.select("*", exploded_quantiles).select(
        "column_name", "percent", "num_values", "quantile_value"
    )


def estimate_frequent_terms(terms: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return every ``term`` with a relative frequency of at least ``2 * tolerance``, and none below ``tolerance``.

    A fixed-size frequent-items sketch is built in a single pass. Its frequency error is less than
    ``tolerance / 2``, so a threshold of ``1.5 * tolerance`` satisfies both guarantees.
    """
    top_k = int(1 / tolerance)
    max_items_tracked = lit(10 * top_k)
    sketch = call_function("approx_top_k_accumulate", col("term"), max_items_tracked)
    partial_sketches = _group_for_sketching(terms).agg(
        sketch.alias("sketch"), count("*").alias("tokens")
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    # Group by a constant so that empty input yields no rows, rather than one row with no sketch to read.
    aggregated = partial_sketches.groupBy(lit(True)).agg(
        merged_sketch.alias("sketch"), F.sum("tokens").alias("total_tokens")
    )
    top_terms = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    counts = aggregated.select(
        inline(top_terms).alias("term", "approx_count"), "total_tokens"
    )
    return counts.filter(col("approx_count") >= 1.5 * tolerance * col("total_tokens"))


def _group_for_sketching(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % _SKETCH_GROUPS).groupBy(
        "_group"
    )


def approx_reviewer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per state and category, per state and overall."""
    business, review = read_inputs(spark, data_dir, "business_raw", "review_raw")
    return estimate_reviewing_users(
        clean_businesses(business), get_valid_reviews(review)
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of every numeric column that cleaning validates, as a basis for outlier thresholds."""
    tables = zip(
        NUMERIC_COLUMNS_BY_TABLE,
        read_inputs(spark, data_dir, *NUMERIC_COLUMNS_BY_TABLE),
        strict=True,
    )
    estimates = {
        name: estimate_quantiles(df, NUMERIC_COLUMNS_BY_TABLE[name])
        for name, df in tables
    }
    return union_labelled(estimates, "table_name")


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in review text, as candidates for additional stop words."""
    review, stop_words = read_inputs(spark, data_dir, "review_raw", "stop_words")
    return estimate_frequent_terms(
        explode_terms(clean_reviews(review).select("text"), "text", stop_words)
    )
