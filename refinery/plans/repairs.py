"""Alternatives to silently dropping invalid rows: lenient cleaning, imputation and outlier quarantine."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from refinery.functions.logic import any_of
from refinery.operators.cleaning import drop_negative, strip_non_alphanumeric
from refinery.operators.joins import join_on
from refinery.operators.ranking import exact_quantile
from refinery.plans.cleaning import (
    BUSINESS_NUMERIC_COLUMNS,
    STAR_SCALE,
    VOTE_COLUMNS,
    clean_reviews,
    is_valid_star_rating,
    build_review_facts,
    cast_businesses,
)
from refinery.sources.inputs import read_input
from refinery.sources.scratch import materialize, resolve_output_folder
from refinery.sources.tables import Table, save_tables

# Valid ranges for numeric business columns, and the quantile above which a vote count is an outlier.
VALID_RANGES = {"stars": STAR_SCALE, "review_count": (0, 2**31 - 1)}
VOTE_OUTLIER_QUANTILE = Fraction(999, 1000)


def clean_businesses_leniently(raw_df: DataFrame) -> DataFrame:
    """Like ``clean_businesses``, but also split on bare commas and keep rows with null categories or numeric values."""
    businesses = cast_businesses(raw_df, separator=",", keep_uncategorised=True)
    return drop_negative(
        businesses, BUSINESS_NUMERIC_COLUMNS, keep_nulls=True
    ).distinct()


def impute_state_medians(raw_df: DataFrame) -> DataFrame:
    """Deduplicate businesses and impute null or out-of-range values with the exact median for their state.

    Falls back to the global median if the state is null or has no valid values. Uses the lower median
    for even counts, so an imputed value always occurs in the data.
    """
    columns = ["business_id", "state", *VALID_RANGES]
    businesses = strip_non_alphanumeric(
        raw_df.select(*columns), ["business_id", "state"]
    ).distinct()
    valid = {
        name: when(col(name).between(*bounds), col(name))
        for name, bounds in VALID_RANGES.items()
    }

    # Group each value under its own state and under a null state, which yields the global median.
    groups = explode(array_distinct(array("state", lit(None))))
    values = (
        businesses.withColumns(valid)
        .unpivot("state", list(valid), "measure", "value")
        .withColumn("state", groups)
    )
    medians = exact_quantile(values, ["measure", "state"], "value", Fraction(1, 2))
    medians = materialize(
        medians.groupBy("state").agg(
            *(_pivot_measure(name, f"{name}_median") for name in valid)
        )
    )
    global_medians = medians.filter(col("state").isNull())

    def impute(name: str) -> Column:
        return coalesce(
            valid[name],
            f"{name}_median",
            global_medians.select(f"{name}_median").scalar(),
        )

    return join_on(businesses, medians, ["state"], "left").select(
        "business_id",
        "state",
        impute("stars").alias("stars"),
        impute("review_count").cast("int").alias("review_count"),
        *(value.isNull().alias(f"{name}_filled") for name, value in valid.items()),
    )


def compute_vote_limits(
    reviews: DataFrame, quantile: Fraction = VOTE_OUTLIER_QUANTILE
) -> DataFrame:
    """Return a single row with the exact ``quantile`` of each vote column as ``<vote>_limit``."""
    limits = exact_quantile(
        reviews.unpivot([], list(VOTE_COLUMNS), "measure", "value"),
        ["measure"],
        "value",
        quantile,
    )
    return limits.agg(*(_pivot_measure(vote, f"{vote}_limit") for vote in VOTE_COLUMNS))


def split_outliers(
    reviews: DataFrame, limits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split reviews into (inliers, outliers). Outliers have invalid stars or a vote count above its limit."""
    limits_row = limits.first()
    exceeds_vote_limit = any_of(
        col(vote) > lit(limits_row[f"{vote}_limit"]) for vote in VOTE_COLUMNS
    )
    is_outlier = ~is_valid_star_rating() | exceeds_vote_limit
    return reviews.filter(~is_outlier), reviews.filter(is_outlier)


def _pivot_measure(measure: str, alias: str) -> Column:
    return F.max(when(col("measure") == measure, col("value"))).alias(alias)


def business_clean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean businesses, keeping rows with missing categories, stars or review counts."""
    return clean_businesses_leniently(read_input(spark, data_dir, "business_raw"))


def business_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or out-of-range business stars and review counts with the state median."""
    return impute_state_medians(read_input(spark, data_dir, "business_raw"))


def review_outlier_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return cleaned reviews without outliers, and save the three vote limits and the outlier rows."""
    out_dir = resolve_output_folder(spark, out_dir)
    raw_df = read_input(spark, data_dir, "review_raw")
    limits = Table(spark, f"{out_dir}/review_vote_limits").overwrite(
        compute_vote_limits(build_review_facts(raw_df))
    )
    inliers, outliers = split_outliers(clean_reviews(raw_df), limits)
    save_tables(spark, out_dir, {"review_outliers": outliers})
    return inliers
