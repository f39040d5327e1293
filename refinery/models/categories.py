"""Predict a business's category from its review text.

Each term votes for the category in which it is most over-represented. Businesses are hashed into
folds by id, and each fold is scored with weights learned from the other folds only, which prevents
label leakage. The model is a table with one row per fold and term; it is joined, never collected.
Weights are fixed-point integers, so sums and ties don't depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from refinery.functions.logic import total
from refinery.functions.strings import is_present
from refinery.models.evaluation import report_metrics
from refinery.operators.joins import join_on, semi_join
from refinery.operators.merge import latest_per_key
from refinery.operators.terms import count_terms
from refinery.plans.cleaning import clean_businesses, clean_reviews
from refinery.sources.inputs import read_inputs
from refinery.sources.scratch import materialize_all, resolve_output_folder
from refinery.sources.tables import Table

FOLDS = 5

# A term seen in this many labelled businesses gets a shrinkage factor of 0.5.
_SHRINKAGE_BUSINESSES = 10
_FIXED_POINT_SCALE = 10**9


def list_labels(businesses: DataFrame) -> DataFrame:
    """Return the distinct non-empty categories of each business as ``label``."""
    labelled = businesses.filter(is_present("business_id", "categories"))
    return labelled.select("business_id", col("categories").alias("label")).distinct()


def suggest_categories(
    businesses: DataFrame, term_counts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``is_labelled`` and ``suggested_category`` for each business in ``businesses``.

    A business with no informative terms falls back to the most common label in the other folds.
    """
    doc_lengths = term_counts.groupBy("business_id").agg(F.sum("tf").alias("length"))
    normalized_tf = ceil(col("tf") / col("length") * _FIXED_POINT_SCALE).alias("share")
    term_freqs = join_on(term_counts, doc_lengths, ["business_id"]).select(
        "business_id", _fold_id(), "term", normalized_tf
    )
    labelled = labels.groupBy("business_id").agg(F.min("label").alias("own_label"))

    priors = _label_priors(labels, labelled)
    weighted_terms = join_on(
        term_freqs, _learn_votes(term_freqs, labels, priors), ["fold", "term"]
    )
    label_scores = weighted_terms.groupBy("business_id", "label").agg(
        F.sum(col("share") * col("weight")).alias("votes")
    )
    top_labels = latest_per_key(label_scores, ["business_id"], ["votes"])
    majority_labels = latest_per_key(priors, ["fold"], ["prior"]).select(
        "fold", col("label").alias("common_label")
    )

    joined_df = join_on(
        businesses.select("business_id", _fold_id()),
        top_labels,
        ["business_id"],
        "left",
    )
    # There is one row per fold, so the broadcast is bounded.
    joined_df = join_on(joined_df, labelled, ["business_id"], "left").join(
        broadcast(majority_labels), "fold", "left"
    )
    suggestion = coalesce("label", "common_label", _fallback_label(labelled))
    return joined_df.select(
        "business_id",
        col("own_label").isNotNull().alias("is_labelled"),
        suggestion.alias("suggested_category"),
    )


def compute_error_rates(suggestions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the error rates of the model and a majority-class baseline on labelled businesses."""
    joined_df = join_on(labels, suggestions, ["business_id"])
    correct_by_label = joined_df.groupBy("label").agg(
        count_if(col("label") == col("suggested_category")).alias("model"),
        count("*").alias("baseline"),
    )
    correct_totals = correct_by_label.agg(
        total("model").alias("model"), F.max("baseline").alias("baseline")
    )
    counts = correct_totals.withColumn(
        "labelled", suggestions.filter("is_labelled").groupBy().count().scalar()
    )
    error_rates = (
        (1 - try_divide(name, "labelled")).alias(f"{name}_miss_share")
        for name in ("model", "baseline")
    )
    return counts.select(col("labelled").alias("labelled_businesses"), *error_rates)


def _label_priors(labels: DataFrame, labelled: DataFrame) -> DataFrame:
    """Compute each fold's priors: the fraction of labelled businesses in the other folds that have each label."""
    label_counts = _sum_out_of_fold(
        labels.select("label", _fold_id()), ["label"], carrying=lit(1)
    )
    business_counts = _sum_out_of_fold(
        labelled.select(_fold_id()), [], businesses=lit(1)
    )
    # There is one row per fold, so the broadcast is bounded.
    observed_labels = label_counts.filter(col("carrying") > 0).join(
        broadcast(business_counts), "fold"
    )
    return observed_labels.select(
        "fold", "label", (col("carrying") / col("businesses")).alias("prior")
    )


def _learn_votes(
    term_freqs: DataFrame, labels: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return the highest-weighted ``label`` and its ``weight`` for each fold and term."""
    normalized_tf = col("share")
    term_totals = _sum_out_of_fold(
        semi_join(term_freqs, labels, ["business_id"]),
        ["term"],
        use=normalized_tf,
        users=lit(1),
    )
    term_label_totals = _sum_out_of_fold(
        join_on(term_freqs, labels, ["business_id"]),
        ["term", "label"],
        label_use=normalized_tf,
    )
    term_stats = join_on(
        term_label_totals.filter(col("label_use") > 0), priors, ["fold", "label"]
    )
    term_stats = join_on(term_stats, term_totals, ["fold", "term"])
    shrinkage = col("users") / (col("users") + _SHRINKAGE_BUSINESSES)
    lift = greatest(try_divide("label_use", "use") - col("prior"), lit(0.0)) * shrinkage
    weights = term_stats.select(
        "fold", "term", "label", floor(lift**2 * _FIXED_POINT_SCALE).alias("weight")
    )
    return latest_per_key(
        weights.filter(col("weight") > 0), ["fold", "term"], ["weight"]
    )


def _sum_out_of_fold(df: DataFrame, keys: Sequence[str], **values: Column) -> DataFrame:
    """For each key and ``fold``, sum the values over the rows of all other folds."""

    def sum_excluding_fold(fold: int) -> Column:
        sums = (
            total(when(col("fold") != fold, value)).alias(name)
            for name, value in values.items()
        )
        return struct(lit(fold).alias("fold"), *sums)

    fold_sums = array(*(sum_excluding_fold(fold) for fold in range(FOLDS)))
    return (
        df.groupBy(*keys).agg(fold_sums.alias("folds")).select(*keys, inline("folds"))
    )


def _fallback_label(labelled: DataFrame) -> Column:
    """Return a label of the first other business by id, for when all labelled businesses are in the same fold."""
    first_two = labelled.orderBy("business_id").limit(2).collect()
    other_labels = (
        when(col("business_id") != row.business_id, row.own_label) for row in first_two
    )
    return coalesce(*other_labels, lit(None).cast("string"))


def _fold_id() -> Column:
    return pmod(xxhash64("business_id"), lit(FOLDS)).cast("int").alias("fold")


def category_from_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each reviewed business's category from its review text, and save the predictions and error rates."""
    out_dir = resolve_output_folder(spark, out_dir)
    raw_businesses, raw_reviews, stop_words = read_inputs(
        spark, data_dir, "business_raw", "review_raw", "stop_words"
    )
    reviews = clean_reviews(raw_reviews).filter(is_present("business_id"))
    term_counts, labels = materialize_all(
        count_terms(reviews, "business_id", "text", stop_words),
        list_labels(clean_businesses(raw_businesses)),
    )
    suggestions = suggest_categories(
        reviews.select("business_id").distinct(), term_counts, labels
    )
    suggestions = Table(spark, f"{out_dir}/category_from_text").overwrite(suggestions)
    report_metrics(
        compute_error_rates(suggestions, labels), f"{out_dir}/category_from_text_misses"
    )
    return suggestions
