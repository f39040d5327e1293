"""Tokenization and TF-IDF scoring for review and tip text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from refinery.functions.strings import is_present
from refinery.operators.combine import union_all
from refinery.operators.ranking import top_n_per_group
from refinery.operators.terms import (
    count_stems,
    count_terms,
    prepare_tokens,
    compute_tfidf,
)
from refinery.plans.cleaning import clean_reviews, clean_tips
from refinery.sources.inputs import read_inputs
from refinery.sources.scratch import materialize

# Round scores to this precision when ranking, so floating-point error doesn't break ties.
_SCORE_DECIMALS = 6


def compute_review_tfidf(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute TF-IDF per review and term, with no hash collisions. Rows that share an id form one document."""
    reviews_with_id = reviews.filter(is_present("review_id"))
    term_counts = materialize(
        count_terms(reviews_with_id, "review_id", "text", stop_words)
    )
    return compute_tfidf(term_counts, reviews_with_id.select("review_id").distinct())


def find_keywords(
    texts: DataFrame, stop_words: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top terms by TF-IDF for each business, treating all of its texts as one document."""
    term_counts = materialize(
        count_terms(
            texts.filter(is_present("business_id")), "business_id", "text", stop_words
        )
    )
    scored = compute_tfidf(term_counts, term_counts.select("business_id").distinct())
    top_terms = top_n_per_group(
        scored,
        ["business_id"],
        [F.round("tfidf", _SCORE_DECIMALS).desc(), "term"],
        top_n,
    )
    return top_terms.select(
        "business_id", "place", "term", "tf", col("tfidf").alias("score")
    )


def review_text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize cleaned reviews into lowercase words, removing punctuation and stop words."""
    reviews, stop_words = read_inputs(spark, data_dir, "review_raw", "stop_words")
    return prepare_tokens(
        clean_reviews(reviews).select("review_id", "business_id", "text"),
        "text",
        stop_words,
    )


def tip_text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize cleaned tips using the same rules as for reviews."""
    tips, stop_words = read_inputs(spark, data_dir, "tip_raw", "stop_words")
    return prepare_tokens(
        clean_tips(tips).select("user_id", "business_id", "tip_date", "text"),
        "text",
        stop_words,
    )


def review_stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review token with its stem and counts, so inflected forms can be aggregated."""
    return count_stems(review_text_tokens(spark, data_dir), "text").withColumnRenamed(
        "stem_rows", "stem_reviews"
    )


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of each term in each review."""
    reviews, stop_words = read_inputs(spark, data_dir, "review_raw", "stop_words")
    return compute_review_tfidf(clean_reviews(reviews), stop_words)


def business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten TF-IDF keywords from each business's reviews and tips."""
    reviews, tips, stop_words = read_inputs(
        spark, data_dir, "review_raw", "tip_raw", "stop_words"
    )
    return find_keywords(
        union_all([clean_reviews(reviews), clean_tips(tips)], ["business_id", "text"]),
        stop_words,
    )
