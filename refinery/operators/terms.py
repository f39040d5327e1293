"""Tokenization, term counts and TF-IDF weights. Stop words are passed as a DataFrame with a ``word`` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_zip,
    broadcast,
    col,
    concat,
    explode,
    inline,
    lit,
    log,
    octet_length,
    struct,
    transform,
    when,
)

from refinery.functions.stems import stem_words
from refinery.functions.words import normalize_text, split_words, tokenize
from refinery.operators.joins import join_on
from refinery.sources.scratch import materialize

# Stop words are inlined in an expression sent to every task, so longer lists are rejected.
MAX_STOP_WORDS = 200_000

# Limits on the number and byte length of the common terms whose weights are broadcast.
MAX_COMMON_TERMS = 200_000
_MAX_COMMON_TERM_BYTES = 40


def prepare_tokens(df: DataFrame, column: str, stop_words: DataFrame) -> DataFrame:
    """Replace a text column with an array of lowercase tokens, removing punctuation and stop words.

    Order, duplicates and empty tokens from ``tokenize`` are preserved. Null text yields null.
    """
    stop_list = [
        row.word for row in stop_words.dropna(subset="word").take(MAX_STOP_WORDS + 1)
    ]
    if len(stop_list) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list may have at most {MAX_STOP_WORDS} words")
    tokens = df.withColumn(column, normalize_text(column)).withColumn(
        column, tokenize(col(column))
    )
    return tokens.withColumn(
        column, F.filter(column, lambda token: ~token.isin(stop_list))
    )


def explode_terms(df: DataFrame, column: str, stop_words: DataFrame) -> DataFrame:
    """Return one row per non-empty token (see ``prepare_tokens``), replacing the text column with ``term``."""
    terms = df.withColumn("term", explode(split_words(normalize_text(column)))).drop(
        column
    )
    stop_terms = stop_words.select(col("word").alias("term"))
    return join_on(terms.filter(col("term") != ""), stop_terms, ["term"], "left_anti")


def count_terms(
    df: DataFrame, document_key: str, column: str, stop_words: DataFrame
) -> DataFrame:
    """Compute the frequency (``tf``) of each ``term`` across all texts that share a ``document_key`` value."""
    terms = explode_terms(df.select(document_key, column), column, stop_words)
    return terms.groupBy(document_key, "term").agg(F.count("*").alias("tf"))


def count_stems(tokens: DataFrame, column: str) -> DataFrame:
    """Return one row per non-empty ``term`` in a token array column, with its ``stem`` and ``term_count``.

    ``stem_count`` counts occurrences of all forms of the stem, ``stem_rows`` counts rows containing any form, and
    ``usual_form`` is the most frequent form, with ties broken by code point order. Stemming runs within each row,
    so only counts are shuffled. The suffix rules limit the forms per stem, which bounds each window partition.
    """
    stemmed = tokens.select(array_remove(column, "").alias("term")).withColumn(
        "stem", stem_words("term")
    )
    # Emit one null-term marker per distinct stem in a row, to count the rows containing that stem.
    markers = transform(
        array_distinct("stem"),
        lambda stem: struct(lit(None).alias("term"), stem.alias("stem")),
    )
    counts = (
        stemmed.select(inline(concat(arrays_zip("term", "stem"), markers)))
        .groupBy("term", "stem")
        .count()
    )
    is_term = col("term").isNotNull()
    count = col("count")
    stem_window = Window.partitionBy("stem")
    return counts.select(
        "term",
        "stem",
        count.alias("term_count"),
        F.sum(when(is_term, count)).over(stem_window).alias("stem_count"),
        F.sum(when(~is_term, count)).over(stem_window).alias("stem_rows"),
        F.min(when(is_term, struct(-count, "term")))
        .over(stem_window)["term"]
        .alias("usual_form"),
    ).filter(is_term)


def compute_tfidf(
    term_counts: DataFrame,
    documents: DataFrame,
    max_common_terms: int = MAX_COMMON_TERMS,
) -> DataFrame:
    """Add ``df`` and ``tfidf`` = tf * ln((N + 1) / (df + 1)) to term counts; N is the row count of ``documents``.

    The counts are skewed towards a few common terms. Their weights are broadcast, so the join shuffles only
    the counts of rare terms. ``term_counts`` is scanned three times and should be materialized.
    """
    idf = log((documents.groupBy().count().scalar() + 1) / (col("df") + 1))
    weights = materialize(
        term_counts.groupBy("term")
        .agg(F.count("*").alias("df"))
        .withColumn("_idf", idf)
    )
    # At most max_common_terms terms can each have a share of 1 / max_common_terms, which bounds the broadcast size.
    is_common = col("df") >= weights.agg(F.sum("df")).scalar() / max_common_terms
    common_weights = broadcast(
        weights.filter(is_common & (octet_length("term") <= _MAX_COMMON_TERM_BYTES))
    )
    rare_terms = join_on(
        term_counts.join(common_weights, "term", "left_anti"), weights, ["term"]
    )
    weighted_terms = rare_terms.unionByName(term_counts.join(common_weights, "term"))
    return weighted_terms.select(
        *term_counts.columns, "df", (col("tf") * col("_idf")).alias("tfidf")
    )
