"""Topic modelling of review text with latent Dirichlet allocation (LDA).

All reviews of a business form one document. Terms are hashed into a fixed number of buckets, so the
model size is independent of the vocabulary, and even the most reviewed business is a single vector
with at most one entry per bucket.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
)

from refinery.functions.strings import is_present
from refinery.models.lda import fit_topics
from refinery.operators.joins import join_on
from refinery.operators.ranking import top_n_per_group
from refinery.operators.terms import count_terms, compute_tfidf
from refinery.plans.cleaning import clean_reviews
from refinery.sources.inputs import read_inputs
from refinery.sources.scratch import materialize

_RESULT_SCHEMA = "business_id string, topic int, share double, top_terms array<string>"

# Added to the IDF so that a term used by every business still has a nonzero weight.
_MIN_IDF = 0.05
# Total topic-word prior, divided across buckets so that smoothing strength is independent of the bucket count.
_PRIOR_WORDS = 200


def find_topics(
    term_counts: DataFrame,
    num_topics: int = 10,
    num_buckets: int = 1 << 15,
    passes: int = 15,
    terms_per_topic: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Return one row per business and topic, with the topic's ``share`` of the document and its ``top_terms``.

    Every business with at least one term is returned, and its shares sum to 1. No terms are dropped. Sublinear
    TF scaling and IDF weighting keep a single business or a common term from dominating a topic.
    """
    if term_counts.isEmpty():
        return term_counts.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    idf = col("tfidf") / col("tf") + _MIN_IDF
    term_weights = compute_tfidf(
        term_counts, term_counts.select("business_id").distinct()
    ).select(
        "business_id",
        "term",
        pmod(F.hash("term"), lit(num_buckets)).alias("bucket"),
        ((1 + log("tf")) * idf).alias("weight"),
    )
    documents = materialize(_build_document_vectors(term_weights))
    model = fit_topics(
        documents,
        num_topics,
        num_buckets,
        passes=passes,
        # A broad document-topic prior keeps unrelated business categories from collapsing into one topic early.
        mix_prior=2.0,
        word_prior=_PRIOR_WORDS / num_buckets,
        # Each pass samples as many documents as the corpus has, so the learning rate can be high from the start.
        offset=1.0,
        decay=0.1,
        seed=seed,
    )

    shares = model.mixes(documents, "business_id").select(
        "business_id", posexplode("mix").alias("topic", "share")
    )
    topics = _get_top_terms(
        model.describe(documents.sparkSession), term_weights, terms_per_topic
    )
    # There is one row per topic, so the broadcast size is bounded.
    return shares.join(broadcast(topics), "topic").select(
        "business_id", "topic", "share", "top_terms"
    )


def _build_document_vectors(term_weights: DataFrame) -> DataFrame:
    """Build a sparse vector per business: ``buckets`` in ascending order and their ``weights``."""
    buckets = term_weights.groupBy("business_id", "bucket").agg(
        F.sum("weight").alias("weight")
    )
    entries = sort_array(collect_list(struct("bucket", "weight")))
    return buckets.groupBy("business_id").agg(
        entries["bucket"].alias("buckets"), entries["weight"].alias("weights")
    )


def _get_top_terms(
    topic_buckets: DataFrame, term_weights: DataFrame, terms_per_topic: int
) -> DataFrame:
    """Return the ``top_terms`` per ``topic``, splitting each bucket's topic weight proportionally among its terms."""
    terms = materialize(
        term_weights.groupBy("bucket", "term").agg(F.sum("weight").alias("weight"))
    )
    bucket_totals = terms.groupBy("bucket").agg(F.sum("weight").alias("total"))
    term_score = col("in_topic") * col("weight") / col("total")
    candidates = join_on(terms, topic_buckets.join(bucket_totals, "bucket"), ["bucket"])
    top_n = top_n_per_group(
        candidates, ["topic"], [term_score.desc(), "term"], terms_per_topic
    )
    return top_n.groupBy("topic").agg(
        sort_array(collect_list(struct("place", "term")))["term"].alias("top_terms")
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from review text, returning each business's topic distribution and each topic's top terms."""
    raw_reviews, stop_words = read_inputs(spark, data_dir, "review_raw", "stop_words")
    reviews = clean_reviews(raw_reviews).filter(is_present("business_id"))
    return find_topics(
        materialize(count_terms(reviews, "business_id", "text", stop_words))
    )
