"""Check that block-wise LDA inference produces the same model as Spark ML's per-document inference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from refinery.models import lda
from refinery.models.topics import find_topics

NUM_BUCKETS = 64


@pytest.mark.parametrize(
    ("size", "partitions"),
    [(60, 3), (1, 2)],
    ids=["many blocks", "passes that draw nothing"],
)
def test_topics_and_topic_distributions_match_spark_ml(
    spark, monkeypatch, size, partitions
):
    monkeypatch.setattr(lda, "_BLOCK_WEIGHTS", 100)
    rng, rows = random.Random(3), []
    for key in range(size):
        buckets = sorted(
            rng.sample(range(key % 3 * 16, key % 3 * 16 + 32), rng.randint(1, 30))
        )
        weights = [rng.uniform(0.05, 9) for _ in buckets]
        rows.append(
            (key, buckets, weights, Vectors.sparse(NUM_BUCKETS, buckets, weights))
        )
    documents_df = spark.sparkContext.parallelize(rows, partitions).toDF(
        ["key", "buckets", "weights", "features"]
    )
    spark_lda = LDA(
        k=4,
        maxIter=5,
        subsamplingRate=1.0,
        learningOffset=1.0,
        learningDecay=0.1,
        seed=7,
    )
    reference_model = (
        spark_lda.setDocConcentration([2.0])
        .setTopicConcentration(0.1)
        .fit(documents_df)
    )

    model = lda.fit_topics(
        documents_df,
        4,
        NUM_BUCKETS,
        passes=5,
        mix_prior=2.0,
        word_prior=0.1,
        offset=1,
        decay=0.1,
        seed=7,
    )
    np.testing.assert_allclose(
        model.topics, reference_model.topicsMatrix().toArray().T, rtol=1e-8
    )
    np.testing.assert_allclose(
        model.prior, reference_model.estimatedDocConcentration().toArray(), rtol=1e-8
    )
    distributions = [
        row.mix for row in sorted(model.mixes(documents_df, "key").collect())
    ]
    expected_distributions = [
        row.topicDistribution.toArray()
        for row in reference_model.transform(documents_df).collect()
    ]
    np.testing.assert_allclose(distributions, expected_distributions, rtol=1e-8)


def test_long_document_does_not_pad_short_documents(monkeypatch):
    monkeypatch.setattr(lda, "_BLOCK_WEIGHTS", 100)
    lengths = [2] * 30 + [500] + [2] * 30
    batch = pa.record_batch(
        {"entries": [np.ones(length, lda._ENTRY).tobytes() for length in lengths]}
    )
    assert [
        block.weights.shape
        for block in lda._split_into_blocks(batch, np.ones((500, 3)))
    ] == [(1, 500), (50, 2), (10, 2)]


def test_topic_inference_uses_arrow_batches(spark, capsys):
    counts_df = spark.createDataFrame(
        [("a", "bread", 2), ("b", "wine", 1)],
        "business_id string, term string, tf long",
    )
    find_topics(counts_df, num_buckets=NUM_BUCKETS, passes=1).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan
    assert "UDF" not in plan
