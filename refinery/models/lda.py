"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

A document is a row with distinct ``buckets`` and their positive ``weights``. Spark ML's ``LDA`` runs inference one
document at a time, in operations too small to be efficient. Here each task vectorizes inference over blocks of
documents, and Spark aggregates the sufficient statistics. The updates and random draws match Spark ML's, so the same
seed gives the same model in both.
"""

import struct
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    lit,
    monotonically_increasing_id,
    posexplode,
)

_ENTRY = np.dtype([("buckets", "<i4"), ("weights", "<f8")])

# Maximum number of weights per block, including padding. A longer document gets its own block.
_BLOCK_WEIGHTS = 1 << 14
# Number of blocks updated together: enough to amortize per-iteration overhead, few enough to fit in the CPU cache.
_BLOCKS_TOGETHER = 8
# A document's topic mixture has converged once an iteration's mean absolute change per topic is at most this.
_TOLERANCE = 1e-3
# Avoids division by zero for a word with zero likelihood under every topic.
_TINY = 1e-100
# Shape of the gamma distribution (mean 1) used for random initialization.
_START_SHAPE = 100.0
# Spark ML's fitted models use the hash of this name as their seed, regardless of the training seed.
_MODEL_NAME = "org.apache.spark.ml.clustering.LocalLDAModel"
# Coefficients of the digamma function's asymptotic series in 1 / x**2, highest power first.
_DIGAMMA_SERIES = (
    -43867 / 14364,
    3617 / 8160,
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Block(NamedTuple):
    """Documents padded to equal length, with batch indices in ``rows`` and per-topic word likelihoods in ``words``."""

    rows: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    words: np.ndarray

    def ratios(self, shares: np.ndarray) -> np.ndarray:
        """Divide each word's weight by its likelihood under the document's topic proportions, ``shares``."""
        likelihoods = (shares[:, None, :] @ self.words)[:, 0]
        likelihoods += _TINY
        return np.divide(self.weights, likelihoods, out=likelihoods)

    def only(self, mask: np.ndarray) -> "_Block":
        """Filter the block's documents by a boolean mask."""
        return self if mask.all() else _Block(*(field[mask] for field in self))


@dataclass(frozen=True)
class TopicModel:
    """Dirichlet parameters: ``topics`` is the topic-by-bucket matrix, and ``prior`` is the document-topic prior."""

    topics: np.ndarray
    prior: np.ndarray

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``topic`` and ``bucket``, with the bucket's probability in that topic as ``in_topic``."""
        probs = self.topics / self.topics.sum(axis=1, keepdims=True)
        topics_df = spark.createDataFrame(
            pa.table(
                {"topic": np.arange(len(probs), dtype="int32"), "shares": list(probs)}
            )
        )
        return topics_df.select(
            "topic", posexplode("shares").alias("bucket", "in_topic")
        )

    def mixes(self, documents: DataFrame, key: str) -> DataFrame:
        """Return each document's ``key`` and its inferred topic distribution as ``mix``."""
        spark = documents.sparkSession
        word_likelihoods = np.exp(_dirichlet_expectation(self.topics)).T.copy()
        prior = self.prior
        start = _init_topic_mix(
            spark, spark._jvm.java.util.Objects.hashCode(_MODEL_NAME), len(prior)
        )

        def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, mixes in _infer_block_mixes(
                    batch, word_likelihoods, prior, start
                ):
                    proportions = mixes / mixes.sum(axis=1, keepdims=True)
                    yield pa.record_batch(
                        {key: batch[key].take(block.rows), "mix": list(proportions)}
                    )

        return _pack_documents(documents, key).mapInArrow(
            infer, f"{documents.select(key).schema.toDDL()}, mix array<double>"
        )


def fit_topics(
    documents: DataFrame,
    num_topics: int,
    num_buckets: int,
    *,
    passes: int,
    mix_prior: float,
    word_prior: float,
    offset: float,
    decay: float,
    seed: int,
) -> TopicModel:
    """Fit the topics and the document-topic prior on materialized documents.

    Each pass draws a sample with replacement of about the size of the corpus. The n-th update uses a learning rate
    of ``(offset + n) ** -decay``.
    """
    spark = documents.sparkSession
    zero_vector = array_to_vector(array_repeat(lit(0.0), num_buckets)).alias("features")
    initial_model = LDA(k=num_topics, maxIter=0, seed=seed).fit(
        spark.range(0, 1, numPartitions=1).select(zero_vector)
    )
    model = TopicModel(
        initial_model.topicsMatrix().toArray().T, np.full(num_topics, mix_prior)
    )
    # Skip the first random value, which was used to initialize the topics.
    seed_rng = spark._jvm.java.util.Random(seed)
    seed_rng.nextLong()
    num_partitions = documents.rdd.getNumPartitions()
    num_updates = 0
    packed = _pack_documents(
        documents.withColumn("number", monotonically_increasing_id()), "number"
    ).persist()
    try:
        # count() caches all partitions in parallel; isEmpty() below would compute one ahead of the rest.
        for _ in range(passes if packed.count() else 0):
            sample_df = packed.sample(True, 1.0, seed_rng.nextLong())
            if sample_df.isEmpty():
                continue
            base_seed, num_updates = seed_rng.nextLong(), num_updates + 1
            initial_mixes = [
                _init_topic_mix(spark, base_seed + partition, num_topics)
                for partition in range(num_partitions)
            ]
            counts, log_proportions = _compute_sufficient_stats(
                sample_df, model, initial_mixes
            )
            learning_rate = (offset + num_updates) ** -decay
            topics = (1 - learning_rate) * model.topics + learning_rate * (
                counts + word_prior
            )
            model = TopicModel(
                topics, _update_prior(model.prior, log_proportions, learning_rate)
            )
    finally:
        packed.unpersist()
    return model


def _pack_documents(documents: DataFrame, key: str) -> DataFrame:
    """Return each document's ``key`` and its ``entries`` packed as bytes, to avoid per-element transfer to Python."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.rec.fromarrays(
                [batch[name].flatten().to_numpy() for name in _ENTRY.names], _ENTRY
            ).tobytes()
            ends = (
                np.cumsum(batch["buckets"].value_lengths().to_numpy(), dtype="int64")
                * _ENTRY.itemsize
            )
            yield pa.record_batch(
                {
                    key: batch[key],
                    "entries": [
                        entries[start:end] for start, end in pairwise([0, *ends])
                    ],
                }
            )

    schema = f"{documents.select(key).schema.toDDL()}, entries binary"
    return documents.select(key, *_ENTRY.names).mapInArrow(pack, schema)


def _init_topic_mix(spark: SparkSession, seed: int, num_topics: int) -> np.ndarray:
    """Draw random initial parameters for a document's topic mixture."""
    # A small seed would reach the JVM as an int, which produces a different sequence than the same value as a long.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_halves[0], seed_halves[1] = struct.unpack(
        ">ii", struct.pack(">Q", seed % 2**64)
    )
    rng = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")(
        seed_halves
    )
    rand_basis = getattr(spark._jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(spark._jvm, "breeze.stats.distributions.Gamma")(
        _START_SHAPE, 1 / _START_SHAPE, rand_basis
    )
    return np.array([gamma.draw() for _ in range(num_topics)])


def _compute_sufficient_stats(
    sample_df: DataFrame, model: TopicModel, initial_mixes: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected counts per topic and bucket, and each topic's mean log proportion across documents."""
    word_likelihoods = np.exp(_dirichlet_expectation(model.topics)).T.copy()
    prior = model.prior
    num_buckets = len(word_likelihoods)
    topic_columns = [f"topic_{topic}" for topic in range(len(prior))]
    # Two extra rows after the bucket rows hold the sum of log proportions and the document count.
    shape = (num_buckets + 2, len(prior))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        start = initial_mixes[TaskContext.get().partitionId()]
        for batch in batches:
            _, first_indices, sample_counts = np.unique(
                batch["number"].to_numpy(), return_index=True, return_counts=True
            )
            for block, mixes in _infer_block_mixes(
                batch.take(first_indices), word_likelihoods, prior, start
            ):
                log_proportions = _dirichlet_expectation(mixes)
                repeats = sample_counts[block.rows, None]
                proportions = np.exp(log_proportions)
                ratios = block.ratios(proportions) * repeats
                for topic, proportion in enumerate(proportions.T):
                    np.add.at(
                        sums[:, topic],
                        block.buckets.ravel(),
                        (ratios * proportion[:, None]).ravel(),
                    )
                sums[-2] += (log_proportions * repeats).sum(axis=0)
                sums[-1] += repeats.sum()
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], ["line", *topic_columns]
        )

    partial_sums = sample_df.mapInArrow(
        aggregate_partition,
        ", ".join(["line long", *(f"{name} double" for name in topic_columns)]),
    )
    # The collected result is bounded by the model size, regardless of the number of documents.
    stats = (
        partial_sums.groupBy("line")
        .agg(*(F.sum(name).alias(name) for name in topic_columns))
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[stats["line"].to_numpy()] = np.column_stack(
        [stats[name].to_numpy() for name in topic_columns]
    )
    return (totals[:-2] * word_likelihoods).T, totals[-2] / totals[-1]


def _split_into_blocks(
    batch: pa.RecordBatch, word_likelihoods: np.ndarray
) -> Iterator[_Block]:
    """Split a batch into blocks, ordering documents longest first to minimize padding."""
    packed = batch["entries"].to_pylist()
    lengths = np.fromiter(map(len, packed), int) // _ENTRY.itemsize
    entries = np.frombuffer(b"".join(packed), _ENTRY)
    buckets, weights = (entries[name].copy() for name in _ENTRY.names)
    offsets = np.cumsum(lengths) - lengths
    remaining_indices = np.argsort(-lengths, kind="stable")
    while len(remaining_indices):
        positions = np.arange(lengths[remaining_indices[0]])
        row_indices, remaining_indices = np.split(
            remaining_indices, [max(_BLOCK_WEIGHTS // len(positions), 1)]
        )
        is_valid = positions < lengths[row_indices, None]
        entry_indices = (offsets[row_indices, None] + positions) * is_valid
        block_buckets = buckets[entry_indices]
        yield _Block(
            row_indices,
            block_buckets,
            weights[entry_indices] * is_valid,
            word_likelihoods.take(block_buckets, axis=0).transpose(0, 2, 1).copy(),
        )


def _infer_block_mixes(
    batch: pa.RecordBatch,
    word_likelihoods: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> Iterator[tuple[_Block, np.ndarray]]:
    """Yield each block of a batch with the Dirichlet parameters of its documents' topic mixtures."""
    blocks = _split_into_blocks(batch, word_likelihoods)
    while group := list(islice(blocks, _BLOCKS_TOGETHER)):
        yield from _split_by_block(group, _infer_topic_mixes(group, prior, start))


def _infer_topic_mixes(
    blocks: list[_Block], prior: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Update each document's topic mixture until it converges, independently of the other documents."""
    mixes = np.tile(start, (sum(len(block.rows) for block in blocks), 1))
    converged_mixes, row_indices, is_active = (
        np.empty_like(mixes),
        np.arange(len(mixes)),
        np.ones(len(mixes), bool),
    )
    while blocks:
        proportions, previous_mixes = np.exp(_dirichlet_expectation(mixes)), mixes
        weighted_sums = [
            block.words @ block.ratios(block_proportions)[:, :, None]
            for block, block_proportions in _split_by_block(blocks, proportions)
        ]
        mixes = proportions * np.concatenate(weighted_sums)[:, :, 0] + prior
        newly_converged = is_active & ~(
            np.abs(mixes - previous_mixes).sum(axis=1) / len(prior) > _TOLERANCE
        )
        if newly_converged.any():
            converged_mixes[row_indices[newly_converged]] = mixes[newly_converged]
            is_active &= ~newly_converged
            # Compacting the blocks copies them, so wait until enough documents have converged.
            if np.count_nonzero(is_active) < 0.85 * len(is_active):
                blocks = [
                    block.only(mask)
                    for block, mask in _split_by_block(blocks, is_active)
                    if mask.any()
                ]
                mixes, row_indices, is_active = (
                    mixes[is_active],
                    row_indices[is_active],
                    is_active[is_active],
                )
    return converged_mixes


def _split_by_block(
    blocks: list[_Block], values: np.ndarray
) -> Iterator[tuple[_Block, np.ndarray]]:
    """Yield each block with its slice of ``values``, which has one row per document."""
    end = 0
    for block in blocks:
        start, end = end, end + len(block.rows)
        yield block, values[start:end]


def _update_prior(
    prior: np.ndarray, log_proportions: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Apply a damped Newton step to the document-topic prior, unless any component would become non-positive."""
    gradient = log_proportions - _dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    updated_prior = prior + learning_rate * (gradient - correction) / curvature
    return updated_prior if (updated_prior > 0).all() else prior


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(alpha), for each row of ``alpha``."""
    x = np.concatenate([alpha, alpha.sum(axis=-1, keepdims=True)], axis=-1)
    # Reproduce Spark ML's digamma, which is up to 3e-9 too low. Over many steps this affects a proportion's sixth digit.
    inverse_square = 1 / np.square(_series_point(x))
    digammas = _digamma(x) - inverse_square * inverse_square * (
        1 / 60 - inverse_square / 126
    )
    return digammas[..., :-1] - digammas[..., -1:]


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma as the asymptotic series at x + 6 minus 1 / x through 1 / (x + 5), paired from both ends."""
    shifted, product = x + 6, x * (x + 5)
    reciprocal_sum = (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    series = 0.0
    inverse_square = 1 / (shifted * shifted)
    for coefficient in _DIGAMMA_SERIES:
        series += coefficient
        series *= inverse_square
    return np.log(shifted) - 0.5 / shifted + series - reciprocal_sum


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Compute trigamma as the complex-step derivative of ``_digamma``, which avoids subtractive cancellation."""
    # The second term reproduces the amount by which Spark ML's trigamma is too low.
    return _digamma(x + _TINY * 1j).imag / _TINY - _series_point(x) ** -7 / 21


def _series_point(x: np.ndarray) -> np.ndarray:
    """Return the point where Spark ML evaluates its asymptotic series: x shifted by an integer to at least 49."""
    return np.maximum(x, x - np.floor(x) + 49)
