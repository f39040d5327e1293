"""Secret detection using regex rules, plus a calibrated character-level CNN for the remaining candidates."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from refinery.llm.arrays import byte_lengths, slice_by_size
from refinery.llm.char_cnn import CharCnn, sigmoid, train
from refinery.llm.exchange import limit_arrow_batch_size
from refinery.llm.secret_examples import generate_synthetic_findings
from refinery.llm.secret_rules import (
    PREFILTER_PATTERN,
    Span,
    find_candidates,
    find_rule_spans,
)
from refinery.sources.scratch import materialize

MODEL_KIND = "model"

_FINDING_COLUMNS = ["before", "value", "after"]
_LABELLED_SCHEMA = pa.schema(
    {**dict.fromkeys(_FINDING_COLUMNS, pa.string()), "is_secret": pa.bool_()}
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "probability": pa.float64(),
        }
    )
)
_CLASS_CHANGE = re.compile(r"[0-9][A-Za-z]|[a-z][A-Z]")
_FOLDS = 4
_SLICE_BYTES = 1 << 18
# Holdout logits are clipped and binned so that the histogram has a fixed size.
_LOGIT_STEP, _LOGIT_BOUND = 1 / 32, 64


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling parameters and the minimum probability for reporting a secret."""

    network: CharCnn
    slope: float
    intercept: float
    threshold: float

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's rule matches and any other candidates that meet the threshold, sorted by start offset."""
        spans = [find_rule_spans(text) for text in texts]
        candidates = [
            (row, start, end, finding)
            for row, text in enumerate(texts)
            for start, end, finding, num_covered in find_candidates(text, spans[row])
            if num_covered < end - start
        ]
        probabilities = sigmoid(
            self.slope * self.network.logits([c[-1] for c in candidates])
            + self.intercept
        )
        for (row, start, end, _), probability in zip(
            candidates, probabilities.tolist(), strict=True
        ):
            if probability >= self.threshold:
                spans[row].append(Span(MODEL_KIND, start, end, probability))
        return [sorted(text_spans, key=lambda span: span.start) for text_spans in spans]


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Generate weak labels for every candidate, for use when manually reviewed labels are unavailable.

    Returns the columns ``before``, ``value``, ``after`` and ``is_secret``. Candidates that overlap a rule match are
    labelled true. The rest are labelled false, or null if they look random, since the rules may not cover their format.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _prefilter_texts(batch["text"]):
                rows = [
                    (
                        *finding,
                        (
                            True
                            if num_covered
                            else None if _looks_random(finding[1]) else False
                        ),
                    )
                    for text in texts
                    for _, _, finding, num_covered in find_candidates(
                        text, find_rule_spans(text)
                    )
                ]
                if rows:
                    yield pa.record_batch(
                        list(zip(*rows, strict=True)), _LABELLED_SCHEMA
                    )

    limit_arrow_batch_size(docs.sparkSession)
    text_df = docs.select(make_valid_utf8("text").alias("text"))
    return text_df.mapInArrow(
        label_batches, "before string, value string, after string, is_secret boolean"
    )


def train_secret_model(
    findings: DataFrame,
    *,
    recall: float = 0.99,
    max_examples: int = 4000,
    max_example_length: int = 1000,
    made_up: int = 8000,
    seed: int = 0,
) -> SecretModel:
    """Train on labelled findings in the ``label_by_rules`` schema and calibrate on a 25% holdout, split by value.

    The training set has at most ``max_examples`` findings (half per class) of up to ``max_example_length`` characters,
    plus ``made_up`` synthetic examples. Platt scaling and threshold selection use all holdout findings, regardless of
    length. The threshold is 0.5, lowered if necessary to reach the target ``recall`` on both the real and the
    synthetic holdout sets.

    Findings with a null value or label are dropped, null context becomes an empty string, and duplicates are removed.
    If there are no findings, the model is trained on synthetic examples only.
    """
    if not 0 < recall <= 1 or made_up < 2 * _FOLDS:
        raise ValueError(
            f"recall must be above 0 and at most 1, and made_up at least {2 * _FOLDS}"
        )
    labelled_df = (
        findings.select(*_FINDING_COLUMNS, "is_secret")
        .dropna(subset=["value", "is_secret"])
        .fillna("")
    )
    labelled_df = materialize(labelled_df.distinct())
    is_holdout = pmod(xxhash64(lit(seed), "value"), lit(_FOLDS)) == 0

    def sample_class(is_secret: bool) -> list[tuple]:
        within_max_length = length(concat(*_FINDING_COLUMNS)) <= max_example_length
        df = labelled_df.filter(
            ~is_holdout & within_max_length & (col("is_secret") == is_secret)
        ).select(*_FINDING_COLUMNS)
        return [
            tuple(row)
            for row in df.orderBy(xxhash64(*_FINDING_COLUMNS), *_FINDING_COLUMNS).take(
                max_examples // 2
            )
        ]

    positives = sample_class(True)
    negatives = sample_class(False)
    examples = [(finding, True) for finding in positives] + [
        (finding, False) for finding in negatives
    ]
    texts, labels = zip(
        *examples,
        *generate_synthetic_findings(made_up, negatives, 2 * seed),
        strict=True,
    )
    network = train(texts, np.array(labels), seed=seed)

    texts, labels = zip(
        *generate_synthetic_findings(made_up // _FOLDS, negatives, 2 * seed + 1),
        strict=True,
    )
    synthetic_histogram = np.column_stack(
        [_quantize_logits(network.logits(texts)), labels, np.ones(len(labels))]
    )
    real_histogram = _logit_histogram(labelled_df.filter(is_holdout), network)
    slope, intercept = platt_scaling(
        *np.concatenate([real_histogram, synthetic_histogram]).T
    )
    logit_threshold = min(
        threshold_at_recall(*histogram.T, recall)
        for histogram in (real_histogram, synthetic_histogram)
    )
    return SecretModel(
        network,
        slope,
        intercept,
        min(0.5, float(sigmoid(slope * logit_threshold + intercept))),
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` column: the ``kind``, ``start``, ``end`` and ``probability`` of each secret in the full ``text``.

    Offsets are in code points, with ``end`` exclusive. Rule matches are always reported with probability 1; the
    network adds spans of kind ``model``. Spans are sorted by start, then in ``RULE_KINDS`` order with ``model`` last.

    All rows are preserved, and each result depends only on that row's text. Null or empty text gives an empty array.
    """

    @arrow_udf("array<struct<kind string, start int, end int, probability double>>")
    def detect_secrets(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(model.spans(chunk), _SPANS_TYPE)
                for chunk in _prefilter_texts(texts)
            ]
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("secrets", detect_secrets(make_valid_utf8("text")))


def platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate the logits against their labels (Platt, 1999)."""
    num_positives = counts @ labels
    num_negatives = counts @ (1 - labels)
    targets = np.where(
        labels > 0, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(30):
        predicted = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * counts * predicted * (1 - predicted)
        ) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (counts * (predicted - targets))
        )
    return max(float(coefficients[0]), 0.0), float(coefficients[1])


def threshold_at_recall(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float
) -> float:
    """Return the highest logit threshold that achieves ``recall``, or ``_LOGIT_BOUND`` if there are no positives."""
    order = np.argsort(-logits)
    true_positives = np.cumsum((counts * labels)[order])
    if not true_positives.any():
        return float(_LOGIT_BOUND)
    return float(
        logits[order][np.searchsorted(true_positives, recall * true_positives[-1])]
    )


def _logit_histogram(findings: DataFrame, network: CharCnn) -> np.ndarray:
    """Score the findings and return a histogram with rows of (quantized logit, label, count)."""

    @arrow_udf("double")
    def predict_logits(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        batch = list(
            zip(before.to_pylist(), value.to_pylist(), after.to_pylist(), strict=True)
        )
        logits = [
            network.logits(batch[chunk])
            for chunk in slice_by_size(byte_lengths(value), _SLICE_BYTES)
        ]
        return pa.array(_quantize_logits(np.concatenate(logits)))

    counts = (
        findings.select(predict_logits(*_FINDING_COLUMNS).alias("logit"), "is_secret")
        .groupBy("logit", "is_secret")
        .count()
    )
    return np.array(sorted(counts.collect()), float).reshape(-1, 3)


def _quantize_logits(logits: np.ndarray) -> np.ndarray:
    return (
        np.floor(logits.clip(-_LOGIT_BOUND, _LOGIT_BOUND) / _LOGIT_STEP) * _LOGIT_STEP
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the texts in chunks, replacing those that cannot contain a rule match or candidate with empty strings."""
    texts = pc.if_else(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False), texts, ""
    )
    return (
        texts[chunk].to_pylist()
        for chunk in slice_by_size(byte_lengths(texts), _SLICE_BYTES)
    )


def _looks_random(value: str) -> bool:
    return len(value) >= 16 and 8 * len(_CLASS_CHANGE.findall(value)) >= len(value)
