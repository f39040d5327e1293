"""A small character-level CNN, implemented in NumPy, that classifies a value using its surrounding context.

Characters are embedded and convolved. The activations are max- and mean-pooled separately over the left context,
the full value and the right context. A linear layer maps the pooled features and the value's length to a logit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from refinery.llm.arrays import run_start_mask

# (left context, value, right context)
Finding = tuple[str, str, str]

# The vocabulary is ASCII, followed by a start marker for each of the three segments and a padding token.
_MARKS, _PAD = 0x80, 0x83
_KERNEL, _EMBEDDING, _FILTERS = 5, 12, 32
_BATCH_CHARACTERS = 1 << 15


@dataclass(frozen=True)
class CharCnn:
    """The weights of a character-level CNN."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> "CharCnn":
        """Create a randomly initialized model."""
        fan_in = _KERNEL * _EMBEDDING
        return cls(
            rng.standard_normal((_PAD + 1, _EMBEDDING), np.float32) * 0.3,
            rng.standard_normal((fan_in, _FILTERS), np.float32) * (2 / fan_in) ** 0.5,
            np.zeros(_FILTERS, np.float32),
            rng.standard_normal(6 * _FILTERS + 2, np.float32) * 0.05,
        )

    def logits(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the logit for each finding. Long values are processed in chunks, without truncation."""
        if not findings:
            return np.empty(0)
        windows, segment_ids = _build_conv_windows(findings)
        maxima, sums = np.zeros((2, 3 * len(findings), _FILTERS))
        for offset in range(0, len(segment_ids), _BATCH_CHARACTERS):
            chunk = slice(offset, offset + _BATCH_CHARACTERS)
            activations = self._convolve(windows[chunk])[1]
            starts = np.flatnonzero(run_start_mask(segment_ids[chunk]))
            chunk_segments = segment_ids[chunk][starts]
            maxima[chunk_segments] = np.maximum(
                maxima[chunk_segments], np.maximum.reduceat(activations, starts)
            )
            sums[chunk_segments] += np.add.reduceat(activations, starts, dtype=float)
        return _build_features(maxima, sums, np.bincount(segment_ids)) @ self.output

    def gradients(
        self, findings: Sequence[Finding], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean logistic loss with respect to each weight array, in field order."""
        windows, segment_ids = _build_conv_windows(findings)
        inputs, activations = self._convolve(windows)
        starts = np.flatnonzero(run_start_mask(segment_ids))
        lengths = np.bincount(segment_ids)
        maxima = np.maximum.reduceat(activations, starts)
        features = _build_features(
            maxima, np.add.reduceat(activations, starts), lengths
        )
        grad_logits = (sigmoid(features @ self.output) - labels) / len(labels)

        grad_pooled = (
            np.outer(grad_logits, self.output[:-2])
            .reshape(-1, 2, _FILTERS)
            .astype(activations.dtype)
        )
        is_max = activations == maxima[segment_ids]
        grad_max = grad_pooled[:, 0] / np.add.reduceat(
            is_max, starts, dtype=activations.dtype
        )
        grad_mean = grad_pooled[:, 1] / lengths[:, None].astype(activations.dtype)
        grad_conv = (is_max * grad_max[segment_ids] + grad_mean[segment_ids]) * (
            activations > 0
        )
        grad_inputs = (grad_conv @ self.filters.T).reshape(-1, _EMBEDDING)
        token_ids = windows.ravel().astype(np.intp)
        grad_embeddings = np.column_stack(
            [np.bincount(token_ids, column, _PAD + 1) for column in grad_inputs.T]
        )
        return [
            grad_embeddings,
            inputs.T @ grad_conv,
            grad_conv.sum(axis=0),
            grad_logits @ features,
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        return inputs, np.maximum(inputs @ self.filters + self.biases, 0)


def train(
    findings: Sequence[Finding],
    labels: np.ndarray,
    steps: int = 400,
    batch_size: int = 48,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> CharCnn:
    """Train a model with Adam on class-balanced batches. Requires at least one example of each class."""
    rng = np.random.default_rng(seed)
    model = CharCnn.initial(rng)
    weights = list(vars(model).values())
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    class_indices = [np.flatnonzero(labels), np.flatnonzero(~labels)]
    for step in range(1, steps + 1):
        batch_indices = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )
        gradients = model.gradients(
            [findings[i] for i in batch_indices], labels[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def _build_conv_windows(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return the convolution window of token ids and the segment id for each character position."""
    template = bytes([_PAD] * (_KERNEL - 1)) + b"".join(
        bytes([marker]) + b"%b" for marker in range(_MARKS, _PAD)
    )
    encoded = (
        template % tuple(segment.encode("ascii", "replace") for segment in finding)
        for finding in findings
    )
    windows = sliding_window_view(np.frombuffer(b"".join(encoded), np.uint8), _KERNEL)
    windows = windows[windows[:, -1] != _PAD]
    return windows, np.cumsum(windows[:, -1] >= _MARKS) - 1


def _build_features(
    maxima: np.ndarray, sums: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    pooled = np.hstack([maxima, sums / lengths[:, None]]).reshape(-1, 6 * _FILTERS)
    return np.column_stack(
        [pooled, np.tanh(np.log(lengths[1::3] / 20)), np.ones(len(pooled))]
    )
