"""Helpers shared by both vector searches: vector validation, top-k selection and merging of partial results."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall

from refinery.operators.ranking import top_n_per_group


def all_finite(vector: Column | str) -> Column:
    """Check whether every component of a vector is a finite number. Returns null for a null vector."""
    return forall(
        vector,
        lambda value: value.isNotNull() & (F.abs(value.cast("double")) < float("inf")),
    )


def kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th highest score (its minimum if it has fewer) as a column vector, without sorting."""
    kth_index = max(scores.shape[1] - k, 0)
    return np.partition(scores, kth_index, axis=1)[:, kth_index : kth_index + 1]


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores. Ties go to the lower column index."""
    threshold = kth_highest(scores, k)
    is_above = scores > threshold
    is_tied = scores == threshold
    return np.nonzero(
        is_above
        | (
            is_tied
            & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
        )
    )


def merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge rows of ``query_id``, ``id`` and ``score`` into each query's top ``k``, adding a ``rank`` column.

    Duplicate pairs keep their highest score, and ties go to the smaller id.
    """
    pairs = candidates.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    ranked_df = top_n_per_group(pairs, ["query_id"], [desc("score"), "id"], k)
    return ranked_df.select("query_id", col("place").alias("rank"), "id", "score")
