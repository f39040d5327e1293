"""Tests for exact top-k search against a brute-force reference."""

import random
from collections import Counter

import pytest

from refinery.llm.top_k import quantized_rows, top_k_search
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal


def create_sparse_vectors_df(spark, rows, weight_type="long"):
    return spark.createDataFrame(
        rows, f"id long, terms array<int>, weights array<{weight_type}>"
    )


def brute_force_top_k(queries, items, k, exclude_own=True):
    def to_sparse_vector(terms, weights):
        vector = Counter()
        for term, weight in zip(terms, weights, strict=True):
            vector[term] += weight
        return vector

    for query_id, *query in queries:
        query_vector = to_sparse_vector(*query)
        scores = [
            (
                -sum(
                    query_vector[term] * weight
                    for term, weight in to_sparse_vector(*item).items()
                ),
                item_id,
            )
            for item_id, *item in items
        ]
        top_k = sorted(
            candidate
            for candidate in scores
            if not exclude_own or candidate[1] != query_id
        )[:k]
        yield from (
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize("vocabulary, block_postings", [(4, 10**6), (60, 150)])
def test_matches_brute_force_with_many_ties(spark, vocabulary, block_postings):
    rng = random.Random(7)
    lengths = enumerate(rng.choices(range(7), k=300))
    items = [
        (item_id, rng.choices(range(vocabulary), k=n), rng.choices([-2, -1, 1, 3], k=n))
        for item_id, n in lengths
    ]
    result_df = top_k_search(
        create_sparse_vectors_df(spark, items[::4]),
        create_sparse_vectors_df(spark, items),
        7,
        block_postings=block_postings,
    )
    assert_rows_equal(result_df, brute_force_top_k(items[::4], items, 7))


def test_handles_float_weights_and_fewer_than_k_items(spark):
    items = [(1, [0], [0.5]), (2, [0, 9], [-1.5, 1.0]), (3, [], [])]
    result_df = top_k_search(
        create_sparse_vectors_df(spark, items, "double"),
        create_sparse_vectors_df(spark, items, "double"),
        10,
        exclude_own=False,
    )
    assert_rows_equal(
        result_df,
        [
            (*row[:3], float(row[3]))
            for row in brute_force_top_k(items, items, 10, exclude_own=False)
        ],
    )


def test_handles_edge_case_rows(spark):
    query_df = create_sparse_vectors_df(spark, [(0, [0, 1], [2**40, 2**40])])
    items = [
        (None, [0], [1]),
        (1, None, None),
        (2, [0], [None]),
        (3, [0, 1], [1]),
        (4, [0], [1]),
        (4, [0], [1]),
    ]
    items += [(4, [1], [2]), (5, [0], [2**40]), (6, [0, 1], [2**40 + 1, -(2**40)])]
    expected = [(0, 1, 5, 2**63 - 1), (0, 2, 4, 2**41), (0, 3, 6, 2**40)]
    assert_rows_equal(
        top_k_search(query_df, create_sparse_vectors_df(spark, items), 9), expected
    )
    assert (
        top_k_search(query_df, create_sparse_vectors_df(spark, []), 3).isEmpty()
        and top_k_search(create_sparse_vectors_df(spark, []), query_df, 3).isEmpty()
    )


def test_quantization_rounds_down_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, 0.0, -1e-9]),
        (2, None),
        (3, [None]),
        (4, [float("nan")]),
        (5, [-float("inf")]),
        (6, []),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "entries"
    )
    assert_rows_equal(
        quantized_rows(vectors_df, 1024, "vec_id", "embedding"),
        [(1, [0, 2], [512, -1]), (6, [], [])],
    )
