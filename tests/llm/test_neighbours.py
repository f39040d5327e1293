"""Tests for Hilbert curve indexing and approximate nearest neighbour recall."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from refinery.llm.hilbert import Curves, hilbert_index
from refinery.llm.neighbours import MIN_WINDOW, CurveIndex, nearest_neighbours
from tests.support import assert_rows_equal


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<double>")


def compute_recall(results, points, query_ids, k):
    """Return recall@k, also asserting that ranks are complete and scores are exact."""
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-similarities)[:k]))
    return hits / k / len(query_ids)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("spread, widest", [(0.1, MIN_WINDOW), (10, 400)])
def test_window_tuned_on_a_sample_achieves_high_recall_over_all_queries(
    spark, spread, widest
):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(100, 32))[
        rng.integers(100, size=4000)
    ] + spread * rng.normal(size=(4000, 32))
    items = create_vectors_df(spark, list(enumerate(points.tolist())))
    index = CurveIndex.build(items.filter("id % 10 = 0"), items)
    window = index.window_for(5, recall=0.96, sample_queries=100)
    assert window <= widest
    assert (
        compute_recall(index.search(5, window).collect(), points, range(0, 4000, 10), 5)
        >= 0.9
    )


def test_ties_among_many_duplicates_break_by_smallest_id(spark):
    items = create_vectors_df(
        spark,
        [(i, [1.0, 2.0, 2.0] if i % 2 else [1.0, -1.0 * i, 0.0]) for i in range(3000)],
    )
    neighbours_df = nearest_neighbours(
        items.filter("id IN (3, 2999)"), items, 2, curves=Curves(count=2)
    )
    assert_rows_equal(
        neighbours_df,
        [(3, 1, 1, 1.0), (3, 2, 5, 1.0), (2999, 1, 1, 1.0), (2999, 2, 3, 1.0)],
    )


def test_handles_edge_cases(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [1.0, None]),
        (5, [float("nan"), 1.0]),
    ]
    rows += [(None, [1.0, 0.0]), (6, [3e200, 4e200]), (7, [-1e-300])]
    rows += [(8, [0.0, 1.0]), (8, [0.0, 1.0]), (8, [4.0, 0.0, 3.0])]
    items = create_vectors_df(spark, rows).withColumns(
        dict.fromkeys(["digest", "keys", "is_item", "score"], lit("extra"))
    )
    assert_rows_equal(
        nearest_neighbours(items.filter("id < 6"), items, 5),
        [(0, 1, 8, 0.8), (0, 2, 6, 0.6), (0, 3, 7, -1.0)],
    )
    assert nearest_neighbours(items, create_vectors_df(spark, []), 5).isEmpty()
    assert nearest_neighbours(
        create_vectors_df(spark, []), create_vectors_df(spark, []), 5
    ).isEmpty()


def test_id_with_multiple_vectors_is_ranked_once(spark):
    rows = [
        (0, [1.0, 0.0]),
        *((1, [100.0, float(i)]) for i in range(9)),
        (2, [4.0, 3.0]),
        (3, [3.0, 4.0]),
    ]
    items = create_vectors_df(spark, rows)
    assert_rows_equal(
        nearest_neighbours(items.filter("id = 0"), items, 3),
        [(0, 1, 1, 1.0), (0, 2, 2, 0.8), (0, 3, 3, 0.6)],
    )


def test_skewed_duplicate_queries_are_split_across_tiles(spark):
    points = np.random.default_rng(9).normal(size=(1800, 8))
    points[::3] = points[0]
    items = create_vectors_df(spark, list(enumerate(points.tolist())))
    index = CurveIndex.build(items, items, Curves(count=2))
    queries_per_tile = (
        index.tiles(MIN_WINDOW, tile_queries=50)
        .filter("NOT is_item")
        .groupBy("curve", "page", "turn")
        .count()
    )
    assert queries_per_tile.agg(F.max("count")).first()[0] < 100
    assert_rows_equal(
        index.search(3, MIN_WINDOW, tile_queries=50),
        map(tuple, index.search(3, MIN_WINDOW).collect()),
    )
