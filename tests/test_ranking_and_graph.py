"""Test distributed ranking, quantiles and graph algorithms against brute-force implementations."""

import itertools
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc

from refinery.operators.graph import connected_components, page_rank
from refinery.operators.ranking import exact_quantile, add_running_totals
from tests.support import assert_rows_equal, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_running_totals_continue_across_partitions(spark):
    sizes = {"hot": 300, "small": 5, None: 40}
    df = spark.createDataFrame(
        [(key, n) for key, size in sizes.items() for n in range(size)],
        "key string, n long",
    )
    expected = [
        (key, n, sum(range(n, size)), sum(range(size)))
        for key, size in sizes.items()
        for n in range(size)
    ]
    totals_df = add_running_totals(df, ["key"], [desc("n")], col("n"))
    assert_rows_equal(totals_df.select("key", "n", "running", "group_total"), expected)


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(999, 1000)])
def test_exact_quantile_matches_sorted_list(spark, share):
    rng = random.Random(1)
    groups = {
        "even": [4, 1, 3, 2],
        "one": [7],
        "unique": list(range(2000)),
        None: rng.choices(range(50), k=1500),
    }
    rows = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [("no values", None)]
    expected = [
        (key, sorted(group)[math.ceil(share * len(group)) - 1])
        for key, group in groups.items()
    ]
    assert_rows_equal(
        exact_quantile(
            spark.createDataFrame(rows, "key string, n long"), ["key"], "n", share
        ),
        expected,
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    nodes = [f"n{index}" for index in range(700)] + ["Z", "é", "0"]
    random.Random(2).shuffle(nodes)
    chain = nodes[:400]
    star = nodes[400:650]
    cycle = nodes[650:701]
    pair = nodes[701:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *itertools.pairwise([*cycle, cycle[0]]),
    ]
    edges.append(tuple(pair))
    random.Random(3).shuffle(edges)
    expected = [
        (node, min(component))
        for component in (chain, star, cycle, pair)
        for node in component
    ]
    assert_rows_equal(
        connected_components(
            spark.createDataFrame(edges, "a string, b string"), "a", "b"
        ),
        expected,
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [("hub", leaf) for leaf in "abcde"] + [("a", "b"), ("e", "f"), ("x", "y")]
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    ranks = dict.fromkeys(adjacency, 1.0)
    for _ in range(7):
        contributions = {
            node: ranks[node] / len(neighbours)
            for node, neighbours in adjacency.items()
        }
        ranks = {
            node: 0.2 + 0.8 * sum(contributions[neighbour] for neighbour in neighbours)
            for node, neighbours in adjacency.items()
        }
    result_df = page_rank(
        spark.createDataFrame(edges, "a string, b string"),
        "a",
        "b",
        iterations=7,
        damping=0.8,
    )
    assert_rows_equal(
        result_df, [(node, len(adjacency[node]), rank) for node, rank in ranks.items()]
    )
