"""Tests for data mixing targets, curriculum schedules and training order."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size

from refinery.llm.mixing import (
    assign_schedules_round_robin,
    number_rows,
    plan_curriculum,
    training_order,
)
from refinery.llm.queries import CURRICULUM
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    get_physical_plan,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, settings


def create_schedules_df(spark, **schedules):
    return spark.createDataFrame(
        list(schedules.items()), "source string, schedule array<double>"
    )


def compute_expected_targets(source_sizes):
    """Allocate the budget by weight, repeatedly capping sources at their limit and redistributing the rest."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_sampled_sizes_approximate_redistributed_targets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(2)
    sources = (
        ["hot"] * 150
        + ["B"] * 5
        + ["a"] * 40
        + ["￮"] * 30
        + ["😀"] * 20
        + [None] * 60
        + [""] * 9
    )
    rows = [
        (doc_id, generate_random_text(rng, rng.randint(1, 40)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (900, None, None, "mute"),
        (901, " \t", None, "hot"),
        (None, "no id", None, "a"),
        rows[0],
        rows[0],
    ]
    docs = documents(spark, rows)
    plan = plan_curriculum(
        docs, assign_schedules_round_robin(docs, CURRICULUM)
    ).collect()
    source_sizes = defaultdict(int)
    sampled_sizes = defaultdict(int)
    for row in plan:
        assert row.size == len((row.text or "").split()) and len(row.positions) <= (
            2 if row.size else 0
        )
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * len(row.positions)
    targets = compute_expected_targets(source_sizes)
    assert len(plan) == len(rows)
    assert all(
        (row.source_size, row.target)
        == (source_sizes[row.source], pytest.approx(targets[row.source]))
        for row in plan
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 20 for source in source_sizes
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(
            plan_curriculum(
                docs.repartition(5), assign_schedules_round_robin(docs, CURRICULUM)
            ),
            plan,
        )


def test_training_order_follows_each_schedule(spark):
    schedules = {"rising": [0.0, 2.0], "paused": [3.0, 0.0, 0.0, 3.0], "flat": [1.0]}
    source_col = lit(list(schedules))[(col("id") % 3).cast("int")]
    docs = spark.range(1800).select(
        col("id").alias("doc_id"), lit("word").alias("text"), source_col.alias("source")
    )
    ordered_df = training_order(
        plan_curriculum(docs, create_schedules_df(spark, **schedules))
    )
    rows = ordered_df.collect()
    assert [row.position for row in rows] == sorted(
        row.position for row in rows
    ) and len(rows) == 2700
    times = np.linspace(0, 1, 6001)
    for source, knots in schedules.items():
        cumulative_weights = np.cumsum(
            np.interp(times, np.linspace(0, 1, len(knots)), knots)
        )
        cumulative_counts = np.searchsorted(
            [row.position for row in rows if row.source == source], times
        )
        assert (
            np.abs(
                cumulative_counts - 900 * cumulative_weights / cumulative_weights[-1]
            ).max()
            < 1
        )
        assert [row.epoch for row in rows if row.source == source] == [0] * 600 + [
            1
        ] * 300
    assert "rangepartitioning" in get_physical_plan(
        ordered_df
    ) and "Python" not in get_physical_plan(ordered_df)


def test_planning_shuffles_the_documents_once(spark):
    docs = documents(spark, [(1, "text", None, "web")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        physical_plan = get_physical_plan(
            plan_curriculum(docs, create_schedules_df(spark, web=[1.0]))
        )
    assert "Exchange" not in physical_plan.partition("SortMergeJoin")[0]


def test_rows_are_numbered_in_write_order(spark, tmp_path):
    ordered_df = (
        spark.range(500)
        .select((499 - col("id")).alias("place"), lit("extra").alias("file"))
        .orderBy("place")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ordered_df.write.parquet(str(tmp_path / "rows"))
    for df in (spark.read.parquet(str(tmp_path / "rows")), ordered_df):
        assert_rows_equal(number_rows(df), [(i, "extra", i) for i in range(500)])


def test_zero_weight_sources_are_not_sampled_and_extra_columns_are_preserved(spark):
    rows = [
        (1, "word " * 300_000, None, "kept"),
        (2, "a b", None, "zero"),
        (3, "a", None, "unlisted"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "size", "slot", "schedule")
    plan = plan_curriculum(
        docs, create_schedules_df(spark, kept=[1.0, None], zero=[0.0, -1.0]), budget=5
    )
    assert_extra_columns_preserved(plan, "slot", "schedule")
    expected = [(1, 300_000, 600_000.0, 2), (2, 2, 0.0, 0), (3, 1, 0.0, 0)]
    assert_rows_equal(
        plan.select("doc_id", "size", "target", size("positions")), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_yields_no_samples(spark, rows):
    docs = documents(spark, rows)
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, CURRICULUM))
    assert_rows_equal(
        plan.select("doc_id", "target", "positions"),
        [(row[0], 0.0, []) for row in rows],
    )
