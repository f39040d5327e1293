"""Test that deduplication and distinct counts are exact while shuffling little more than row hashes."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import xxhash64

from refinery.operators import distinct
from refinery.operators.distinct import count_distinct_keys, drop_sparse_duplicates
from refinery.operators.history import OPEN_END, open_versions
from refinery.plans.exports import summarise_periods
from refinery.sources.scratch import materialize
from tests.support import assert_rows_equal

DAY = date(2024, 1, 1)
NUM_PAIRS = 20_000


@pytest.fixture(params=["hashes differ", "hashes collide"])
def repeats(request, spark, monkeypatch):
    """Return a DataFrame with duplicate rows within and across partitions."""
    if request.param == "hashes collide":
        monkeypatch.setattr(
            distinct, "_with_hash", lambda df: df.withColumn("_hash", xxhash64("kind"))
        )
    values = [
        ("x", 0.0),
        ("x", -0.0),
        (None, None),
        ("y", math.nan),
        ("x", None),
        (None, 1.0),
        ("y", math.nan),
    ]
    rows = [(kind, *value) for kind in ("a", None, "a") for value in values] + [
        ("alone", "x", 0.0)
    ]
    return materialize(
        spark.createDataFrame(rows, "kind string, name string, value double").coalesce(
            3
        )
    )


@pytest.fixture
def pairs(spark):
    """Return a large history DataFrame with one row per user-business pair, using long string IDs."""
    id_exprs = (
        "sha2(string(id), 256) AS user_id",
        "sha2(string(-id), 256) AS business_id",
    )
    df = spark.range(0, NUM_PAIRS, numPartitions=2).selectExpr(
        *id_exprs, "timestamp(NULL) AS latest_review_date"
    )
    return materialize(open_versions(df, DAY))


def get_shuffle_write_bytes(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()


def test_drop_sparse_duplicates_matches_distinct(repeats):
    assert sorted(map(str, drop_sparse_duplicates(repeats).collect())) == sorted(
        map(str, repeats.distinct().collect())
    )


def test_count_distinct_keys_is_exact(repeats):
    assert_rows_equal(
        count_distinct_keys(repeats, ["kind"], ["name", "value"]),
        [("a", 5), (None, 5), ("alone", 1)],
    )


def test_deduplication_does_not_shuffle_unique_rows(spark, pairs):
    bytes_before = get_shuffle_write_bytes(spark)
    assert drop_sparse_duplicates(pairs).count() == NUM_PAIRS
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 20 * NUM_PAIRS


def test_summarise_periods_does_not_shuffle_pair_ids(spark, pairs):
    bytes_before = get_shuffle_write_bytes(spark)
    assert_rows_equal(
        summarise_periods(pairs), [(DAY, OPEN_END, True, NUM_PAIRS, NUM_PAIRS, None)]
    )
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 20 * NUM_PAIRS
