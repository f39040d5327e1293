"""Data skew tests: a key, term or row that makes up a third of the data must not end up in a single task."""

import math
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, spark_partition_id, xxhash64

from refinery.models import recommendations
from refinery.operators.history import OPEN_END
from refinery.operators.joins import join_on, left_join_many
from refinery.operators.terms import compute_tfidf
from refinery.plans import refresh
from refinery.plans.analytics import aggregate_ratings_by_location
from refinery.plans.baseline import RAW_ID, Baseline
from refinery.plans.friends import find_friend_components
from refinery.plans.integration import UnifiedParts
from refinery.sources.inputs import Deliveries, RawData
from refinery.sources.scratch import materialize
from refinery.streaming.repeats import deduplicate_stream
from refinery.streaming.sinks import append_to_parquet, read_appended_rows
from tests.awkward import write_tables
from tests.support import assert_rows_equal, settings

NUM_ROWS = 60_000

# Scale down the thresholds so this small dataset behaves like a large one: no broadcast joins, and detectable skew.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def like_big_data(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


def get_largest_task_share(df):
    # Spark detects skew by size in bytes, so reference every column to prevent pruning, as a write would.
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max(xxhash64(*df.columns))
    )
    sizes = [row.size for row in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_join_with_aggregate_splits_hot_key(spark, hot_key):
    df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, string(id)) AS key"
    )
    joined_df = join_on(
        df, df.groupBy("key").count(), ["key"], "left", match_nulls=True
    )
    assert get_largest_task_share(joined_df) < 0.1
    assert_rows_equal(
        joined_df.groupBy("count").agg(count("*")),
        [(1, NUM_ROWS * 2 // 3), (NUM_ROWS // 3, NUM_ROWS // 3)],
    )


def test_left_join_many_distributes_right_side_hot_key(spark):
    right_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, '', string(id)) AS key", "id"
    )
    joined_df = left_join_many(
        right_df.select("key").distinct(), right_df, ["key"], slice_rows=200
    )
    assert get_largest_task_share(joined_df) < 0.1


@pytest.mark.parametrize("slice_rows", [1, 7, 1000])
def test_left_join_many_matches_plain_left_join(spark, slice_rows):
    left_df = spark.createDataFrame(
        [(key,) for key in ("hot", "hot", "one", "none", "", None)], "key string"
    )
    keys = ["hot"] * 40 + [None] * 20 + ["one", "unused", "", ""]
    right_df = spark.createDataFrame(
        [(key, n or None) for n, key in enumerate(keys)], "key string, n int"
    )
    assert_rows_equal(
        left_join_many(left_df, right_df, ["key"], slice_rows),
        left_df.join(right_df, "key", "left"),
    )


def test_join_on_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_on(spark.range(1), spark.range(1), ["id"], "full")


@pytest.fixture
def hot_business(spark):
    """Return UnifiedParts in which one business accounts for a third of the user-business pairs."""
    ids_df = spark.range(NUM_ROWS, numPartitions=16)
    pairs_df = ids_df.selectExpr(
        "string(id) AS user_id",
        "if(id % 3 = 0, 'hot', string(id)) AS business_id",
        "3.0D AS avg_stars_single_user",
        "timestamp_seconds(id) AS latest_review_date",
    )
    counts_df = pairs_df.groupBy("business_id").agg(
        *(
            count("*").cast("int").alias(name)
            for name in ("tip_count", "checkin_count", "num_of_user_who_reviewed")
        )
    )
    detail_columns = [
        lit("x").alias(name)
        for name in ("business_name", "city", "state", "postal_code", "categories")
    ]
    listings_df = counts_df.select(
        "business_id",
        *detail_columns,
        lit(3.0).alias("stars"),
        lit(1).alias("review_count"),
    )
    profiles_df = ids_df.selectExpr(
        "string(id) AS user_id", "'x' AS user_name", "DATE '2020-01-01' AS member_since"
    )
    return UnifiedParts(counts_df, materialize(listings_df), pairs_df, profiles_df)


def test_unify_distributes_hot_business_across_tasks(hot_business):
    unified_df = hot_business.unify()
    assert unified_df.count() == NUM_ROWS
    assert get_largest_task_share(unified_df) < 0.1


@pytest.mark.parametrize("crowded", ["business_id", "user_id"])
def test_incremental_refresh_distributes_hot_key_across_tasks(
    spark, hot_business, tmp_path, monkeypatch, crowded
):
    def build_dimension(df, key, name_column):
        df = df.withColumns({RAW_ID: col(key), name_column: md5(key)})
        return df.withColumn(key, lit("1")) if key == crowded else df

    review = {
        "user_id": "1",
        "business_id": "1",
        "stars": 3.0,
        "useful": 0,
        "funny": 0,
        "cool": 0,
    }
    data_dir = write_tables(
        tmp_path,
        {"review_updates": [review | {"update_id": 1, "batch_date": OPEN_END}]},
    )
    baseline = replace(
        Baseline.of(RawData.read(spark, data_dir)),
        counts=hot_business.counts,
        listings=build_dimension(hot_business.listings, "business_id", "business_name"),
        profiles=build_dimension(hot_business.profiles, "user_id", "user_name"),
    )
    monkeypatch.setattr(
        refresh, "left_join_many", partial(left_join_many, slice_rows=200)
    )
    increment_df = refresh.Increment.of(
        baseline, Deliveries.read(spark, data_dir).all_on(OPEN_END)
    ).rows()
    assert (
        increment_df.count()
        == (
            hot_business.listings if crowded == "business_id" else hot_business.profiles
        ).count()
    )
    assert get_largest_task_share(increment_df) < 0.1


def test_ratings_by_location_uses_skew_join(hot_business, capsys):
    locations_df = aggregate_ratings_by_location(hot_business)
    assert [row.num_reviewers for row in locations_df.collect()] == [NUM_ROWS]
    locations_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_limit", ["-1", "8k"])
def test_giant_friend_component_is_distributed_across_tasks(spark, broadcast_limit):
    users_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "md5(string(id)) AS user_id", "'hub' AS friends"
    )
    aqe_settings = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.files.minPartitionNum": "8",
    }
    with settings(spark, aqe_settings):
        assert get_largest_task_share(find_friend_components(users_df)) < 0.25


@pytest.mark.parametrize(
    "max_common", [1, 3, 1000], ids=["all shuffled", "mixed", "all broadcast"]
)
def test_tfidf_is_independent_of_join_strategy(spark, max_common):
    doc_freqs = {"hot": 6, "warm": 2, "rare": 1, "long" * 20: 6}
    counts = [
        (document, term, document + 1)
        for term, doc_freq in doc_freqs.items()
        for document in range(doc_freq)
    ]
    expected = [
        (*row, doc_freqs[row[1]], row[2] * math.log(9 / (doc_freqs[row[1]] + 1)))
        for row in counts
    ]
    counts = spark.createDataFrame(counts, "document int, term string, tf long")
    assert_rows_equal(compute_tfidf(counts, spark.range(8), max_common), expected)


def test_stream_drops_most_duplicates_before_state_store(spark, tmp_path):
    df = spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id"
    )
    df.write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "in"))
    query = append_to_parquet(
        deduplicate_stream(stream_df), str(tmp_path / "out"), {"availableNow": True}
    )
    query.awaitTermination()

    assert_rows_equal(read_appended_rows(spark, str(tmp_path / "out")), df.distinct())
    [batch] = [progress for progress in query.recentProgress if progress.numInputRows]
    assert (
        batch.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < NUM_ROWS / 1000
    )


def test_candidate_join_distributes_users_of_one_state_across_tasks(spark, monkeypatch):
    joined_dfs = []

    def spy_join_on(*args, **kwargs):
        joined_dfs.append(join_on(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(recommendations, "join_on", spy_join_on)
    visits_df = spark.range(3000).selectExpr(
        "string(id) AS user_id", "string(id % 12) AS business_id"
    )
    businesses_df = spark.range(12).selectExpr(
        "string(id) AS business_id", "'A' AS state"
    )
    # The user rows are too narrow for Spark to detect skew, however many candidates they fan out to.
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        assert (
            recommendations.score_candidates(visits_df, businesses_df, 10).count()
            == 3000 * 10 + 3000 // 12
        )
        [candidates_df] = [
            df for df in joined_dfs if {"user_id", "running"} <= set(df.columns)
        ]
        assert get_largest_task_share(candidates_df) < 0.2
