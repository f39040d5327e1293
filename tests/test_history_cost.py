"""Test that applying a few changes to a large history table does not shuffle the whole table."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from refinery.operators import history, joins
from refinery.operators.history import (
    OPEN_END,
    apply_changes,
    detect_differences,
    open_versions,
)
from refinery.operators.joins import join_on, split_by_candidate_keys
from refinery.plans.deliveries import DeliveryLoader
from refinery.plans.deliveries_sql import HISTORY_SCD2_DELIVERIES
from refinery.plans.exports import history_publish
from refinery.plans.exports_sql import HISTORY_PUBLISH
from refinery.plans.history import open_history
from refinery.plans.withdrawals import history_withdraw_delivery
from refinery.plans.withdrawals_sql import history_excluding_deliveries_sql
from refinery.sources.history_table import HistoryTable, WriteScope
from tests.awkward import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    count_rows_read,
)

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
NUM_KEYS = 300


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the left-side row count of each `join_on` call. These rows would be shuffled if the tables were large."""
    row_counts = []

    def count_and_join(left_df, *args, **kwargs):
        row_counts.append(left_df.count())
        return join_on(left_df, *args, **kwargs)

    for module in (history, joins):
        monkeypatch.setattr(module, "join_on", count_and_join)
    return row_counts


@pytest.fixture
def few_updates(tmp_path):
    """Write reviews of one business by many users, plus two deliveries that each add one review by an existing user."""
    defaults = {"business_id": "b", "stars": 3.0, "useful": 0, "funny": 0, "cool": 0}
    reviews = [
        defaults | {"user_id": str(n), "date": "2023-01-01 00:00:00"}
        for n in range(NUM_KEYS)
    ]
    updates = [
        defaults
        | {
            "user_id": str(n),
            "date": f"{day} 00:00:00",
            "update_id": n,
            "batch_date": day,
        }
        for n, day in enumerate((FEB, MAR))
    ]
    tips = [{"business_id": "b", "compliment_count": 0}]
    return write_tables(
        tmp_path, {"tip_raw": tips, "review_raw": reviews, "review_updates": updates}
    )


@pytest.fixture
def odd_updates(tmp_path):
    """Write a large initial load and three small deliveries.

    Null IDs, null timestamps and duplicates occur in both delivered and undelivered pairs.
    """

    def make_review(user_id, business_id, day):
        defaults = {"stars": 3.0, "useful": 0, "funny": 0, "cool": 0}
        return defaults | {
            "user_id": user_id,
            "business_id": business_id,
            "date": day and f"{day} 00:00:00",
        }

    reviews = [make_review(str(n), "b", JAN) for n in range(10 * NUM_KEYS)]
    reviews += 2 * [
        make_review(user_id, business_id, JAN)
        for user_id in (None, "", "0")
        for business_id in (None, "b", "c")
    ]
    reviews += [make_review("undated", business_id, None) for business_id in ("b", "c")]
    pairs = 2 * [
        ("0", "b"),
        (None, "b"),
        ("undated", "b"),
        ("new", "b"),
        ("0", None),
        (None, "unreviewed"),
    ]
    updates = [
        make_review(*pair, day) | {"batch_date": day}
        for day in (date(2024, 1, 15), FEB, MAR)
        for pair in pairs
    ]
    updates += [
        make_review(user_id, "b", FEB) | {"batch_date": FEB}
        for user_id in ("1", "once")
    ]
    updates = [row | {"update_id": n} for n, row in enumerate(updates)]
    tips = [
        {"business_id": business_id, "compliment_count": 0}
        for business_id in (None, "b", "c", "unreviewed")
    ]
    return write_tables(
        tmp_path, {"tip_raw": tips, "review_raw": reviews, "review_updates": updates}
    )


@pytest.mark.parametrize("words", [1, 1 << 20], ids=["crowded filter", "roomy filter"])
def test_split_by_candidate_keys_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    rows = [(key,) for key in (None, *range(NUM_KEYS))] * 2
    lookup_keys = rows[:20]
    df = spark.createDataFrame(rows, "key long")
    lookup_df = spark.createDataFrame(lookup_keys, "key int")
    candidates_df, excluded_df = split_by_candidate_keys(df, lookup_df, ["key"])
    assert_rows_equal(candidates_df.union(excluded_df), rows)
    assert not set(lookup_keys) & set(collect_rows(excluded_df))


def test_merge_joins_only_candidate_rows(spark, joined_rows):
    changes_df = spark.range(1).withColumn("change_type", lit("changed"))
    merged_df = apply_changes(
        open_versions(spark.range(NUM_KEYS), JAN), changes_df, ["id"], FEB
    )
    unchanged_rows = [(key, JAN, OPEN_END, True) for key in range(1, NUM_KEYS)]
    assert_rows_equal(
        merged_df, [(0, JAN, FEB, False), (0, FEB, OPEN_END, True), *unchanged_rows]
    )
    assert max(joined_rows) < NUM_KEYS / 10


def test_detect_differences_uses_single_shuffle(spark, capsys):
    source_df, target_df = (
        spark.range(NUM_KEYS).withColumn("value", col("id") % modulus)
        for modulus in (2, 3)
    )
    detect_differences(source_df, target_df, ["id"], ["value"]).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize(
    "rows_per_task", [3, 1000], ids=["some keys crowded", "no key crowded"]
)
def test_detect_differences_compares_tuples_as_sets(spark, rows_per_task):
    def create_df(values_by_key):
        rows = [
            (key, value, index)
            for key, values in values_by_key.items()
            for index, value in enumerate(values)
        ]
        return spark.createDataFrame(rows, "key string, value double, untracked int")

    before = {
        "same": [0.0, None, math.nan],
        None: [1.0, 2.0, 2.0],
        "grew": [1.0],
        "gone": [1.0],
    }
    after = {
        "same": [math.nan, -0.0, None, None],
        None: [1.0],
        "grew": [1.0, None],
        "new": [None],
    }
    expected = [
        (None, 1.0, 0, "changed"),
        ("grew", 1.0, 0, "changed"),
        ("grew", None, 1, "changed"),
    ]
    differences_df = detect_differences(
        create_df(after), create_df(before), ["key"], ["key", "value"], rows_per_task
    )
    assert_rows_equal(differences_df, [*expected, ("new", None, 0, "new")])


def test_withdrawal_joins_only_delivered_pairs(spark, few_updates, joined_rows):
    history_df = history_withdraw_delivery(spark, few_updates, day=FEB)
    expected_counts = [(JAN, OPEN_END, NUM_KEYS - 1), (JAN, MAR, 1), (MAR, OPEN_END, 1)]
    assert_rows_equal(
        history_df.groupBy("start_date", "end_date").count(), expected_counts
    )
    assert max(joined_rows) < NUM_KEYS / 10


def test_delivery_joins_only_delivered_pairs(spark, few_updates, tmp_path, joined_rows):
    loader = DeliveryLoader.open(spark, few_updates, tmp_path / "out", JAN)
    assert loader.apply(FEB)
    expected_counts = [(JAN, OPEN_END, NUM_KEYS - 1), (JAN, FEB, 1), (FEB, OPEN_END, 1)]
    assert_rows_equal(
        loader.history.read().groupBy("start_date", "end_date").count(), expected_counts
    )
    assert max(joined_rows) < NUM_KEYS / 10


def test_publish_after_each_delivery_joins_only_delivered_pairs(
    spark, few_updates, joined_rows
):
    row_counts_df = (
        history_publish(spark, few_updates).groupBy("publish_date").sum("num_rows")
    )
    assert_rows_equal(
        row_counts_df, [(JAN, NUM_KEYS), (FEB, NUM_KEYS + 1), (MAR, NUM_KEYS + 2)]
    )
    assert max(joined_rows) < NUM_KEYS / 10


def test_publish_does_not_rescan_undelivered_pairs_per_delivery(
    spark, odd_updates, tmp_path
):
    out_dir = tmp_path / "out"
    # Expect six scans for the initial load and five to publish it, but none for the three deliveries.
    assert (
        count_rows_read(spark, lambda: history_publish(spark, odd_updates, out_dir))
        < 12 * 10 * NUM_KEYS
    )
    summaries_df = spark.read.parquet(f"{out_dir}/publication_summaries/*/data/*/rows")
    assert_matches_sql(summaries_df, odd_updates, HISTORY_PUBLISH)
    assert_matches_sql(
        open_history(spark, out_dir).read(), odd_updates, HISTORY_SCD2_DELIVERIES
    )


def test_rows_outside_one_write_scope_are_included_in_other_merges(spark, tmp_path):
    def create_changes_df(key):
        return spark.range(key, key + 1).withColumn("change_type", lit("changed"))

    table = HistoryTable(spark, tmp_path, ["id"])
    table.start(spark.range(3), JAN, scope=WriteScope(create_changes_df(0)))
    table.publish(
        table.prepare_merge(
            create_changes_df(1), FEB, scope=WriteScope(create_changes_df(1))
        )
    )
    closed_rows = [(1, JAN, FEB, False), (2, JAN, MAR, False)]
    current_rows = [
        (key, start_date, OPEN_END, True)
        for key, start_date in enumerate((JAN, FEB, MAR))
    ]
    assert_rows_equal(
        table.merge(create_changes_df(2), MAR), closed_rows + current_rows
    )


def test_withdrawal_scans_undelivered_pairs_only_to_validate_periods(
    spark, odd_updates, tmp_path
):
    out_dir = tmp_path / "out"
    # Expect six scans for the initial load, one baseline scan for the replay, and one to validate periods.
    assert (
        count_rows_read(
            spark,
            lambda: history_withdraw_delivery(spark, odd_updates, out_dir, day=FEB),
        )
        < 9 * 10 * NUM_KEYS
    )
    assert_matches_sql(
        open_history(spark, out_dir).read(),
        odd_updates,
        history_excluding_deliveries_sql(str(FEB)),
    )


def test_withdrawal_rolls_back_versions_outside_later_write_scope(spark, tmp_path):
    table = HistoryTable(spark, tmp_path, ["id"])
    scope = WriteScope(spark.range(1))
    changes_df = spark.range(2).withColumn("change_type", lit("changed"))
    table.start(spark.range(3), JAN)
    table.merge(changes_df.filter("id = 1"), FEB)
    table.publish(table.prepare_merge(changes_df.filter("id = 0"), MAR, scope=scope))
    rollback_version = table.prepare_withdrawal(
        FEB, lambda current_df: current_df, {}, scope
    )
    assert_rows_equal(
        table.read(rollback_version), [(key, JAN, OPEN_END, True) for key in range(3)]
    )
