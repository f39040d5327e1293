"""Tests for the consistent hashing lookup table and shard assignment."""

from collections import Counter

import pytest

from refinery.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(shard_names(10), 1009)
    assert set(Counter(lookup_table).values()) == {100, 101}
    assert lookup_table == build_lookup_table(shard_names(10)[::-1], 1009)


def test_adding_shard_rebalances_with_few_reassignments():
    before = build_lookup_table(shard_names(40))
    after = build_lookup_table(shard_names(41))
    reassigned = [new for old, new in zip(before, after, strict=True) if old != new]
    assert reassigned.count("shard-00040") == len(after) // 41
    assert len(reassigned) < 1.5 * len(after) / 41


@pytest.mark.parametrize(
    "shards, slots",
    [([], 7), (["a", "a"], 7), (["a"], 9), (["a"], 1), (["a", "b", "c"], 2)],
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_by_slot_without_shuffle(spark):
    lookup_table = build_lookup_table(shard_names(4), 101)
    sharded_df = assign_shards(
        spark.range(4000).toDF("doc_id"), shard_names(4), slots=101
    )
    rows = sharded_df.collect()
    assert len(rows) == 4000 and all(
        row.shard == lookup_table[row.slot] for row in rows
    )
    assert all(
        850 < count < 1150 for count in Counter(row.shard for row in rows).values()
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        sharded_df
    ) and "Exchange hashpartitioning" not in get_physical_plan(sharded_df)


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            (None, "a"),
            (None, "b"),
            (1, None),
            (1, None),
            (1, ""),
            (2, "long " * 200_000),
        ],
    )
    sharded_df = assign_shards(
        with_conflicting_columns(docs, "shard", "SLOT"), shard_names(8), slots=101
    )
    assert_extra_columns_preserved(sharded_df)
    assert sharded_df.count() == 6
    assert (
        sharded_df.select("doc_id", "shard")
        .distinct()
        .filter("shard LIKE 'shard-%'")
        .count()
        == 3
    )
    assert assign_shards(documents(spark, []), shard_names(8), slots=101).isEmpty()


def test_write_shards_partitions_by_shard_and_preserves_rows(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(doc_id, str(doc_id)) for doc_id in range(60)]),
        shard_names(3),
        slots=101,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={name}" for name in shard_names(3)
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "shards")), sharded_df)
