"""Tests for versioned tables, backups and sorted exports, including write failures."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from refinery.errors import (
    ConcurrentWriteError,
    DataCheckError,
    MissingColumnsError,
    TableNotFoundError,
)
from refinery.sources.backups import create_backup, restore
from refinery.sources.inputs import read_input
from refinery.sources.scratch import materialize, get_shared_root
from refinery.sources.sorted_files import (
    check_sort_order,
    export_sorted,
    compute_key_ranges,
)
from refinery.sources.tables import BucketedTable, Table
from tests.support import assert_plain_parquet, assert_rows_equal, settings

DAY = date(2024, 1, 1)


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_overwrite_replaces_rows_and_supports_reading_from_target(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert not table.exists()
    with pytest.raises(TableNotFoundError):
        table.read()
    initial_df = table.overwrite(pairs(spark, ("a", 1)))
    for _ in range(4):
        table.overwrite(table.read().withColumn("value", col("value") + 1))
    assert table.latest().number == 5
    assert_rows_equal(table.read(), [("a", 5)])
    assert_rows_equal(initial_df, [("a", 1)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.overwrite(spark.range(3))
    with pytest.raises(PySparkException):
        table.overwrite(spark.range(8).filter(assert_true(col("id") < 7).isNull()))
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_publish_fails_after_concurrent_write(spark, tmp_path):
    slow_writer = Table(spark, tmp_path)
    fast_writer = Table(spark, tmp_path)
    staged_version = slow_writer.prepare_overwrite(pairs(spark, ("slow", 1)))
    fast_writer.overwrite(pairs(spark, ("fast", 1)))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.publish(staged_version)
    assert_rows_equal(slow_writer.read(), [("fast", 1)])


def test_append_requires_matching_schema(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(pairs(spark, ("a", 1)))
    table.append(pairs(spark, ("a", 1)))
    assert_rows_equal(table.read(), [("a", 1)] * 2)
    with pytest.raises(ValueError, match="doesn't match"):
        table.append(spark.range(1))


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path):
    expected = []
    batches = [[("a", 1), ("a", 2), (None, 1), ("b", 1)], [("a", 3)], []]
    batches += [[(None, 4), (None, 5)], [("c", 6)], [("c", 6)]]
    for num_buckets, batch in enumerate(batches, start=2):
        table = BucketedTable(spark, tmp_path, ["key"], num_buckets)
        table.upsert(pairs(spark, *batch))
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert_rows_equal(table.read(), expected)
        assert_plain_parquet(table)
        assert len(table.paths()) <= 2


def test_key_lookup_and_upsert_touch_only_matching_buckets(spark, tmp_path):
    table = BucketedTable(spark, tmp_path, ["key"], buckets=10)
    table.overwrite(pairs(spark, *((str(n), n) for n in range(200))))
    original_paths = set(table.paths())
    assert len(table.read_buckets_of(pairs(spark, ("7", 0))).inputFiles()) == 1
    table.upsert(pairs(spark, ("7", 0)))
    assert len(original_paths) == 10 and len(original_paths & set(table.paths())) == 9


def test_backup_survives_table_changes_and_is_never_overwritten(spark, tmp_path):
    table = Table(spark, tmp_path / "table")
    backup_dir = tmp_path / "backups"
    table.overwrite(pairs(spark, ("a", None), (None, 1)), origin="first")
    assert create_backup(table.read(), table.latest().notes, backup_dir, DAY)
    table.overwrite(pairs(spark, ("b", 2)))
    assert not create_backup(table.read(), {}, backup_dir, DAY)

    target = Table(spark, tmp_path / "restored")
    assert_rows_equal(restore(target, backup_dir, DAY), [("a", None), (None, 1)])
    assert target.latest().notes == {"origin": "first"}


def test_restore_rejects_incomplete_and_modified_backups(spark, tmp_path):
    table = Table(spark, tmp_path / "table")
    target = Table(spark, tmp_path / "restored")
    backup_dir = tmp_path / "backups"
    backup = Table(spark, backup_dir / DAY.isoformat())
    backup.prepare_overwrite(table.overwrite(pairs(spark, ("a", 1))))
    with pytest.raises(TableNotFoundError):
        restore(target, backup_dir, DAY)

    assert create_backup(table.read(), {}, backup_dir, DAY)
    pairs(spark, ("a", 2)).write.parquet(
        f"{backup.location}/{backup.latest().folders[0]}", mode="overwrite"
    )
    with pytest.raises(DataCheckError):
        restore(target, backup_dir, DAY)
    assert not target.exists()


def test_export_is_globally_sorted_and_splits_hot_key(spark, tmp_path):
    keys = [None, "", "10", "9", "Z", "a", "é"] * 30 + ["hot"] * 300
    table = Table(spark, tmp_path)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exported_df = export_sorted(
            pairs(spark, *zip(keys, range(len(keys)), strict=True)), table, "key"
        )

    files = sorted(Path(*table.paths()).glob("*.parquet"))
    keys_per_file = [pq.read_table(file)["key"].to_pylist() for file in files]
    sorted_keys = sorted(keys, key=lambda key: (key is not None, key))
    assert [key for file_keys in keys_per_file for key in file_keys] == sorted_keys
    assert sum("hot" in file_keys for file_keys in keys_per_file) >= 4
    assert_rows_equal(
        exported_df.select("key", "first_position"),
        [(key, sorted_keys.index(key) + 1) for key in keys],
    )


@pytest.mark.parametrize("files", [["abab"], ["ba"], ["ac", "b"], ["a", [None]]])
def test_detects_unsorted_keys_within_or_across_files(spark, tmp_path, files):
    for index, keys in enumerate(files):
        pq.write_table(
            pairs(spark, *((key, 0) for key in keys)).toArrow(),
            tmp_path / f"{index}.parquet",
        )
    with pytest.raises(DataCheckError):
        check_sort_order(
            compute_key_ranges(spark.read.parquet(str(tmp_path)), "key"), "key"
        )


def test_read_input_fails_on_missing_required_column(spark, tmp_path):
    spark.createDataFrame([("b",)], "business_id string").write.parquet(
        str(tmp_path / "checkin_raw.parquet")
    )
    with pytest.raises(MissingColumnsError, match="checkin_raw lacks the columns date"):
        read_input(spark, str(tmp_path), "checkin_raw")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
