"""Test published snapshots by reading them as an external tool would."""

import json
from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest

from refinery.cli import main
from refinery.errors import DataCheckError
from refinery.plans.deliveries_sql import HISTORY_SCD2_DELIVERIES
from refinery.plans.exports import history_publish
from refinery.plans.exports_sql import HISTORY_PUBLISH
from refinery.session import default_settings
from refinery.sources.history_table import HistoryTable
from refinery.sources.publications import publish_snapshot
from refinery.sources.tables import Table
from tests.support import assert_matches_sql, assert_rows_equal

DAY = date(2024, 1, 1)


def get_latest_parquet_globs(publish_dir):
    manifest = json.loads(max((publish_dir / "versions").glob("*.json")).read_text())
    return [str(publish_dir / folder / "*.parquet") for folder in manifest["folders"]]


def test_interrupted_publish_resumes_and_is_readable_by_external_tools(
    spark, awkward_dir, tmp_path, monkeypatch
):
    publish_dir = tmp_path / "public"
    original_publish = Table.publish

    def fail_on_second_version(table, version):
        if table.location == str(publish_dir) and version.number == 2:
            raise OSError("stopped")
        return original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "publish", fail_on_second_version)
        history_publish(spark, awkward_dir, tmp_path, publish_dir=str(publish_dir))
    assert duckdb.read_parquet(get_latest_parquet_globs(publish_dir)).unique(
        "start_date"
    ).fetchall() == [(DAY,)]

    summary_df = history_publish(
        spark, awkward_dir, tmp_path, publish_dir=str(publish_dir)
    )
    assert_matches_sql(summary_df, awkward_dir, HISTORY_PUBLISH)
    main(
        ["publish", "--out", str(tmp_path), "--to", str(tmp_path / "elsewhere")], spark
    )
    for target_dir in (publish_dir, tmp_path / "elsewhere"):
        arrow_table = duckdb.read_parquet(
            get_latest_parquet_globs(target_dir)
        ).to_arrow_table()
        assert_matches_sql(
            spark.createDataFrame(arrow_table), awkward_dir, HISTORY_SCD2_DELIVERIES
        )


def test_publish_snapshot_is_incremental_and_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path / "table")
    publish_dir = tmp_path / "public"
    for row_id in range(2):
        table.append(spark.range(row_id, row_id + 1))
        for _ in range(2):
            published_df = publish_snapshot(table, str(publish_dir), DAY)
    assert_rows_equal(published_df, [(0,), (1,)])
    assert (
        len(list(publish_dir.glob("data/*")))
        == len(list(publish_dir.glob("versions/*.json")))
        == 2
    )


@pytest.mark.parametrize("spoiled", ["id + 1", "int(id)"])
def test_publish_snapshot_rejects_data_or_schema_mismatch(
    spark, tmp_path, monkeypatch, spoiled
):
    table = Table(spark, tmp_path / "table")
    original_write_files = Table.write_files
    table.overwrite(spark.range(3))
    monkeypatch.setattr(
        Table,
        "write_files",
        lambda target, df: original_write_files(
            target, df.selectExpr(f"{spoiled} AS id")
        ),
    )
    with pytest.raises(DataCheckError):
        publish_snapshot(table, str(tmp_path / "public"), DAY)
    assert not Table(spark, tmp_path / "public").exists()


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_history_and_snapshots_use_zstd_unless_session_overrides_codec(
    spark, tmp_path, chosen, codec
):
    with default_settings(spark, chosen):
        history = HistoryTable(spark, tmp_path / "history", ["id"])
        history.start(spark.range(3), DAY)
        history.merge(
            spark.range(1).selectExpr("id", "'changed' AS change_type"),
            date(2024, 2, 1),
        )
        publish_snapshot(history, str(tmp_path / "public"), DAY)
    file_metadata = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {codec}


def test_empty_snapshot_preserves_columns(spark, empty_dir, tmp_path):
    assert_rows_equal(history_publish(spark, empty_dir, tmp_path), [])
    assert duckdb.read_parquet(
        get_latest_parquet_globs(tmp_path / "published")
    ).shape == (0, 19)
