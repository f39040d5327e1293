"""Test JSON file deliveries against full rebuilds. All records, including corrupt ones, are synthetic."""

import json
from datetime import date

import pytest

from refinery.errors import TableNotFoundError
from refinery.operators.history import OPEN_END
from refinery.plans.etl import files_to_history
from refinery.plans.file_deliveries import deliver_files
from refinery.plans.history import history_initial_load, open_history
from refinery.plans.integration import UNIFIED_COLUMNS
from refinery.plans.refresh_sql import UNIFIED_REFRESH
from refinery.schemas import DATASET_SCHEMAS
from refinery.sources.export_layout import ExportLayout
from refinery.sources.history_table import HistoryTable
from refinery.sources.tables import Table
from tests.awkward import generate_edge_case_tables, write_export, write_tables
from tests.support import assert_rows_equal, settings, fetch_sql_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
LATEST_REVIEW_DATE_INDEX = UNIFIED_COLUMNS.index("latest_review_date")


def build_expected_history(base_dir, tables_by_date):
    """Return the expected history rows by rebuilding the unified table from all inputs on each run date."""
    closed_rows, current_by_pair = [], {}
    for run_date, tables in tables_by_date.items():
        (base_dir / f"rebuild-{run_date}").mkdir()
        source_by_pair = {}
        for row in fetch_sql_rows(
            write_tables(base_dir / f"rebuild-{run_date}", tables), UNIFIED_REFRESH
        ):
            source_by_pair.setdefault(row[:2], []).append((*row, run_date))
        for pair, rows in source_by_pair.items():
            current_ts = current_by_pair.setdefault(pair, rows)[0][
                LATEST_REVIEW_DATE_INDEX
            ]
            source_ts = rows[0][LATEST_REVIEW_DATE_INDEX]
            if current_ts and source_ts and source_ts > current_ts:
                closed_rows += [
                    (*row, run_date, False) for row in current_by_pair[pair]
                ]
                current_by_pair[pair] = rows
    return closed_rows + [
        (*row, OPEN_END, True) for rows in current_by_pair.values() for row in rows
    ]


def account(name):
    defaults = {"review_count": 1, "fans": 0, "average_stars": 4}
    return json.dumps(
        defaults | {"user_id": "u", "name": name, "elite": "", "friends": ""}
    )


def review(review_date):
    defaults = {"stars": 4, "useful": 0, "funny": 0, "cool": 0}
    return json.dumps(
        defaults
        | {"user_id": "u", "business_id": "b", "date": f"{review_date} 12:00:00"}
    )


@pytest.fixture
def out(spark, tmp_path):
    files = {f"{dataset}.json": [] for dataset in DATASET_SCHEMAS} | {
        "user.json": [account("First")]
    }
    files |= {
        "review.json": [review("2023-01-01")],
        "tip.json": ['{"business_id": "b", "compliment_count": 0}'],
    }
    files_to_history(
        spark, write_export(tmp_path / "first", files), str(tmp_path / "out"), JANUARY
    )
    return str(tmp_path / "out")


def test_deliveries_of_all_datasets_match_full_rebuilds(spark, tmp_path):
    source_tables = generate_edge_case_tables()
    tables = {}
    tables_by_date = {}
    for batch_index, run_date in enumerate((JANUARY, FEBRUARY, MARCH)):
        files = {}
        for dataset in DATASET_SCHEMAS:
            rows = (
                source_tables[f"{dataset}_raw"][batch_index::3]
                + source_tables[f"{dataset}_raw"][:3]
            )
            files[f"{dataset}.json"] = list(map(json.dumps, rows))
            table_name = (
                f"{dataset}_updates"
                if batch_index and dataset not in ("tip", "checkin")
                else f"{dataset}_raw"
            )
            batch_rows = [
                row | {"update_id": update_id, "batch_date": run_date}
                for update_id, row in enumerate(rows)
            ]
            tables[table_name] = tables.get(table_name, []) + batch_rows
        tables_by_date[run_date] = dict(tables)
        load_files = deliver_files if batch_index else files_to_history
        history_df = load_files(
            spark,
            write_export(tmp_path / str(run_date), files),
            str(tmp_path / "out"),
            run_date,
        )
    assert_rows_equal(history_df, build_expected_history(tmp_path, tables_by_date))


def test_keeps_last_record_of_last_file_regardless_of_input_splits(
    spark, tmp_path, out
):
    files = {
        "user_1.json": [account("Zed")] * 60,
        "user_2.json": [*[account("Yve")] * 40, account("Abe")],
    }
    delivery_dir = write_export(
        tmp_path / "delivery", files | {"review.json": [review("2024-01-20")]}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        history_df = deliver_files(spark, delivery_dir, out, FEBRUARY)
    assert_rows_equal(
        history_df.select("user_name", "flag"), [("First", False), ("Abe", True)]
    )


def test_empty_and_duplicate_deliveries_write_reports_without_changing_history(
    spark, tmp_path, out
):
    delivery_dir = write_export(
        tmp_path / "delivery", {"review.json": [review("2024-01-20")]}
    )
    deliver_files(spark, delivery_dir, out, FEBRUARY)
    version = open_history(spark, out).latest()
    invalid_dir = write_export(
        tmp_path / "useless", {"review.json": ["", "cut off {"], "photo.json": ["{}"]}
    )
    (tmp_path / "empty").mkdir()
    for input_dir in (delivery_dir, str(tmp_path / "empty"), invalid_dir):
        deliver_files(spark, input_dir, out, MARCH, ExportLayout(strict=False))
    assert open_history(spark, out).latest() == version
    assert_rows_equal(
        Table(spark, f"{out}/delivered/{MARCH}/stray_files").read(),
        [("photo.json", "unclaimed")],
    )
    assert_rows_equal(
        Table(spark, f"{out}/delivered/{MARCH}/review/quarantine")
        .read()
        .select("line"),
        [("cut off {",)],
    )


def test_failed_delivery_does_not_affect_later_deliveries(
    spark, tmp_path, out, monkeypatch
):
    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HistoryTable, "publish", fail_publish)
        deliver_files(
            spark,
            write_export(tmp_path / "failed", {"user.json": [account("Lost")]}),
            out,
            FEBRUARY,
        )
    delivery_dir = write_export(
        tmp_path / "delivery", {"review.json": [review("2024-02-20")]}
    )
    assert_rows_equal(
        deliver_files(spark, delivery_dir, out, MARCH).select("user_name"),
        [("First",)] * 2,
    )


def test_tip_delivery_fails_when_history_has_no_stored_tips(
    spark, awkward_dir, tmp_path
):
    history_initial_load(spark, awkward_dir, tmp_path / "out")
    with pytest.raises(TableNotFoundError, match="full JSON export"):
        deliver_files(
            spark,
            write_export(tmp_path / "delivery", {"tip.json": ["{}"]}),
            str(tmp_path / "out"),
            MARCH,
        )
