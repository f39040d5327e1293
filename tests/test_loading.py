"""Test JSON Lines loading against Python's parser. All input lines, including malformed ones, are synthetic."""

import json
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import length

from refinery.errors import DataCheckError
from refinery.plans import history_sql, loading
from refinery.plans.etl import files_to_history
from refinery.schemas import DATASET_SCHEMAS
from refinery.sources.export_layout import SKIPPED, ExportLayout
from refinery.sources.tables import Table
from tests.awkward import (
    MALFORMED_LINES,
    EDGE_CASE_LINES,
    generate_edge_case_tables,
    write_export,
)
from tests.plain_json import (
    JSON_TYPES,
    parse_json_object,
    classify_line,
    read_classified_lines,
)
from tests.support import assert_matches_sql, assert_rows_equal, fetch_sql_rows

INVALID_OUTCOMES = ("not_an_object", "wrong_type")


@pytest.mark.parametrize("dataset", DATASET_SCHEMAS)
def test_every_line_is_loaded_skipped_or_quarantined(spark, tmp_path, dataset):
    files = {
        "a b+c%.json": MALFORMED_LINES,
        "second.json": EDGE_CASE_LINES,
        "parts.json/0.txt": EDGE_CASE_LINES[:2],
    }
    export_dir = write_export(
        tmp_path / "my export",
        {f"{dataset}/{name}": lines for name, lines in files.items()},
    )
    classified = [
        (name.split("/")[0], line, *classify_line(dataset, line))
        for name, lines in files.items()
        for line in lines
    ]

    loaded = loading.load_dataset(spark, export_dir, dataset, str(tmp_path / "out"))

    assert loaded.rows.schema == DATASET_SCHEMAS[dataset]
    assert_rows_equal(
        loaded.rows,
        [record for *_, outcome, record in classified if outcome == "loaded"],
    )
    assert_rows_equal(
        loaded.quarantine,
        [
            (dataset, name, outcome, line)
            for name, line, outcome, _ in classified
            if outcome in INVALID_OUTCOMES
        ],
    )
    assert_rows_equal(
        loaded.ledger.select("file_name", "num_lines"),
        Counter(name for name, *_ in classified).items(),
    )


def test_discovers_files_by_name_or_subdirectory(spark, tmp_path):
    tip_paths = [
        "tip.json",
        "site_tip[12].json",
        "tips_2.json",
        "Tip_3.json/0.txt",
        "tip/user_3.json",
    ]
    files = {
        name: [json.dumps({"text": name})]
        for name in [*tip_paths, "Businesses.json", "user/tip.json", "_SUCCESS"]
    }
    export_dir = write_export(tmp_path / "tip" / "export", files)

    loaded = loading.load_dataset(spark, export_dir, "tip", str(tmp_path / "out"))

    assert_rows_equal(loaded.rows.select("text"), [(name,) for name in tip_paths])
    assert_rows_equal(
        loaded.ledger.select("file_name"),
        [(name,) for name in [*tip_paths[:3], "Tip_3.json", "user_3.json"]],
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        loading.load_dataset(spark, export_dir, "review", str(tmp_path / "out"))


def test_unmatched_or_ambiguous_file_raises_unless_assigned_or_skipped(spark, tmp_path):
    names = ["review_1.json", "user_review_4.json", "multiple.json"]
    export_dir = write_export(
        tmp_path / "export", {name: [json.dumps({"text": name})] for name in names}
    )
    with pytest.raises(
        DataCheckError,
        match="multiple.json is unclaimed, user_review_4.json is ambiguous",
    ):
        loading.load_dataset(spark, export_dir, "review", str(tmp_path / "out"))

    layout = ExportLayout({"user_review_*": "review", "multiple.json": SKIPPED})
    loaded = loading.load_dataset(
        spark, export_dir, "review", str(tmp_path / "out"), layout
    )
    assert_rows_equal(loaded.rows.select("text"), [(name,) for name in names[:2]])


def test_reports_all_null_columns(spark, tmp_path, caplog):
    export_dir = write_export(
        tmp_path / "export",
        {"checkin.json": ['{"business_id": "b", "Date": "today"}', "{}"]},
    )
    assert loading.load_dataset(
        spark, export_dir, "checkin", str(tmp_path / "out")
    ).empty_columns == ["date"]
    assert "no checkin record has a value for date" in caplog.text


@pytest.mark.parametrize(
    "spoil", [lambda df: df.offset(1), lambda df: df.union(df.limit(1))]
)
def test_row_count_mismatch_in_combined_table_raises(
    spark, awkward_dir, tmp_path, monkeypatch, spoil
):
    original_loaded_rows = loading.loaded_rows
    monkeypatch.setattr(
        loading, "loaded_rows", lambda *args: spoil(original_loaded_rows(*args))
    )
    export_dir = write_export(
        tmp_path / "export", {"tip_1.json": ["{}"], "tip_2.json": ["{}"]}
    )
    with pytest.raises(DataCheckError, match="lost or added"):
        loading.load_dataset(spark, export_dir, "tip", str(tmp_path / "out"))
    with pytest.raises(DataCheckError, match="lost or added"):
        loading.load_row_conservation(spark, awkward_dir)


def test_long_line_is_not_truncated(spark, tmp_path):
    timestamps = ", ".join(["2020-01-01 10:00:00"] * 1_100_000)
    export_dir = write_export(
        tmp_path,
        {"checkin/1.json": [json.dumps({"business_id": "b", "date": timestamps})]},
    )
    df = loading.load_dataset(spark, export_dir, "checkin", str(tmp_path / "out")).rows
    assert_rows_equal(df.select(length("date")), [(len(timestamps),)])


def test_quarantine_keeps_bad_lines_unchanged(spark, data_dir, tmp_path):
    columns = ("line_id", "dataset", "file_name", "outcome", "line")
    expected = [
        [line[name] for name in columns]
        for line in read_classified_lines(data_dir)
        if line["outcome"] in INVALID_OUTCOMES
    ]
    assert_rows_equal(loading.load_quarantine(spark, data_dir, tmp_path), expected)
    assert_rows_equal(Table(spark, tmp_path / "quarantine").read(), expected)


def test_reconciliation_accounts_for_every_line(spark, data_dir):
    lines = read_classified_lines(data_dir)
    outcome_counts = Counter(
        (line["dataset"], line["file_name"], line["outcome"]) for line in lines
    )
    loaded_counts = Counter(
        line["dataset"] for line in lines if line["outcome"] == "loaded"
    )
    expected = [
        (
            *file_key,
            num_lines,
            outcome_counts[*file_key, "blank"],
            sum(outcome_counts[*file_key, outcome] for outcome in INVALID_OUTCOMES),
            outcome_counts[*file_key, "loaded"],
        )
        for file_key, num_lines in Counter(
            (line["dataset"], line["file_name"]) for line in lines
        ).items()
    ]
    assert_rows_equal(
        loading.load_row_conservation(spark, data_dir),
        [(*row, loaded_counts[row[0]]) for row in expected],
    )


@pytest.mark.parametrize(
    "counts", [(5, 1, 1, 2, 2), (4, 1, 1, 2, 3)], ids=["line lost", "row added"]
)
def test_reconciliation_raises_on_count_mismatch(spark, counts):
    schema = "dataset string, num_lines long, blank_lines long, bad_lines long, loaded_rows long, dataset_rows long"
    with pytest.raises(DataCheckError):
        loading.check_line_reconciliation(
            spark.createDataFrame([("tip", *counts)], schema)
        )


def test_reconciliation_raises_on_missing_input_line(spark):
    parsed_df = spark.createDataFrame(
        [("tip", "1.json", "loaded")],
        "dataset string, file_name string, outcome string",
    )
    with pytest.raises(DataCheckError, match="2 lines were read"):
        loading.check_line_reconciliation(
            loading.build_line_reconciliation(parsed_df, {"tip": parsed_df}),
            lines_read=2,
        )


def test_schema_profile_counts_fields_by_json_type(spark, data_dir):
    expected = Counter(
        (dataset, file_name, name, JSON_TYPES[type(value)])
        for dataset, file_name, line in fetch_sql_rows(
            data_dir, "SELECT dataset, file_name, line FROM json_lines"
        )
        for name, value in (parse_json_object(line) or {}).items()
    )
    assert_rows_equal(
        loading.json_schema_census(spark, data_dir),
        [(*key, count) for key, count in expected.items()],
    )


def test_files_to_history_writes_initial_version_and_reports(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    files = {
        f"{dataset}/{part}.json": [
            *map(json.dumps, tables[f"{dataset}_raw"][part::2]),
            "",
            "cut off {",
        ]
        for dataset in DATASET_SCHEMAS
        for part in (0, 1)
    }
    export_dir = write_export(tmp_path / "export", files)
    out_dir = tmp_path / "out"

    for _ in range(2):
        history_df = files_to_history(spark, export_dir, str(out_dir), date(2024, 1, 1))
        assert_matches_sql(history_df, awkward_dir, history_sql.HISTORY_INITIAL_LOAD)

    inventory_df = (
        Table(spark, out_dir / "dataset_inventory")
        .read()
        .select("dataset_name", "num_rows")
    )
    assert_rows_equal(
        inventory_df,
        [
            (f"{name.capitalize()} Dataset", len(tables[f"{name}_raw"]))
            for name in DATASET_SCHEMAS
        ],
    )
    for dataset in ("business", "review", "tip", "user"):
        assert Table(spark, out_dir / f"{dataset}_quality_report").read().count() == 1
        assert (
            Table(spark, out_dir / "loaded" / dataset / "quarantine").read().count()
            == 2
        )
