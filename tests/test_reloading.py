"""Test quarantine repair against a Python reference. All input lines, including malformed ones, are synthetic."""

import json
import re
from collections import Counter
from decimal import Decimal

import pytest

from refinery.errors import DataCheckError
from refinery.plans import reloading
from refinery.schemas import DATASET_SCHEMAS, FIELD_ALIASES, REAL, WHOLE
from refinery.sources.tables import Table
from tests.awkward import write_tables
from tests.plain_json import parse_json_object, classify_line, read_classified_lines
from tests.support import assert_rows_equal

TYPE_MISMATCH_VALUES = [
    '"7"',
    '"-007.90"',
    '"-0.5"',
    "-2.9",
    "1e2",
    "1.5e10",
    "1e-30",
    "1e30",
    '"1e2"',
    '" 7"',
    '"7."',
    '"+7"',
]
TYPE_MISMATCH_VALUES += [
    '"٧"',
    '"7\\n"',
    '""',
    "true",
    "[7]",
    '{"n":7}',
    '"9223372036854775807.9"',
    '"9223372036854775808"',
]


def converted(dataset, field_name, value):
    canonical_name = {
        alias: field for field, alias in FIELD_ALIASES.get(dataset, {}).items()
    }.get(field_name, field_name)
    data_type = DATASET_SCHEMAS[dataset][canonical_name].dataType
    if type(value) in (int, float) or (
        isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
    ):
        if data_type == REAL:
            return float(value)
        if data_type == WHOLE and -(2**63) <= int(Decimal(value)) < 2**63:
            return int(Decimal(value))
    return None


def assert_reloaded(spark, report_df, data_dir, out_dir):
    expected = []
    rows_by_dataset = {dataset: [] for dataset in DATASET_SCHEMAS}
    for line in read_classified_lines(data_dir):
        dataset, record = line["dataset"], line["record"]
        if line["outcome"] == "not_an_object":
            expected.append((line["line_id"], dataset, "kept", None, None))
        elif line["outcome"] == "wrong_type":
            fields = parse_json_object(line["line"])
            for name, value in fields.items():
                if classify_line(dataset, json.dumps({name: value}))[0] == "wrong_type":
                    fields[name] = cast_value = converted(dataset, name, value)
                    expected.append(
                        (
                            line["line_id"],
                            dataset,
                            "reloaded",
                            name,
                            None if cast_value is None else float(cast_value),
                        )
                    )
            record = classify_line(dataset, json.dumps(fields))[1]
        if record:
            rows_by_dataset[dataset].append((*record.values(), line["line_id"]))
    assert_rows_equal(
        report_df, [(*row, len(rows_by_dataset[row[1]])) for row in expected]
    )
    for dataset in DATASET_SCHEMAS:
        assert_rows_equal(
            Table(spark, out_dir / f"{dataset}_lines").read(), rows_by_dataset[dataset]
        )
    quarantined_ids = [row[:1] for row in expected if row[2] == "kept"]
    assert_rows_equal(
        Table(spark, out_dir / "quarantine").read().select("line_id"), quarantined_ids
    )


@pytest.fixture(scope="module")
def misfit_dir(tmp_path_factory):
    fields = {
        "business": ("Stars", "attributes", "is_open"),
        "review": ("stars", "useful"),
        "user": ("fans",),
    }
    lines = [
        (
            dataset,
            "{"
            + "".join(f'"{name}":{value},' for name in names)
            + '"name":"} ","text":"t"} ',
        )
        for dataset, names in fields.items()
        for value in TYPE_MISMATCH_VALUES * 2
    ]
    rows = [
        {"line_id": line_id, "dataset": dataset, "file_name": "1.json", "line": line}
        for line_id, (dataset, line) in enumerate(
            [*lines, ("tip", "cut off {"), ("review", "{}")]
        )
    ]
    return write_tables(tmp_path_factory.mktemp("misfits"), {"json_lines": rows})


def test_reload_moves_repaired_lines_to_tables_and_is_idempotent(
    spark, data_dir, tmp_path
):
    reloading.quarantine_reload(spark, data_dir, tmp_path)
    files_before = Counter(tmp_path.rglob("*"))
    assert_reloaded(
        spark,
        reloading.quarantine_reload(spark, data_dir, tmp_path),
        data_dir,
        tmp_path,
    )
    assert Counter(tmp_path.rglob("*")) == files_before


def test_interrupted_reload_resumes_without_duplicates(
    spark, misfit_dir, tmp_path, monkeypatch
):
    original_publish = Table.publish

    def fail_on_user_table(table, version):
        if table.location.endswith("user_lines") and version.number == 2:
            raise OSError("stopped")
        return original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "publish", fail_on_user_table)
        reloading.quarantine_reload(spark, misfit_dir, tmp_path)
    assert_reloaded(
        spark, reloading.reload_quarantine(spark, str(tmp_path)), misfit_dir, tmp_path
    )


def test_reload_publishes_nothing_on_line_count_mismatch(
    spark, misfit_dir, tmp_path, monkeypatch
):
    original_repair_lines = reloading.repair_lines
    monkeypatch.setattr(
        reloading,
        "repair_lines",
        lambda lines_df: original_repair_lines(lines_df.filter("line_id > 0")),
    )
    with pytest.raises(DataCheckError, match="lose or add"):
        reloading.quarantine_reload(spark, misfit_dir, tmp_path)
    assert {file.stem for file in tmp_path.glob("*/versions/*.json")} == {"0000000001"}
