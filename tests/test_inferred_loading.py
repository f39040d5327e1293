"""Tests for loading with schema inference. All input lines, including malformed ones, are synthetic."""

import pytest

from refinery.errors import DataCheckError
from refinery.plans import inferred_loading
from refinery.sources import json_inference
from refinery.sources.tables import Table
from tests.awkward import MALFORMED_LINES, EDGE_CASE_LINES, write_export
from tests.plain_json import infer_columns
from tests.support import assert_rows_equal


def load(spark, base_dir, *files):
    export_dir = write_export(
        base_dir / "export",
        {f"checkin_{index}.json": lines for index, lines in enumerate(files)},
    )
    report_df = inferred_loading.load_inferred_dataset(
        spark, export_dir, "checkin", str(base_dir)
    )
    return report_df, Table(spark, base_dir / "checkin" / "rows").read()


def test_reports_all_fields_and_quarantines_malformed_lines(spark, tmp_path):
    unusual_field_lines = [
        '{"": 1, "É": 1, "é": "x", "a.b`c d": [], "X": 1, "x": null, "huge": 1e999, "none": {}}'
    ]
    report_df, _ = load(
        spark, tmp_path, EDGE_CASE_LINES, MALFORMED_LINES, unusual_field_lines
    )
    assert_rows_equal(
        report_df, infer_columns("checkin", EDGE_CASE_LINES + unusual_field_lines)
    )
    quarantine_df = Table(spark, tmp_path / "checkin" / "quarantine").read()
    assert_rows_equal(
        quarantine_df.select("line"),
        [(line,) for line in MALFORMED_LINES if line.strip()],
    )


def test_infers_narrowest_common_type(spark, tmp_path):
    first = '{"N": 1, "real": 1, "mixed": "a \\"b\\" ", "ok": true, "inner": {"k": 1, "K": "x"}, "items": [{"v": 1}]}'
    second = '{"n": 2, "real": 9223372036854775808, "mixed": {"a": [1]}, "inner": {"l": [[1]]}, "items": [{"v": 0.5}]}'
    df = load(spark, tmp_path, [first], [second])[1].select(
        "n", "real", "mixed", "ok", "inner", "items", "date"
    )
    nested_types = [
        "struct<K:string,k_:bigint,l:array<array<bigint>>>",
        "array<struct<v:double>>",
    ]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "boolean",
        *nested_types,
        "string",
    ]
    expected = [
        (1, 1.0, 'a "b" ', True, ("x", 1, None), [(1.0,)], None),
        (2, 2.0**63, '{"a":[1]}', None, (None, None, [[1]]), [(0.5,)], None),
    ]
    assert_rows_equal(df, expected)


def test_too_many_fields_become_map_when_nested_and_raise_at_top_level(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_inference, "MAX_FIELDS", 2)
    _, df = load(spark, tmp_path / "inner", ['{"visits": {"a": 1, "b": 2, "c": 3}}'])
    assert df.first().visits == {"a": "1", "b": "2", "c": "3"}
    with pytest.raises(DataCheckError, match="too many"):
        load(spark, tmp_path / "top", ['{"a": 1, "b": 2, "c": 3}'])


def test_table_with_missing_row_is_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        inferred_loading,
        "typed_rows",
        lambda *args: json_inference.typed_rows(*args).distinct(),
    )
    with pytest.raises(DataCheckError, match="lost or added"):
        load(spark, tmp_path, ["{}"], ["{}"])
    assert not Table(spark, tmp_path / "checkin" / "rows").exists()
