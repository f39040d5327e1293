"""What loading a JSON line should give, worked out with Python's own parser."""

import json
import re

from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from refinery.schemas import DATASET_SCHEMAS, FIELD_ALIASES
from tests.support import fetch_sql_rows

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
    dict: "object",
}


def parse_json_object(line: str) -> dict | None:
    """The line's fields if it is exactly one standard JSON object."""

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = json.loads(line, parse_constant=refuse)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def classify_line(dataset: str, line: str) -> tuple[str, dict | None]:
    """The line's outcome, and its record if it loads."""
    if not line.strip():
        return "blank", None
    if (fields := parse_json_object(line)) is None:
        return "not_an_object", None
    schema = DATASET_SCHEMAS[dataset]
    try:
        record = _coerce_value(fields, schema)
        for name, alias in FIELD_ALIASES.get(dataset, {}).items():
            stand_in = _coerce_value(fields.get(alias), schema[name].dataType)
            record[name] = stand_in if record[name] is None else record[name]
    except TypeError:
        return "wrong_type", None
    return "loaded", record


def read_classified_lines(data_dir: str) -> list[dict]:
    """The ``json_lines`` rows of the five datasets, each with its ``outcome`` and ``record``."""
    names = ("line_id", "dataset", "file_name", "line", "outcome", "record")
    lines = fetch_sql_rows(
        data_dir, "SELECT line_id, dataset, file_name, line FROM json_lines"
    )
    return [
        dict(zip(names, (*row, *classify_line(row[1], row[3])), strict=True))
        for row in lines
        if row[1] in DATASET_SCHEMAS
    ]


def infer_columns(dataset: str, lines: list[str]) -> list[tuple]:
    """Name, type, rows, values and status of each column that loading the lines without a schema gives."""
    objects = [
        json.loads(line, object_pairs_hook=_lower_case_keys)
        for line in lines
        if parse_json_object(line) is not None
    ]
    labels = {
        ("integer",): "bigint",
        ("float",): "double",
        ("float", "integer"): "double",
        (): None,
    }
    labels |= {("boolean",): "boolean", ("object",): "struct", ("array",): "array"}
    columns = []
    for name in {name for fields in objects for name in fields} | set(
        DATASET_SCHEMAS[dataset].names
    ):
        values = [fields[name] for fields in objects if fields.get(name) is not None]
        types = {
            (
                float
                if type(value) is int and not -(2**63) <= value < 2**63
                else type(value)
            )
            for value in values
        }
        label = labels.get(tuple(sorted(JSON_TYPES[kind] for kind in types)), "string")
        status = (
            "extra"
            if name not in DATASET_SCHEMAS[dataset].names
            else "ok" if values else "missing"
        )
        columns.append((name, label, len(objects), len(values), status))
    return columns


def _lower_case_keys(pairs: list[tuple]) -> dict:
    return {
        re.sub("[A-Z]", lambda letter: letter[0].lower(), name): value
        for name, value in pairs
    }


def _coerce_value(value, data_type: DataType):
    match data_type, value:
        case _, None:
            return None
        case StringType(), str():
            return value
        case StringType(), _:
            return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        case DoubleType(), int() | float() if not isinstance(value, bool):
            return float(value)
        case LongType(), int() if (
            not isinstance(value, bool) and -(2**63) <= value < 2**63
        ):
            return value
        case StructType(), dict():
            return {
                field.name: _coerce_value(value.get(field.name), field.dataType)
                for field in data_type
            }
    raise TypeError(value)
