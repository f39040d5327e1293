"""Strict JSON object parsing for string columns, built on ``from_json``.

By default, ``from_json`` ignores trailing content after the first object and returns partial
results for malformed input. These expressions require exactly one valid JSON object.
"""

import uuid
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    concat,
    exists,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from refinery.functions.logic import any_of, evaluate_once
from refinery.schemas import TEXT, record

_STANDARD_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
    "maxStringLen": str(2**31 - 1),
}
_MARKER = uuid.uuid4().hex


def parse_object(text: Column, data_type: StructType | MapType) -> Column:
    """Parse JSON as ``data_type``, returning null unless it is exactly one object with no type mismatches.

    The input is parsed as the first value of a map whose second key is a random sentinel.
    Trailing content then causes a syntax error, adds a map entry or displaces the sentinel.
    """
    envelope_schema = record(**{_MARKER: MapType(TEXT, data_type)}, _corrupt=TEXT)
    wrapped_json = concat(
        lit(f'{{"{_MARKER}":{{"":'), text, lit(f',"{_MARKER}":null}}}}')
    )

    def extract_payload(parsed: Column) -> Column:
        is_valid = parsed["_corrupt"].isNull() & (
            map_keys(parsed[_MARKER]) == lit(["", _MARKER])
        )
        return when(is_valid, get(map_values(parsed[_MARKER]), 0))

    return evaluate_once(
        from_json(wrapped_json, envelope_schema, _STANDARD_JSON), extract_payload
    )


def is_object(text: Column) -> Column:
    """Check whether the input is exactly one valid JSON object, regardless of its fields."""
    return parse_object(text, StructType()).isNotNull()


def parse_record(text: Column, schema: StructType) -> Column:
    """Parse like ``parse_object``, but type-check only the last value of a duplicate key.

    Cleanly parsing records are read once; only the rest fall back to per-field validation.
    """
    matches_schema = ~exists(
        deduplicate_fields(object_fields(text)),
        lambda entry: _is_type_mismatch(entry, schema),
    )
    best_effort = from_json(text, schema, _STANDARD_JSON)
    return coalesce(parse_object(text, schema), when(matches_schema, best_effort))


def object_fields(text: Column) -> Column:
    """Return an object's top-level fields in source order as (name, kind, literal) structs.

    ``kind`` is null, boolean, integer, float, string, array or object. The result is null unless
    the input is exactly one valid JSON object.
    """

    def to_struct(entry: Column) -> Column:
        name = replace(substr(entry["key"], lit(2)), lit('" '), lit('"'))
        literal = entry["value"]
        return struct(
            name.alias("name"),
            _infer_json_type(literal).alias("kind"),
            literal.alias("literal"),
        )

    return transform(
        map_entries(parse_object(_mark_strings(text), MapType(TEXT, TEXT))), to_struct
    )


def object_values(text: Column) -> Column:
    """Return the same fields as ``object_fields``, as (name, kind, text) structs.

    The ``text`` field holds the content of string values and the JSON representation of other values.
    """

    def to_struct(field: Column, entry: Column) -> Column:
        return struct(
            entry["key"].alias("name"),
            field["kind"].alias("kind"),
            entry["value"].alias("text"),
        )

    return zip_with(
        object_fields(text),
        map_entries(parse_object(text, MapType(TEXT, TEXT))),
        to_struct,
    )


def array_values(text: Column) -> Column:
    """Return the elements of a valid JSON array in the ``object_values`` format, each with an empty name."""

    def to_struct(literal: Column, item: Column) -> Column:
        return struct(
            lit("").alias("name"),
            _infer_json_type(literal).alias("kind"),
            item.alias("text"),
        )

    return zip_with(
        *(
            from_json(col, ArrayType(TEXT), _STANDARD_JSON)
            for col in (_mark_strings(text), text)
        ),
        to_struct,
    )


def misfits(text: Column, schema: StructType) -> Column:
    """Return the ``object_values`` entries whose type mismatches cause ``parse_record`` to reject the object."""
    entries = deduplicate_fields(object_values(text))
    return F.filter(
        entries,
        lambda entry: _is_type_mismatch(
            entry.withField("literal", entry["text"]), schema
        ),
    )


def append_fields(text: Column, new_fields: Column) -> Column:
    """Append fields to a non-empty JSON object, overriding earlier fields with the same name.

    ``new_fields`` is an array of structs with a ``name`` that must not need escaping and a ``text`` of JSON or null.
    """
    serialized = transform(
        new_fields,
        lambda field: format_string(',"%s":%s', field["name"], field["text"]),
    )
    return concat(
        regexp_replace(text, r"\}\s*\z", ""), array_join(serialized, ""), lit("}")
    )


def deduplicate_fields(fields: Column) -> Column:
    """Deduplicate an array of structs by ``name``, keeping the last occurrence."""

    def keep_last(entries: Column) -> Column:
        names = entries["name"]
        return F.filter(
            entries,
            lambda entry, index: ~array_contains(
                F.slice(names, index + 2, size(names)), entry["name"]
            ),
        )

    return evaluate_once(fields, keep_last)


def _mark_strings(text: Column) -> Column:
    # "12" and 12 are indistinguishable when parsed as strings. Inserting a space after every quote
    # keeps the JSON valid and gives string values, and only those, a leading space.
    return replace(text, lit('"'), lit('" '))


def _infer_json_type(literal: Column) -> Column:
    return (
        when(literal.isNull(), "null")
        .when(literal.startswith(" "), "string")
        .when(literal.startswith("{"), "object")
        .when(literal.startswith("["), "array")
        .when(literal.isin("true", "false"), "boolean")
        .when(literal.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("float")
    )


def _is_type_mismatch(entry: Column, schema: StructType) -> Column:
    # String fields accept any value, so they need no type check.
    names_by_type = defaultdict(list)
    for field in schema:
        if not _is_string_field(field):
            names_by_type[field.dataType].append(field.name)
    return any_of(
        entry["name"].isin(names) & ~_matches_type(entry, data_type)
        for data_type, names in names_by_type.items()
    )


def _matches_type(entry: Column, data_type: DataType) -> Column:
    json_type = entry["kind"]
    match data_type:
        case IntegralType():
            return (json_type == "null") | (
                (json_type == "integer")
                & entry["literal"].try_cast(data_type).isNotNull()
            )
        case FractionalType():
            return json_type.isin("null", "integer", "float")
        case BooleanType():
            return json_type.isin("null", "boolean")
        case StructType() if all(_is_string_field(field) for field in data_type):
            return json_type.isin("null", "object")
    return json_type == "null"


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)
