"""Schema inference over all values of JSON objects, and casting of the objects to the inferred schema.

Spark's own inference fails on duplicate names or names that differ only in case, and drops always-empty fields.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    from_json,
    inline,
    lit,
    map_from_arrays,
    transform,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    StructField,
    StructType,
)

from refinery.errors import DataCheckError
from refinery.functions.json_text import array_values, deduplicate_fields, object_values
from refinery.schemas import REAL, TEXT, WHOLE
from refinery.sources.scratch import materialize

# Objects with over MAX_FIELDS distinct keys are treated as maps. Values nested beyond MAX_DEPTH stay JSON strings.
MAX_FIELDS = 10_000
MAX_DEPTH = 8


def lower_case_fields(line: Column) -> Column:
    """Return a line's ``object_values`` with field names lower-cased (ASCII only), keeping the last duplicate."""

    def lower_case_name(entry: Column) -> Column:
        return entry.withField(
            "name",
            translate(entry["name"], string.ascii_uppercase, string.ascii_lowercase),
        )

    return deduplicate_fields(transform(object_values(line), lower_case_name))


def infer_schema(df: DataFrame, column: str) -> StructType:
    """Infer the schema of an ``object_values`` column: fields sorted by name, each with the narrowest type that fits.

    Mixed-type and all-null fields become strings. A nested object with no fields, or more than ``MAX_FIELDS``,
    becomes a map of strings. Raises ``DataCheckError`` if the top level has more than ``MAX_FIELDS`` fields.
    """
    schema = _infer_struct(df.select(inline(column)), MAX_DEPTH)
    if schema is None:
        raise DataCheckError(
            f"the objects have more than {MAX_FIELDS} different fields, too many for a table"
        )
    return schema


def typed_rows(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Expand an ``object_values`` column into typed columns of the inferred schema, preserving its field order.

    Spark can't write an empty name, or two that differ only in case, so such names get underscores appended.
    """
    field_maps_df = df.select(
        map_from_arrays(f"{column}.name", f"{column}.text").alias("texts")
    )
    return field_maps_df.select(
        *(
            _cast_json_value(
                try_element_at("texts", lit(field.name)), field.dataType
            ).alias(name)
            for field, name in zip(
                schema, _sanitize_field_names(schema.names), strict=True
            )
        )
    )


def _infer_struct(values_df: DataFrame, remaining_depth: int) -> StructType | None:
    is_overflow = (col("kind") == "integer") & col("text").try_cast(WHOLE).isNull()
    kinds_df = values_df.groupBy("name").agg(
        collect_set(when(is_overflow, "float").otherwise(col("kind")))
    )
    kinds_by_field = {
        name: set(kinds) - {"null"} for name, kinds in kinds_df.take(MAX_FIELDS + 1)
    }
    if len(kinds_by_field) > MAX_FIELDS:
        return None
    if nested_fields := [
        name
        for name, kinds in kinds_by_field.items()
        if remaining_depth and kinds in ({"object"}, {"array"})
    ]:
        values_df = materialize(values_df.filter(col("name").isin(nested_fields)))

    def infer_nested_struct(name: str, entries: Column) -> StructType | None:
        return _infer_struct(
            values_df.filter(col("name") == name).select(inline(entries)),
            remaining_depth - 1,
        )

    def infer_field_type(name: str) -> DataType:
        match sorted(kinds_by_field[name]):
            case ["integer"]:
                return WHOLE
            case ["float"] | ["float", "integer"]:
                return REAL
            case ["boolean"]:
                return BooleanType()
            case ["object"] if remaining_depth:
                return infer_nested_struct(
                    name, deduplicate_fields(object_values(col("text")))
                ) or MapType(TEXT, TEXT)
            case ["array"] if remaining_depth:
                element_struct = infer_nested_struct(name, array_values(col("text")))
                return ArrayType(element_struct[0].dataType if element_struct else TEXT)
        return TEXT

    return StructType(
        [StructField(name, infer_field_type(name)) for name in sorted(kinds_by_field)]
    )


def _cast_json_value(text: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType() | ArrayType() | MapType():
            return from_json(text, data_type).cast(_to_storage_type(data_type))
        case DoubleType():
            # A number that overflows a double is read as "Infinity", quotes included.
            return btrim(text, lit('"')).cast(data_type)
    return text.cast(data_type)


def _to_storage_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            field_types = (_to_storage_type(field.dataType) for field in data_type)
            return StructType(
                list(
                    map(
                        StructField, _sanitize_field_names(data_type.names), field_types
                    )
                )
            )
        case ArrayType():
            return ArrayType(_to_storage_type(data_type.elementType))
    return data_type


def _sanitize_field_names(names: Sequence[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in names:
        while not name or name.casefold() in used_names:
            name += "_"
        used_names[name.casefold()] = name
    return list(used_names.values())
