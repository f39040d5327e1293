"""Readers that parse JSON Lines files with a declared schema and record an outcome for every line."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from refinery.functions.json_text import is_object, parse_record
from refinery.functions.logic import any_of, evaluate_once
from refinery.schemas import DATASET_SCHEMAS, FIELD_ALIASES, FieldAliases
from refinery.sources.export_layout import ExportLayout
from refinery.sources.files import Folder
from refinery.sources.inputs import STREAM_OPTIONS

# Parse outcomes of a line. The last two are quarantine reasons.
LOADED = "loaded"
BLANK = "blank"
NOT_AN_OBJECT = "not_an_object"
WRONG_TYPE = "wrong_type"

# Sort key that orders lines by file path, then by position within the file.
POSITION_COLUMN = "place"

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(
    spark: SparkSession,
    export_dir: str,
    dataset: str,
    entries: Sequence[str],
    *,
    with_place: bool = False,
) -> DataFrame:
    """Read a dataset's export entries as ``dataset``, ``file_name``, ``line`` and optionally ``POSITION_COLUMN``."""
    # With no entries, fall back to the dataset's subfolder so that Spark reports it as missing.
    paths = [f"{export_dir}/{_escape_glob(name)}" for name in entries or [dataset]]
    text_df = spark.read.options(**_TEXT_OPTIONS).text(paths)
    # A single task reads each block sequentially, so the order doesn't depend on how the files were split.
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return _add_source_columns(
        text_df,
        export_dir,
        lambda _: lit(dataset),
        *([position.alias(POSITION_COLUMN)] if with_place else []),
    )


def read_lines_stream(
    spark: SparkSession, export_dir: str, layout: ExportLayout
) -> DataFrame:
    """Stream the lines of all files that land in an export folder, with ``dataset`` assigned by the layout."""
    text_df = spark.readStream.options(**_TEXT_OPTIONS | STREAM_OPTIONS).text(
        str(export_dir)
    )
    return _add_source_columns(text_df, export_dir, layout.claim)


def parse_lines(
    lines: DataFrame,
    schemas: Mapping[str, StructType] = DATASET_SCHEMAS,
    aliases: FieldAliases = FIELD_ALIASES,
) -> DataFrame:
    """Parse each line with the schema of its ``dataset`` in a single pass, dropping datasets not in ``schemas``.

    Adds ``outcome``, and one struct column per dataset that holds the parsed record of each loaded line.
    """
    line, dataset = col("line"), col("dataset")
    record_columns = {
        name: when(
            dataset == name, _parse_with_aliases(line, schema, aliases.get(name, {}))
        )
        for name, schema in schemas.items()
    }
    outcome = (
        when(any_of(col(name).isNotNull() for name in schemas), LOADED)
        .when(is_blank(), BLANK)
        .when(is_object(line), WRONG_TYPE)
        .otherwise(NOT_AN_OBJECT)
    )
    return (
        lines.filter(dataset.isin(*schemas))
        .withColumns(record_columns)
        .withColumn("outcome", outcome)
    )


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for all but bad records, which halves the data to be stored."""
    return parsed.withColumn("line", when(is_bad_record(), col("line")))


def is_blank() -> Column:
    """Return whether a line is empty or only whitespace."""
    return col("line").rlike(r"\A\s*\z")


def is_bad_record() -> Column:
    """Return whether a parsed line should be quarantined."""
    return col("outcome").isin(NOT_AN_OBJECT, WRONG_TYPE)


def is_loaded() -> Column:
    """Return whether a line was successfully parsed into a record."""
    return col("outcome") == LOADED


def loaded_rows(parsed: DataFrame, dataset: str, *origin: str) -> DataFrame:
    """Select the typed fields of one dataset's loaded lines, followed by any ``origin`` columns."""
    return parsed.filter((col("dataset") == dataset) & is_loaded()).select(
        f"{dataset}.*", *origin
    )


def bad_lines(parsed: DataFrame, *origin: str) -> DataFrame:
    """Return the raw lines that failed to parse, with their source columns and the ``reason``."""
    return parsed.filter(is_bad_record()).select(
        *origin, "dataset", "file_name", col("outcome").alias("reason"), "line"
    )


def count_outcomes(parsed: DataFrame) -> DataFrame:
    """Count the total, blank, bad and loaded lines per file."""
    return parsed.groupBy("dataset", "file_name").agg(
        count("*").alias("num_lines"),
        count_if(col("outcome") == BLANK).alias("blank_lines"),
        count_if(is_bad_record()).alias("bad_lines"),
        count_if(is_loaded()).alias("loaded_rows"),
    )


def _parse_with_aliases(
    line: Column, schema: StructType, aliases: Mapping[str, str]
) -> Column:
    """Parse a line with ``schema``, falling back to a field's alias when the field is null."""
    if not aliases:
        return parse_record(line, schema)

    def extend_schema(alias_names: Mapping[str, str]) -> StructType:
        alias_fields = [
            StructField(alias, schema[name].dataType)
            for name, alias in alias_names.items()
        ]
        return StructType(schema.fields + alias_fields)

    # JSON names are case-sensitive and Spark's aren't, so a positional cast renames the aliases to avoid ambiguity.
    unique_aliases = {name: f"{name}_alias" for name in aliases}

    def coalesce_aliases(parsed: Column) -> Column:
        for name, alias in unique_aliases.items():
            parsed = parsed.withField(name, coalesce(parsed[name], parsed[alias]))
        return parsed.dropFields(*unique_aliases.values())

    return evaluate_once(
        parse_record(line, extend_schema(aliases)).cast(extend_schema(unique_aliases)),
        coalesce_aliases,
    )


def _escape_glob(name: str) -> str:
    """Escape the characters that Spark would interpret as a glob pattern in a path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", name)


def _add_source_columns(
    text_df: DataFrame,
    export_dir: str,
    resolve_dataset: Callable[[Column], Column],
    *extra_columns: Column,
) -> DataFrame:
    """Add each line's ``dataset`` and ``file_name``, from a path of the form ``scheme:/a/b`` or ``scheme://host/a/b``."""
    path = col("_metadata.file_path")
    segments = split(path, "/")
    entry_index = Folder(text_df.sparkSession, export_dir).depth() + when(
        path.contains("://"), 3
    ).otherwise(1)
    entry = get(segments, entry_index)
    child_entry = get(segments, entry_index + 1)
    file_name = coalesce(when(entry.isin(*DATASET_SCHEMAS), child_entry), entry)
    # Plus signs in a path are literal, but url_decode would turn them into spaces.
    file_name = url_decode(replace(file_name, lit("+"), lit("%2B")))
    source_columns = [
        resolve_dataset(entry).alias("dataset"),
        file_name.alias("file_name"),
    ]
    return text_df.select(*source_columns, col("value").alias("line"), *extra_columns)
