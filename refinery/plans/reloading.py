"""Repair and reload quarantined lines whose only errors are type mismatches."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    replace,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from refinery.errors import DataCheckError
from refinery.functions.json_text import misfits, append_fields
from refinery.operators.combine import count_rows, union_all, union_sparse
from refinery.operators.joins import join_on, semi_join
from refinery.schemas import DATASET_SCHEMAS, FIELD_ALIASES, REAL, WHOLE
from refinery.session import run_concurrently
from refinery.sources.inputs import read_input
from refinery.sources.json_lines import (
    WRONG_TYPE,
    bad_lines,
    loaded_rows,
    parse_lines,
    clear_valid_line_text,
)
from refinery.sources.scratch import materialize, resolve_output_folder
from refinery.sources.tables import Table, Version, save_missing_tables

# Matches numeric strings in plain decimal notation.
_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_LINE = ("line_id",)


def find_repairs(line: Column, dataset: str) -> Column:
    """Return a struct of ``name`` and replacement JSON ``text`` for each declared field with a type mismatch.

    Plain numeric strings are cast to numbers. In integer fields, fractions are truncated and values that
    overflow 64 bits become null. Any other mismatched value becomes null.
    """
    declared_schema = DATASET_SCHEMAS[dataset]
    alias_fields = [
        StructField(alias, declared_schema[name].dataType)
        for name, alias in FIELD_ALIASES.get(dataset, {}).items()
    ]
    schema = StructType([*declared_schema, *alias_fields])
    long_fields, double_fields = (
        [field.name for field in schema if field.dataType == data_type]
        for data_type in (WHOLE, REAL)
    )

    def repair_field(entry: Column) -> Column:
        name, text = entry["name"], entry["text"]
        is_plain_number = text.rlike(_PLAIN_NUMBER)
        # Truncate the string, since casting through a double would lose precision for large numbers.
        as_long = when(is_plain_number, substring_index(text, ".", 1).try_cast(WHOLE))
        as_long = as_long.when(
            entry["kind"] == "float", text.try_cast("decimal(38,18)").try_cast(WHOLE)
        )
        as_double = replace(
            when(is_plain_number, text.try_cast(REAL)).cast("string"),
            lit("Infinity"),
            lit("1e999"),
        )
        value = when(name.isin(long_fields), as_long.cast("string")).when(
            name.isin(double_fields), as_double
        )
        return struct(name.alias("name"), value.alias("text"))

    return transform(misfits(line, schema), repair_field)


def repair_lines(lines: DataFrame) -> DataFrame:
    """Coerce values with mismatched types, record the conversions in ``repairs``, and run ``parse_lines``."""
    repairs = coalesce(
        *(
            when(col("dataset") == name, find_repairs(col("line"), name))
            for name in DATASET_SCHEMAS
        )
    )
    lines = lines.withColumn("repairs", repairs).withColumn(
        "line", append_fields(col("line"), col("repairs"))
    )
    return parse_lines(lines)


def reload_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Move the repairable lines of ``<out_dir>/quarantine`` to the tables ``<out_dir>/<dataset>_lines``.

    Every row keeps its ``line_id`` and appends are idempotent on that key. The quarantine is updated last, so an
    interrupted run can be retried without losing or duplicating rows. Nothing is published unless the total
    count of loaded and quarantined lines is unchanged.

    Returns a row per converted field (including earlier runs) and per line still in quarantine, each with its
    dataset's row count.
    """
    quarantine = Table(spark, f"{out_dir}/quarantine")
    repair_log = Table(spark, f"{out_dir}/quarantine_repairs")
    tables = {name: Table(spark, f"{out_dir}/{name}_lines") for name in DATASET_SCHEMAS}
    quarantined = quarantine.read()
    is_repairable = col("reason") == WRONG_TYPE
    if not repair_log.exists() or not quarantined.filter(is_repairable).isEmpty():
        repaired = materialize(
            repair_lines(quarantined.filter(is_repairable)).drop("line")
        )
        conversions = repaired.select(*_LINE, "dataset", inline("repairs")).select(
            *_LINE,
            "dataset",
            col("name").alias("field_name"),
            col("text").cast(REAL).alias("new_value"),
        )
        rows_to_append = {
            table: loaded_rows(repaired, name, *_LINE) for name, table in tables.items()
        } | {repair_log: conversions}
        write_tasks = {
            table: partial(_prepare_idempotent_append, table, rows)
            for table, rows in rows_to_append.items()
        }
        write_tasks[quarantine] = partial(
            quarantine.prepare_overwrite, quarantined.filter(~is_repairable)
        )
        staged_versions = dict(
            zip(
                write_tasks, run_concurrently(spark, *write_tasks.values()), strict=True
            )
        )
        _check_total_row_count(tables, quarantine, staged_versions)
        for table, version in staged_versions.items():
            table.publish(version)

    row_counts = count_rows({name: table.read() for name, table in tables.items()})
    dataset_rows = coalesce(
        *(
            when(col("dataset") == name, row_count)
            for name, row_count in row_counts.items()
        )
    ).cast(WHOLE)
    unrepaired = quarantine.read().select(
        *_LINE, "dataset", lit("kept").alias("outcome")
    )
    reloaded = repair_log.read().withColumn("outcome", lit("reloaded"))
    return union_sparse(unrepaired, reloaded).withColumn("dataset_rows", dataset_rows)


def _exclude_saved_rows(rows: DataFrame, saved_rows: DataFrame) -> DataFrame:
    """Drop rows whose ``line_id`` is already saved. A semi join filters the saved ids to avoid shuffling them all."""
    return join_on(
        rows, semi_join(saved_rows.select(*_LINE), rows, _LINE), _LINE, "left_anti"
    )


def _prepare_idempotent_append(table: Table, rows: DataFrame) -> Version:
    return table.prepare_append(
        _exclude_saved_rows(rows, table.read()) if table.exists() else rows
    )


def _check_total_row_count(
    tables: Mapping[str, Table],
    quarantine: Table,
    staged_versions: Mapping[Table, Version],
) -> None:
    loaded_ids = union_all((table.read() for table in tables.values()), _LINE)
    staged_ids = union_all(
        (
            table.read(staged_versions[table])
            for table in (*tables.values(), quarantine)
        ),
        _LINE,
    )
    counts = count_rows(
        {
            "loaded": loaded_ids,
            "quarantined": _exclude_saved_rows(quarantine.read(), loaded_ids),
            "after": staged_ids,
        }
    )
    if counts["loaded"] + counts["quarantined"] != counts["after"]:
        raise DataCheckError(f"reloading would lose or add rows: {counts}")


def quarantine_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair quarantined ``json_lines`` with type mismatches and append each line to its table exactly once.

    Dataset or quarantine tables missing from ``out_dir`` are loaded first.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    datasets_by_table = {f"{dataset}_lines": dataset for dataset in DATASET_SCHEMAS}
    if not all(
        Table(spark, f"{out_dir}/{name}").exists()
        for name in (*datasets_by_table, "quarantine")
    ):
        parsed = materialize(
            clear_valid_line_text(
                parse_lines(read_input(spark, data_dir, "json_lines"))
            )
        )
        rows_by_table = {
            name: loaded_rows(parsed, dataset, *_LINE)
            for name, dataset in datasets_by_table.items()
        }
        save_missing_tables(
            spark, out_dir, rows_by_table | {"quarantine": bad_lines(parsed, *_LINE)}
        )
    return reload_quarantine(spark, out_dir)
