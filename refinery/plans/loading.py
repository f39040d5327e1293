"""Load JSON Lines exports into typed tables, reconcile line counts and profile the source files."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, inline, transform

from refinery.errors import DataCheckError
from refinery.functions.json_text import deduplicate_fields, object_fields
from refinery.operators.combine import union_labelled
from refinery.schemas import DATASET_SCHEMAS
from refinery.session import run_concurrently
from refinery.sources.export_layout import AMBIGUOUS, UNCLAIMED, ExportLayout
from refinery.sources.inputs import read_input
from refinery.sources.json_lines import (
    bad_lines,
    count_outcomes,
    loaded_rows,
    parse_lines,
    read_lines,
    clear_valid_line_text,
)
from refinery.sources.scratch import materialize, resolve_output_folder
from refinery.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Result of loading one dataset: typed rows, quarantined lines and per-file line counts.

    ``empty_columns`` are null in every row, which usually means that the files spell the field differently.
    ``paths`` are the directories that store the parsed lines.
    """

    rows: DataFrame
    quarantine: DataFrame
    ledger: DataFrame
    empty_columns: list[str]
    paths: list[str]


def load_dataset(
    spark: SparkSession,
    export_dir: str,
    dataset: str,
    out_dir: str,
    layout: ExportLayout = ExportLayout(),
    with_place: bool = False,
) -> LoadResult:
    """Load all files of a dataset with its declared schema and write the results under ``<out_dir>/<dataset>``.

    The files are read and parsed once, then stored as Parquet. Bad lines are quarantined without failing
    the load. The load fails if row counts don't reconcile or a file in the export matches no dataset.
    """
    observation = Observation()
    lines = read_lines(
        spark,
        export_dir,
        dataset,
        layout.entries(spark, export_dir)[dataset],
        with_place=with_place,
    )
    lines = lines.observe(observation, count("*").alias("lines"))
    parsed = clear_valid_line_text(
        parse_lines(lines, {dataset: DATASET_SCHEMAS[dataset]}, layout.aliases)
    )
    table = Table(spark, f"{out_dir}/{dataset}/lines")
    parsed = table.overwrite(parsed)
    rows = loaded_rows(parsed, dataset)
    quarantine, reconciliation, empty_columns = run_concurrently(
        spark,
        lambda: Table(spark, f"{out_dir}/{dataset}/quarantine").overwrite(
            bad_lines(parsed)
        ),
        lambda: Table(spark, f"{out_dir}/{dataset}/ledger").overwrite(
            build_line_reconciliation(parsed, {dataset: rows})
        ),
        lambda: find_empty_columns(rows),
    )
    check_line_reconciliation(reconciliation, lines_read=observation.get["lines"])
    if empty_columns:
        logger.warning(
            "no %s record has a value for %s; is it spelled differently?",
            dataset,
            ", ".join(empty_columns),
        )
    return LoadResult(rows, quarantine, reconciliation, empty_columns, table.paths())


def load_datasets(
    spark: SparkSession,
    export_dir: str,
    datasets: Collection[str],
    out_dir: str,
    layout: ExportLayout,
    with_place: bool = False,
) -> dict[str, LoadResult]:
    """Run ``load_dataset`` for several datasets concurrently."""
    report_unmatched_files(spark, export_dir, out_dir, layout)
    load_tasks = (
        partial(load_dataset, spark, export_dir, name, out_dir, layout, with_place)
        for name in datasets
    )
    return dict(zip(datasets, run_concurrently(spark, *load_tasks), strict=True))


def report_unmatched_files(
    spark: SparkSession, export_dir: str, out_dir: str, layout: ExportLayout
) -> None:
    """Where files of no dataset don't stop a load, log them and list them in ``<out_dir>/stray_files``."""
    if not layout.strict:
        unmatched_files = layout.claims(spark, export_dir).filter(
            col("claim").isin(UNCLAIMED, AMBIGUOUS)
        )
        for name, match_status in (
            Table(spark, f"{out_dir}/stray_files").overwrite(unmatched_files).collect()
        ):
            logger.warning(
                "%s in %s is %s and isn't loaded", name, export_dir, match_status
            )


def find_empty_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are null in every row, or an empty list if there are no rows."""
    all_null_flags = rows.agg(
        *(every(col(name).isNull()) for name in rows.columns)
    ).first()
    return list(compress(rows.columns, all_null_flags))


def build_line_reconciliation(
    parsed: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each file's line counts by parse outcome, with the row count of its dataset's combined table."""
    row_counts = {
        name: rows.agg(count("*").alias("dataset_rows"))
        for name, rows in tables.items()
    }
    return count_outcomes(parsed).join(union_labelled(row_counts, "dataset"), "dataset")


def check_line_reconciliation(
    reconciliation: DataFrame, lines_read: int | None = None
) -> None:
    """Raise ``DataCheckError`` unless each line is counted once and per-file row counts sum to each table's total.

    ``lines_read`` is the line count taken before parsing and writing.
    """
    unaccounted_lines = (
        col("num_lines") - col("blank_lines") - col("bad_lines") - col("loaded_rows")
    )
    datasets = reconciliation.groupBy("dataset", "dataset_rows").agg(
        F.sum("num_lines").alias("num_lines"),
        F.sum("loaded_rows").alias("rows_in_files"),
        F.sum(F.abs(unaccounted_lines)).alias("unexplained_lines"),
    )
    dataset_totals = datasets.collect()
    for dataset in dataset_totals:
        if dataset.unexplained_lines or dataset.rows_in_files != dataset.dataset_rows:
            raise DataCheckError(f"loading lost or added rows: {dataset.asDict()}")
    total_lines = sum(dataset.num_lines for dataset in dataset_totals)
    if lines_read not in (None, total_lines):
        raise DataCheckError(
            f"{lines_read} lines were read, but {total_lines} are accounted for"
        )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count the valid objects in each file by top-level field name and JSON type."""
    line_schema = transform(
        object_fields(col("line")), lambda field: field.dropFields("literal")
    )
    # A file has few distinct schemas, so aggregate by schema before exploding into fields.
    schema_counts = lines.groupBy(
        "dataset", "file_name", line_schema.alias("shape")
    ).count()
    fields = schema_counts.select(
        "dataset", "file_name", "count", inline(deduplicate_fields(col("shape")))
    )
    return fields.groupBy(
        "dataset",
        "file_name",
        col("name").alias("field_name"),
        col("kind").alias("json_type"),
    ).agg(F.sum("count").alias("num_lines"))


def load_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid line of ``json_lines`` with its source and failure reason for later repair."""
    quarantine = bad_lines(
        parse_lines(read_input(spark, data_dir, "json_lines")), "line_id"
    )
    return Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/quarantine"
    ).overwrite(quarantine)


def load_row_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts for each file in ``json_lines``. Fail if combining the files changes the count."""
    lines = read_input(spark, data_dir, "json_lines").filter(
        col("dataset").isin(*DATASET_SCHEMAS)
    )
    parsed = materialize(
        parse_lines(lines).select("dataset", "file_name", "outcome", *DATASET_SCHEMAS)
    )
    reconciliation = materialize(
        build_line_reconciliation(
            parsed, {name: loaded_rows(parsed, name) for name in DATASET_SCHEMAS}
        )
    )
    check_line_reconciliation(reconciliation, lines_read=lines.count())
    return reconciliation


def json_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types of each file in ``json_lines`` to detect schema drift."""
    return profile_json_fields(read_input(spark, data_dir, "json_lines"))
