"""Load a JSON export with schema inference, so that new and renamed fields are preserved and reported."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import StructType

from refinery.operators.combine import union_labelled
from refinery.plans.loading import (
    build_line_reconciliation,
    check_line_reconciliation,
    report_unmatched_files,
)
from refinery.schemas import DATASET_SCHEMAS
from refinery.session import run_concurrently
from refinery.sources.export_layout import ExportLayout
from refinery.sources.json_inference import infer_schema, lower_case_fields, typed_rows
from refinery.sources.json_lines import (
    BLANK,
    LOADED,
    NOT_AN_OBJECT,
    bad_lines,
    is_blank,
    is_loaded,
    read_lines,
    clear_valid_line_text,
)
from refinery.sources.scratch import materialize
from refinery.sources.tables import Table

# Maps PySpark type names to the labels used in the report, where they differ.
_TYPE_LABELS = {"long": "bigint", "map": "struct"}


def load_inferred(
    spark: SparkSession,
    export_dir: str,
    out_dir: str,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Run ``load_inferred_dataset`` for all five datasets and save their column reports to ``<out_dir>/columns``."""
    report_unmatched_files(spark, export_dir, out_dir, layout)
    load_tasks = (
        partial(load_inferred_dataset, spark, export_dir, name, out_dir, layout)
        for name in DATASET_SCHEMAS
    )
    reports = dict(
        zip(DATASET_SCHEMAS, run_concurrently(spark, *load_tasks), strict=True)
    )
    return Table(spark, f"{out_dir}/columns").overwrite(
        union_labelled(reports, "dataset")
    )


def load_inferred_dataset(
    spark: SparkSession,
    export_dir: str,
    dataset: str,
    out_dir: str,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Load a dataset's JSON objects into ``<out_dir>/<dataset>/rows`` and return its ``describe_columns`` report.

    The schema is inferred from all lines, and field names are lowercased. Expected columns absent from the input
    are added as nulls. Non-blank lines that are not JSON objects are quarantined. The table is published only if
    its row count matches the number of objects in the source files.
    """
    read_metrics = Observation()
    lines = read_lines(
        spark, export_dir, dataset, layout.entries(spark, export_dir)[dataset]
    )
    lines = lines.observe(read_metrics, count("*").alias("lines")).withColumn(
        "fields", lower_case_fields(col("line"))
    )
    outcome = (
        when(col("fields").isNotNull(), LOADED)
        .when(is_blank(), BLANK)
        .otherwise(NOT_AN_OBJECT)
    )
    parsed = materialize(clear_valid_line_text(lines.withColumn("outcome", outcome)))

    inferred_schema = infer_schema(parsed, "fields")
    schema = StructType(
        [
            *inferred_schema,
            *(
                field
                for field in DATASET_SCHEMAS[dataset]
                if field.name not in inferred_schema.names
            ),
        ]
    )
    table = Table(spark, f"{out_dir}/{dataset}/rows")
    staged_version, _ = run_concurrently(
        spark,
        lambda: table.prepare_overwrite(
            typed_rows(parsed.filter(is_loaded()), "fields", schema)
        ),
        lambda: Table(spark, f"{out_dir}/{dataset}/quarantine").overwrite(
            bad_lines(parsed)
        ),
    )
    check_line_reconciliation(
        build_line_reconciliation(parsed, {dataset: table.read(staged_version)}),
        lines_read=read_metrics.get["lines"],
    )
    return describe_columns(
        table.read(table.publish(staged_version)),
        schema.names,
        DATASET_SCHEMAS[dataset].names,
    )


def describe_columns(
    rows: DataFrame, column_names: list[str], expected_columns: list[str]
) -> DataFrame:
    """Profile each column's type, row count, non-null count and ``status`` in a single scan.

    Columns are labelled by position from ``column_names``. The status is 'extra' for an unexpected column,
    'missing' for an expected column that is all null, and 'ok' otherwise. All-null columns have a null type.
    """
    positional_aliases = [f"_{index}" for index in range(len(column_names))]

    def profile_column(name: str, alias: str, type_name: str) -> Column:
        non_null_count = count(alias)
        status = (
            when(non_null_count > 0, "ok").otherwise("missing")
            if name in expected_columns
            else lit("extra")
        )
        return struct(
            lit(name).alias("column_name"),
            when(non_null_count > 0, _TYPE_LABELS.get(type_name, type_name)).alias(
                "data_type"
            ),
            count("*").alias("num_rows"),
            non_null_count.alias("num_values"),
            status.alias("status"),
        )

    column_stats = map(
        profile_column,
        column_names,
        positional_aliases,
        (field.dataType.typeName() for field in rows.schema),
    )
    return (
        rows.toDF(*positional_aliases)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )
