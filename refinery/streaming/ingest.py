"""Exactly-once streaming ingestion of JSON files for all five datasets."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from refinery.operators.combine import union_labelled, union_sparse
from refinery.schemas import DATASET_SCHEMAS, TEXT, record
from refinery.session import run_concurrently
from refinery.sources.export_layout import AMBIGUOUS, UNCLAIMED, ExportLayout
from refinery.sources.json_lines import (
    bad_lines,
    loaded_rows,
    parse_lines,
    read_lines_stream,
    clear_valid_line_text,
)
from refinery.streaming.sinks import (
    BatchTable,
    Trigger,
    for_each_batch,
    get_stream_table_path,
)

logger = logging.getLogger(__name__)

QUARANTINE = "quarantine"
STRAY_FILES = "stray_files"


def ingest_files(
    spark: SparkSession,
    export_dir: str,
    out_dir: str,
    trigger: Trigger = None,
    layout: ExportLayout = ExportLayout(),
) -> StreamingQuery:
    """Stream an export folder, appending valid rows to one table per dataset and bad lines to a quarantine table.

    A file that the layout neither assigns nor skips doesn't fail the stream. It is recorded in ``stray_files``
    with its line count, and logged; to load it, land it again under a name that identifies its dataset.
    """
    batch_handler = partial(ingest_batch, out_dir=out_dir, layout=layout)
    return for_each_batch(
        read_lines_stream(spark, export_dir, layout),
        batch_handler,
        get_stream_table_path(out_dir, "ingested"),
        trigger,
    )


def ingest_batch(
    lines: DataFrame, batch_id: int, out_dir: str, layout: ExportLayout
) -> None:
    """Parse a micro-batch once and route its rows to the tables. A replay skips tables that already committed it."""
    spark = lines.sparkSession
    parsed = clear_valid_line_text(parse_lines(lines, aliases=layout.aliases)).persist()
    dfs_by_table = {
        name: loaded_rows(parsed, name, "file_name") for name in DATASET_SCHEMAS
    } | {QUARANTINE: bad_lines(parsed)}
    unassigned_lines = lines.filter(col("dataset").isin(UNCLAIMED, AMBIGUOUS))
    if sample_row := unassigned_lines.first():
        logger.warning(
            "%s is %s and wasn't loaded; see the table %s",
            sample_row.file_name,
            sample_row.dataset,
            STRAY_FILES,
        )
        by_file = unassigned_lines.groupBy("file_name", col("dataset").alias("reason"))
        dfs_by_table[STRAY_FILES] = by_file.agg(count("*").alias("num_lines"))
    append_tasks = (
        partial(ingested(spark, out_dir, name).append_once, df, batch_id)
        for name, df in dfs_by_table.items()
    )
    try:
        run_concurrently(spark, *append_tasks)
    finally:
        parsed.unpersist()


def ingested(spark: SparkSession, out_dir: str, table_name: str) -> BatchTable:
    """Return the output table for a dataset, ``QUARANTINE`` or ``STRAY_FILES``."""
    return BatchTable(spark, get_stream_table_path(out_dir, f"ingested/{table_name}"))


def count_ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Count the loaded and quarantined lines per dataset and file."""

    def read_or_empty(table_name: str, *columns: str) -> DataFrame:
        table = ingested(spark, out_dir, table_name)
        if not table.exists():
            return spark.createDataFrame([], record(**dict.fromkeys(columns, TEXT)))
        return table.read().select(*columns)

    loaded_df = union_labelled(
        {name: read_or_empty(name, "file_name") for name in DATASET_SCHEMAS}, "dataset"
    )
    lines = union_sparse(
        loaded_df, read_or_empty(QUARANTINE, "dataset", "file_name", "reason")
    )
    return lines.groupBy("dataset", "file_name").agg(
        count_if(col("reason").isNull()).alias("loaded_rows"),
        count("reason").alias("bad_lines"),
    )
