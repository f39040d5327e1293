"""Checkpointed execution of corpus pipeline stages, so that a failed run resumes after its last completed stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from refinery.functions.digests import fingerprint
from refinery.llm.exchange import SHUFFLE_CLEANUP_CONF
from refinery.llm.queries import read_table
from refinery.session import default_settings
from refinery.sources.tables import Table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
) -> dict[str, Table]:
    """Run the stages in order on ``documents`` from ``data_dir``, writing each result to the table ``<out_dir>/<name>``.

    Each table records its input files, and a stage is skipped if its input is unchanged. Adding, removing or
    rewriting document files reruns all stages. Code changes are not detected; use a new ``out_dir`` to force a rerun.
    """
    tables = {name: Table(spark, f"{out_dir}/{name}") for name, _ in stages}
    if len(tables) < len(stages):
        raise ValueError("stages must have distinct names")
    docs = read_table(spark, data_dir, "documents")
    input_version = _fingerprint_files(docs)
    for name, stage in stages:
        table = tables[name]
        if table.latest().notes.get("origin") != input_version:
            output_df = stage(spark, docs, data_dir)
            with default_settings(spark, SHUFFLE_CLEANUP_CONF):
                table.overwrite(output_df, origin=input_version)
        # Each write goes to a uniquely named directory, so the directory names identify the data version.
        docs = table.read()
        input_version = table.finished().folders
    return tables


def _fingerprint_files(df: DataFrame) -> list[str]:
    """Return the number of source files that contribute rows, and a checksum of their paths, sizes and mtimes."""
    metadata = df.metadataColumn("_metadata")
    files_df = df.select(
        *(metadata[field].alias(field) for field in _FILE_METADATA_COLUMNS)
    ).distinct()
    return [str(value) for value in files_df.agg(*fingerprint(files_df)).first()]
