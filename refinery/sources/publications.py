"""Self-contained snapshots of a versioned table, for external tools that don't use this library.

A reader opens the last file, by name, in ``<location>/versions``. It is a JSON manifest whose ``folders`` are
relative to the location. The ``*.parquet`` files in them hold exactly the table's rows. The manifest is committed
only after those files are written and verified, and earlier snapshots stay readable.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from refinery.errors import DataCheckError
from refinery.functions.digests import fingerprint
from refinery.session import default_settings, run_concurrently
from refinery.sources.tables import Table

# Spark defaults to deprecated INT96 timestamps, which other tools read without a time zone and in a limited range.
_PORTABLE_PARQUET_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def publish_snapshot(table: Table, location: str, publish_date: date) -> DataFrame:
    """Publish the table as the latest snapshot at ``location``, and return its rows read directly from the files.

    A table's folders are immutable, so those already copied for the previous snapshot are reused.
    Publishing the same rows for the same date again is a no-op.
    """
    spark = table.spark
    source_version = table.finished()
    target_table = Table(table.spark, location, table.compression)
    target_version = target_table.latest()

    def get_or_create_copy(folder: str) -> str:
        return target_version.notes.get("copies", {}).get(
            folder
        ) or _write_verified_copy(table.scan(source_version, [folder]), target_table)

    with default_settings(spark, _PORTABLE_PARQUET_CONF):
        target_folders = run_concurrently(
            spark,
            *(partial(get_or_create_copy, folder) for folder in source_version.folders),
        )
    notes = {
        "publish_date": str(publish_date),
        "copies": dict(zip(source_version.folders, target_folders, strict=True)),
    }
    if notes != target_version.notes:
        target_table.publish(
            target_version.followed_by(
                target_folders, table.read(source_version).schema, notes
            )
        )
    return read_published_folders(spark, location, source_version.folders)


def read_published_folders(
    spark: SparkSession, location: str, source_folders: Sequence[str]
) -> DataFrame:
    """Read the latest snapshot's copies of ``source_folders`` directly from their Parquet files."""
    target_table = Table(spark, location)
    version = target_table.finished()
    paths = [
        f"{location}/{version.notes['copies'][folder]}" for folder in source_folders
    ]
    return spark.read.parquet(*paths) if paths else target_table.scan(version, [])


def _write_verified_copy(df: DataFrame, target_table: Table) -> str:
    """Write ``df`` to a new folder, and verify that reading it without a schema yields the same rows and types."""
    source_metrics = Observation()
    (folder,) = target_table.write_files(df.observe(source_metrics, *fingerprint(df)))
    copied_df = target_table.spark.read.parquet(f"{target_table.location}/{folder}")
    if copied_df.agg(*fingerprint(copied_df)).first().asDict() != source_metrics.get:
        raise DataCheckError(
            f"the files in {target_table.location}/{folder} don't hold the rows that were to be published"
        )
    return folder
