"""Create and restore dated, self-contained table backups."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from refinery.errors import DataCheckError, TableNotFoundError
from refinery.functions.digests import fingerprint
from refinery.sources.tables import Table


def create_backup(
    df: DataFrame, metadata: Mapping[str, Any], backup_dir: str, backup_date: date
) -> bool:
    """Copy a table's data and metadata to ``<backup_dir>/<backup_date>``, fingerprinting the data during the write.

    Committed backups are immutable: returns ``False`` if one already exists for the date. An incomplete
    backup is rewritten from scratch.
    """
    backup = _get_backup_table(df.sparkSession, backup_dir, backup_date)
    base = backup.latest()
    if base.number:
        return False
    observation = Observation()
    folders = backup.write_files(df.observe(observation, *fingerprint(df)))
    backup.publish(
        base.followed_by(
            folders, df.schema, {"fingerprint": observation.get, "notes": metadata}
        )
    )
    return True


def restore(target: Table, backup_dir: str, backup_date: date) -> DataFrame:
    """Restore the backup for ``backup_date`` as the latest version of ``target``, using only the backup's data.

    The version is committed only if its rows and data types match the backup's fingerprint.
    """
    backup = _get_backup_table(target.spark, backup_dir, backup_date)
    backup_version = backup.latest()
    if not backup_version.number:
        raise TableNotFoundError(
            f"{backup_dir} holds no finished backup of {backup_date}"
        )
    staged_version = target.prepare_overwrite(
        backup.read(backup_version), **backup_version.notes["notes"]
    )
    restored_df = target.read(staged_version)
    if (
        restored_df.agg(*fingerprint(restored_df)).first().asDict()
        != backup_version.notes["fingerprint"]
    ):
        raise DataCheckError(
            f"the backup of {backup_date} in {backup_dir} no longer holds the rows that were backed up"
        )
    target.publish(staged_version)
    return restored_df


def _get_backup_table(spark: SparkSession, backup_dir: str, backup_date: date) -> Table:
    return Table(spark, f"{backup_dir}/{backup_date.isoformat()}")
