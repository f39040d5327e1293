"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder under ``data/``. It becomes part of the table only when the latest
manifest file under ``versions/`` lists it, so a job that fails mid-write leaves the table unchanged.
The listed folders hold exactly the table's rows and work with any Parquet reader. Nothing is ever
deleted. A table supports one writer at a time; a conflicting commit raises ``ConcurrentWriteError``.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from refinery.errors import ConcurrentWriteError, TableNotFoundError
from refinery.operators.joins import join_on
from refinery.session import run_concurrently
from refinery.sources.files import Folder
from refinery.sources.scratch import materialize


@dataclass(frozen=True)
class Version:
    """The manifest of one table version. ``notes`` holds metadata that is committed atomically with the rows."""

    number: int
    folders: list[str]
    schema: dict[str, Any]
    notes: dict[str, Any]

    def followed_by(
        self, folders: list[str], schema: StructType, notes: Mapping[str, Any]
    ) -> "Version":
        """Build the next version."""
        return Version(self.number + 1, folders, schema.jsonValue(), dict(notes))


_EMPTY_VERSION = Version(number=0, folders=[], schema={}, notes={})


class Table:
    """A versioned table at one location. ``compression`` is the Parquet codec, and defaults to the session's."""

    def __init__(
        self, spark: SparkSession, location: str, compression: str | None = None
    ):
        self.spark = spark
        self.location = str(location)
        self.compression = compression
        self._versions = Folder(spark, f"{location}/versions")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.has(_version_file_name(1))

    def latest(self) -> Version:
        """Return the latest committed version, or the empty version 0 if there is none."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        latest_number, step = 0, 1
        while step:
            if self._versions.has(_version_file_name(latest_number + step)):
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        return (
            Version(
                **json.loads(
                    self._versions.read_text(_version_file_name(latest_number))
                )
            )
            if latest_number
            else _EMPTY_VERSION
        )

    def finished(self) -> Version:
        """Return the latest committed version, or raise ``TableNotFoundError`` if there is none."""
        version = self.latest()
        if not version.number:
            raise TableNotFoundError(f"{self.location} holds no finished table")
        return version

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the latest version, or a given one, which may be staged. Later writes don't affect the result."""
        version = version or self.finished()
        return self.scan(version, version.folders)

    def paths(self) -> list[str]:
        """Return the paths of the latest version's Parquet folders, for readers outside Spark."""
        return [f"{self.location}/{folder}" for folder in self.finished().folders]

    def overwrite(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table and read the new rows back."""
        return self.read(self.publish(self.prepare_overwrite(rows, **notes)))

    def prepare_overwrite(self, rows: DataFrame, **notes: Any) -> Version:
        """Stage an overwrite without committing it, so that it can be validated before ``publish``."""
        base_version = self.latest()
        return base_version.followed_by(self.write_files(rows), rows.schema, notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows, which must match the table's columns and types."""
        self.publish(self.prepare_append(rows, **notes))

    def prepare_append(self, rows: DataFrame, **notes: Any) -> Version:
        """Stage an append without committing it."""
        base_version = self.latest()
        self.require_same_columns(base_version, rows.schema)
        return base_version.followed_by(
            base_version.folders + self.write_files(rows), rows.schema, notes
        )

    def require_same_columns(self, base_version: Version, schema: StructType) -> None:
        """Raise ``ValueError`` if ``schema`` doesn't match the columns and types of an existing version."""
        if (
            base_version.number
            and StructType.fromJson(base_version.schema).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(
                f"{schema.simpleString()} doesn't match the columns of {self.location}"
            )

    def scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a version."""
        schema = StructType.fromJson(version.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{folder}" for folder in folders)
        )

    def write_files(self, rows: DataFrame, folder_name: str = "rows") -> list[str]:
        """Write rows to a new folder called ``folder_name``; they aren't visible to readers until committed."""
        folder = f"{_new_data_folder()}/{folder_name}"
        rows.write.parquet(f"{self.location}/{folder}", compression=self.compression)
        return [folder]

    def write_partitions(self, rows: DataFrame, partition_column: str) -> list[str]:
        """Like ``write_files``, but partitioned into ``<partition_column>=<value>`` folders, at a sort per task."""
        folder = _new_data_folder()
        rows.write.parquet(
            f"{self.location}/{folder}",
            partitionBy=partition_column,
            compression=self.compression,
        )
        names = Folder(self.spark, f"{self.location}/{folder}").names()
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{partition_column}=")
        ]

    def publish(self, version: Version) -> Version:
        """Atomically commit a staged version as the latest."""
        try:
            self._versions.write_new(
                _version_file_name(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} already has a version {version.number}"
            ) from error
        return version


class BucketedTable(Table):
    """A table hash-partitioned by ``keys``, so that a few keys can be read or replaced without a full scan.

    The number of buckets is fixed when the table is first written or overwritten. It is set by ``buckets``,
    and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        super().__init__(spark, location)
        self.keys = list(keys)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def prepare_overwrite(self, rows: DataFrame, **notes: Any) -> Version:
        """Stage an overwrite, partitioning the rows by bucket."""
        notes["buckets"] = self.buckets
        return self.latest().followed_by(
            self._write_buckets(rows, self.buckets), rows.schema, notes
        )

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``rows`` hash to, pruning all others."""
        version = self.finished()
        return self.scan(version, self._folders_of(rows, version))

    def upsert(
        self, rows: DataFrame, agg_exprs: Sequence[Column] = (), **notes: Any
    ) -> None:
        """Replace all existing rows for the keys in ``rows`` by rewriting their buckets. Key matching is null-safe.

        If given, ``agg_exprs`` must have one aggregate per non-key column, with that column's name and type.
        Each key's existing and new rows are then aggregated into a single row.
        """

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.keys).agg(*agg_exprs).select(*df.columns)

        base_version = self.latest()
        if not base_version.number:
            self.overwrite(aggregate_by_key(rows) if agg_exprs else rows, **notes)
            return
        self.require_same_columns(base_version, rows.schema)
        rows = materialize(rows)
        affected_folders = self._folders_of(rows, base_version)
        existing_df = self.scan(base_version, affected_folders)
        incoming_keys = rows.select(*self.keys)
        unmatched_df = join_on(
            existing_df, incoming_keys, self.keys, "left_anti", match_nulls=True
        )
        if agg_exprs:
            rows = aggregate_by_key(
                join_on(
                    existing_df, incoming_keys, self.keys, "left_semi", match_nulls=True
                ).unionByName(rows)
            )
        new_folders = self._write_buckets(
            unmatched_df.unionByName(rows), base_version.notes["buckets"]
        )
        self.publish(
            base_version.followed_by(
                sorted({*base_version.folders} - {*affected_folders}) + new_folders,
                rows.schema,
                base_version.notes | notes,
            )
        )

    def add_once(self, rows: DataFrame, batch_id: int) -> None:
        """Idempotently add a batch's values, one row per key, to the stored totals, skipping committed batches."""
        # A stream commits its state only if the batch is computed, so materialize replayed batches too.
        base_version, rows = self.latest(), materialize(rows)
        if not base_version.number:
            self.overwrite(rows, batch_id=batch_id)
        elif batch_id > base_version.notes["batch_id"]:
            self.require_same_columns(base_version, rows.schema)
            affected_folders = self._folders_of(rows, base_version)
            sum_exprs = (
                F.sum(name).cast(dtype).alias(name)
                for name, dtype in rows.dtypes
                if name not in self.keys
            )
            totals_df = (
                self.scan(base_version, affected_folders)
                .unionByName(rows)
                .groupBy(*self.keys)
                .agg(*sum_exprs)
            )
            folders = sorted(
                {*base_version.folders} - {*affected_folders}
            ) + self._write_buckets(totals_df, base_version.notes["buckets"])
            self.publish(
                base_version.followed_by(
                    folders, rows.schema, base_version.notes | {"batch_id": batch_id}
                )
            )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(buckets)).alias("_bucket")

    def _folders_of(self, rows: DataFrame, version: Version) -> list[str]:
        bucket_ids = {
            str(bucket)
            for (bucket,) in rows.select(self._bucket(version.notes["buckets"]))
            .distinct()
            .collect()
        }
        return [
            folder
            for folder in version.folders
            if parse_partition_value(folder) in bucket_ids
        ]

    def _write_buckets(self, rows: DataFrame, buckets: int) -> list[str]:
        return self.write_partitions(
            rows.select("*", self._bucket(buckets)).hint("rebalance", "_bucket"),
            "_bucket",
        )


def parse_partition_value(folder: str) -> str:
    """Extract the partition value from the name of a folder written by ``write_partitions``."""
    return folder.rpartition("=")[2]


def save_tables(
    spark: SparkSession, out_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Concurrently overwrite one table per name under ``out_dir``, and read them back."""
    write_tasks = (
        partial(Table(spark, f"{out_dir}/{name}").overwrite, df)
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))


def save_missing_tables(
    spark: SparkSession, out_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Like ``save_tables``, but read already committed tables instead of overwriting them."""
    missing = {
        name: df
        for name, df in tables.items()
        if not Table(spark, f"{out_dir}/{name}").exists()
    }
    saved = save_tables(spark, out_dir, missing)
    return {
        name: saved[name] if name in saved else Table(spark, f"{out_dir}/{name}").read()
        for name in tables
    }


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _new_data_folder() -> str:
    return f"data/{uuid.uuid4().hex}"
