"""An SCD2 history table in plain Parquet: one or two folders of current rows, plus one of closed rows per merge.

A merge rewrites the current rows but shuffles only those it may close. It never reads or rewrites closed rows
or the out-of-scope partition of its ``WriteScope``. Reads are plain scans that support predicate pushdown.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from refinery.errors import TableNotFoundError
from refinery.operators.history import apply_changes, as_recorded_on, open_versions
from refinery.operators.joins import flag_candidate_keys, selective_semi_join
from refinery.session import default_settings
from refinery.sources.scratch import materialize
from refinery.sources.tables import Table, Version, parse_partition_value

_CURRENT, _CLOSED = "current", "closed"

# Allowing more concurrent writers than ``_state`` values lets a task write all partitions without sorting first.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class WriteScope:
    """A series of writes to one history table that may only modify the given ``keys``.

    The first write moves out-of-scope current rows to a separate partition, which later writes neither read nor
    rewrite. Writes outside the series treat it as an ordinary partition of current rows.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys
        self.aside_state = f"{_CURRENT}-{uuid.uuid4().hex}"


class HistoryTable(Table):
    """An SCD2 history table keyed by ``keys``.

    The date of the initial load and of each merge is committed with the data, along with any run
    metadata, so the table itself tracks which deliveries have been applied.
    """

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        # Current rows are rewritten frequently, and Spark's default codec compresses their ids poorly.
        super().__init__(
            spark,
            location,
            spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd",
        )
        self.keys = list(keys)

    def start(
        self,
        rows: DataFrame,
        run_date: date,
        *,
        scope: WriteScope | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite the table with an initial version of each row and return it as read back from storage."""
        base = self.latest()
        rows = open_versions(rows, run_date)
        if scope:
            # An empty partitioned write produces no files, but other readers need one to infer the schema.
            folders = self._write_states(rows, scope) or self.write_files(
                rows.limit(0), f"_state={_CURRENT}"
            )
        else:
            # All rows are current, so write the partition directly and avoid the sort of a partitioned write.
            folders = self.write_files(rows, f"_state={_CURRENT}")
        return self.read(
            self.publish(
                base.followed_by(
                    folders, rows.schema, {"runs": {str(run_date): metadata}}
                )
            )
        )

    def prepare_overwrite(self, rows: DataFrame, **notes: Any) -> Version:
        """Stage an overwrite with rows that already have validity columns."""
        return self._prepare(self.latest(), [], rows, notes)

    def current(
        self, *, among: DataFrame | None = None, scope: WriteScope | None = None
    ) -> DataFrame:
        """Return current rows, skipping any out-of-scope partition and optionally filtering to keys in ``among``."""
        version = self.finished()
        rows = self.scan(version, _get_folders_by_state(version, _CURRENT, scope))
        return rows if among is None else selective_semi_join(rows, among, self.keys)

    def run_dates(self) -> list[date]:
        """Return the dates of the initial load and all later merges in ascending order."""
        return list(self.runs())

    def runs(self) -> dict[date, dict[str, Any]]:
        """Return each run's metadata, keyed by run date."""
        return {
            date.fromisoformat(day): metadata
            for day, metadata in _get_run_metadata(self.latest()).items()
        }

    def withdrawn_dates(self) -> list[date]:
        """Return the dates of deliveries that were rolled back and must not be reapplied."""
        return [
            date.fromisoformat(day) for day in self.latest().notes.get("withdrawn", [])
        ]

    def fact(self, name: str, default: Any = None) -> Any:
        """Return the metadata value for ``name`` from the latest run that recorded it, or ``default``."""
        return next(
            (
                metadata[name]
                for metadata in reversed(_get_run_metadata(self.latest()).values())
                if name in metadata
            ),
            default,
        )

    def state_on(self, as_of_date: date) -> tuple[DataFrame, dict[str, Any]]:
        """Reconstruct the rows and metadata as of the last run on or before ``as_of_date``, using validity dates."""
        version = self.finished()
        runs = {
            run_date: metadata
            for run_date, metadata in _get_run_metadata(version).items()
            if run_date <= str(as_of_date)
        }
        if not runs:
            raise TableNotFoundError(f"{self.location} was started after {as_of_date}")
        return as_recorded_on(self.read(version), as_of_date), version.notes | {
            "runs": runs
        }

    def prepare_merge(
        self,
        changes: DataFrame,
        run_date: date,
        *,
        reopen: bool = True,
        scope: WriteScope | None = None,
        **metadata: Any,
    ) -> Version:
        """Stage the result of ``apply_changes`` for ``publish`` to commit atomically."""
        base = self.finished()
        runs = _get_run_metadata(base)
        if max(runs) > str(run_date):
            raise ValueError(
                f"cannot merge as of {run_date}: {self.location} is already at {max(runs)}"
            )
        schema = open_versions(changes.drop("change_type"), run_date).schema
        self.require_same_columns(base, schema)
        notes = base.notes | {
            "runs": runs | {str(run_date): runs.get(str(run_date), {}) | metadata}
        }
        changes = materialize(changes)
        if changes.isEmpty():
            return base.followed_by(base.folders, schema, notes)
        current = self.scan(base, _get_folders_by_state(base, _CURRENT, scope))
        out_of_scope = get_out_of_scope_folders(base, scope)
        merged = apply_changes(current, changes, self.keys, run_date, reopen=reopen)
        return self._prepare(
            base,
            _get_folders_by_state(base, _CLOSED) + out_of_scope,
            merged,
            notes,
            None if out_of_scope else scope,
        )

    def merge(
        self,
        changes: DataFrame,
        run_date: date,
        *,
        reopen: bool = True,
        **metadata: Any,
    ) -> DataFrame:
        """Stage and commit a merge, and return the table as read back from storage."""
        return self.read(
            self.publish(
                self.prepare_merge(changes, run_date, reopen=reopen, **metadata)
            )
        )

    def prepare_withdrawal(
        self,
        batch_date: date,
        replay: Callable[[DataFrame], DataFrame],
        later_runs: Mapping[date, dict[str, Any]],
        scope: WriteScope | None = None,
    ) -> Version:
        """Stage a version that rolls back all runs from ``batch_date`` onward and replaces them with ``later_runs``.

        ``replay`` applies ``later_runs`` to the rows that were current the day before ``batch_date``. Folders of rows
        closed before that date are reused, as are out-of-scope folders whose rows all started before it.
        Parquet statistics identify these folders, so their rows aren't read.
        """
        base = self.finished()
        is_affected = col("end_date") >= batch_date
        is_rolled_back = col("start_date") >= batch_date
        reused_folders = [
            folder
            for folder in _get_folders_by_state(base, _CLOSED)
            if self.scan(base, [folder]).filter(is_affected).isEmpty()
        ]
        reused_folders += [
            folder
            for folder in get_out_of_scope_folders(base, scope)
            if self.scan(base, [folder]).filter(is_rolled_back).isEmpty()
        ]
        rows_to_rewrite = self.scan(
            base, [folder for folder in base.folders if folder not in reused_folders]
        )
        replayed = replay(
            as_recorded_on(
                rows_to_rewrite.filter(is_affected), batch_date - timedelta(days=1)
            )
        )
        runs = {
            run_date: metadata
            for run_date, metadata in _get_run_metadata(base).items()
            if run_date < str(batch_date)
        }
        runs |= {str(run_date): later_runs[run_date] for run_date in sorted(later_runs)}
        notes = {
            "runs": runs,
            "withdrawn": [*base.notes.get("withdrawn", []), str(batch_date)],
        }
        return self._prepare(
            base,
            reused_folders,
            replayed.unionByName(rows_to_rewrite.filter(~is_affected)),
            notes,
        )

    def _prepare(
        self,
        base: Version,
        reused_folders: list[str],
        rows: DataFrame,
        notes: Mapping[str, Any],
        scope: WriteScope | None = None,
    ) -> Version:
        return base.followed_by(
            reused_folders + self._write_states(rows, scope), rows.schema, notes
        )

    def _write_states(self, rows: DataFrame, scope: WriteScope | None) -> list[str]:
        """Write closed, current and out-of-scope current rows to separate partitions in one pass."""
        current_state = lit(_CURRENT)
        if scope:
            rows = flag_candidate_keys(rows, scope.keys, self.keys, "_in_scope")
            current_state = when(col("_in_scope"), _CURRENT).otherwise(
                scope.aside_state
            )
        state = when(col("flag"), current_state).otherwise(_CLOSED)
        with default_settings(self.spark, _UNSORTED_WRITE_CONF):
            return self.write_partitions(
                rows.withColumn("_state", state).drop("_in_scope"), "_state"
            )


def get_out_of_scope_folders(version: Version, scope: WriteScope | None) -> list[str]:
    """Return the folders of current rows that were split off for ``scope`` and contain none of its keys."""
    return [
        folder
        for folder in version.folders
        if scope and parse_partition_value(folder) == scope.aside_state
    ]


def get_in_scope_folders(version: Version, scope: WriteScope | None) -> list[str]:
    """Return the folders that may contain keys in ``scope``, or all folders if it is ``None``."""
    out_of_scope = get_out_of_scope_folders(version, scope)
    return [folder for folder in version.folders if folder not in out_of_scope]


def _get_folders_by_state(
    version: Version, state: str, scope: WriteScope | None = None
) -> list[str]:
    return [
        folder
        for folder in get_in_scope_folders(version, scope)
        if parse_partition_value(folder).startswith(state)
    ]


def _get_run_metadata(version: Version) -> dict[str, dict[str, Any]]:
    """Return each run's metadata, keyed by ISO date in ascending order."""
    return version.notes.get("runs", {})
