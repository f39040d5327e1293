"""Apply deliveries to the SCD2 history table in date order, and query the results."""

import logging
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from refinery.errors import TableNotFoundError
from refinery.functions.logic import total
from refinery.operators.history import OPEN_END, as_of, check_periods
from refinery.operators.joins import selective_semi_join
from refinery.plans.history import (
    FIRST_RUN_DATE,
    delivered_rows,
    open_history,
    prepare_versions,
)
from refinery.plans.integration import PAIR_KEY
from refinery.plans.refresh import get_reviewed_pairs
from refinery.sources.history_table import (
    HistoryTable,
    WriteScope,
    get_in_scope_folders,
)
from refinery.sources.inputs import Deliveries
from refinery.sources.scratch import resolve_output_folder
from refinery.sources.tables import Version

logger = logging.getLogger(__name__)


def count_cumulative_records(
    counts_by_date: Mapping[date, int], run_dates: Iterable[date]
) -> dict[date, int]:
    """Return the cumulative number of records delivered on or before each run date, in date order."""
    return {
        day: sum(
            count for batch_date, count in counts_by_date.items() if batch_date <= day
        )
        for day in sorted(run_dates)
    }


class DeliveryLoader:
    """Applies delivery runs to the history in order; ``rows`` holds their unified rows, tagged with ``run_date``.

    ``runs`` maps each run date to the cumulative number of delivered records applied by that date. The table
    checkpoints both values, so a new loader can resume an interrupted load and detect late-arriving records.
    ``waiting_rows`` counts the records that none of the runs will apply. ``scope`` covers the user-business
    pairs of all runs, so the rest of the history is written once instead of being rewritten by every run.
    """

    def __init__(
        self,
        history: HistoryTable,
        runs: Mapping[date, int],
        rows: DataFrame | None,
        waiting_rows: int,
        scope: WriteScope | None = None,
    ):
        self.history = history
        self.runs = dict(runs)
        self.rows = rows
        self.waiting_rows = waiting_rows
        self.scope = scope

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        run_date: date | None = None,
        late_date: date | None = None,
    ) -> "DeliveryLoader":
        """Create a loader for the deliveries in ``data_dir`` and the history in ``out_dir``. See ``of`` for details."""
        return cls.of(
            open_history(spark, out_dir),
            Deliveries.read(spark, data_dir),
            data_dir,
            run_date,
            late_date,
        )

    @classmethod
    def of(
        cls,
        history: HistoryTable,
        deliveries: Deliveries,
        data_dir: str | None = None,
        run_date: date | None = None,
        late_date: date | None = None,
    ) -> "DeliveryLoader":
        """Create a loader with one run per delivery date after the history's latest run, skipping withdrawn dates.

        If the history does not exist and ``run_date`` is given, it is initialised from ``data_dir`` as of that
        date. Late-arriving rows, dated on or before the latest run, are applied with the next delivery. If there
        is none, they are applied in a separate run on ``late_date`` if given, or otherwise reported as waiting.
        """
        last_run_date = max(history.run_dates(), default=run_date)
        if last_run_date is None:
            raise TableNotFoundError(
                f"{history.location} holds no history to apply deliveries to"
            )
        if late_date and late_date < last_run_date:
            raise ValueError(
                f"cannot apply rows as of {late_date}: {history.location} is already at {last_run_date}"
            )
        deliveries = deliveries.without(history.withdrawn_dates())
        counts_by_date = deliveries.rows_per_date()
        unapplied_count = sum(counts_by_date.values()) - history.fact(
            "delivered_rows", 0
        )
        run_dates = sorted(day for day in counts_by_date if day > last_run_date) or (
            [late_date] if late_date and unapplied_count > 0 else []
        )
        runs = count_cumulative_records(counts_by_date, run_dates)
        waiting_rows = 0 if runs else max(unapplied_count, 0)
        if waiting_rows:
            logger.warning(
                "%d delivered rows dated up to %s wait for a later delivery",
                waiting_rows,
                last_run_date,
            )
        if history.exists() and not runs:
            return cls(history, runs, None, waiting_rows)
        scope = WriteScope(get_reviewed_pairs(deliveries))
        rows = delivered_rows(
            history,
            deliveries.not_before(min(runs, default=last_run_date)),
            data_dir,
            last_run_date,
            scope,
        )
        return cls(history, runs, rows, waiting_rows, scope)

    def pending(self) -> list[date]:
        """Return the dates of the runs not yet applied to the table, in ascending order."""
        checkpoint = (
            self.history.run_dates()[-1],
            self.history.fact("delivered_rows", 0),
        )
        return [
            day
            for day, cumulative_count in self.runs.items()
            if (day, cumulative_count) > checkpoint
        ]

    def prepare(self, day: date) -> Version:
        """Stage the next pending run without publishing it, and check the validity periods of the affected pairs."""
        if [day] != self.pending()[:1]:
            raise ValueError(
                f"{day} is not the next of the pending deliveries {self.pending()}"
            )
        rows = self.rows.filter(col("run_date") == day)
        staged_version = prepare_versions(
            self.history, rows, day, scope=self.scope, delivered_rows=self.runs[day]
        )
        in_scope_rows = self.history.scan(
            staged_version, get_in_scope_folders(staged_version, self.scope)
        )
        check_periods(selective_semi_join(in_scope_rows, rows, PAIR_KEY), PAIR_KEY)
        return staged_version

    def apply(self, day: date) -> bool:
        """Apply a delivery atomically. Return False if it was already applied."""
        if day in self.history.run_dates() and day not in self.pending():
            logger.info("skipping the delivery of %s, which is already applied", day)
            return False
        self.history.publish(self.prepare(day))
        logger.info("applied the delivery of %s", day)
        return True

    def catch_up(self) -> DataFrame:
        """Apply all pending deliveries and return the full history table."""
        for day in self.pending():
            self.apply(day)
        return self.history.read()


def summarise_runs(history: DataFrame) -> DataFrame:
    """Count the versions and rows opened and closed on each date the history changed."""
    versions = history.groupBy(*PAIR_KEY, "start_date", "end_date").count()
    events = versions.unpivot("count", ["start_date", "end_date"], "edge", "run_date")
    is_start = col("edge") == "start_date"
    return (
        events.filter(col("run_date") < OPEN_END)
        .groupBy("run_date")
        .agg(
            count_if(is_start).alias("versions_opened"),
            count_if(~is_start).alias("versions_closed"),
            total(when(is_start, col("count"))).alias("rows_opened"),
            total(when(~is_start, col("count"))).alias("rows_closed"),
        )
    )


def history_scd2_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Apply deliveries to the history table in date order, resuming after the last completed run."""
    return DeliveryLoader.open(
        spark, data_dir, resolve_output_folder(spark, out_dir), run_date
    ).catch_up()


def history_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    day: date = date(2024, 1, 15),
) -> DataFrame:
    """Apply any pending deliveries and return a point-in-time snapshot of the unified table as of ``day``."""
    return as_of(history_scd2_deliveries(spark, data_dir, out_dir, run_date), day)


def history_run_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Apply any pending deliveries and count the versions and rows each run opened and closed, to spot anomalies."""
    return summarise_runs(history_scd2_deliveries(spark, data_dir, out_dir, run_date))
