"""Roll back a bad delivery from the history table while preserving later deliveries."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from refinery.operators.history import check_periods, replay_runs
from refinery.plans.deliveries import DeliveryLoader, count_cumulative_records
from refinery.plans.history import FIRST_RUN_DATE, delivered_rows
from refinery.plans.integration import PAIR_KEY
from refinery.sources.history_table import HistoryTable, WriteScope
from refinery.sources.inputs import Deliveries
from refinery.sources.scratch import resolve_output_folder

logger = logging.getLogger(__name__)


def roll_back_delivery(
    history: HistoryTable,
    deliveries: Deliveries,
    day: date,
    data_dir: str | None = None,
    scope: WriteScope | None = None,
) -> DataFrame:
    """Rebuild the history without the delivery dated ``day`` and return it as read back from storage.

    Rolls back to the previous day and replays later deliveries in a single write. The withdrawal is committed
    with the data, so later loads skip the delivery. This is a no-op if ``day`` has no delivery or was already
    withdrawn. Only deliveries can be replayed: raises ``ValueError`` if another type of run, such as a full
    export or a manual correction, was applied on or after ``day``.

    Given the ``scope`` of a loader for the same deliveries, out-of-scope pairs aren't rolled back or rewritten.
    Validity periods are always checked on the full table.
    """
    history.finished()
    deliveries = deliveries.without(history.withdrawn_dates())
    runs = history.runs()
    row_counts = deliveries.rows_per_date()
    if day <= min(runs) or day not in row_counts:
        logger.info("there is no delivery of %s to withdraw", day)
        return history.read()
    if blocking_runs := [
        str(run)
        for run, metadata in runs.items()
        if run >= day and metadata.keys() != {"delivered_rows"}
    ]:
        raise ValueError(
            f"cannot withdraw the delivery of {day}: the runs of {', '.join(blocking_runs)} can't be replayed"
        )

    del row_counts[day]
    replay_counts = count_cumulative_records(
        row_counts, (run for run in {*runs, *row_counts} if day < run <= max(runs))
    )

    def replay(current: DataFrame) -> DataFrame:
        if not replay_counts:
            return current
        updates = delivered_rows(
            history,
            deliveries.without([day]).not_before(min(replay_counts)),
            data_dir,
            min(runs),
        )
        return replay_runs(
            current,
            updates.filter(col("run_date") <= max(replay_counts)),
            PAIR_KEY,
            "latest_review_date",
        )

    later_runs = {
        run: {"delivered_rows": count} for run, count in replay_counts.items()
    }
    staged_version = history.prepare_withdrawal(day, replay, later_runs, scope)
    check_periods(history.read(staged_version), PAIR_KEY)
    history.publish(staged_version)
    logger.info(
        "withdrew the delivery of %s and replayed %d later ones",
        day,
        len(replay_counts),
    )
    return history.read()


def history_withdraw_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    day: date = date(2024, 1, 15),
) -> DataFrame:
    """Apply pending deliveries to the history table, then roll back only the one dated ``day``."""
    loader = DeliveryLoader.open(
        spark, data_dir, resolve_output_folder(spark, out_dir), run_date
    )
    loader.catch_up()
    return roll_back_delivery(
        loader.history, Deliveries.read(spark, data_dir), day, data_dir, loader.scope
    )
