"""Initial load, merge and backup jobs for the unified table's SCD Type 2 history.

All rows for a user-business pair, usually one per category, are versioned together. Only the initial
load overwrites an existing history. The other jobs update it, or initialise it if it does not exist.
"""

import uuid
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from refinery.errors import TableNotFoundError
from refinery.functions.logic import total
from refinery.operators.combine import union_all
from refinery.operators.joins import selective_semi_join
from refinery.plans.baseline import Baseline
from refinery.plans.integration import PAIR_KEY
from refinery.plans.refresh import Increment, Timeline, find_later_reviews
from refinery.session import run_concurrently
from refinery.sources.backups import create_backup, restore
from refinery.sources.history_table import HistoryTable, WriteScope
from refinery.sources.inputs import Deliveries, RawData
from refinery.sources.scratch import materialize, resolve_output_folder
from refinery.sources.tables import Version

# Default run dates for loading the initial export and for merging its deliveries.
FIRST_RUN_DATE = date(2024, 1, 1)
MERGE_DATE = date(2024, 2, 1)


def open_history(spark: SparkSession, out_dir: str) -> HistoryTable:
    """Return a handle to the history table in ``out_dir``. The table need not exist yet."""
    return HistoryTable(spark, f"{out_dir}/history", PAIR_KEY)


def get_baseline_path(history: HistoryTable, baseline_id: str | None = None) -> str:
    """Return a baseline's path, defaulting to the baseline of the most recently ingested full export."""
    return f"{history.location}/baselines/{baseline_id or history.fact('baseline')}"


def save_baseline(history: HistoryTable, raw: RawData) -> tuple[Baseline, str]:
    """Save an export's baseline under a new ID. It becomes active once a history run records that ID."""
    baseline_id = uuid.uuid4().hex
    return Baseline.of(raw).save(get_baseline_path(history, baseline_id)), baseline_id


def open_baseline(history: HistoryTable, data_dir: str | None) -> Baseline:
    """Load the baseline, rebuilding it from the raw tables in ``data_dir`` if missing (e.g. after a restore)."""
    baseline_path = get_baseline_path(history)
    if baseline := Baseline.find(history.spark, baseline_path):
        return baseline
    if data_dir is None:
        raise TableNotFoundError(
            f"{history.location} has no baseline; merge a full export into it first"
        )
    return Baseline.of(RawData.read(history.spark, data_dir)).save(baseline_path)


def start_history(
    history: HistoryTable, raw: RawData, run_date: date, **facts: Any
) -> DataFrame:
    """Overwrite the history with an export's unified table and return the saved rows."""
    baseline, baseline_id = save_baseline(history, raw)
    return history.start(baseline.unify(), run_date, baseline=baseline_id, **facts)


def init_history_from_timeline(
    history: HistoryTable, timeline: Timeline, run_date: date
) -> DataFrame:
    """Initialise the history from a timeline's first export, reusing its review, tip and check-in aggregates."""
    initial_parts = timeline.before()
    baseline_id = uuid.uuid4().hex
    baseline = replace(Baseline.of(timeline.raw), counts=initial_parts.counts).save(
        get_baseline_path(history, baseline_id)
    )
    return history.start(
        baseline.unify(initial_parts.pairs), run_date, baseline=baseline_id
    )


def delivered_rows(
    history: HistoryTable,
    deliveries: Deliveries,
    data_dir: str | None,
    run_date: date,
    scope: WriteScope | None = None,
) -> DataFrame:
    """Compute the merge source. A missing history is initialised concurrently from the raw tables in ``data_dir``."""
    if history.exists():
        return materialize(
            Increment.of(open_baseline(history, data_dir), deliveries).rows()
        )
    baseline, baseline_id = save_baseline(
        history, RawData.read(history.spark, data_dir)
    )
    _, source = run_concurrently(
        history.spark,
        lambda: history.start(
            baseline.unify(), run_date, scope=scope, baseline=baseline_id
        ),
        lambda: materialize(Increment.of(baseline, deliveries).rows()),
    )
    return source


def flag_changes(history: HistoryTable, source: DataFrame, run_date: date) -> DataFrame:
    """Expire the rows of pairs with a later review in ``source``, and insert rows for new pairs only.

    A changed pair is left without a current row, so change detection also considers expired rows.
    Otherwise, a rerun would treat the pair as new.
    """
    existing_rows = selective_semi_join(history.read(), source, PAIR_KEY)
    return history.merge(
        find_later_reviews(source, existing_rows), run_date, reopen=False
    )


def prepare_versions(
    history: HistoryTable,
    source: DataFrame,
    run_date: date,
    *,
    scope: WriteScope | None = None,
    **facts: Any,
) -> Version:
    """Stage new versions for pairs that are new or have a later review, without publishing them."""
    changes = find_later_reviews(source, history.current(among=source, scope=scope))
    return history.prepare_merge(changes, run_date, scope=scope, **facts)


def add_versions(history: HistoryTable, source: DataFrame, run_date: date) -> DataFrame:
    """Expire the current rows of changed pairs, insert new versions and new pairs, and return the full history."""
    return history.read(history.publish(prepare_versions(history, source, run_date)))


def merge_export(
    history: HistoryTable, raw: RawData, run_date: date, **facts: Any
) -> DataFrame:
    """Apply a later full export as an SCD Type 2 merge and make it the baseline for subsequent deliveries."""
    current_rows = history.current()
    baseline, baseline_id = save_baseline(history, raw)
    changes = find_later_reviews(baseline.unify(), current_rows)
    return history.merge(
        changes,
        run_date,
        baseline=baseline_id,
        delivered_rows=0,
        deliveries=[],
        **facts,
    )


def summarise_history(history: DataFrame) -> DataFrame:
    """Return one row with the total, current and expired row counts, the pair count and the latest review date."""
    pair_stats = history.groupBy(*PAIR_KEY).agg(
        count("*").alias("rows"),
        count_if("flag").alias("current"),
        count_if(~col("flag")).alias("closed"),
        F.max("latest_review_date").alias("latest"),
    )
    return pair_stats.agg(
        total("rows").alias("num_rows"),
        total("current").alias("current_rows"),
        total("closed").alias("closed_rows"),
        count("*").alias("num_pairs"),
        F.max("latest").alias("latest_review_date"),
    )


def _merge_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    run_date: date,
    merge_date: date,
) -> tuple[HistoryTable, DataFrame]:
    """Return the history table and a merge source that combines all non-withdrawn deliveries into one batch."""
    history = open_history(spark, resolve_output_folder(spark, out_dir))
    deliveries = (
        Deliveries.read(spark, data_dir)
        .without(history.withdrawn_dates())
        .all_on(merge_date)
    )
    return history, delivered_rows(history, deliveries, data_dir, run_date)


def history_initial_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Save the unified table as the first history version, overwriting any existing history, and read it back."""
    return start_history(
        open_history(spark, resolve_output_folder(spark, out_dir)),
        RawData.read(spark, data_dir),
        run_date,
    )


def history_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    merge_date: date = MERGE_DATE,
) -> DataFrame:
    """Merge the deliveries into the history by expiring changed pairs and inserting only new pairs."""
    history, source = _merge_inputs(spark, data_dir, out_dir, run_date, merge_date)
    return flag_changes(history, source, merge_date)


def history_scd2_apply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    merge_date: date = MERGE_DATE,
) -> DataFrame:
    """Apply all deliveries to the history in a single SCD Type 2 merge."""
    history, source = _merge_inputs(spark, data_dir, out_dir, run_date, merge_date)
    return add_versions(history, source, merge_date)


def history_backup_restore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    merge_date: date = MERGE_DATE,
) -> DataFrame:
    """Back up the history before and after a merge, restore both backups to new locations, and summarise each."""
    out_dir = resolve_output_folder(spark, out_dir)
    backup_dir = f"{out_dir}/backups"
    history, source = _merge_inputs(spark, data_dir, out_dir, run_date, merge_date)
    create_backup(*history.state_on(run_date), backup_dir, run_date)
    add_versions(history, source, merge_date)
    create_backup(*history.state_on(merge_date), backup_dir, merge_date)

    def restore_and_summarise(backup_date: date) -> DataFrame:
        restored_rows = restore(
            open_history(spark, f"{out_dir}/restored/{backup_date}"),
            backup_dir,
            backup_date,
        )
        return summarise_history(restored_rows).select(
            lit(backup_date).alias("backup_date"), "*"
        )

    return union_all(
        run_concurrently(
            spark,
            lambda: restore_and_summarise(run_date),
            lambda: restore_and_summarise(merge_date),
        )
    )
