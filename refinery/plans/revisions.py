"""Create SCD2 versions for changes that arrive without a newer review.

The standard merge only compares each user-business pair's latest review, so it would miss a renamed
business or a manual star correction.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from refinery.operators.combine import require_columns
from refinery.operators.history import detect_differences
from refinery.operators.merge import override_column
from refinery.plans.history import (
    FIRST_RUN_DATE,
    MERGE_DATE,
    open_history,
    init_history_from_timeline,
    start_history,
)
from refinery.plans.integration import PAIR_KEY, UNIFIED_COLUMNS, get_latest_corrections
from refinery.plans.refresh import TRACKED_COLUMNS, Timeline
from refinery.sources.history_table import HistoryTable
from refinery.sources.inputs import RawData, read_input
from refinery.sources.scratch import materialize, resolve_output_folder


def merge_tracked_changes(
    history: HistoryTable, source: DataFrame, tracked: Sequence[str], run_date: date
) -> DataFrame:
    """Insert new pairs from ``source``, version those whose ``tracked`` columns changed, and return the full table."""
    require_columns(source, tracked, "the unified table")
    changes = detect_differences(
        materialize(source), history.current(), PAIR_KEY, tracked
    )
    return history.merge(changes, run_date, revised=True)


def merge_star_corrections(
    history: HistoryTable, corrections: DataFrame, run_date: date
) -> DataFrame:
    """Add a version for each pair whose stars are changed by a manual correction, and return the full table.

    Rows that become identical after correction are deduplicated in the new version. A version from a later
    delivery reverts to the business's source rating, so corrections are applied after deliveries.
    """
    latest_corrections = materialize(get_latest_corrections(corrections))
    current = materialize(
        history.current(among=latest_corrections).select(*UNIFIED_COLUMNS)
    )
    corrected = materialize(
        override_column(current, latest_corrections, PAIR_KEY, "stars")
        .drop("corrected")
        .distinct()
    )
    return history.merge(
        detect_differences(corrected, current, PAIR_KEY, ["stars"]),
        run_date,
        revised=True,
    )


def history_tracked_apply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    merge_date: date = MERGE_DATE,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Add a history version for each pair whose ``tracked`` columns were changed by the deliveries."""
    history = open_history(spark, resolve_output_folder(spark, out_dir))
    timeline = Timeline.of_one_run(spark, data_dir, left_out=history.withdrawn_dates())
    if not history.exists():
        init_history_from_timeline(history, timeline, run_date)
    return merge_tracked_changes(history, timeline.after().unify(), tracked, merge_date)


def history_star_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    merge_date: date = MERGE_DATE,
) -> DataFrame:
    """Merge the manual ``star_corrections`` into the history table, keeping previous ratings as closed versions."""
    history = open_history(spark, resolve_output_folder(spark, out_dir))
    if not history.exists():
        start_history(history, RawData.read(spark, data_dir), run_date)
    return merge_star_corrections(
        history, read_input(spark, data_dir, "star_corrections"), merge_date
    )
