"""Slowly changing dimension (SCD) Type 2 operators: every version of a key is kept with its validity period.

A version is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive). The current version has
``flag`` set to true and ends on ``OPEN_END``. A version may span several rows, which are opened and closed
together. Key comparisons are null-safe, so a rerun doesn't reinsert rows with null keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from refinery.errors import DataCheckError
from refinery.functions.strings import LIST_SEPARATOR
from refinery.operators.combine import union_sparse
from refinery.operators.joins import join_on, split_by_candidate_keys, semi_join
from refinery.session import compute_num_partitions
from refinery.sources.scratch import materialize

# The validity columns, and the sentinel end date for current versions.
VALIDITY = ("start_date", "end_date", "flag")
OPEN_END = date(9999, 12, 31)

# Values of the change_type column.
NEW, CHANGED, GONE = "new", "changed", "gone"

# Number of rows sampled per ``rows_per_task`` input rows to detect hot keys.
_SAMPLED_PER_TASK = 100


def open_versions(rows: DataFrame, day: date) -> DataFrame:
    """Mark each row as a current version starting on ``day``."""
    return rows.withColumns(
        {"start_date": lit(day), "end_date": lit(OPEN_END), "flag": lit(True)}
    )


def detect_changes(
    source: DataFrame, target: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return source rows with a new key or a timestamp strictly later than the target's, adding ``change_type``.

    A null timestamp on either side counts as unchanged. Keys found only in the target are ignored.
    """
    target_times = target.groupBy(*keys).agg(
        F.max(time_column).alias("_known_time"), lit(True).alias("_known")
    )
    change_type = when(col("_known").isNull(), NEW).when(
        col(time_column) > col("_known_time"), CHANGED
    )
    joined = join_on(source, target_times, keys, "left", match_nulls=True)
    return joined.select(*source.columns, change_type.alias("change_type")).dropna(
        subset="change_type"
    )


def compare_tuples(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Count each key's distinct ``tracked_cols`` tuples as ``in_source``, ``in_target`` and ``in_both``.

    Comparisons are null-safe for both keys and tuples.
    """
    combined = union_sparse(
        source.select(*keys, *tracked_cols, lit(True).alias("_source")),
        target.select(*keys, *tracked_cols, lit(True).alias("_target")),
    )
    tuples = combined.groupBy(*keys, *tracked_cols).agg(
        F.max("_source").alias("_source"), F.max("_target").alias("_target")
    )
    return tuples.groupBy(*keys).agg(
        count("_source").alias("in_source"),
        count("_target").alias("in_target"),
        count_if(col("_source") & col("_target")).alias("in_both"),
    )


def differing_keys(tuple_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that differ in ``compare_tuples`` output, with ``change_type`` and ``added``/``removed`` counts."""
    in_source = col("in_source")
    in_target = col("in_target")
    in_both = col("in_both")
    return tuple_counts.filter(in_source + in_target > 2 * in_both).select(
        *keys,
        when(in_target == 0, NEW)
        .when(in_source == 0, GONE)
        .otherwise(CHANGED)
        .alias("change_type"),
        (in_source - in_both).alias("added"),
        (in_target - in_both).alias("removed"),
    )


def detect_differences(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    rows_per_task: int = 500_000,
) -> DataFrame:
    """Return source rows whose key is new or has different tracked tuples in the target, adding ``change_type``.

    As in ``detect_changes``, keys found only in the target are ignored.

    Both inputs are shuffled once by key and compared within each partition. Hot keys with more than
    ``rows_per_task`` rows are compared per tuple instead, with the same result. Detecting them eagerly scans
    both inputs, so they should be materialized.
    """
    tracked_cols = [name for name in tracked_cols if name not in keys]
    combined = union_sparse(
        source.withColumn("_source", lit(True)),
        target.select(*keys, *tracked_cols, lit(False).alias("_source")),
    )
    num_partitions = compute_num_partitions(
        source.sparkSession, combined.count(), rows_per_task
    )
    sample_fraction = min(1.0, _SAMPLED_PER_TASK / rows_per_task)
    sample_counts = (
        combined.select(*keys).sample(sample_fraction, seed=1).groupBy(*keys).count()
    )
    hot_keys = materialize(
        sample_counts.filter(col("count") > sample_fraction * rows_per_task)
    )
    if hot_keys.isEmpty():
        return _detect_differences_single_shuffle(
            combined, keys, tracked_cols, num_partitions
        )
    hot_rows, other_rows = split_by_candidate_keys(combined, hot_keys, keys)
    hot_source = hot_rows.filter("_source").drop("_source")
    key_diffs = differing_keys(
        compare_tuples(
            hot_source, hot_rows.filter(~col("_source")), keys, tracked_cols
        ),
        keys,
    )
    hot_changes = join_on(
        hot_source, key_diffs.select(*keys, "change_type"), keys, match_nulls=True
    )
    return _detect_differences_single_shuffle(
        other_rows, keys, tracked_cols, num_partitions
    ).unionByName(hot_changes)


def _detect_differences_single_shuffle(
    combined: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Compute ``detect_differences`` with one shuffle and one sort, on a union of both inputs tagged by ``_source``."""
    tuple_window = Window.partitionBy(*keys, *tracked_cols)
    key_window = Window.partitionBy(*keys)
    is_unmatched = F.min("_source").over(tuple_window) == F.max("_source").over(
        tuple_window
    )
    change_type = when(F.min("_source").over(key_window), NEW).when(
        F.max("_one_sided").over(key_window), CHANGED
    )
    flagged = combined.repartition(num_partitions, *keys).withColumn(
        "_one_sided", is_unmatched
    )
    changes = flagged.withColumn("change_type", change_type).filter("_source")
    return changes.dropna(subset="change_type").drop("_source", "_one_sided")


def apply_changes(
    current: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    day: date,
    *,
    reopen: bool = True,
) -> DataFrame:
    """Merge ``changes`` into the current rows as of ``day``. The result includes the newly closed rows.

    ``changes`` holds full rows with a ``change_type``, as returned by ``detect_changes``. Existing rows of changed
    keys are closed, and the changes are inserted as current versions. If ``reopen`` is false, only new keys are
    inserted. Only rows that may need closing are shuffled.
    """
    is_new = col("change_type") == NEW
    close_dates = (
        changes.filter(~is_new)
        .select(*keys)
        .distinct()
        .withColumn("_closed_on", lit(day))
    )
    validity = {
        "end_date": coalesce("_closed_on", "end_date"),
        "flag": col("_closed_on").isNull(),
    }
    candidates, unchanged = split_by_candidate_keys(
        current, changes.filter(~is_new), keys
    )
    existing = union_sparse(
        join_on(candidates, close_dates, keys, "left", match_nulls=True), unchanged
    )
    existing = existing.withColumns(validity).drop("_closed_on")
    return existing.unionByName(
        open_versions(changes if reopen else changes.filter(is_new), day).drop(
            "change_type"
        )
    )


def replay_runs(
    current: DataFrame, runs: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Replay ``runs`` in one pass, as if calling ``detect_changes`` and ``apply_changes`` per ``run_date`` in order.

    Validity periods are computed on one narrow row per incoming key and run, which bounds each window partition.
    Current rows whose key appears in no run aren't shuffled.
    """
    incoming = runs.select(*keys, "run_date", time_column)
    candidates, unchanged = split_by_candidate_keys(current, incoming, keys)
    current_times = semi_join(candidates.select(*keys, time_column), incoming, keys)
    times = (
        union_sparse(incoming, current_times)
        .groupBy(*keys, "run_date")
        .agg(F.max(time_column).alias("_time"))
    )
    run_window = Window.partitionBy(*keys).orderBy("run_date")
    preceding = run_window.rowsBetween(Window.unboundedPreceding, -1)
    # No timestamp compares later than null, so a first version with a null timestamp is never replaced.
    is_newer = first("_time").over(preceding).isNotNull() & (
        col("_time") > F.max("_time").over(preceding)
    )
    version_starts = times.withColumn(
        "_starts", (row_number().over(run_window) == 1) | is_newer
    ).filter("_starts")
    periods = version_starts.select(
        *keys, "run_date", lead("run_date").over(run_window).alias("_closed_on")
    )

    close_dates = periods.filter(
        col("run_date").isNull() & col("_closed_on").isNotNull()
    )
    existing = join_on(candidates, close_dates, keys, "left", match_nulls=True)
    inserts = join_on(runs, periods, [*keys, "run_date"], match_nulls=True).withColumn(
        "start_date", col("run_date")
    )
    validity = {
        "end_date": coalesce("_closed_on", lit(OPEN_END)),
        "flag": col("_closed_on").isNull(),
    }
    return (
        union_sparse(existing, unchanged, inserts)
        .withColumns(validity)
        .select(*current.columns)
    )


def as_recorded_on(history: DataFrame, day: date) -> DataFrame:
    """Reconstruct the full history as of ``day``, dropping later versions and reopening those closed later."""
    is_open = col("end_date") > day
    validity = {
        "end_date": when(is_open, OPEN_END).otherwise(col("end_date")),
        "flag": is_open,
    }
    return history.filter(col("start_date") <= day).withColumns(validity)


def as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the rows valid on ``day``, treating ``start_date`` as inclusive and ``end_date`` as exclusive."""
    return history.filter((col("start_date") <= day) & (col("end_date") > day))


def versions_from_states(
    snapshots: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a history from snapshots, one per key and ``start_date``, regardless of arrival order.

    A snapshot starts a version if it is the key's first or differs from the previous one. A key has at
    most one row per calendar day, which bounds each window partition.
    """
    window = Window.partitionBy(*keys).orderBy("start_date")
    state = struct(*tracked_cols)
    changes = snapshots.withColumn(
        "_repeats", state.eqNullSafe(lag(state).over(window))
    ).filter(~col("_repeats"))
    next_start = lead("start_date").over(window)
    end_date = coalesce(next_start, lit(OPEN_END))
    return changes.select(
        *keys,
        *tracked_cols,
        "start_date",
        end_date.alias("end_date"),
        next_start.isNull().alias("flag"),
    )


def with_previous_version(
    history: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return versions that have a predecessor, adding ``previous`` and ``changed_columns``. Assumes one row each."""
    previous = lag(struct(*history.columns)).over(
        Window.partitionBy(*keys).orderBy("start_date")
    )
    changed_cols = (
        when(~col(name).eqNullSafe(col("previous")[name]), name)
        for name in tracked_cols
    )
    return (
        history.withColumn("previous", previous)
        .filter(col("previous").isNotNull())
        .withColumn("changed_columns", concat_ws(LIST_SEPARATOR, *changed_cols))
    )


def attach_version(
    events: DataFrame, history: DataFrame, keys: Sequence[str], day: Column
) -> DataFrame:
    """Point-in-time join each event to the history row valid on its ``day``, added as the ``version`` struct.

    Events that predate their key's first version get that version. Events with no date or no match get null.
    """
    is_first = col("start_date") == F.min("start_date").over(Window.partitionBy(*keys))
    versions = history.select(
        *keys, struct(*history.columns).alias("version"), is_first.alias("_first")
    )
    is_effective = (col("_first") | (col("version.start_date") <= day)) & (
        day < col("version.end_date")
    )
    return join_on(events, versions, keys, "left", where=is_effective).drop("_first")


def find_invalid_periods(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return periods that overlap the next, leave a gap, end before they start, or have the wrong current flag."""
    periods = history.select(*keys, *VALIDITY).distinct()
    next_start = lead("start_date").over(
        Window.partitionBy(*keys).orderBy("start_date", "end_date")
    )
    is_valid = (
        (col("end_date") == coalesce(next_start, lit(OPEN_END)))
        & (col("start_date") <= col("end_date"))
        & (col("flag") == next_start.isNull())
    )
    return (
        periods.withColumn("_sound", is_valid)
        .filter(~col("_sound").eqNullSafe(True))
        .drop("_sound")
    )


def check_periods(history: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DataCheckError`` unless each key's periods are contiguous and end in exactly one current version."""
    invalid_period = find_invalid_periods(history, keys).first()
    if invalid_period is not None:
        raise DataCheckError(
            f"the history has an unsound period: {invalid_period.asDict()}"
        )
