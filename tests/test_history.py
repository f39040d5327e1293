"""Test change detection, merges and SCD Type 2 history tables, including edge cases, reruns and restarts."""

import shutil
from datetime import date
from functools import partial

import pytest
from hypothesis import example, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from refinery.errors import DataCheckError, TableNotFoundError
from refinery.operators.history import (
    OPEN_END,
    as_of,
    check_periods,
    compare_tuples,
    detect_changes,
    differing_keys,
)
from refinery.operators.merge import upsert
from refinery.plans import (
    deliveries_sql,
    etl_sql,
    history_sql,
    revisions_sql,
    upserts_sql,
)
from refinery.plans.deliveries import DeliveryLoader, history_as_of
from refinery.plans.etl import FullRun
from refinery.plans.history import (
    FIRST_RUN_DATE,
    MERGE_DATE,
    add_versions,
    flag_changes,
    history_backup_restore,
    history_initial_load,
    history_merge,
    history_scd2_apply,
    open_history,
)
from refinery.plans.integration import PAIR_KEY, unified_table
from refinery.plans.refresh import history_tracked_changes, unified_refresh
from refinery.plans.revisions import history_star_corrections, history_tracked_apply
from refinery.plans.upserts import (
    get_latest_reviews,
    merge_reviews,
    open_reviews,
    review_upsert,
    user_upsert,
)
from refinery.sources.history_table import HistoryTable
from refinery.sources.inputs import read_inputs
from refinery.sources.scratch import materialize
from refinery.sources.tables import Table
from tests.awkward import write_tables
from tests.support import (
    assert_matches_sql,
    assert_plain_parquet,
    assert_rows_equal,
    collect_rows,
)

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
HISTORY_SCHEMA = "key string, time int, start_date date, end_date date, flag boolean"


def create_source_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, time int")


def merge_newer_records(table, source_df, run_date):
    return table.merge(
        detect_changes(source_df, table.current(among=source_df), ["key"], "time"),
        run_date,
    )


def test_detect_changes_returns_only_new_keys_and_strictly_later_timestamps(spark):
    before = {
        "later": 1,
        "same": 1,
        "earlier": 2,
        "was null": None,
        "now null": 1,
        None: 1,
        "gone": 1,
    }
    after = {
        "later": 2,
        "same": 1,
        "earlier": 1,
        "was null": 1,
        "now null": None,
        None: 1,
        "new": None,
    }
    source_df = create_source_df(spark, *after.items())
    target_df = create_source_df(spark, *before.items())
    assert_rows_equal(
        detect_changes(source_df, target_df, ["key"], "time"),
        [("later", 2, "changed"), ("new", None, "new")],
    )
    assert_rows_equal(detect_changes(target_df, target_df, ["key"], "time"), [])
    assert_rows_equal(
        differing_keys(
            compare_tuples(source_df, target_df, ["key"], ["time"]), ["key"]
        ),
        [(key, "changed", 1, 1) for key in ("later", "earlier", "was null", "now null")]
        + [("new", "new", 1, 0), ("gone", "gone", 0, 1)],
    )


def test_tracked_columns_are_configurable(spark, awkward_dir):
    after_df = materialize(unified_refresh(spark, awkward_dir))
    before_df = materialize(unified_table(spark, awkward_dir))
    for tracked_columns in (
        ["user_id"],
        ["num_of_user_who_reviewed", "avg_stars_single_user", "member_since"],
    ):
        expected_df = differing_keys(
            compare_tuples(
                after_df, before_df, PAIR_KEY, set(tracked_columns) - set(PAIR_KEY)
            ),
            PAIR_KEY,
        )
        assert_rows_equal(
            history_tracked_changes(spark, awkward_dir, tracked_columns), expected_df
        )
    with pytest.raises(ValueError, match="no columns address"):
        history_tracked_changes(spark, awkward_dir, ["address"])


LOAD_STRATEGY = st.dictionaries(
    st.sampled_from([None, "", "a", "b"]), st.none() | st.integers(0, 3)
)


@search_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(loads=st.lists(LOAD_STRATEGY, max_size=4))
@example(
    loads=[{"a": 0, None: 0}, {"a": 1, "b": 0}, {"a": 2, "b": 1}, {"a": 3, None: 3}]
)
def test_incremental_loads_match_row_by_row_merge(spark, tmp_path_factory, loads):
    table = HistoryTable(spark, tmp_path_factory.mktemp("history"), ["key"])
    expected = []
    table.start(create_source_df(spark), JAN)
    for run_date, load in zip((JAN, FEB, FEB, MAR), loads, strict=False):
        for key, timestamp in load.items():
            current_row = next(
                (row for row in expected if row[0] == key and row[4]), None
            )
            if current_row is not None:
                if None in (timestamp, current_row[1]) or timestamp <= current_row[1]:
                    continue
                expected[expected.index(current_row)] = (
                    *current_row[:3],
                    run_date,
                    False,
                )
            expected.append((key, timestamp, run_date, OPEN_END, True))
        assert_rows_equal(
            merge_newer_records(
                table, create_source_df(spark, *load.items()), run_date
            ),
            expected,
        )


@pytest.mark.parametrize(
    "periods",
    [
        pytest.param([(JAN, FEB, False), (MAR, OPEN_END, True)], id="gap"),
        pytest.param([(JAN, MAR, False), (FEB, OPEN_END, True)], id="overlap"),
        pytest.param([(JAN, OPEN_END, True), (FEB, OPEN_END, True)], id="two current"),
        pytest.param([(JAN, FEB, False)], id="none current"),
        pytest.param([(JAN, None, True)], id="no end"),
    ],
)
def test_check_periods_rejects_invalid_periods(spark, periods):
    with pytest.raises(DataCheckError):
        check_periods(
            spark.createDataFrame(
                [(None, 1, *period) for period in periods], HISTORY_SCHEMA
            ),
            ["key"],
        )


def test_merge_skips_empty_changes_and_rejects_backdated_runs_and_schema_mismatches(
    spark, tmp_path
):
    table = HistoryTable(spark, tmp_path, ["key"])
    with pytest.raises(TableNotFoundError):
        table.current()
    initial_files = set(
        table.start(create_source_df(spark, ("a", 1), ("b", 1)), JAN).inputFiles()
    )

    assert (
        set(
            merge_newer_records(
                table, create_source_df(spark, ("b", 1)), FEB
            ).inputFiles()
        )
        == initial_files
    )
    with pytest.raises(ValueError, match="already at"):
        merge_newer_records(table, create_source_df(spark, ("a", 4)), JAN)
    with pytest.raises(ValueError, match="doesn't match"):
        merge_newer_records(
            table, create_source_df(spark, ("a", 4)).withColumn("extra", lit(1)), MAR
        )


def test_merge_writes_plain_parquet_without_rewriting_closed_versions(spark, tmp_path):
    table = HistoryTable(spark, tmp_path, ["key"])
    table.start(create_source_df(spark, ("a", 1), ("b", 1)), JAN)
    february_rows = collect_rows(
        merge_newer_records(table, create_source_df(spark, ("a", 2)), FEB)
    )
    closed_files = set(table.read().inputFiles()) - set(table.current().inputFiles())

    merge_newer_records(table, create_source_df(spark, ("a", 3)), MAR)
    assert_plain_parquet(table)
    assert closed_files and closed_files <= set(table.read().inputFiles())
    assert table.run_dates() == [JAN, FEB, MAR]
    assert_rows_equal(
        as_of(table.read(), FEB),
        [("a", 2, FEB, MAR, False), ("b", 1, JAN, OPEN_END, True)],
    )
    assert_rows_equal(
        table.read().filter("key = 'a'").select("time", "flag"),
        [(1, False), (2, False), (3, True)],
    )
    assert_rows_equal(table.state_on(FEB)[0], february_rows)


@pytest.mark.parametrize(
    ("merge", "statement"),
    [
        (flag_changes, history_sql.HISTORY_MERGE),
        (add_versions, history_sql.HISTORY_SCD2_APPLY),
    ],
    ids=["flag", "version"],
)
def test_full_refresh_merge_is_idempotent(
    spark, awkward_dir, tmp_path, merge, statement
):
    history_initial_load(spark, awkward_dir, tmp_path)
    source_df = materialize(unified_refresh(spark, awkward_dir))
    for _ in range(2):
        assert_matches_sql(
            merge(open_history(spark, tmp_path), source_df, MERGE_DATE),
            awkward_dir,
            statement,
        )
    assert_plain_parquet(open_history(spark, tmp_path))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(history_merge, history_sql.HISTORY_MERGE, id="flag"),
        pytest.param(history_as_of, deliveries_sql.HISTORY_AS_OF, id="as of"),
        pytest.param(
            history_tracked_apply, revisions_sql.HISTORY_TRACKED_APPLY, id="tracked"
        ),
        pytest.param(
            history_star_corrections,
            revisions_sql.HISTORY_STAR_CORRECTIONS,
            id="corrections",
        ),
    ],
)
def test_job_reuses_saved_history_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, statement
):
    history_initial_load(spark, awkward_dir, tmp_path)
    initial_baseline = open_history(spark, tmp_path).fact("baseline")
    for _ in range(2):
        assert_matches_sql(job(spark, awkward_dir, tmp_path), awkward_dir, statement)
        assert open_history(spark, tmp_path).fact("baseline") == initial_baseline


def test_late_backup_contains_history_as_of_backup_date(spark, awkward_dir, tmp_path):
    history_scd2_apply(spark, awkward_dir, tmp_path)
    summaries_df = history_backup_restore(spark, awkward_dir, tmp_path)
    assert_matches_sql(summaries_df, awkward_dir, history_sql.HISTORY_BACKUP_RESTORE)
    with pytest.raises(TableNotFoundError, match="started after"):
        open_history(spark, tmp_path).state_on(date(2023, 12, 31))


def test_deliveries_resume_after_crash_and_apply_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    history_initial_load(spark, awkward_dir, tmp_path)
    failing_loader = DeliveryLoader.open(spark, awkward_dir, tmp_path)
    first_date, second_date = failing_loader.pending()
    with pytest.raises(ValueError, match="not the next"):
        failing_loader.apply(second_date)
    assert failing_loader.apply(first_date)
    committed_rows = collect_rows(failing_loader.history.read())

    monkeypatch.setattr(failing_loader.history, "publish", lambda version: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_loader.catch_up()

    # Omit the raw tables so the second delivery can use only the updates and the state saved by the first run.
    updates_dir = shutil.copytree(
        awkward_dir,
        tmp_path / "updates",
        ignore=shutil.ignore_patterns("*_raw.parquet"),
    )
    resumed_loader = DeliveryLoader.open(spark, str(updates_dir), tmp_path)
    assert_rows_equal(resumed_loader.history.read(), committed_rows)
    assert resumed_loader.pending() == [second_date]
    resumed_loader.catch_up()
    assert not resumed_loader.apply(second_date)
    assert_matches_sql(
        resumed_loader.history.read(),
        awkward_dir,
        deliveries_sql.HISTORY_SCD2_DELIVERIES,
    )


def test_late_arriving_rows_are_applied_with_next_delivery(spark, tmp_path, caplog):
    def write_review_updates(*reviews):
        defaults = {
            "business_id": "b",
            "stars": 3.0,
            "useful": 0,
            "funny": 0,
            "cool": 0,
            "date": "2024-01-05 00:00:00",
        }
        rows = [
            defaults | {"update_id": n, "user_id": user_id, "batch_date": day}
            for n, (user_id, day) in enumerate(reviews)
        ]
        tips = [{"business_id": "b", "compliment_count": 0}]
        return write_tables(tmp_path, {"tip_raw": tips, "review_updates": rows})

    out_dir = tmp_path / "out"
    history_initial_load(spark, write_review_updates(("on time", FEB)), out_dir)
    DeliveryLoader.open(spark, str(tmp_path), out_dir).catch_up()
    updates = [
        ("on time", FEB),
        ("late row", FEB),
        ("late delivery", date(2024, 1, 20)),
    ]
    idle_loader = DeliveryLoader.open(spark, write_review_updates(*updates), out_dir)
    assert (idle_loader.pending(), idle_loader.waiting_rows) == (
        [],
        2,
    ) and "2 delivered rows" in caplog.text

    history_df = DeliveryLoader.open(
        spark, write_review_updates(*updates, ("next", MAR)), out_dir
    ).catch_up()
    expected = [
        (None, JAN),
        ("ontime", FEB),
        ("laterow", MAR),
        ("latedelivery", MAR),
        ("next", MAR),
    ]
    assert_rows_equal(history_df.select("user_id", "start_date"), expected)

    data_dir = write_review_updates(*updates, ("next", MAR), ("last", JAN))
    history_df = DeliveryLoader.open(spark, data_dir, out_dir, late_date=MAR).catch_up()
    assert_rows_equal(
        history_df.select("user_id", "start_date"), [*expected, ("last", MAR)]
    )
    assert DeliveryLoader.open(spark, data_dir, out_dir).waiting_rows == 0


def test_delivery_producing_invalid_periods_is_not_published(
    spark, awkward_dir, tmp_path, monkeypatch
):
    loader = DeliveryLoader.open(spark, awkward_dir, tmp_path, FIRST_RUN_DATE)
    monkeypatch.setattr(
        loader.history,
        "prepare_merge",
        partial(loader.history.prepare_merge, reopen=False),
    )
    with pytest.raises(DataCheckError, match="unsound period"):
        loader.catch_up()
    assert loader.history.run_dates() == [FIRST_RUN_DATE]


def test_full_run_rebuilds_only_incomplete_tables(spark, awkward_dir, tmp_path):
    def create_run():
        return FullRun(spark, awkward_dir, tmp_path, FIRST_RUN_DATE, MERGE_DATE)

    def get_mtimes(pattern):
        return {file: file.stat().st_mtime_ns for file in tmp_path.glob(pattern)}

    create_run().clean()
    mtimes_after_clean = get_mtimes("*_clean/**/*")
    Table(spark, tmp_path / "unified_table").prepare_overwrite(spark.range(1))

    full_run = create_run()
    manifest = collect_rows(full_run.run())
    assert get_mtimes("*_clean/**/*") == mtimes_after_clean
    for table_name, query in etl_sql.SAVED_TABLES.items():
        assert_matches_sql(full_run.read(table_name), awkward_dir, query)

    mtimes_after_run = get_mtimes("**/*")
    assert_rows_equal(create_run().run(), manifest)
    assert get_mtimes("**/*") == mtimes_after_run
    with pytest.raises(ValueError, match="other parameters"):
        FullRun(spark, awkward_dir, tmp_path, FIRST_RUN_DATE, MAR)


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    target_df = create_source_df(spark, ("a", 1), ("a", 1), ("b", 5), (None, 1))
    source_df = create_source_df(spark, ("a", None), ("c", 3), (None, 2), (None, 3))
    inserted_rows = [("c", 3, "inserted"), (None, 2, "inserted"), (None, 3, "inserted")]
    unchanged_rows = [("b", 5, "kept"), (None, 1, "kept")]
    assert_rows_equal(
        upsert(target_df, source_df, ["key"]),
        [("a", None, "updated")] * 2 + unchanged_rows + inserted_rows,
    )
    with pytest.raises(DataCheckError, match="repeat"):
        upsert(source_df, target_df, ["key"])


def test_review_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    raw_df, updates_df = read_inputs(spark, awkward_dir, "review_raw", "review_updates")
    table = open_reviews(spark, tmp_path)
    table.overwrite(get_latest_reviews(raw_df))
    for condition in (
        "batch_date > '2024-01-15'",
        "batch_date <= '2024-01-15'",
        "batch_date <= '2024-01-15'",
    ):
        merged_df = merge_reviews(table, updates_df.filter(condition))
    assert_matches_sql(
        merged_df.drop("update_id"), awkward_dir, upserts_sql.REVIEW_UPSERT
    )


@pytest.mark.parametrize("job", [user_upsert, review_upsert])
def test_upsert_preserves_previously_merged_rows(
    spark, awkward_dir, empty_dir, tmp_path, job
):
    merged_rows = collect_rows(job(spark, awkward_dir, tmp_path).drop("merge_action"))
    assert_rows_equal(job(spark, empty_dir, tmp_path).drop("merge_action"), merged_rows)
