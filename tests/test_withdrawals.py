"""Test delivery rollbacks against histories built without the rolled-back deliveries."""

import shutil
from datetime import date

import pytest

from refinery.cli import main
from refinery.errors import DataCheckError
from refinery.plans import withdrawals
from refinery.plans.deliveries import DeliveryLoader, history_scd2_deliveries
from refinery.plans.history import open_history
from refinery.plans.revisions import history_star_corrections
from refinery.plans.withdrawals_sql import history_excluding_deliveries_sql
from refinery.sources.inputs import Deliveries
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, assert_plain_parquet

WEEKS = [date(2024, 1, day) for day in (8, 15, 22, 29)]


def write_weekly_tables(data_dir, max_batch_date):
    tables = generate_edge_case_tables()
    for name in ("business_updates", "review_updates", "user_updates"):
        rows = [
            row | {"batch_date": WEEKS[index % 4]}
            for index, row in enumerate(tables[name])
        ]
        redelivered_rows = [
            row | {"batch_date": WEEKS[2], "update_id": row["update_id"] + 1000}
            for row in rows[1::12]
        ]
        tables[name] = [
            row
            for row in rows + redelivered_rows
            if row["batch_date"] <= max_batch_date
        ]
    return write_tables(data_dir, tables)


@pytest.fixture(scope="module")
def three_weeks(spark, tmp_path_factory):
    data_dir = write_weekly_tables(tmp_path_factory.mktemp("three_weeks"), WEEKS[2])
    history_scd2_deliveries(spark, data_dir, f"{data_dir}/out")
    return data_dir


@pytest.fixture
def history(spark, three_weeks, tmp_path):
    return open_history(spark, shutil.copytree(f"{three_weeks}/out", tmp_path / "out"))


@pytest.mark.parametrize("day", WEEKS[:3], ids=str)
def test_rolled_back_delivery_is_excluded_from_later_loads(
    spark, three_weeks, history, tmp_path, day
):
    original_paths = set(history.paths())
    main(
        [
            "withdraw",
            "--data",
            three_weeks,
            "--out",
            str(tmp_path / "out"),
            "--date",
            str(day),
        ],
        spark,
    )
    assert_matches_sql(
        history.read(), three_weeks, history_excluding_deliveries_sql(str(day))
    )
    assert_plain_parquet(history)
    assert len(original_paths & set(history.paths())) == WEEKS.index(day)
    loader = DeliveryLoader.open(spark, three_weeks, tmp_path / "out")
    assert not loader.pending() and not loader.waiting_rows

    four_weeks_dir = write_weekly_tables(tmp_path, WEEKS[3])
    updated_df = history_scd2_deliveries(spark, four_weeks_dir, tmp_path / "out")
    assert_matches_sql(
        updated_df, four_weeks_dir, history_excluding_deliveries_sql(str(day))
    )
    assert history.withdrawn_dates() == [day]


def test_rollbacks_are_cumulative_and_ignore_repeated_or_unknown_deliveries(
    spark, three_weeks, history
):
    deliveries = Deliveries.read(spark, three_weeks)
    for batch_date in (WEEKS[1], WEEKS[0]):
        history_df = withdrawals.roll_back_delivery(history, deliveries, batch_date)
    assert_matches_sql(
        history_df, three_weeks, history_excluding_deliveries_sql(*map(str, WEEKS[:2]))
    )
    version = history.latest()
    for batch_date in (WEEKS[1], date(2024, 1, 1), date(2024, 1, 20), date(2025, 1, 1)):
        withdrawals.roll_back_delivery(history, deliveries, batch_date)
    assert history.latest() == version


def test_replay_with_invalid_scd2_periods_is_not_published(
    spark, three_weeks, history, monkeypatch
):
    original_replay_runs = withdrawals.replay_runs
    version = history.latest()
    monkeypatch.setattr(
        withdrawals,
        "replay_runs",
        lambda *args: original_replay_runs(*args).filter("NOT flag"),
    )
    with pytest.raises(DataCheckError, match="unsound period"):
        withdrawals.roll_back_delivery(
            history, Deliveries.read(spark, three_weeks), WEEKS[0]
        )
    assert history.latest() == version


def test_rollback_never_discards_manual_corrections(
    spark, three_weeks, history, tmp_path
):
    history_star_corrections(spark, three_weeks, tmp_path / "out", merge_date=WEEKS[2])
    with pytest.raises(ValueError, match="2024-01-22 can't be replayed"):
        withdrawals.roll_back_delivery(
            history, Deliveries.read(spark, three_weeks), WEEKS[1]
        )
