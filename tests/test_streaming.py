"""Test that streaming jobs match batch results across restarts and micro-batch replays."""

import json
import shutil
from collections import Counter
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from refinery.catalog import stream_jobs
from refinery.functions.times import utc_day
from refinery.plans import cleaning_sql, integration_sql, listings_sql, refresh_sql
from refinery.plans.flattening import checkin_events
from refinery.plans.history import FIRST_RUN_DATE
from refinery.schemas import DATASET_SCHEMAS
from refinery.sources.export_layout import SKIPPED, ExportLayout
from refinery.sources.files import Folder
from refinery.sources.inputs import read_input, read_input_stream
from refinery.sources.tables import Table
from refinery.streaming import counts, ingest, listings, reviews
from refinery.streaming.sinks import STATE_STORE_SETTINGS, BatchTable
from tests.awkward import MALFORMED_LINES, EDGE_CASE_LINES, write_export, write_tables
from tests.plain_json import classify_line
from tests.support import assert_matches_sql, assert_rows_equal

AVAILABLE_NOW_TRIGGER = {"availableNow": True}


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def crash_after_saving(monkeypatch):
    """Run a stream that fails after its output is published but before Spark commits the micro-batch."""

    def with_crash(save):
        def save_then_raise(*args):
            save(*args)
            raise OSError("made-up crash")

        return save_then_raise

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Table, "publish", with_crash(Table.publish))
            patch.setattr(BatchTable, "append_once", with_crash(BatchTable.append_once))
            start_query().awaitTermination()

    return run


@pytest.fixture
def feed(spark, tmp_path, out_dir, crash_after_saving):
    """Stream a table in three micro-batches, restarting before each; ``crash`` forces a replay of the second."""

    def run(data_dir, table_name, job, crash=True):
        source_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        landing_dir = tmp_path / f"landed/{table_name}.parquet"
        landing_dir.mkdir(parents=True)
        start_query = partial(
            job,
            read_input_stream(spark, str(landing_dir.parent), table_name),
            out_dir=out_dir,
            trigger=AVAILABLE_NOW_TRIGGER,
        )
        for batch_id in range(3):
            pq.write_table(
                source_table[batch_id::3], landing_dir / f"{batch_id}.parquet"
            )
            if crash and batch_id == 1:
                crash_after_saving(start_query)
            start_query().awaitTermination()

    return run


def test_each_clean_review_is_appended_once(spark, awkward_dir, out_dir, feed):
    feed(awkward_dir, "review_raw", reviews.clean_arriving_reviews, crash=False)
    assert_matches_sql(
        reviews.read_clean_reviews(spark, out_dir),
        awkward_dir,
        cleaning_sql.REVIEW_CLEAN,
    )


def test_append_once_is_atomic_and_idempotent(spark, out_dir, monkeypatch):
    table = BatchTable(spark, out_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move", lambda *args: 1 / 0)
        table.append_once(spark.range(2), 0)
    assert not table.exists()
    for _ in range(2):
        table.append_once(spark.range(2), 0)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_tip_counts(spark, awkward_dir, out_dir, feed):
    feed(awkward_dir, "tip_raw", counts.keep_tip_counts)
    assert_matches_sql(
        counts.tip_counts_table(spark, out_dir).read(),
        awkward_dir,
        cleaning_sql.TIP_COUNT,
    )


def test_state_store_writes_changelog_and_session_config_is_restored(
    spark, awkward_dir, out_dir, feed
):
    feed(awkward_dir, "tip_raw", counts.keep_tip_counts, crash=False)
    assert list(Path(out_dir).glob("streams/tip_count/progress/state/**/*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_tip_counts_store_only_dedup_state_and_are_idempotent_on_replay(
    spark, tmp_path, out_dir, feed
):
    tips = [
        {"business_id": "b", "user_id": user_id, "compliment_count": 0}
        for user_id in ("a", "b", "b", "a", "a", "c")
    ]
    feed(write_tables(tmp_path, {"tip_raw": tips}), "tip_raw", counts.keep_tip_counts)
    assert_rows_equal(counts.tip_counts_table(spark, out_dir).read(), [("b", 3)])
    assert len(list(Path(out_dir).glob("streams/tip_count/progress/state/*"))) == 1


def test_daily_checkins(spark, awkward_dir, out_dir, feed):
    feed(awkward_dir, "checkin_raw", counts.keep_daily_checkins)
    grouped_checkins = checkin_events(spark, awkward_dir).groupBy(
        "business_id", utc_day("checkin_date")
    )
    expected_df = grouped_checkins.agg(
        count("*"), F.min("checkin_date"), F.max("checkin_date")
    )
    assert_rows_equal(counts.daily_checkins_table(spark, out_dir).read(), expected_df)


@pytest.mark.parametrize(
    "opening",
    [None, "2020-05-01 12:00:00"],
    ids=["no visit at first", "a visit at first"],
)
def test_daily_checkins_store_only_dedup_state_and_are_idempotent_on_replay(
    spark, tmp_path, out_dir, feed, opening
):
    pre_epoch, early, noon, late = datetime(1969, 12, 31, 23), *(
        datetime(2020, 5, 1, hour) for hour in (0, 12, 23)
    )
    # Synthetic timestamp lists, including deliberately malformed ones.
    batches = [
        [("b", opening), (None, f"{noon}"), ("--", f"{noon}")],
        [("b", f"{late}, {late}"), ("b", f"{late}, {late}"), ("c", f"{noon}")],
        [
            ("b-", f"{early}, {noon}, {late}, {pre_epoch}"),
            ("b", "2020-02-30 00:00:00, soon"),
            ("c", ""),
        ],
    ]
    checkins = [
        {"business_id": key, "date": timestamps}
        for rows in zip(*batches, strict=True)
        for key, timestamps in rows
    ]
    feed(
        write_tables(tmp_path, {"checkin_raw": checkins}),
        "checkin_raw",
        counts.keep_daily_checkins,
    )
    expected = [
        ("b", pre_epoch.date(), 1, pre_epoch, pre_epoch),
        ("b", noon.date(), 3, early, late),
        ("c", noon.date(), 1, noon, noon),
    ]
    assert_rows_equal(counts.daily_checkins_table(spark, out_dir).read(), expected)
    assert len(list(Path(out_dir).glob("streams/checkin_daily/progress/state/*"))) == 1


def test_pair_summaries(spark, awkward_dir, out_dir, feed):
    initial_df = read_input(spark, awkward_dir, "review_raw")
    feed(
        awkward_dir, "review_updates", partial(reviews.keep_pair_summaries, initial_df)
    )
    expected_sql = refresh_sql.after_deliveries_sql(integration_sql.REVIEW_PAIR_SUMMARY)
    assert_matches_sql(
        reviews.pair_summaries_table(spark, out_dir).read(), awkward_dir, expected_sql
    )


def test_listing_history_with_records_out_of_order(spark, awkward_dir, out_dir, feed):
    initial_df = read_input(spark, awkward_dir, "business_raw")
    feed(
        awkward_dir,
        "business_updates",
        partial(listings.keep_listing_history, initial_df, run_date=FIRST_RUN_DATE),
    )
    assert_matches_sql(
        listings.listing_history_table(spark, out_dir).read(),
        awkward_dir,
        listings_sql.BUSINESS_HISTORY,
    )


def write_review_updates(data_dir, *overrides):
    valid_row = {"batch_date": date(2024, 1, 15), "date": "2024-01-08 00:00:00"}
    valid_row |= {"stars": 3.0, "useful": 0, "funny": 0, "cool": 0}
    return write_tables(
        data_dir,
        {
            "review_updates": [
                valid_row | {"update_id": n} | row for n, row in enumerate(overrides)
            ]
        },
    )


def test_delivery_quality_metrics(spark, tmp_path, out_dir, feed):
    rows = [{}, {"stars": -1.0, "cool": None}, {"funny": 2**31}]
    rows += [{"date": "2024-01-07 23:59:59"}, {"date": "2024-01-08"}]
    data_dir = write_review_updates(tmp_path, *rows, {"batch_date": date(2024, 1, 8)})
    feed(data_dir, "review_updates", counts.watch_delivery_faults)
    expected = [
        (date(2024, 1, 15), 5, 1, 2, 2, 1, 1),
        (date(2024, 1, 8), 1, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(counts.delivery_faults_table(spark, out_dir).read(), expected)


def test_enrichment_keeps_unmatched_rows_and_fans_out_on_conflicting_matches(
    spark, tmp_path, out_dir, feed
):
    businesses = [
        ("b1", "Old", "X", "Y"),
        ("b1", "New", "X", "Y"),
        ("", "Blank", "X", "Y"),
        (None, "Null", "X", "Y"),
    ]
    enrich = partial(
        reviews.enrich_arriving_reviews,
        businesses=spark.createDataFrame(
            businesses, "business_id string, name string, city string, state string"
        ),
        users=spark.createDataFrame(
            [("u1", "Una")] * 2, "user_id string, user_name string"
        ),
    )
    rows = [
        {"business_id": "b-1", "user_id": "u_1"},
        {"business_id": "--"},
        {},
        {"business_id": "b1", "cool": -1},
    ]
    feed(write_review_updates(tmp_path, *rows), "review_updates", enrich)
    enriched_df = (
        reviews.enriched_reviews_table(spark, out_dir)
        .read()
        .select("update_id", "business_name", "user_name")
    )
    assert_rows_equal(
        enriched_df,
        [(0, "Old", "Una"), (0, "New", "Una"), (1, "Blank", None), (2, None, None)],
    )


def test_files_are_ingested_exactly_once(spark, tmp_path, out_dir, crash_after_saving):
    # Synthetic JSON lines, including deliberately malformed ones.
    lines_by_file = {
        "first.json": [*MALFORMED_LINES, json.dumps({"business_id": "b"})],
        "second.json": EDGE_CASE_LINES,
    }
    start_query = partial(
        ingest.ingest_files,
        spark,
        str(tmp_path / "export"),
        out_dir,
        AVAILABLE_NOW_TRIGGER,
    )
    for name, lines in lines_by_file.items():
        write_export(
            tmp_path / "export",
            {f"{dataset}/{name}": lines for dataset in [*DATASET_SCHEMAS, "photo"]},
        )
        crash_after_saving(start_query)
        start_query().awaitTermination()

    expected = []
    for dataset in DATASET_SCHEMAS:
        classified_lines = {
            name: [classify_line(dataset, line) for line in lines]
            for name, lines in lines_by_file.items()
        }
        records = [
            (*record.values(), name)
            for name in lines_by_file
            for _, record in classified_lines[name]
            if record
        ]
        assert_rows_equal(ingest.ingested(spark, out_dir, dataset).read(), records)
        for name in lines_by_file:
            outcomes = Counter(outcome for outcome, _ in classified_lines[name])
            expected.append(
                (
                    dataset,
                    name,
                    outcomes["loaded"],
                    outcomes["not_an_object"] + outcomes["wrong_type"],
                )
            )
    assert_rows_equal(ingest.count_ingested_lines(spark, out_dir), expected)


def test_files_are_loaded_explicitly_skipped_or_reported_as_unmatched(
    spark, tmp_path, out_dir
):
    file_names = [
        "Reviews_2.json",
        "user_review_4.json",
        "photo.json",
        "notes.txt",
        "remarks.json",
    ]
    export_dir = write_export(
        tmp_path / "export", dict.fromkeys(file_names, ["{}", "{}"])
    )
    layout = ExportLayout({"*.txt": SKIPPED, "remarks*": "tip"})
    ingest.ingest_files(
        spark, export_dir, out_dir, AVAILABLE_NOW_TRIGGER, layout
    ).awaitTermination()
    assert_rows_equal(
        ingest.count_ingested_lines(spark, out_dir),
        [("review", file_names[0], 2, 0), ("tip", file_names[4], 2, 0)],
    )
    unmatched_df = ingest.ingested(spark, out_dir, ingest.STRAY_FILES).read()
    assert_rows_equal(
        unmatched_df,
        [("user_review_4.json", "ambiguous", 2), ("photo.json", "unclaimed", 2)],
    )


@pytest.mark.parametrize("name", ["pair_summary", "business_history", "review_enrich"])
def test_single_row_batch_scans_one_bucket_per_table(
    spark, sample_dir, tmp_path, out_dir, monkeypatch, name
):
    table_name = "business_updates" if name == "business_history" else "review_updates"
    landing_dir = tmp_path / f"{table_name}.parquet"
    landing_dir.mkdir()
    for table_path in Path(sample_dir).glob("*_raw.parquet"):
        shutil.copy(table_path, tmp_path)
    source_table = pq.read_table(Path(sample_dir, landing_dir.name))

    def stream_row(index):
        pq.write_table(source_table.slice(index, 1), landing_dir / f"{index}.parquet")
        query = stream_jobs()[name](
            spark, str(tmp_path), out_dir, AVAILABLE_NOW_TRIGGER
        )
        query.awaitTermination()
        return query

    stream_row(0)
    original_scan, buckets_per_scan = Table.scan, []
    monkeypatch.setattr(
        Table,
        "scan",
        lambda *args: buckets_per_scan.append(len(args[-1])) or original_scan(*args),
    )
    assert sum(progress.numInputRows for progress in stream_row(1).recentProgress) < 10
    assert set(buckets_per_scan) == {1}
