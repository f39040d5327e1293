"""Tests for job side outputs and data quality checks."""

from datetime import date

import pytest

from refinery.errors import DataCheckError
from refinery.plans import cleaning, cleaning_sql, rejects
from refinery.plans.listings import business_history
from refinery.plans.repairs import review_outlier_filter
from refinery.sources.tables import Table
from tests.awkward import write_tables
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (cleaning.business_clean, ["business_quality_report"]),
        (cleaning.review_clean, ["review_quality_report", "reviewed_user_count"]),
        (cleaning.user_clean, ["user_quality_report"]),
    ],
)
def test_cleaning_jobs_write_reports(spark, awkward_dir, tmp_path, job, names):
    job(spark, awkward_dir, tmp_path)
    for name in names:
        assert_matches_sql(
            Table(spark, tmp_path / name).read(),
            awkward_dir,
            getattr(cleaning_sql, name.upper()),
        )


def test_listings_with_missing_ids_or_conflicts_are_quarantined(spark, tmp_path):
    initial_records = [
        ("b-1", "One"),
        ("b_1", "Other"),
        ("b2", "Same"),
        (" b2", "Same"),
        ("--", "Blank"),
    ]
    updates = [(None, "Nameless"), ("b1", "Settled")]
    tables = {
        "business_raw": [
            {"business_id": key, "name": name} for key, name in initial_records
        ],
        "business_updates": [
            {
                "update_id": n,
                "batch_date": date(2024, 1, 8),
                "business_id": key,
                "name": name,
            }
            for n, (key, name) in enumerate(updates)
        ],
    }
    business_history(spark, write_tables(tmp_path, tables), tmp_path)
    quarantine_df = (
        Table(spark, tmp_path / "business_quarantine")
        .read()
        .select("business_id", "name", "reason")
    )
    conflicting_rows = [
        (*record, "conflicting_first_records") for record in initial_records[:2]
    ]
    assert_rows_equal(
        quarantine_df,
        [*conflicting_rows, ("--", "Blank", "no_id"), (None, "Nameless", "no_id")],
    )


def test_outlier_filter_writes_thresholds_and_outliers(spark, tmp_path):
    reviews = [
        {"review_id": f"r{n}", "stars": 3.0, "useful": n, "funny": 1, "cool": 0}
        for n in range(1, 1001)
    ]
    reviews[0]["stars"] = 6.0
    filtered_df = review_outlier_filter(
        spark, write_tables(tmp_path, {"review_raw": reviews}), tmp_path
    )
    assert_rows_equal(
        Table(spark, tmp_path / "review_vote_limits").read(), [(999, 1, 0)]
    )
    assert_rows_equal(
        Table(spark, tmp_path / "review_outliers").read().select("review_id"),
        [("r1",), ("r1000",)],
    )
    assert filtered_df.count() == 998


def test_review_rejects_fails_on_row_count_mismatch(spark, awkward_dir, monkeypatch):
    original_reject_reviews = rejects.reject_reviews
    monkeypatch.setattr(
        rejects,
        "reject_reviews",
        lambda raw_df: original_reject_reviews(raw_df).offset(1),
    )
    with pytest.raises(DataCheckError, match="went missing"):
        rejects.review_rejects(spark, awkward_dir)
