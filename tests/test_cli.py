"""End-to-end CLI tests covering the lifecycle of a history table."""

import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from refinery.catalog import batch_jobs, get_job_summary, stream_jobs
from refinery.cli import main
from refinery.plans import cleaning_sql, deliveries_sql, history_sql
from refinery.plans.history import open_history
from refinery.schemas import DATASET_SCHEMAS
from refinery.sources.tables import Table
from refinery.streaming import counts, ingest
from tests.awkward import generate_edge_case_tables, write_export
from tests.support import assert_matches_sql, assert_rows_equal


def test_restored_history_accepts_new_deliveries(spark, awkward_dir, tmp_path):
    live_dir, restored_dir, backup_dir = (
        str(tmp_path / name) for name in ("live", "restored", "backups")
    )
    main(
        ["start", "--data", awkward_dir, "--out", live_dir, "--date", "2024-01-01"],
        spark,
    )
    main(
        ["backup", "--out", live_dir, "--backups", backup_dir, "--date", "2024-01-02"],
        spark,
    )
    main(
        [
            "restore",
            "--out",
            restored_dir,
            "--backups",
            backup_dir,
            "--date",
            "2024-01-02",
        ],
        spark,
    )
    main(["deliver", "--data", awkward_dir, "--out", restored_dir], spark)
    main(["as-of", "--out", restored_dir, "--date", "2024-01-15"], spark)

    assert_matches_sql(
        open_history(spark, live_dir).read(),
        awkward_dir,
        history_sql.HISTORY_INITIAL_LOAD,
    )
    assert_matches_sql(
        Table(spark, f"{restored_dir}/as_of/2024-01-15").read(),
        awkward_dir,
        deliveries_sql.HISTORY_AS_OF,
    )


def test_load_supports_field_aliases(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    files = {
        f"{dataset}_1.json": [
            json.dumps(row).replace("member_since", "joined")
            for row in tables[f"{dataset}_raw"]
        ]
        for dataset in DATASET_SCHEMAS
    }
    path_args = [
        "--export",
        write_export(tmp_path / "export", files),
        "--out",
        str(tmp_path),
    ]
    main(
        [
            "load",
            *path_args,
            "--date",
            "2024-01-01",
            "--alias",
            "user.member_since=joined",
        ],
        spark,
    )
    assert_matches_sql(
        open_history(spark, tmp_path).read(),
        awkward_dir,
        history_sql.HISTORY_INITIAL_LOAD,
    )
    with pytest.raises(SystemExit):
        main(["load", *path_args, "--alias", "user.joined=member_since"], spark)


def make_review_json(user_id, review_date):
    defaults = {"stars": 4, "useful": 0, "funny": 0, "cool": 0}
    return json.dumps(
        defaults
        | {"user_id": user_id, "business_id": "b", "date": f"{review_date} 12:00:00"}
    )


def test_json_exports_and_deliveries_close_and_add_versions(spark, tmp_path):
    def ingest_export(command, run_date, files):
        export_dir = write_export(tmp_path / run_date, files)
        main(
            [
                command,
                "--export",
                export_dir,
                "--out",
                str(tmp_path / "out"),
                "--date",
                run_date,
            ],
            spark,
        )
        history_df = open_history(spark, tmp_path / "out").read()
        return history_df.selectExpr(
            "user_id",
            "num_of_user_who_reviewed",
            "business_name",
            "month(start_date)",
            "flag",
        )

    business = {"business_id": "b", "stars": 4, "review_count": 1, "categories": "Tea"}
    first_export = {
        "checkin.json": [],
        "user.json": [],
        "review.json": [make_review_json("ann", "2023-05-05")],
    }
    first_export["business.json"] = [json.dumps(business | {"name": "Old"})]
    first_export["tip.json"] = [json.dumps({"business_id": "b", "compliment_count": 0})]
    assert_rows_equal(
        ingest_export("load", "2024-01-01", first_export), [("ann", 1, "Old", 1, True)]
    )

    second_export = first_export | {
        "reviews_2.json": [
            make_review_json("ann", "2024-01-20"),
            make_review_json("bo", "2024-01-21"),
        ]
    }
    expected = [("ann", 1, "Old", 1, False), ("ann", 2, "Old", 2, True)]
    assert_rows_equal(
        ingest_export("merge", "2024-02-01", second_export),
        [*expected, ("bo", 2, "Old", 2, True)],
    )

    renamed_business_files = {"business.json": [json.dumps(business | {"name": "New"})]}
    renamed_business_files["review.json"] = [make_review_json("bo", "2024-02-20")]
    expected += [("bo", 2, "Old", 2, False), ("bo", 2, "New", 3, True)]
    for _ in range(2):
        assert_rows_equal(
            ingest_export("deliver-json", "2024-03-01", renamed_business_files),
            expected,
        )
    new_reviewer_files = {"review.json": [make_review_json("cy", "2024-03-20")]}
    expected += [("cy", 3, "New", 4, True)]
    assert_rows_equal(
        ingest_export("deliver-json", "2024-04-01", new_reviewer_files), expected
    )
    first_tip_files = {
        "tip.json": [json.dumps({"business_id": "c", "compliment_count": 0})]
    }
    assert_rows_equal(
        ingest_export("deliver-json", "2024-05-01", first_tip_files),
        [*expected, (None, None, None, 5, True)],
    )


def test_deliver_reports_waiting_row_count(spark, awkward_dir, tmp_path, capsys):
    def deliver_and_count_waiting(*options):
        main(
            ["deliver", "--data", awkward_dir, "--out", str(tmp_path), *options], spark
        )
        return int(capsys.readouterr().out.split("|")[-2])

    main(
        [
            "start",
            "--data",
            awkward_dir,
            "--out",
            str(tmp_path),
            "--date",
            "2025-01-01",
        ],
        spark,
    )
    assert deliver_and_count_waiting() == sum(
        len(rows)
        for name, rows in generate_edge_case_tables().items()
        if name.endswith("_updates")
    )
    assert (
        deliver_and_count_waiting("--late-date", "2025-01-02")
        == deliver_and_count_waiting()
        == 0
    )
    assert (
        not open_history(spark, tmp_path)
        .read()
        .filter("start_date = '2025-01-02'")
        .isEmpty()
    )


def test_job_writes_result_and_side_outputs(spark, awkward_dir, tmp_path):
    main(["job", "tip_clean", "--data", awkward_dir, "--out", str(tmp_path)], spark)
    queries_by_table = {
        "results/tip_clean": cleaning_sql.TIP_CLEAN,
        "tip_count": cleaning_sql.TIP_COUNT,
        "tip_quality_report": cleaning_sql.TIP_QUALITY_REPORT,
    }
    for table_name, query in queries_by_table.items():
        assert_matches_sql(
            Table(spark, tmp_path / table_name).read(), awkward_dir, query
        )


def test_job_accepts_date_options(spark, awkward_dir, tmp_path):
    path_args = ["--data", awkward_dir, "--out", str(tmp_path)]
    main(["job", "history_initial_load", *path_args, "--run-date", "2025-03-04"], spark)
    assert_rows_equal(
        open_history(spark, tmp_path).read().select("start_date").distinct(),
        [(date(2025, 3, 4),)],
    )


def test_stream_once_processes_available_files(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "in" / "tip_raw.parquet"
    out_dir = str(tmp_path / "out")
    landing_dir.mkdir(parents=True)
    shutil.copy(f"{awkward_dir}/tip_raw.parquet", landing_dir / "first.parquet")
    main(
        [
            "stream",
            "tip_count",
            "--source",
            str(landing_dir.parent),
            "--out",
            out_dir,
            "--once",
        ],
        spark,
    )
    assert_matches_sql(
        counts.tip_counts_table(spark, out_dir).read(),
        awkward_dir,
        cleaning_sql.TIP_COUNT,
    )


def test_job_and_stream_can_share_output_directory(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    for file_name in ("tip_1.json", "tip_2.json"):
        # The malformed line is synthetic test data.
        export_dir = write_export(tmp_path / "export", {file_name: ["cut off {"]})
        main(
            [
                "stream",
                "json_ingest",
                "--source",
                export_dir,
                "--out",
                out_dir,
                "--once",
            ],
            spark,
        )
        main(
            [
                "job",
                "load_quarantine",
                "--data",
                awkward_dir,
                "--out",
                out_dir,
                "--no-copy",
            ],
            spark,
        )
    assert_rows_equal(
        ingest.count_ingested_lines(spark, out_dir),
        [("tip", "tip_1.json", 0, 1), ("tip", "tip_2.json", 0, 1)],
    )


@pytest.mark.parametrize("name", sorted(stream_jobs().keys() - {"json_ingest"}))
def test_each_table_stream_starts_and_writes_rows(spark, awkward_dir, tmp_path, name):
    for table_path in Path(awkward_dir).glob("*.parquet"):
        (tmp_path / "in" / table_path.name).mkdir(parents=True)
        shutil.copy(table_path, tmp_path / "in" / table_path.name)
    main(
        [
            "stream",
            name,
            "--source",
            str(tmp_path / "in"),
            "--out",
            str(tmp_path / "out"),
            "--once",
        ],
        spark,
    )
    assert list(tmp_path.glob("out/streams/*/progress/commits/0"))
    assert any(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("out/**/*.parquet")
    )


@pytest.mark.parametrize("name", ["nothing", "clean_tips", "_merge_inputs"])
def test_rejects_unknown_jobs(name, capsys):
    with pytest.raises(SystemExit):
        main(["job", name, "--data", "in", "--out", "out"])
    assert "invalid choice" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "jobs"), [("job", batch_jobs), ("stream", stream_jobs)]
)
def test_help_lists_job_summaries(command, jobs, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {get_job_summary(job)}" in help_text
        for name, job in jobs().items()
    )
