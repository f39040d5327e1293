"""The whole job from end to end: clean, integrate, start the history, detect changes and merge them."""

import json
import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from refinery.operators.combine import union_labelled
from refinery.plans import cleaning
from refinery.plans.audits import list_datasets
from refinery.plans.baseline import Baseline, listings_by_raw_id, profiles_by_raw_id
from refinery.plans.file_deliveries import ACTIVITY_DATASETS, get_dataset_paths
from refinery.plans.history import (
    FIRST_RUN_DATE,
    MERGE_DATE,
    merge_export,
    open_history,
    start_history,
)
from refinery.plans.integration import (
    PAIR_KEY,
    UnifiedParts,
    join_counts,
    select_listing_details,
    select_profile_details,
    summarise_pairs,
)
from refinery.plans.loading import load_datasets
from refinery.plans.refresh import Increment
from refinery.schemas import DATASET_SCHEMAS
from refinery.session import run_concurrently
from refinery.sources.export_layout import ExportLayout
from refinery.sources.files import Folder
from refinery.sources.history_table import HistoryTable
from refinery.sources.inputs import Deliveries, RawData
from refinery.sources.scratch import resolve_output_folder
from refinery.sources.tables import Table, save_missing_tables, save_tables

logger = logging.getLogger(__name__)

_HISTORY_TABLE_NAME = "history_scd2_apply"
MANIFEST_TABLES = (
    "business_clean",
    "checkin_clean",
    "review_clean",
    "reviewed_user_count",
    "tip_clean",
    "tip_count",
    "user_clean",
    "unified_table",
    "history_detect_changes",
    _HISTORY_TABLE_NAME,
)


def build_quality_reports(raw: RawData) -> dict[str, DataFrame]:
    """The four reports on negative and missing numbers, by table name."""
    return {
        "business_quality_report": cleaning.report_business_quality(raw.business),
        "review_quality_report": cleaning.report_review_quality(raw.review),
        "tip_quality_report": cleaning.report_tip_quality(raw.tip),
        "user_quality_report": cleaning.report_user_quality(raw.user),
    }


def files_to_history(
    spark: SparkSession,
    export_dir: str,
    out_dir: str,
    run_date: date,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Turn a JSON export into the first version of the history, and return that as read back.

    Beside the history it saves each dataset's quarantine and line ledger, an inventory and the four
    quality reports. Running it again replaces all of them.
    """
    return _ingest_export(spark, export_dir, out_dir, run_date, layout, start_history)


def merge_files(
    spark: SparkSession,
    export_dir: str,
    out_dir: str,
    run_date: date,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Like ``files_to_history`` for a later full export, which is merged into the history as new versions."""
    open_history(spark, out_dir).finished()
    return _ingest_export(spark, export_dir, out_dir, run_date, layout, merge_export)


def _ingest_export(
    spark: SparkSession,
    export_dir: str,
    out_dir: str,
    run_date: date,
    layout: ExportLayout,
    update: Callable[..., DataFrame],
) -> DataFrame:
    loaded = load_datasets(
        spark, export_dir, DATASET_SCHEMAS, f"{out_dir}/loaded", layout
    )
    raw = RawData(**{name: dataset.rows for name, dataset in loaded.items()})
    activity = get_dataset_paths(
        {name: loaded[name] for name in ACTIVITY_DATASETS}, out_dir
    )
    history, _ = run_concurrently(
        spark,
        lambda: update(open_history(spark, out_dir), raw, run_date, activity=activity),
        lambda: save_tables(
            spark,
            out_dir,
            {"dataset_inventory": list_datasets(raw), **build_quality_reports(raw)},
        ),
    )
    return history


class FullRun:
    """One restartable run over the Parquet inputs of ``data_dir``, saving a table per result in ``out_dir``.

    Every stage reads what the stages before it saved. A table counts as done only once it is
    published, so starting again redoes exactly the unfinished tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        run_date: date,
        merge_date: date,
    ):
        if merge_date <= run_date:
            raise ValueError(
                f"the merge date {merge_date} must come after the first run date {run_date}"
            )
        self.spark = spark
        self.data_dir = str(data_dir)
        self.out_dir = str(out_dir)
        self.run_date = run_date
        self.merge_date = merge_date
        self.raw = RawData.read(spark, data_dir)
        self.deliveries = Deliveries.read(spark, data_dir)
        self.history = HistoryTable(spark, f"{out_dir}/{_HISTORY_TABLE_NAME}", PAIR_KEY)
        self._claim_output()

    def run(self) -> DataFrame:
        """Do whatever is left to do, and return the manifest."""

        def in_turn(*stages: Callable[[], None]) -> None:
            for stage in stages:
                logger.info("stage %s", stage.__name__)
                stage()

        in_turn(self.clean)
        # The changes follow from the cleaned tables alone, so they needn't wait for the history.
        branches = [(self.integrate, self.start_history), (self.detect_changes,)]
        run_concurrently(
            self.spark, *(partial(in_turn, *stages) for stages in branches)
        )
        in_turn(self.merge)
        return self.manifest()

    def clean(self) -> None:
        """Save the cleaned datasets, the quality reports and the counts per business."""
        raw = self.raw
        self._save_unfinished(
            {
                "business_clean": cleaning.clean_businesses(raw.business),
                "checkin_clean": cleaning.count_checkins(raw.checkin),
                "review_clean": cleaning.clean_reviews(raw.review),
                "tip_clean": cleaning.clean_tips(raw.tip),
                "user_clean": cleaning.clean_users(raw.user),
                **build_quality_reports(raw),
            }
        )
        self._save_unfinished(
            {
                "reviewed_user_count": cleaning.count_reviewing_users(
                    self.read("review_clean")
                ),
                "tip_count": cleaning.count_tips(self.read("tip_clean")),
            }
        )

    def integrate(self) -> None:
        """Save the unified table."""
        parts = UnifiedParts(
            counts=self._counts,
            listings=select_listing_details(self.read("business_clean")),
            pairs=summarise_pairs(self.read("review_clean")),
            profiles=select_profile_details(cleaning.get_valid_accounts(self.raw.user)),
        )
        self._save_unfinished({"unified_table": parts.unify()})

    def start_history(self) -> None:
        """Save the unified table as version 1 of the history."""
        if not self.history.exists():
            self.history.start(self.read("unified_table"), self.run_date)

    def detect_changes(self) -> None:
        """Save the unified rows that the deliveries add or give a later review."""
        changes = self._table("history_detect_changes")
        if not changes.exists():
            baseline = Baseline(
                counts=self._counts,
                listings=listings_by_raw_id(self.raw.business),
                reviews=cleaning.hash_review_text(self.read("review_clean")),
                profiles=profiles_by_raw_id(self.raw.user),
            )
            changes.overwrite(
                Increment.of(
                    baseline, self.deliveries.all_on(self.merge_date)
                ).changes()
            )

    def merge(self) -> None:
        """Merge the saved changes into the history."""
        if self.merge_date not in self.history.run_dates():
            self.history.merge(self.read("history_detect_changes"), self.merge_date)

    def manifest(self) -> DataFrame:
        """Per saved table, the rows and distinct businesses found on reading it back (none for users)."""

        def measure(rows: DataFrame) -> DataFrame:
            businesses = (
                count_distinct("business_id")
                if "business_id" in rows.columns
                else lit(0)
            )
            return rows.agg(
                count("*").alias("num_rows"),
                businesses.cast("bigint").alias("num_businesses"),
            )

        return union_labelled(
            {name: measure(self.read(name)) for name in MANIFEST_TABLES}, "table_name"
        )

    def read(self, name: str) -> DataFrame:
        """The rows of one of the run's finished tables."""
        return self._table(name).read()

    @cached_property
    def _counts(self) -> DataFrame:
        return join_counts(
            self.read("tip_count"),
            self.read("checkin_clean"),
            self.read("reviewed_user_count"),
        )

    def _table(self, name: str) -> Table:
        return (
            self.history
            if name == _HISTORY_TABLE_NAME
            else Table(self.spark, f"{self.out_dir}/{name}")
        )

    def _save_unfinished(self, tables: Mapping[str, DataFrame]) -> None:
        save_missing_tables(self.spark, self.out_dir, tables)

    def _claim_output(self) -> None:
        """Refuse to resume a run that had other parameters, whose finished tables would be the wrong ones."""
        wanted = {
            "data_dir": self.data_dir,
            "run_date": str(self.run_date),
            "merge_date": str(self.merge_date),
        }
        folder = Folder(self.spark, self.out_dir)
        if not folder.has("run.json"):
            folder.write_new("run.json", json.dumps(wanted))
        elif (found := json.loads(folder.read_text("run.json"))) != wanted:
            raise ValueError(
                f"{self.out_dir} belongs to a run with other parameters: {found}"
            )


def etl_full_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    merge_date: date = MERGE_DATE,
) -> DataFrame:
    """Run the whole job, going on from wherever an earlier run stopped, and return the manifest."""
    return FullRun(
        spark, data_dir, resolve_output_folder(spark, out_dir), run_date, merge_date
    ).run()
