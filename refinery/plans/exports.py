"""Exports for downstream consumers outside Spark."""

import logging
from collections.abc import Iterable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from refinery.operators.combine import union_all, union_labelled
from refinery.operators.distinct import count_distinct_keys
from refinery.operators.history import VALIDITY
from refinery.operators.joins import join_on
from refinery.plans import cleaning
from refinery.plans.deliveries import DeliveryLoader
from refinery.plans.history import FIRST_RUN_DATE
from refinery.plans.integration import PAIR_KEY
from refinery.session import run_concurrently
from refinery.sources.history_table import (
    get_out_of_scope_folders,
    get_in_scope_folders,
)
from refinery.sources.inputs import RawData, read_input
from refinery.sources.publications import publish_snapshot, read_published_folders
from refinery.sources.scratch import materialize, resolve_output_folder
from refinery.sources.sorted_files import export_sorted, write_sorted
from refinery.sources.tables import Table

logger = logging.getLogger(__name__)


def summarise_periods(history: DataFrame) -> DataFrame:
    """Return the row count, distinct user-business pair count and latest review date per validity period."""
    period_stats = history.groupBy(*VALIDITY).agg(
        count("*").alias("num_rows"),
        F.max("latest_review_date").alias("latest_review_date"),
    )
    periods = join_on(
        period_stats,
        count_distinct_keys(history, VALIDITY, PAIR_KEY),
        VALIDITY,
        match_nulls=True,
    )
    return periods.select(
        *VALIDITY, "num_rows", col("count").alias("num_pairs"), "latest_review_date"
    )


def _combine_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Combine partial ``summarise_periods`` results, which must cover disjoint pairs within each period."""
    periods = union_all(summaries).groupBy(*VALIDITY)
    return periods.agg(
        F.sum("num_rows").alias("num_rows"),
        F.sum("num_pairs").alias("num_pairs"),
        F.max("latest_review_date").alias("latest_review_date"),
    )


def review_sorted_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export cleaned reviews by ascending business ID and return each with its business's first row position."""
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/review_export")
    exported = export_sorted(
        cleaning.clean_reviews(read_input(spark, data_dir, "review_raw")),
        table,
        "business_id",
    )
    logger.info("the ordered files are in %s", *table.paths())
    return exported.select("review_id", "business_id", "review_date", "first_position")


def clean_tables_sorted_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the other cleaned tables and per-business counts sorted by ID, and return each ID's row range."""
    raw, out_dir = RawData.read(spark, data_dir), resolve_output_folder(spark, out_dir)
    tables = {
        "business_clean": (cleaning.clean_businesses(raw.business), "business_id"),
        "checkin_clean": (cleaning.count_checkins(raw.checkin), "business_id"),
        "reviewed_user_count": (
            cleaning.count_reviewing_users(cleaning.get_valid_reviews(raw.review)),
            "business_id",
        ),
        "tip_clean": (cleaning.clean_tips(raw.tip), "business_id"),
        "tip_count": (cleaning.count_tips(cleaning.clean_tips(raw.tip)), "business_id"),
        "user_clean": (cleaning.clean_users(raw.user), "user_id"),
    }

    def export_table(name: str, df: DataFrame, sort_key: str) -> tuple[str, DataFrame]:
        table = Table(spark, f"{out_dir}/{name}_export")
        row_ranges = write_sorted(df, table, sort_key)
        logger.info("the ordered files of %s are in %s", name, *table.paths())
        return name, row_ranges.withColumnRenamed(sort_key, "sort_id")

    export_tasks = (
        partial(export_table, name, df, sort_key)
        for name, (df, sort_key) in tables.items()
    )
    return union_labelled(dict(run_concurrently(spark, *export_tasks)), "table_name")


def history_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    publish_dir: str | None = None,
) -> DataFrame:
    """Publish and summarise a plain Parquet snapshot of the history after the initial load and each delivery.

    Snapshots are written to ``publish_dir`` (default ``<out_dir>/published``). Each is summarised from its
    published files before the next delivery is applied. A run interrupted between applying and publishing a
    delivery publishes it first on restart. Pairs with no review in any delivery are stored in files shared
    across snapshots, which are copied and summarised only once.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    publish_path = publish_dir or f"{out_dir}/published"
    loader = DeliveryLoader.open(spark, data_dir, out_dir, run_date)

    def get_summary_table(publish_date: date) -> Table:
        return Table(spark, f"{out_dir}/publication_summaries/{publish_date}")

    @cache
    def summarise_shared_folder(folder: str) -> DataFrame:
        return materialize(
            summarise_periods(read_published_folders(spark, publish_path, [folder]))
        )

    def publish(publish_date: date) -> None:
        publish_snapshot(loader.history, publish_path, publish_date)
        version = loader.history.finished()
        shared_summaries = [
            summarise_shared_folder(folder)
            for folder in get_out_of_scope_folders(version, loader.scope)
        ]
        in_scope_summary = summarise_periods(
            read_published_folders(
                spark, publish_path, get_in_scope_folders(version, loader.scope)
            )
        )
        get_summary_table(publish_date).overwrite(
            _combine_summaries([*shared_summaries, in_scope_summary]).select(
                lit(publish_date).alias("publish_date"), "*"
            )
        )

    publish(loader.history.run_dates()[-1])
    for batch_date in loader.pending():
        loader.apply(batch_date)
        publish(batch_date)
    return union_all(
        summary.read()
        for summary in map(get_summary_table, loader.history.run_dates())
        if summary.exists()
    )
