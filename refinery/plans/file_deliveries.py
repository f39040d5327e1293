"""Apply a delivery of JSON files to the history table, using only those files and previously saved state.

Reviews, tips and check-ins are appended. Businesses and users are upserted by ID. If an ID appears more than
once, the last record by file name and then line position takes precedence.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from refinery.errors import TableNotFoundError
from refinery.functions.digests import fingerprint
from refinery.functions.strings import alphanumeric
from refinery.operators.combine import union_all, union_labelled
from refinery.operators.history import check_periods
from refinery.operators.joins import join_on, semi_join
from refinery.plans.baseline import Baseline, listings_by_raw_id, profiles_by_raw_id
from refinery.plans.cleaning import (
    count_reviewing_users,
    hash_review_text,
    get_valid_reviews,
)
from refinery.plans.history import open_baseline, open_history, prepare_versions
from refinery.plans.integration import (
    PAIR_KEY,
    UNIFIED_COLUMNS,
    join_counts,
    count_tips_and_checkins,
)
from refinery.plans.loading import LoadResult, load_datasets
from refinery.plans.refresh import Increment, get_details_per_run
from refinery.schemas import DATASET_SCHEMAS
from refinery.sources.export_layout import ExportLayout
from refinery.sources.inputs import Deliveries, RawData
from refinery.sources.json_lines import POSITION_COLUMN, loaded_rows
from refinery.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Datasets for which the baseline stores only aggregate counts.
ACTIVITY_DATASETS = ("checkin", "tip")
_BUSINESS_KEY = ("business_id",)

# Paths to each dataset's parsed lines, relative to the output folder. These folders are immutable.
DatasetPaths = Mapping[str, Sequence[str]]


def get_dataset_paths(
    load_results: Mapping[str, LoadResult], out_dir: str
) -> DatasetPaths:
    """Return the relative paths of the loaded datasets, which a history run records for later reads."""
    return {
        name: [path.removeprefix(f"{out_dir}/") for path in result.paths]
        for name, result in load_results.items()
    }


def deliver_files(
    spark: SparkSession,
    export_dir: str,
    out_dir: str,
    run_date: date,
    layout: ExportLayout = ExportLayout(),
) -> DataFrame:
    """Add a version for each user-business pair that is new or has a later review, and return the full history.

    Loaded and quarantined records are written under ``<out_dir>/delivered/<run_date>``. The delivery is recorded
    in the same commit that expires and inserts rows, so later deliveries build on it only if it succeeded.
    A delivery is skipped if it has no valid records or the same records were already applied from the same folder.
    """
    history = open_history(spark, out_dir)
    baseline = open_baseline(history, data_dir=None)
    previous_deliveries = history.fact("deliveries", [])
    available_datasets = [
        dataset
        for dataset, entries in layout.entries(spark, export_dir).items()
        if entries
    ]
    load_results = load_datasets(
        spark,
        export_dir,
        available_datasets,
        f"{out_dir}/delivered/{run_date}",
        layout,
        with_place=True,
    )
    checksums = _compute_checksums(load_results)
    idempotency_key = json.dumps([str(export_dir), checksums], sort_keys=True)
    if not checksums or any(
        delivery["identity"] == idempotency_key for delivery in previous_deliveries
    ):
        logger.info(
            "skipping %s, which is %s",
            export_dir,
            "already applied" if checksums else "empty",
        )
        return history.read()

    new_paths = get_dataset_paths(
        {name: load_results[name] for name in checksums}, out_dir
    )
    delivery_log = [
        *previous_deliveries,
        {"identity": idempotency_key, "lines": new_paths},
    ]
    delivery_paths = [delivery["lines"] for delivery in delivery_log]
    records = RawData(
        **{
            name: _read_delivered_records(
                spark, out_dir, name, delivery_paths, run_date
            )
            for name in DATASET_SCHEMAS
        }
    )
    deliveries = Deliveries(records.business, records.review, records.user).all_on(
        run_date
    )
    if any(name in paths for paths in delivery_paths for name in ACTIVITY_DATASETS):
        if not (export_paths := history.fact("activity")):
            raise TableNotFoundError(
                f"{history.location} needs a full JSON export to add tips or check-ins to"
            )
        counts = _recompute_activity_counts(
            records,
            {
                name: _read_loaded_dataset(spark, out_dir, name, export_paths)
                for name in ACTIVITY_DATASETS
            },
        )
        source = materialize(
            _build_count_updates(baseline, materialize(counts), deliveries, run_date)
        )
    else:
        source = materialize(Increment.of(baseline, deliveries).rows())
    staged_version = prepare_versions(
        history, source, run_date, deliveries=delivery_log
    )
    check_periods(semi_join(history.read(staged_version), source, PAIR_KEY), PAIR_KEY)
    return history.read(history.publish(staged_version))


def _compute_checksums(load_results: Mapping[str, LoadResult]) -> dict[str, str]:
    """Return a checksum for each non-empty dataset."""
    fingerprints = {
        name: result.rows.agg(*fingerprint(result.rows))
        for name, result in load_results.items()
    }
    checksum_rows = (
        union_labelled(fingerprints, "dataset").collect() if fingerprints else []
    )
    return {row.dataset: row.checksum for row in checksum_rows if row.num_rows}


def _read_loaded_dataset(
    spark: SparkSession,
    out_dir: str,
    dataset: str,
    paths: DatasetPaths,
    *metadata_columns: str,
) -> DataFrame:
    return loaded_rows(
        spark.read.parquet(*(f"{out_dir}/{path}" for path in paths[dataset])),
        dataset,
        *metadata_columns,
    )


def _read_delivered_records(
    spark: SparkSession,
    out_dir: str,
    dataset: str,
    delivery_paths: Sequence[DatasetPaths],
    run_date: date,
) -> DataFrame:
    """Read a dataset from all deliveries as one batch, with an ``update_id`` that preserves arrival order."""
    batches = [
        _read_loaded_dataset(spark, out_dir, dataset, paths, POSITION_COLUMN)
        .withColumn("update_id", struct(lit(index), POSITION_COLUMN))
        .drop(POSITION_COLUMN)
        for index, paths in enumerate(delivery_paths)
        if dataset in paths
    ]
    batches = batches or [
        spark.createDataFrame([], DATASET_SCHEMAS[dataset])
        .limit(0)
        .withColumn("update_id", lit(0))
    ]
    return union_all(batches).withColumn("batch_date", lit(run_date))


def _recompute_activity_counts(
    delivered: RawData, exported: Mapping[str, DataFrame]
) -> DataFrame:
    """Recompute tip and check-in counts only for businesses with a delivered tip or check-in."""
    join_key = alphanumeric("business_id").alias("_business")
    affected_keys = union_all(
        getattr(delivered, name).select(join_key) for name in ACTIVITY_DATASETS
    )

    def union_activity(name: str) -> DataFrame:
        existing_records = semi_join(
            exported[name].select("*", join_key), affected_keys, ["_business"]
        )
        return union_all(
            [existing_records, getattr(delivered, name)], DATASET_SCHEMAS[name].names
        )

    return count_tips_and_checkins(
        replace(delivered, **{name: union_activity(name) for name in ACTIVITY_DATASETS})
    )


def _build_count_updates(
    baseline: Baseline, counts: DataFrame, deliveries: Deliveries, run_date: date
) -> DataFrame:
    """Build the merge source using the updated ``counts``. A business's first tip adds all of its pairs."""
    reviewer_counts = baseline.counts.select(*_BUSINESS_KEY, "num_of_user_who_reviewed")
    updated_counts = join_on(counts, reviewer_counts, _BUSINESS_KEY, match_nulls=True)
    unchanged_counts = join_on(
        baseline.counts,
        counts.select(*_BUSINESS_KEY),
        _BUSINESS_KEY,
        "left_anti",
        match_nulls=True,
    )
    increment = Increment.of(
        replace(baseline, counts=unchanged_counts.unionByName(updated_counts)),
        deliveries,
    )

    new_businesses = join_on(
        counts, reviewer_counts, _BUSINESS_KEY, "left_anti", match_nulls=True
    )
    reviews = union_all(
        [baseline.reviews, hash_review_text(get_valid_reviews(deliveries.review))]
    )
    reviews = materialize(semi_join(reviews, new_businesses, _BUSINESS_KEY))
    businesses, users = (
        df.withColumn("run_date", lit(run_date)) for df in (new_businesses, reviews)
    )
    new_business_baseline = Baseline(
        counts=join_counts(new_businesses, count_reviewing_users(reviews)),
        listings=get_details_per_run(
            baseline.listings,
            deliveries.business,
            listings_by_raw_id,
            businesses,
            "business_id",
        ),
        reviews=reviews,
        profiles=get_details_per_run(
            baseline.profiles, deliveries.user, profiles_by_raw_id, users, "user_id"
        ),
    )
    return union_all([increment.rows(), new_business_baseline.unify()], UNIFIED_COLUMNS)
