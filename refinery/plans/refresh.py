"""Refresh the unified table with incremental deliveries and detect the resulting changes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, lit, when, zeroifnull

from refinery.operators.combine import check_rows_conserved, union_all, union_sparse
from refinery.operators.history import (
    OPEN_END,
    compare_tuples,
    detect_changes,
    differing_keys,
)
from refinery.operators.joins import join_on, left_join_many, selective_semi_join
from refinery.operators.merge import latest_per_key, upsert_rows
from refinery.plans.baseline import (
    RAW_ID,
    Baseline,
    listings_by_raw_id,
    profiles_by_raw_id,
)
from refinery.plans.cleaning import hash_review_text, get_valid_reviews
from refinery.plans.integration import (
    PAIR_KEY,
    PAIR_SUMMARY_COLUMNS,
    UNIFIED_COLUMNS,
    UnifiedParts,
    join_counts,
    count_tips_and_checkins,
    unify,
    add_unreviewed_businesses,
)
from refinery.schemas import DELIVERY_ORDER, REVIEW_SCHEMA
from refinery.session import run_concurrently
from refinery.sources.inputs import Deliveries, RawData, read_inputs
from refinery.sources.scratch import materialize, materialize_all

TRACKED_COLUMNS = (
    "business_name",
    "city",
    "state",
    "postal_code",
    "stars",
    "categories",
    "latest_review_date",
    "user_name",
)

# Validity interval of a record version in run dates, [since, until). A null bound is open-ended.
_PERIOD = ("since", "until")


def union_reviews(first: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the raw reviews of the initial export and later deliveries. Initial rows have a null ``batch_date``."""
    initial_reviews = first.withColumn("batch_date", lit(None).cast("date"))
    return union_all([initial_reviews, updates], [*REVIEW_SCHEMA.names, "batch_date"])


def upsert_records(records: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert the latest update for each non-null key into the raw records, matching on the uncleaned key."""
    latest_updates = latest_per_key(
        updates.filter(col(key).isNotNull()), [key], DELIVERY_ORDER
    )
    return upsert_rows(records, latest_updates, [key])


def refresh_raw_data(raw: RawData, deliveries: Deliveries) -> RawData:
    """Apply deliveries to the raw datasets: append reviews, and upsert businesses and users."""
    return replace(
        raw,
        business=upsert_records(raw.business, deliveries.business, "business_id"),
        review=union_reviews(raw.review, deliveries.review),
        user=upsert_records(raw.user, deliveries.user, "user_id"),
    )


def get_details_per_run(
    first: DataFrame,
    updates: DataFrame,
    extract_details: Callable[..., DataFrame],
    runs: DataFrame,
    key: str,
) -> DataFrame:
    """Return the distinct details per cleaned id and ``run_date`` in ``runs``, using ``upsert_records`` semantics.

    ``first`` holds the initial export's details by raw id. ``extract_details`` derives such details from raw records.
    """
    updates = updates.filter(col(key).isNotNull())
    first_update_dates = updates.groupBy(col(key).alias(RAW_ID)).agg(
        F.min("run_date").alias("replaced_on")
    )
    latest_updates = latest_per_key(
        updates, [key, "run_date"], DELIVERY_ORDER
    ).withColumnRenamed("run_date", "since")
    next_update_date = lead("since").over(Window.partitionBy(key).orderBy("since"))
    updated_details = extract_details(
        latest_updates.withColumn("until", next_update_date), *_PERIOD
    )

    versions = join_on(
        union_sparse(first, updated_details),
        runs.select(key, "run_date").distinct(),
        [key],
    )
    valid_until = when(col("since").isNull(), col("replaced_on")).otherwise(
        col("until")
    )
    versions = join_on(versions, first_update_dates, [RAW_ID], "left").withColumn(
        "until", valid_until
    )
    # Deduplicate, since raw ids that map to the same cleaned id can have identical details.
    return (
        versions.filter(_is_valid_on_run_date())
        .drop(RAW_ID, "replaced_on", *_PERIOD)
        .distinct()
    )


def summarise_pairs_per_run(first: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarise each user-business pair for the initial export (null ``run_date``) and each run that adds a review.

    Both inputs come from ``hash_review_text``. A review is included from the run in which it first appears.
    A pair has at most one row per run, and ``is_first`` and ``is_last`` flag its earliest and latest rows.
    """
    only_in_updates = count("run_date") == count("*")
    reviews = union_sparse(first, updates).groupBy(*first.columns)
    reviews = reviews.agg(when(only_in_updates, F.min("run_date")).alias("run_date"))
    run_totals = reviews.groupBy(*PAIR_KEY, "run_date").agg(
        F.sum("stars").alias("stars"),
        count("*").alias("reviews"),
        F.max("review_date").alias("latest"),
    )
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("run_date")
    cumulative_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return run_totals.select(
        *PAIR_KEY,
        "run_date",
        (
            F.sum("stars").over(cumulative_window)
            / F.sum("reviews").over(cumulative_window)
        ).alias("avg_stars_single_user"),
        F.max("latest").over(cumulative_window).alias("latest_review_date"),
        lag("reviews").over(pair_window).isNull().alias("is_first"),
        lead("reviews").over(pair_window).isNull().alias("is_last"),
    )


def get_reviewed_pairs(deliveries: Deliveries) -> DataFrame:
    """Return each valid delivered review's pair key, covering any ``Increment`` of these deliveries or a subset."""
    return get_valid_reviews(deliveries.review).select(*PAIR_KEY)


@dataclass(frozen=True)
class Increment:
    """The subset of the unified table whose pairs have a delivered review.

    Only a delivered review can add a pair or advance its latest review date, so a merge needs no other rows.
    ``pairs`` holds ``summarise_pairs_per_run`` for just those pairs. The initial export is read only via the baseline.
    """

    baseline: Baseline
    deliveries: Deliveries
    pairs: DataFrame

    @classmethod
    def of(cls, baseline: Baseline, deliveries: Deliveries) -> "Increment":
        """Eagerly summarise the delivered pairs. The deliveries must include ``run_date``."""
        delivered_reviews = _get_delivered_reviews(deliveries)
        pairs = summarise_pairs_per_run(
            selective_semi_join(baseline.reviews, delivered_reviews, PAIR_KEY),
            delivered_reviews,
        )
        return cls(baseline, deliveries, materialize(pairs))

    def rows(self) -> DataFrame:
        """Return the unified rows of the pairs that received a review on each ``run_date``, matching a full rebuild.

        Details are filtered to the reviewed ids and deduplicated before the join fans out, so the wide rows
        are never shuffled.
        """
        baseline = self.baseline
        deliveries = self.deliveries
        reviewed_pairs = self.pairs.filter(col("run_date").isNotNull())

        def join_listings() -> DataFrame:
            listings = get_details_per_run(
                baseline.listings,
                deliveries.business,
                listings_by_raw_id,
                reviewed_pairs,
                "business_id",
            )
            return left_join_many(
                self._counts_per_run(reviewed_pairs),
                materialize(listings),
                ["business_id", "run_date"],
            )

        def join_profiles() -> DataFrame:
            profiles = get_details_per_run(
                baseline.profiles,
                deliveries.user,
                profiles_by_raw_id,
                reviewed_pairs,
                "user_id",
            )
            return left_join_many(
                reviewed_pairs, materialize(profiles), ["user_id", "run_date"]
            )

        businesses, pairs = run_concurrently(
            reviewed_pairs.sparkSession, join_listings, join_profiles
        )
        return join_on(pairs, businesses, ["business_id", "run_date"]).select(
            *UNIFIED_COLUMNS, "run_date"
        )

    def pairs_before(self) -> DataFrame:
        """Return the same pairs as they appear in the initial export's unified table."""
        return add_unreviewed_businesses(
            self.pairs.filter(col("run_date").isNull()), self.baseline.counts
        )

    def changes(self) -> DataFrame:
        """Return the ``rows`` that are new or have a later review than in the initial export, with ``change_type``."""
        return find_later_reviews(self.rows(), self.pairs_before())

    def _counts_per_run(self, reviewed_pairs: DataFrame) -> DataFrame:
        """Return each business's counts per run with a review, adding cumulative new reviewers to the baseline."""
        new_reviewers = count_if(col("is_first") & col("user_id").isNotNull())
        runs = reviewed_pairs.groupBy("business_id", "run_date").agg(
            new_reviewers.alias("newcomers")
        )
        cumulative_new_reviewers = F.sum("newcomers").over(
            Window.partitionBy("business_id").orderBy("run_date")
        )
        reviewer_count = (
            zeroifnull("num_of_user_who_reviewed") + cumulative_new_reviewers
        ).cast("int")
        return runs.join(self.baseline.counts, "business_id").withColumn(
            "num_of_user_who_reviewed", reviewer_count
        )


@dataclass(frozen=True)
class Timeline:
    """The unified table before and after any number of runs, computed in a single pass over the large datasets."""

    raw: RawData
    deliveries: Deliveries
    tips_and_checkins: DataFrame
    pairs: DataFrame

    @classmethod
    def of(cls, raw: RawData, deliveries: Deliveries) -> "Timeline":
        """Eagerly aggregate reviews, tips and check-ins. The deliveries must include ``run_date``."""
        pairs = summarise_pairs_per_run(
            hash_review_text(get_valid_reviews(raw.review)),
            _get_delivered_reviews(deliveries),
        )
        return cls(
            raw, deliveries, *materialize_all(count_tips_and_checkins(raw), pairs)
        )

    @classmethod
    def of_one_run(
        cls, spark: SparkSession, data_dir: str, left_out: Sequence[date] = ()
    ) -> "Timeline":
        """Build a timeline from ``data_dir``, applying all deliveries except ``left_out`` in a single run."""
        deliveries = Deliveries.read(spark, data_dir).without(left_out)
        return cls.of(RawData.read(spark, data_dir), deliveries.all_on(OPEN_END))

    def before(self) -> UnifiedParts:
        """Return the unified table's parts for the initial export."""
        return UnifiedParts.with_details(
            self.raw, *self._counts_and_pairs("run_date IS NULL")
        )

    def after(self) -> UnifiedParts:
        """Return the unified table's parts after applying all deliveries."""
        return UnifiedParts.with_details(
            refresh_raw_data(self.raw, self.deliveries),
            *self._counts_and_pairs("is_last"),
        )

    def _counts_and_pairs(self, predicate: str) -> tuple[DataFrame, DataFrame]:
        pairs = self.pairs.filter(predicate).select(*PAIR_KEY, *PAIR_SUMMARY_COLUMNS)
        reviewer_counts = pairs.groupBy("business_id").agg(
            count("user_id").cast("int").alias("num_of_user_who_reviewed")
        )
        return join_counts(self.tips_and_checkins, reviewer_counts), pairs


def find_later_reviews(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the unified source rows whose pair is new to the target or has a later review, with ``change_type``."""
    return detect_changes(
        source.select(*UNIFIED_COLUMNS), target, PAIR_KEY, "latest_review_date"
    )


def find_tracked_changes(
    source: UnifiedParts, target: UnifiedParts, tracked: Sequence[str]
) -> DataFrame:
    """Find the pairs whose sets of ``tracked`` tuples differ between two unified tables, without building either.

    A pair's rows are the Cartesian product of its business-side and pair-side rows, so each side is
    compared separately and the tuple counts are multiplied.
    """
    if unknown_columns := set(tracked) - set(UNIFIED_COLUMNS):
        raise ValueError(
            f"the unified table has no columns {', '.join(sorted(unknown_columns))}"
        )

    def compare(after: DataFrame, before: DataFrame, keys: Sequence[str]) -> DataFrame:
        return compare_tuples(
            after,
            before,
            keys,
            [name for name in after.columns if name in set(tracked) - set(keys)],
        )

    count_aliases = {
        name: f"business_{name}" for name in ("in_source", "in_target", "in_both")
    }
    businesses = compare(
        source.business_side(), target.business_side(), ["business_id"]
    ).withColumnsRenamed(count_aliases)
    pairs = compare(source.pair_side(), target.pair_side(), PAIR_KEY)
    pairs = join_on(pairs, businesses, ["business_id"], match_nulls=True)
    return differing_keys(
        pairs.withColumns(
            {
                pair_col: col(pair_col) * col(business_col)
                for pair_col, business_col in count_aliases.items()
            }
        ),
        PAIR_KEY,
    )


def _is_valid_on_run_date() -> Column:
    """Return whether a row's ``run_date`` falls within its record version's validity interval."""
    since = col("since")
    run_date = col("run_date")
    until = col("until")
    return (since.isNull() | (since <= run_date)) & (
        until.isNull() | (run_date < until)
    )


def _get_delivered_reviews(deliveries: Deliveries) -> DataFrame:
    return hash_review_text(get_valid_reviews(deliveries.review, "run_date"))


def review_union_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the initial review export with all later deliveries. Fail if the row counts don't reconcile."""
    initial_reviews, review_updates = read_inputs(
        spark, data_dir, "review_raw", "review_updates"
    )
    combined = union_reviews(initial_reviews, review_updates)
    check_rows_conserved(
        combined, {"review_raw": initial_reviews, "review_updates": review_updates}
    )
    return combined


def unified_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the unified table after applying all review, business and user deliveries."""
    return unify(
        refresh_raw_data(
            RawData.read(spark, data_dir), Deliveries.read(spark, data_dir)
        )
    )


def history_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refreshed unified rows that are new or have a later review than in the initial export."""
    baseline = Baseline.of(RawData.read(spark, data_dir))
    deliveries = Deliveries.read(spark, data_dir).all_on(OPEN_END)
    increment, counts = run_concurrently(
        spark,
        lambda: Increment.of(baseline, deliveries),
        lambda: materialize(baseline.counts),
    )
    return replace(increment, baseline=replace(baseline, counts=counts)).changes()


def history_tracked_changes(
    spark: SparkSession, data_dir: str, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return the pairs whose ``tracked`` columns were changed by the deliveries, with or without a later review."""
    timeline = Timeline.of_one_run(spark, data_dir)
    return find_tracked_changes(timeline.after(), timeline.before(), tracked)
