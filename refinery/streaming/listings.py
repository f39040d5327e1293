"""SCD Type 2 history of business listings, maintained from a stream of updates.

A second table stores all daily states, including those that changed nothing on arrival, because a late-arriving
record can turn such a state into a separate version. Both tables are bucketed by business, and a micro-batch
reads and rewrites only the buckets of the businesses it contains.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refinery.operators.joins import semi_join
from refinery.plans.listings import (
    BUSINESS_KEY,
    get_latest_daily_states,
    get_delivered_states,
    get_initial_states,
    build_listing_versions,
)
from refinery.session import run_concurrently
from refinery.sources.scratch import materialize
from refinery.sources.tables import BucketedTable
from refinery.streaming.sinks import Trigger, for_each_batch, get_stream_table_path


def listing_history_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    """Return the output table of ``keep_listing_history``."""
    return BucketedTable(
        spark, get_stream_table_path(out_dir, "business_history"), BUSINESS_KEY
    )


def keep_listing_history(
    raw_businesses: DataFrame,
    delivered: DataFrame,
    out_dir: str,
    run_date: date,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Bootstrap the history from the initial export as of ``run_date``, then merge each micro-batch into it.

    Late-arriving records are applied in date order, which can split or shift existing versions.
    """
    states_table = BucketedTable(
        delivered.sparkSession,
        get_stream_table_path(out_dir, "business_states"),
        BUSINESS_KEY,
    )
    history_table = listing_history_table(delivered.sparkSession, out_dir)
    if not states_table.exists():
        states_table.overwrite(get_initial_states(raw_businesses, run_date))
    if not history_table.exists():
        history_table.overwrite(build_listing_versions(states_table.read()))

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        # A business's history is always rebuilt from all of its states, so replaying a batch is idempotent.
        existing_states = semi_join(
            states_table.read_buckets_of(batch_df), batch_df, BUSINESS_KEY
        )
        merged_states = materialize(
            get_latest_daily_states(existing_states.unionByName(batch_df))
        )
        run_concurrently(
            states_table.spark,
            lambda: states_table.upsert(merged_states),
            lambda: history_table.upsert(build_listing_versions(merged_states)),
        )

    return for_each_batch(
        get_delivered_states(delivered), merge_batch, history_table.location, trigger
    )
