"""Upsert jobs for tables that hold only the latest version of each user and review.

The initial export is loaded only if the table doesn't exist yet, so earlier merges are never undone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from refinery.functions.strings import is_present
from refinery.operators.combine import union_sparse
from refinery.operators.merge import latest_per_key, filter_newer_rows, upsert
from refinery.plans.cleaning import VOTE_COLUMNS, get_valid_reviews
from refinery.schemas import DELIVERY_ORDER, USER_SCHEMA
from refinery.sources.inputs import read_inputs
from refinery.sources.scratch import materialize, resolve_output_folder
from refinery.sources.tables import BucketedTable, Table

# Columns that a delivery may update for an existing user.
UPDATED_USER_COLUMNS = (
    "name",
    "review_count",
    "elite",
    "friends",
    "fans",
    "average_stars",
)

# Sort order for deduplicating reviews; the version with the highest values is kept.
_REVIEW_ORDER = (
    *DELIVERY_ORDER,
    "review_date",
    *VOTE_COLUMNS,
    "stars",
    "text",
    "user_id",
    "business_id",
)


def merge_users(table: Table, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each user and return the table as read back from storage."""
    latest_updates = latest_per_key(
        updates.filter(col("user_id").isNotNull()), ["user_id"], DELIVERY_ORDER
    )
    target = table.read().drop("merge_action")
    return table.overwrite(
        upsert(target, materialize(latest_updates), ["user_id"], UPDATED_USER_COLUMNS)
    )


def get_latest_reviews(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid row per review id. Updates supersede initial export rows, which lack ``batch_date``."""
    if "batch_date" not in raw_df.columns:
        raw_df = raw_df.withColumns(
            {
                "batch_date": lit(None).cast("date"),
                "update_id": lit(None).cast("bigint"),
            }
        )
    reviews = get_valid_reviews(raw_df, *DELIVERY_ORDER).filter(is_present("review_id"))
    return latest_per_key(reviews, ["review_id"], _REVIEW_ORDER)


def get_reviews_after_deliveries(
    initial_reviews: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute the same result as ``merge_reviews`` in one step, without a stored table."""
    return get_latest_reviews(union_sparse(initial_reviews, updates))


def open_reviews(spark: SparkSession, out_dir: str) -> BucketedTable:
    """Open the table of latest reviews in ``out_dir``; it need not exist yet."""
    return BucketedTable(spark, f"{out_dir}/reviews", ["review_id"])


def merge_reviews(table: BucketedTable, updates: DataFrame) -> DataFrame:
    """Upsert raw updates into the table of latest reviews and return it as read back from storage.

    Each row stores its ``batch_date`` and ``update_id``, so a late or duplicate delivery never overwrites a newer
    version. Only those two columns and the id are read from the table, and only newer rows are written.
    """
    table.upsert(
        filter_newer_rows(
            get_latest_reviews(updates), table.read(), table.keys, DELIVERY_ORDER
        )
    )
    return table.read()


def user_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert user updates into the raw users table and return it with each row's ``merge_action``."""
    initial_users, updates = read_inputs(spark, data_dir, "user_raw", "user_updates")
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/users")
    if not table.exists():
        table.overwrite(initial_users.select(*USER_SCHEMA.names))
    return merge_users(table, updates)


def review_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and edited reviews and return the table, with one row per review."""
    initial_reviews, updates = read_inputs(
        spark, data_dir, "review_raw", "review_updates"
    )
    table = open_reviews(spark, resolve_output_folder(spark, out_dir))
    if not table.exists():
        table.overwrite(get_latest_reviews(initial_reviews))
    return merge_reviews(table, updates).drop("update_id")
