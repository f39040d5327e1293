"""Utilities for shuffling many small entries as packed arrays and materializing the output of large shuffles.

One Spark row per shingle or suffix would cost several times as much as the entry itself. Instead, each task emits
one row per bucket with its entries packed into arrays. Buckets are sized to fit in a single task's memory.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from refinery.llm.arrays import binary_array, byte_view, run_start_mask
from refinery.session import default_settings
from refinery.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    With Spark's default of 64 MB, several copies of each batch are held off-heap on the executor. The setting must
    persist after this call because it is read at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, num_entries: int, bucket_size: int) -> int:
    """Return a multiple of the shuffle partition count that keeps the average bucket within ``bucket_size`` entries."""
    num_partitions = shuffle_partitions(spark)
    return num_partitions * max(1, -(-num_entries // (bucket_size * num_partitions)))


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Bucket 64-bit hashes by their upper 32 bits, leaving the lower 32 to distinguish entries within a bucket."""
    return ((hashes.view(np.uint64) >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )


def pack(bucket_ids: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Pack entries into one row per bucket, sorted by bucket, with one binary per field. Preserves entry order."""
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    offsets = np.append(starts, len(bucket_ids))
    packed = {
        name: binary_array(values[order], offsets * values[:1].nbytes)
        for name, values in fields.items()
    }
    return pa.table({"bucket": bucket_ids[order[starts]].astype(np.int32), **packed})


def unpack(table: pa.Table, field: str, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Unpack a field from all packed rows into a single array, in row order."""
    return np.frombuffer(byte_view(table[field])[0], dtype)


def reduce_by_bucket(
    packed_df: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Distribute buckets evenly across shuffle partitions and apply ``reduce_fn`` to each bucket's rows."""
    partitioned_df = packed_df.repartitionById(
        shuffle_partitions(packed_df.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(
        lambda table: reduce_fn(table), schema
    )


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up its upstream shuffle files immediately."""
    with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)
