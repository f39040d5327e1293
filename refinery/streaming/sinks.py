"""Checkpointed streaming sinks that write to tables and resume after a restart.

Each query stores its checkpoint and state inside its target table's directory, so the two stay
in sync. ``trigger`` holds the keyword arguments for ``DataStreamWriter.trigger``, such as
``{"availableNow": True}``; without it, a micro-batch starts whenever new input is available.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from refinery.session import default_settings
from refinery.sources.files import Folder
from refinery.sources.tables import BucketedTable

Trigger = Mapping[str, Any] | None

# These queries have no watermark, so keep their unbounded state on disk rather than on the executor heap.
# Values already set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_stream_table_path(out_dir: str, name: str) -> str:
    """Return a streaming table's path, separate from batch tables so that both can share an output directory."""
    return f"{out_dir}/streams/{name}"


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    location: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. The last batch is replayed after a failure."""
    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        location,
        trigger,
    )


def append_to_parquet(df: DataFrame, location: str, trigger: Trigger) -> StreamingQuery:
    """Append every row exactly once to the Parquet directory read by ``read_appended_rows``."""
    writer = df.writeStream.format("parquet").option("path", f"{location}/rows")
    return _start_query(df.sparkSession, writer, location, trigger)


def read_appended_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read all micro-batches committed by ``append_to_parquet``."""
    return spark.read.parquet(f"{location}/rows")


def upsert_aggregates(
    aggregates_df: DataFrame,
    table: BucketedTable,
    trigger: Trigger,
    merge_exprs: Sequence[Column] = (),
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting only the groups changed in each micro-batch.

    If ``merge_exprs`` is given, the stream supplies partial aggregates and needs no state for them. These
    aggregate expressions merge each micro-batch into the stored totals exactly once.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not merge_exprs:
            table.upsert(batch_df)
        elif batch_id > table.latest().notes.get("batch_id", -1):
            table.upsert(batch_df, merge_exprs, batch_id=batch_id)
        else:
            # Spark commits state only if the batch is evaluated, so force evaluation even on a replay.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(aggregates_df, upsert_batch, table.location, trigger)


class BatchTable:
    """A Parquet table with one subdirectory per micro-batch, each written atomically and idempotently."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._batches = Folder(spark, f"{location}/rows")

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return any(not name.startswith("_") for name in self._batches.names())

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless already committed, by writing to a hidden staging directory and renaming it."""
        batch_dir = f"{batch_id:010d}"
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if not self._batches.has(batch_dir):
            df.write.parquet(f"{self.location}/rows/{staging_dir}")
            self._batches.move(staging_dir, batch_dir)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.spark.read.parquet(
            f"{self.location}/rows", recursiveFileLookup=True
        )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, location: str, trigger: Trigger
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{location}/progress")
    # A query copies the session config when it starts, so the original values can be restored immediately.
    with default_settings(spark, STATE_STORE_SETTINGS):
        return (writer.trigger(**trigger) if trigger else writer).start()
