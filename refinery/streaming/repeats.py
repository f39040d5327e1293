"""Deduplication of streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from refinery.functions.digests import row_digest


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how far apart they arrive.

    Rows can arrive years late or have no event time, so a watermark would drop data or let duplicates
    through. The state therefore never expires, but stores only a 32-byte digest per distinct row.
    """
    hashed_df = deduplicate_with_map_side_combine(df).withColumn(
        "_digest", row_digest(df.schema)
    )
    return hashed_df.dropDuplicates(["_digest"]).drop("_digest")


def deduplicate_with_map_side_combine(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle. Nested columns are not supported.

    Unlike a batch ``distinct``, a streaming one shuffles every duplicate, so a heavily repeated row
    would overload the task that holds its state. Duplicates across Arrow batches are not removed.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
