"""Deduplication and distinct counts for wide rows without a full shuffle.

Only a 64-bit hash of each row is shuffled at first. A row with a unique hash has no duplicate. The rest are compared
in full, so hash collisions add a little work but never affect the result. The input is scanned several times and
should be materialized.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from refinery.operators.joins import split_by_candidate_keys, selective_semi_join
from refinery.sources.scratch import materialize


def drop_sparse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows like ``distinct``, optimised for inputs with few duplicates."""
    hashed = _with_hash(rows)
    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    candidates, unique_rows = split_by_candidate_keys(
        hashed, duplicate_hashes, ["_hash"]
    )
    return unique_rows.drop("_hash").unionByName(candidates.drop("_hash").distinct())


def count_distinct_keys(
    rows: DataFrame, group_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the exact ``count`` of distinct ``keys`` per group, treating nulls as equal.

    This is cheapest when rows are clustered by key, because each batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    rows = rows.select(*group_by, *keys)
    hashes = (
        _with_hash(rows.mapInArrow(deduplicate_batches, rows.schema))
        .groupBy(*group_by, "_hash")
        .count()
    )
    # Unique hashes only need counting, so collapse them into one null-hash row per group.
    summary = materialize(
        hashes.groupBy(
            *group_by, when(col("count") > 1, col("_hash")).alias("_hash")
        ).count()
    )
    unique_counts = summary.filter(col("_hash").isNull())
    duplicate_hashes = summary.filter(col("_hash").isNotNull())
    deduplicated = selective_semi_join(
        _with_hash(rows), duplicate_hashes, [*group_by, "_hash"]
    ).distinct()
    counts = unique_counts.drop("_hash").unionByName(
        deduplicated.select(*group_by, lit(1).alias("count"))
    )
    return counts.groupBy(*group_by).agg(F.sum("count").alias("count"))


def _with_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_hash", xxhash64(*rows.columns))
