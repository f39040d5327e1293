"""Assign shingle sets to small, size-banded tiles so that every similar pair shares at least one tile.

Size bands alone would leave a quadratic number of candidate pairs, so tiles are also split by prefix filtering (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). With shingles sorted by ascending frequency,
the prefixes of two similar sets must overlap. Every shared shingle has an *anchor*, the first set that contains it,
and each set is assigned to the tiles of its prefix shingles' anchors. The hundreds of shingles shared by
near-duplicates thus map to only a few tiles, and a mostly unique text maps to none, even if it contains boilerplate.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    explode,
    first,
    floor,
    greatest,
    least,
    length,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from refinery.llm.arrays import (
    binary_array,
    byte_lengths,
    run_start_mask,
    slice_by_size,
)
from refinery.llm.documents import DOCUMENT_KEY, sort_by_document_key
from refinery.llm.exchange import (
    bucket_count,
    hash_to_bucket,
    pack,
    reduce_by_bucket,
    materialize_and_free_shuffle,
    shuffle_partitions,
    unpack,
)
from refinery.llm.shingles import Similarity, set_digest
from refinery.operators.joins import join_on

# Caps the list sent to each task. Common shingles beyond the cap are counted like any other, but with more skew.
MAX_COMMON_SHINGLES = 1 << 19

_SLICE_BYTES, _SLICE_ROWS = 1 << 23, 1 << 16
_MIN_SLICE_FREQUENCY = 8
_MIN_BALANCED_BLOCK_SIZE = 48
_SET_STATS_SCHEMA = "doc_id long, id long, digest long, n_shingles long, set_id binary, shingle long, sets long, anchor long"


def compute_set_stats(
    texts_df: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Compute each row's ``n_shingles`` and ``set_id``, plus partial counts of frequent shingles, in a single pass."""

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, sets, digests in _shingle_batches(batches, similarity):
            stats = pa.table(batch.drop_columns("text")).append_column(
                "n_shingles", [[len(shingles) for shingles in sets]]
            )
            stats = stats.append_column("set_id", pa.array(digests, pa.binary()))
            combined = pa.concat_tables(
                [stats, _count_frequent_shingles(sets, digests)],
                promote_options="default",
            )
            yield from combined.to_batches()

    stats_df = materialize_and_free_shuffle(
        texts_df.mapInArrow(compute_partition_stats, _SET_STATS_SCHEMA)
    )
    members_df = stats_df.where(col("shingle").isNull()).select(
        "doc_id", *DOCUMENT_KEY, "n_shingles", "set_id"
    )
    return members_df, stats_df.where(col("shingle").isNotNull()).select(
        "shingle", "sets", "anchor"
    )


def assign_tiles(
    texts_df: DataFrame,
    members_df: DataFrame,
    frequent_df: DataFrame,
    similarity: Similarity,
    block_sets: int,
    task_shingles: int,
) -> DataFrame:
    """Return one row per distinct candidate set, with its ``set_id``, a representative ``text`` and its ``seats``.

    Each element of ``seats`` is a tile assignment: the ``tile``, the number of ``blocks`` to split it into, and
    whether the set is ``indexed`` in that tile, meaning it can be the smaller set of a pair.
    """
    sets_df = members_df.where(col("set_id").isNotNull()).groupBy("set_id")
    sets_df = sets_df.agg(
        F.min(struct(*DOCUMENT_KEY, "n_shingles")).alias("first")
    ).select("set_id", "first.*")
    shared_df = _find_shared_shingles(
        texts_df, members_df, frequent_df, similarity, task_shingles
    )
    assignments_df = materialize_and_free_shuffle(
        _assign_size_bands(
            _prefix_anchors(shared_df, similarity).join(sets_df, "set_id"), similarity
        )
    )

    # On large clusters, shrink blocks so that none is much larger than the average partition.
    avg_partition_size = assignments_df.count() / shuffle_partitions(
        texts_df.sparkSession
    )
    block_sets = min(block_sets, max(avg_partition_size, _MIN_BALANCED_BLOCK_SIZE))
    required_blocks = greatest(
        count("*") / block_sets, F.sum("n_shingles") / task_shingles
    )
    tiles_df = assignments_df.groupBy("tile").agg(
        least(ceil(required_blocks), count("*")).alias("blocks"),
        ((count("*") > 1) & F.max("indexed")).alias("has_pair"),
    )
    set_tiles_df = join_on(
        assignments_df, tiles_df.where("has_pair"), ["tile"]
    ).groupBy("set_id", *DOCUMENT_KEY)
    set_tiles_df = set_tiles_df.agg(
        collect_list(struct("tile", "blocks", "indexed")).alias("seats")
    )
    return materialize_and_free_shuffle(
        join_on(texts_df, set_tiles_df, DOCUMENT_KEY)
        .select("set_id", "text", "seats")
        .dropDuplicates(["set_id"])
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in slice_by_size(
            byte_lengths(batch["text"]) + _SLICE_BYTES // _SLICE_ROWS, _SLICE_BYTES
        ):
            sets = [
                similarity.shingles(text)
                for text in batch["text"][row_slice].to_pylist()
            ]
            yield batch[row_slice], sets, [set_digest(shingles) for shingles in sets]


def _build_postings(
    sets: list[np.ndarray], digests: list[bytes | None]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate sets and return their shingles, each shingle's set index, and the set digests as int64 pairs."""
    sets_by_digest = {
        digest: shingles
        for digest, shingles in zip(digests, sets, strict=True)
        if digest
    }
    set_indices = np.repeat(
        np.arange(len(sets_by_digest), dtype=np.uint16),
        [len(shingles) for shingles in sets_by_digest.values()],
    )
    digest_halves = np.frombuffer(b"".join(sets_by_digest), "<i8").reshape(-1, 2)
    return (
        np.concatenate([np.empty(0, np.uint64), *sets_by_digest.values()]).view(
            np.int64
        ),
        set_indices,
        digest_halves,
    )


def _count_frequent_shingles(
    sets: list[np.ndarray], digests: list[bytes | None]
) -> pa.Table:
    shingles, set_indices, digest_halves = _build_postings(sets, digests)
    ordered = np.sort(shingles)
    lag = _MIN_SLICE_FREQUENCY - 1
    is_frequent = (
        pd.Series(shingles)
        .isin(pd.unique(ordered[lag:][ordered[lag:] == ordered[:-lag]]))
        .to_numpy()
    )
    postings = pa.table(
        {
            "shingle": shingles[is_frequent],
            "key": digest_halves[set_indices[is_frequent], 0],
        }
    )
    counts = postings.group_by("shingle", use_threads=False).aggregate(
        [("key", "count"), ("key", "min")]
    )
    return counts.select(["shingle", "key_count", "key_min"]).rename_columns(
        ["shingle", "sets", "anchor"]
    )


def _find_shared_shingles(
    texts_df: DataFrame,
    members_df: DataFrame,
    frequent_df: DataFrame,
    similarity: Similarity,
    task_shingles: int,
) -> DataFrame:
    """Count shared ``shingles`` (frequency above 1), grouped by ``holder``, ``frequency`` and ``anchor``.

    ``holder`` identifies a set within one input slice, so a posting can reference it with a two-byte index. Each
    holder also gets a metadata row with a null frequency, its ``set_id`` and its total number of ``shingles``.

    Within a bucket, shingles are identified by 32 hash bits. A collision merges two shingles into a more frequent one
    consistently across sets, which can add a tile assignment but never drop one. Shingles common enough to skew a
    bucket are partitioned by set instead; they rank last and take their anchor from ``compute_set_stats``.
    """
    num_postings = members_df.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = bucket_count(texts_df.sparkSession, num_postings, task_shingles)
    totals_df = frequent_df.groupBy("shingle").agg(
        F.sum("sets").alias("sets"), F.min("anchor").alias("anchor")
    )
    common = totals_df.where(col("sets") > num_postings / num_buckets / 8).orderBy(
        desc("sets"), "shingle"
    )
    common = common.limit(MAX_COMMON_SHINGLES).toArrow()
    common_shingles, common_counts, common_anchors = (
        column.to_numpy() for column in common.columns
    )

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_index = pd.Index(common_shingles)
        for batch, sets, digests in _shingle_batches(batches, similarity):
            packed = _pack_postings(
                *_build_postings(sets, digests), common_index, num_buckets
            )
            yield from packed.append_column(
                "first", pa.repeat(batch["number"][0], len(packed))
            ).to_batches()

    def aggregate_bucket(table: pa.Table) -> pa.Table:
        results = [
            _count_shared(table, num_postings + common_counts, common_anchors),
            _list_holders(table),
        ]
        return pa.concat_tables(results, promote_options="default")

    numbered_df = sort_by_document_key(texts_df).select(
        "text", monotonically_increasing_id().alias("number")
    )
    packed_df = numbered_df.mapInArrow(
        bucket_postings,
        "bucket int, codes binary, owners binary, holders binary, first long",
    )
    return reduce_by_bucket(
        packed_df,
        aggregate_bucket,
        "holder long, frequency long, anchor long, shingles long, set_id binary",
    )


def _pack_postings(
    shingles: np.ndarray,
    set_indices: np.ndarray,
    digest_halves: np.ndarray,
    common_index: pd.Index,
    num_buckets: int,
) -> pa.Table:
    """Pack a slice's postings and set metadata by bucket. The lowest codes are positions in ``common_index``."""
    positions = common_index.get_indexer(shingles)
    codes = np.where(
        positions >= 0, positions, np.maximum(shingles & 0xFFFFFFFF, len(common_index))
    ).astype(np.uint32)
    set_buckets = hash_to_bucket(digest_halves[:, 0], num_buckets)
    posting_buckets = np.where(
        positions >= 0, set_buckets[set_indices], hash_to_bucket(shingles, num_buckets)
    )
    set_metadata = np.column_stack(
        [np.arange(len(digest_halves)), np.bincount(set_indices), digest_halves]
    )
    tables = [
        pack(posting_buckets, codes=codes, owners=set_indices),
        pack(set_buckets, holders=set_metadata),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _count_shared(
    table: pa.Table, common_frequencies: np.ndarray, common_anchors: np.ndarray
) -> pa.Table:
    holder_ids = np.repeat(
        table["first"].to_numpy(), byte_lengths(table["owners"]) // 2
    ) + unpack(table, "owners", np.uint16)
    # Sorting codes with their indices packed into the low bits is much faster than argsort.
    sort_keys = np.sort(
        unpack(table, "codes", np.uint32).astype(np.uint64) << 32
        | np.arange(len(holder_ids), dtype=np.uint64)
    )
    codes = sort_keys >> 32
    holder_ids = holder_ids[sort_keys.astype(np.uint32)]
    starts = np.flatnonzero(run_start_mask(codes))
    counts = np.diff(starts, append=len(codes))
    frequencies = counts.copy()
    anchors = np.minimum.reduceat(holder_ids, starts)
    common_codes = codes[starts][codes[starts] < len(common_anchors)]
    frequencies[: len(common_codes)], anchors[: len(common_codes)] = (
        common_frequencies[common_codes],
        common_anchors[common_codes],
    )
    is_shared = frequencies > 1
    postings = pa.table(
        {
            "holder": holder_ids[np.repeat(is_shared, counts)],
            "frequency": np.repeat(frequencies[is_shared], counts[is_shared]),
            "anchor": np.repeat(anchors[is_shared], counts[is_shared]),
        }
    )
    shingle_counts = postings.group_by(
        postings.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return shingle_counts.rename_columns({"count_all": "shingles"})


def _list_holders(table: pa.Table) -> pa.Table:
    set_metadata = unpack(table, "holders", np.int64).reshape(-1, 4)
    holder_ids = (
        np.repeat(table["first"].to_numpy(), byte_lengths(table["holders"]) // 32)
        + set_metadata[:, 0]
    )
    set_ids = binary_array(set_metadata[:, 2:], np.arange(len(set_metadata) + 1) * 16)
    return pa.table(
        {"holder": holder_ids, "shingles": set_metadata[:, 1], "set_id": set_ids}
    )


def _prefix_anchors(shared_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``set_id`` with the anchors of its prefix: shingles that could be the rarest shared with a match.

    A shingle is in the prefix if the suffix starting at it can still reach the minimum overlap. That overlap is a
    larger fraction of the smaller set in a pair, so ``indexed`` uses a stricter ratio.
    """
    suffix_window = Window.partitionBy("holder").orderBy(
        desc_nulls_first("frequency"), desc("anchor")
    )
    set_id, size = (first(name).over(suffix_window) for name in ("set_id", "shingles"))
    suffix_size = F.sum("shingles").over(suffix_window) - size
    min_overlap_ratios = {
        "probing": similarity.threshold,
        "indexed": 2 * similarity.threshold / (1 + similarity.threshold),
    }
    prefix_flags = (
        (suffix_size * ratio.denominator >= size * ratio.numerator).alias(name)
        for name, ratio in min_overlap_ratios.items()
    )
    prefixes_df = shared_df.select(
        set_id.alias("set_id"), "anchor", *prefix_flags
    ).where("probing")
    return prefixes_df.groupBy("set_id", "anchor").agg(
        F.max("indexed").alias("indexed")
    )


def _assign_size_bands(anchors_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each set to its own size band and to every lower band that could contain a similar set."""

    def get_band(size: Column) -> Column:
        return length(F.bin(size))

    size = col("n_shingles")
    min_match_size = floor(
        size * similarity.threshold.numerator / similarity.threshold.denominator
    )
    banded_df = anchors_df.withColumn(
        "band", explode(sequence(get_band(min_match_size), get_band(size)))
    )
    is_indexed = (col("indexed") & (col("band") == get_band(size))).alias("indexed")
    return banded_df.select(
        "set_id",
        *DOCUMENT_KEY,
        size,
        xxhash64("anchor", "band").alias("tile"),
        is_indexed
    )
