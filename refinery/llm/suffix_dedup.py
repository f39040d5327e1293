"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Sample the suffixes that cover all windows of each text (``sparse_suffixes``). A suffix whose seed occurs only
   once in the corpus can't be part of a duplicate, so it is filtered out after a shuffle of fingerprints.
2. Each task sorts its remaining suffixes, resolves local duplicates, and shuffles the rest as front-coded runs.
3. Merge each bucket's runs with a loser tree (``suffix_runs``). This yields the bucket's part of the suffix array and
   the longest common prefix (LCP) lengths, which identify the duplicates.

Hashes are only used to sample and partition suffixes. Windows are always compared on their bytes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    octet_length,
    sort_array,
    struct,
)

from refinery.llm.arrays import (
    binary_array,
    byte_lengths,
    byte_view,
    list_view,
    lengths_to_offsets,
    run_start_mask,
    slice_by_size,
)
from refinery.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    sort_by_document_key,
    unpack_row,
    pack_row,
)
from refinery.llm.exchange import (
    limit_arrow_batch_size,
    bucket_count,
    hash_to_bucket,
    pack,
    reduce_by_bucket,
    materialize_and_free_shuffle,
    unpack,
)
from refinery.llm.sparse_suffixes import (
    SUFFIX_DTYPE,
    Suffixes,
    Windows,
    fingerprints,
    merge_ranges,
)
from refinery.llm.suffix_runs import (
    common_prefixes,
    front_code,
    merge_runs,
    read_run,
    sort_rows,
)
from refinery.operators.joins import join_on

_SLICE_BYTES = 1 << 22
# Lower bound on the hot seed threshold, regardless of bucket size.
_MIN_HOT_SEED_COUNT = 64
_RANGE_DTYPE = np.dtype(
    [("id", "<i8"), ("digest", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_RUN_FIELDS = ["places", "shared", "preceding", "tails", "ranges"]


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, *, task_suffixes: int = 1_000_000
) -> DataFrame:
    """Remove every substring of ``text`` that is at least ``min_length`` UTF-8 bytes long and also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Matches may overlap, never cross
    documents, and are computed on the original input. Adds ``spans``, the maximal removed byte ranges with ``end``
    exclusive, and ``kept``, the remaining bytes. A span can split a character, so ``kept`` is binary.
    ``task_suffixes`` is the approximate maximum number of suffixes per bucket and does not affect the result; a seed
    that would exceed it is partitioned by window instead.

    All input rows are returned. A null text is treated as empty, and texts may have any length. Null ids sort last,
    different texts with the same id are ordered by hash, and rows with equal id and text are treated as one document
    and get the same result.
    """
    windows = Windows(min_length)
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.where(octet_length("text") >= min_length).select(
        *document_key(), col("text").cast("binary")
    )
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = bucket_count(
        docs.sparkSession, 2 * total_bytes // (windows.reach + 2), task_suffixes
    )

    candidates = materialize_and_free_shuffle(
        _find_repeated_seed_suffixes(texts, windows, num_buckets)
    )
    # At most num_buckets / 2 fingerprints can exceed this threshold.
    hot_threshold = max(_MIN_HOT_SEED_COUNT, 2 * candidates.count() / num_buckets)
    hot_fingerprints = (
        candidates.where(col("occurrences") > hot_threshold)
        .select("fingerprint")
        .toArrow()[0]
        .to_numpy()
    )
    doc_suffixes = candidates.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("suffix")).alias("suffixes")
    )
    runs = _build_sorted_runs(
        join_on(texts, doc_suffixes, DOCUMENT_KEY),
        windows,
        num_buckets,
        hot_fingerprints,
        task_suffixes,
    )
    ranges = reduce_by_bucket(
        runs,
        lambda table: _merge_bucket_runs(table, windows),
        "id long, digest long, start int, end int",
    )
    removals = materialize_and_free_shuffle(
        ranges.groupBy(*DOCUMENT_KEY).agg(
            collect_set(struct("start", "end")).alias("ranges")
        )
    )

    remove_ranges_udf = arrow_udf(
        _remove_ranges, "spans array<struct<start int, end int>>, kept binary"
    )
    result_df = join_on(
        docs.select(pack_row(), *document_key()), removals, DOCUMENT_KEY, "left"
    )
    result_df = result_df.withColumn(
        "cut", remove_ranges_udf(col("row.text").cast("binary"), "ranges")
    )
    return unpack_row(result_df, {name: col("cut")[name] for name in ("spans", "kept")})


def _find_repeated_seed_suffixes(
    texts: DataFrame, windows: Windows, num_buckets: int
) -> DataFrame:
    """Return the sampled suffixes whose seed fingerprint occurs more than once.

    ``suffix`` holds the last eight bytes of a ``SUFFIX_DTYPE`` record. ``fingerprint`` and ``occurrences`` are
    populated on one row per repeated fingerprint.
    """

    def partition_by_seed(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for positions, seed_fingerprints in _sample_suffixes(batches, windows):
            # Send each seed to its bucket once per slice, with its count. Its other suffixes are already known to
            # qualify and are partitioned by document, so a hot seed can't skew a bucket.
            seed_codes, _ = pd.factorize(seed_fingerprints)
            counts = np.where(
                _first_occurrence_mask(seed_codes),
                np.bincount(seed_codes)[seed_codes],
                0,
            ).astype(np.int32)
            bucket_ids = hash_to_bucket(
                np.where(counts > 0, seed_fingerprints, _document_hashes(positions)),
                num_buckets,
            )
            yield from pack(
                bucket_ids,
                places=positions,
                prints=seed_fingerprints.astype(np.int32),
                counts=counts,
            ).to_batches()

    def filter_repeated_seeds(table: pa.Table) -> pa.Table:
        seed_fingerprints, counts = unpack(table, "prints", np.int32), unpack(
            table, "counts", np.int32
        )
        seed_codes, _ = pd.factorize(seed_fingerprints)
        totals = np.bincount(seed_codes, counts).astype(np.int64)[seed_codes]
        repeated_indices = np.flatnonzero((totals > 1) | (counts == 0))
        ids, digests, suffixes = (
            unpack(table, "places", np.int64).reshape(-1, 3)[repeated_indices].T
        )
        null_mask = ~_first_occurrence_mask(seed_codes)[repeated_indices]
        seed_fingerprints, totals = (
            pa.array(column[repeated_indices], mask=null_mask)
            for column in (seed_fingerprints, totals)
        )
        return pa.table(
            dict(
                id=ids,
                digest=digests,
                suffix=suffixes,
                fingerprint=seed_fingerprints,
                occurrences=totals,
            )
        )

    packed = sort_by_document_key(texts).mapInArrow(
        partition_by_seed, "bucket int, places binary, prints binary, counts binary"
    )
    return reduce_by_bucket(
        packed,
        filter_repeated_seeds,
        "id long, digest long, suffix long, fingerprint int, occurrences long",
    )


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and seed fingerprints of the sampled suffixes, one slice of texts at a time."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), _SLICE_BYTES):
            texts = enumerate(batch["text"][row_slice].to_pylist(), row_slice.start)
            row_indices, *columns = zip(
                *((i, *sample) for i, text in texts for sample in windows.elect(text)),
                strict=True,
            )
            row_indices = np.repeat(row_indices, [len(starts) for starts in columns[0]])
            *extents, hashes = map(np.concatenate, columns)
            keys = [batch[name].to_numpy()[row_indices] for name in DOCUMENT_KEY]
            yield np.asarray(
                np.rec.fromarrays([*keys, *extents], SUFFIX_DTYPE)
            ), fingerprints(hashes)


def _document_hashes(records: np.ndarray) -> np.ndarray:
    return fingerprints((records["id"] ^ records["digest"]).view(np.uint64))


def _first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. Codes must be numbered in order of appearance."""
    return run_start_mask(np.maximum.accumulate(codes))


def _build_sorted_runs(
    texts: DataFrame,
    windows: Windows,
    num_buckets: int,
    hot_fingerprints: np.ndarray,
    task_suffixes: int,
) -> DataFrame:
    """Build packed rows that hold either a front-coded run for a bucket or known duplicate ``ranges``."""
    chunk_size = max(1, task_suffixes // (windows.reach // 4 + 1))

    def sort_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch["text"])
            data = windows.padded(data)
            suffixes, counts = list_view(batch["suffixes"])
            doc_indices = np.repeat(np.arange(len(batch)), counts)
            for start in range(0, len(suffixes), chunk_size):
                row_indices = doc_indices[start : start + chunk_size]
                keys = [batch[name].to_numpy()[row_indices] for name in DOCUMENT_KEY]
                positions = (
                    np.column_stack([*keys, suffixes[start : start + chunk_size]])
                    .view(SUFFIX_DTYPE)
                    .ravel()
                )
                yield from _pack_suffixes_for_shuffle(
                    windows.cut(data, offsets[row_indices], positions),
                    windows,
                    num_buckets,
                    hot_fingerprints,
                ).to_batches()

    schema = ", ".join(["bucket int", *(f"{name} binary" for name in _RUN_FIELDS)])
    return sort_by_document_key(texts).mapInArrow(sort_and_pack, schema)


def _pack_suffixes_for_shuffle(
    suffixes: Suffixes, windows: Windows, num_buckets: int, hot_fingerprints: np.ndarray
) -> pa.Table:
    """Sort suffixes and resolve local duplicates; only those with a window not seen earlier locally are shuffled."""
    suffixes = suffixes.take(sort_rows(suffixes.strings))
    is_duplicate = windows.repeats(
        suffixes.places, common_prefixes(suffixes.strings), suffixes.preceding
    )
    local_ranges = np.rec.fromarrays(
        list(windows.covered(suffixes.places, is_duplicate).values()), _RANGE_DTYPE
    )
    ranges = pack(
        hash_to_bucket(_document_hashes(local_ranges), num_buckets), ranges=local_ranges
    )

    is_new = windows.extents(suffixes.places) & ~is_duplicate
    seed_fingerprints = fingerprints(windows.seed_hashes(suffixes.strings))
    is_hot = np.isin(seed_fingerprints.astype(np.int32), hot_fingerprints)
    routed_by_seed = is_new.any(axis=0) & ~is_hot
    hot_windows, window_hashes = windows.spelled_out(
        suffixes.take(is_hot), is_new[:, is_hot]
    )
    suffixes = suffixes.take(routed_by_seed).followed_by(hot_windows)
    bucket_ids = hash_to_bucket(
        np.concatenate(
            [seed_fingerprints[routed_by_seed], fingerprints(window_hashes)]
        ),
        num_buckets,
    )

    order = sort_rows(suffixes.strings)
    order = order[np.argsort(bucket_ids[order], kind="stable")]
    suffixes = suffixes.take(order)
    bucket_ids = bucket_ids[order]
    run_starts = np.flatnonzero(run_start_mask(bucket_ids))
    lcps = common_prefixes(suffixes.strings)
    lcps[run_starts] = 0
    tails, offsets = front_code(suffixes.strings, lcps)
    runs = pack(
        bucket_ids, places=suffixes.places, shared=lcps, preceding=suffixes.preceding
    )
    runs = runs.append_column(
        "tails", binary_array(tails, offsets[np.append(run_starts, len(bucket_ids))])
    )
    return pa.concat_tables([runs, ranges], promote_options="default")


def _merge_bucket_runs(table: pa.Table, windows: Windows) -> pa.Table:
    """Merge a bucket's runs and return their duplicate ranges, along with those found before the shuffle."""
    runs = table.filter(table["places"].is_valid())
    readers = [
        read_run(tails, np.frombuffer(lcps, np.int16).tolist(), windows.length)
        for tails, lcps in zip(
            runs["tails"].to_pylist(), runs["shared"].to_pylist(), strict=True
        )
    ]
    source_runs, lcps = merge_runs(readers, windows.length)
    # The merge preserves the order of the strings within each run.
    order = np.empty(len(source_runs), np.int64)
    order[np.argsort(source_runs, kind="stable")] = np.arange(len(source_runs))
    positions = unpack(runs, "places", SUFFIX_DTYPE)[order]
    preceding = unpack(runs, "preceding", np.uint8).reshape(len(order), windows.reach)[
        order
    ]
    new_ranges = windows.covered(positions, windows.repeats(positions, lcps, preceding))
    known_ranges = unpack(table, "ranges", _RANGE_DTYPE)
    return pa.table(
        {
            name: np.concatenate([new_ranges[name], known_ranges[name]])
            for name in _RANGE_DTYPE.names
        }
    )


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Merge each text's ranges into spans and remove them from the text."""
    data, offsets = byte_view(texts)
    row_indices = np.repeat(np.arange(len(texts)), ranges.value_lengths().fill_null(0))
    starts, ends = merge_ranges(
        *(
            (row_indices << 32) + field.to_numpy()
            for field in ranges.flatten().flatten()
        )
    )
    row_indices, starts, ends = (
        starts >> 32,
        starts.astype(np.int32),
        ends.astype(np.int32),
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )

    segment_lengths = np.diff(
        (offsets[row_indices] + np.stack([starts, ends])).T.ravel(),
        prepend=0,
        append=len(data),
    )
    remaining_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    deduped_texts = binary_array(
        remaining_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return pa.StructArray.from_arrays([spans, deduped_texts], ["spans", "kept"])
