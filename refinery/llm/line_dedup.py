"""Corpus-wide deduplication of consecutive lines, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from refinery.llm.documents import DOCUMENT_KEY, document_key, unpack_row, pack_row
from refinery.operators.joins import join_on
from refinery.sources.scratch import materialize

_WINDOW_HASH = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove from ``text`` every line in a sliding window of ``window`` lines that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by line number. Windows overlap and are evaluated on the original
    input, so a duplicate block is removed in full and its first occurrence is kept. Lines are split on line feeds
    and matched exactly, using a 128-bit hash. Adds ``n_lines`` (before removal) and ``n_removed``.

    All rows are returned. A null text stays null and has no lines; a text with all lines removed becomes empty.
    Texts with fewer than ``window`` lines and all-blank windows are skipped. Null ids sort last, different texts
    with the same id are ordered by hash, and rows with the same id and text are treated as one document and get
    the same result. The cost per document is linear in its length.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    windows = materialize(_hash_windows(docs, window))
    duplicate_lines = _covered_lines(_find_duplicate_windows(windows), window)
    joined = join_on(
        docs.select(pack_row(), *document_key()), duplicate_lines, DOCUMENT_KEY, "left"
    )
    text = col("row.text")
    joined = joined.withColumn("lines", split(text, "\n"))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "covered")
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return unpack_row(
        joined,
        {
            "text": when(col("covered").isNull(), text).otherwise(deduplicated_text),
            "n_lines": _length("lines"),
            "n_removed": _length("covered"),
        },
    )


def _hash_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per non-blank window, with its document key, ``start`` line index and two content hashes."""
    lines = docs.select(*document_key(), split("text", "\n").alias("lines"))
    starts = when(size("lines") >= window, sequence(lit(0), size("lines") - window))
    passages = transform(
        starts, lambda start: array_join(F.slice("lines", start + 1, window), "\n")
    )
    windows = lines.select(
        *DOCUMENT_KEY, posexplode(passages).alias("start", "passage")
    )
    hashes = [xxhash64(lit(name), "passage").alias(name) for name in _WINDOW_HASH]
    return windows.filter(col("passage").rlike(r"\S")).select(
        *DOCUMENT_KEY, "start", *hashes
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return all but the first window for each hash. Frequent windows are aggregated map-side before the shuffle."""
    position = struct(*DOCUMENT_KEY, "start")
    stats = windows.groupBy(*_WINDOW_HASH).agg(
        F.min(position).alias("first"), count("*").alias("occurrences")
    )
    return join_on(
        windows,
        stats.filter(col("occurrences") > 1),
        _WINDOW_HASH,
        where=position != col("first"),
    )


def _covered_lines(duplicate_windows: DataFrame, window: int) -> DataFrame:
    """Return the indices of the lines covered by any duplicate window, per document."""
    spans = transform(
        collect_set("start"), lambda start: sequence(start, start + window - 1)
    )
    return duplicate_windows.groupBy(*DOCUMENT_KEY).agg(
        array_distinct(flatten(spans)).alias("covered")
    )


def _length(array_col: str) -> Column:
    return coalesce(array_size(array_col), lit(0)).cast("long")
