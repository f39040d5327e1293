"""Exact top-k inner product search over sparse vectors, using term-at-a-time scoring.

A sparse vector is a row with an ``id`` and equal-length arrays of integer ``terms`` and numeric ``weights``. Queries
and items are hash-partitioned into blocks, and each pair of a query block and an item block forms a tile. Within a
tile, each query term's posting list is accumulated into dense score arrays, and a partial selection takes the top k.
Spark then merges the per-tile results.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
)
from pyspark.sql.types import IntegralType

from refinery.llm.arrays import list_view, run_start_mask
from refinery.llm.vectors import all_finite, merge_top_k, top_k_indices

# Number of scores held at once; small enough to fit in the CPU cache.
_SCORE_CELLS = 1 << 16
_LONG = np.iinfo(np.int64)


def quantized_rows(
    vectors: DataFrame, scale: int, id_column: str, vector_column: str
) -> DataFrame:
    """Quantize dense vectors into sparse rows: term ``i`` has weight ``floor(scale * x[i])``, and zeros are omitted.

    Null vectors and those with a null or non-finite component are dropped. Weights are clamped to the 64-bit range.
    """
    entries = transform(
        vector_column,
        lambda x, i: struct(
            i.alias("term"), floor(x.cast("double") * scale).alias("weight")
        ),
    )
    sparse_df = vectors.filter(all_finite(vector_column)).select(
        col(id_column).alias("id"),
        F.filter(entries, lambda entry: entry["weight"] != 0).alias("entries"),
    )
    return sparse_df.select(
        "id", col("entries.term").alias("terms"), col("entries.weight").alias("weights")
    )


def top_k_search(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    block_postings: int = 250_000,
) -> DataFrame:
    """Return each query's top ``k`` items by inner product, as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Every item is scored, even if it shares no term with the query, so a query gets fewer than ``k`` rows only if
    there are fewer items. Ties go to the smaller id, and ``exclude_own`` skips the item with the query's id. Integer
    weights give exact scores, clamped to the 64-bit range; others give doubles. A tile holds about twice
    ``block_postings`` postings regardless of input size.

    Rows with any null, a non-finite weight or mismatched array lengths are dropped. Empty arrays score 0, and the
    weights of duplicate terms are summed. For duplicate ids, the highest score is used. If either input is empty, so
    is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema["weights"].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    score_type = "long" if is_integral else "double"
    queries, items = _select_valid_vectors(
        queries, score_type, is_query=True
    ), _select_valid_vectors(items, score_type, is_query=False)
    posting_counts = dict(
        queries.unionByName(items)
        .groupBy("is_query")
        .agg(F.sum(size("terms") + 1))
        .collect()
    )
    num_query_blocks, num_item_blocks = (
        posting_counts.get(is_query, 0) // block_postings + 1
        for is_query in (True, False)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(F.hash("id", "terms", "weights"), lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    queries = queries.distinct().select(
        "*",
        hash_to_block(num_query_blocks).alias("row"),
        explode_blocks(num_item_blocks).alias("column"),
    )
    items = items.distinct().select(
        "*",
        explode_blocks(num_query_blocks).alias("row"),
        hash_to_block(num_item_blocks).alias("column"),
    )
    tiles = queries.unionByName(items).groupBy("row", "column")
    schema = f"query_id long, id long, score {score_type}"
    candidates = tiles.applyInArrow(lambda tile: _search(tile, k + exclude_own), schema)
    return merge_top_k(
        candidates.filter(col("query_id") != col("id")) if exclude_own else candidates,
        k,
    )


def _select_valid_vectors(
    rows: DataFrame, score_type: str, is_query: bool
) -> DataFrame:
    lengths_match = size("terms") == size("weights")
    return rows.filter(
        col("id").isNotNull()
        & all_finite("terms")
        & all_finite("weights")
        & lengths_match
    ).select(
        lit(is_query).alias("is_query"),
        col("id").cast("long"),
        col("terms").cast("array<long>"),
        col("weights").cast(f"array<{score_type}>"),
    )


@dataclass(frozen=True)
class _Postings:
    """Inverted index over sparse rows, mapping each term to its row indices and weights."""

    row_count: int
    lists: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: pa.Table, dtype: np.dtype) -> "_Postings":
        terms, lengths = list_view(rows["terms"])
        order = np.argsort(terms, kind="stable")
        terms, row_indices = (
            terms[order],
            np.repeat(np.arange(len(rows)), lengths)[order],
        )
        group_starts = np.flatnonzero(run_start_mask(terms, row_indices))
        weights = np.add.reduceat(
            list_view(rows["weights"])[0][order].astype(dtype), group_starts
        )
        terms, row_indices = terms[group_starts], row_indices[group_starts]
        bounds = pairwise([*np.flatnonzero(run_start_mask(terms)), len(terms)])
        return cls(
            len(rows),
            {
                terms[start]: (row_indices[start:end], weights[start:end])
                for start, end in bounds
            },
        )


def _search(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` items for each query within a tile."""
    queries = tile.filter(tile["is_query"])
    items = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "id": pa.int64(),
            "score": tile["weights"].type.value_type,
        }
    )
    if not len(queries) or not len(items):
        return schema.empty_table()
    dtype = _accumulator_type(queries, items)
    item_postings = _Postings.of(items, dtype)
    ids, first_indices = np.unique(items["id"].to_numpy(), return_index=True)
    results = []
    batch_size = max(1, _SCORE_CELLS // len(items))
    for start in range(0, len(queries), batch_size):
        query_batch = queries.slice(start, batch_size)
        scores = _accumulate(_Postings.of(query_batch, dtype), item_postings, dtype)
        if dtype == object:
            scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        if len(ids) < len(items):
            scores = np.maximum.reduceat(scores, first_indices, axis=1)
        query_indices, item_indices = top_k_indices(scores, k)
        results.append(
            pa.table(
                [
                    query_batch["id"].take(query_indices),
                    ids[item_indices],
                    scores[query_indices, item_indices],
                ],
                schema=schema,
            )
        )
    return pa.concat_tables(results)


def _accumulate(queries: _Postings, items: _Postings, dtype: np.dtype) -> np.ndarray:
    scores = np.zeros((queries.row_count, items.row_count), dtype)
    for term in sorted(queries.lists.keys() & items.lists.keys()):
        (query_indices, query_weights), (item_indices, item_weights) = (
            queries.lists[term],
            items.lists[term],
        )
        if 4 * len(item_indices) < items.row_count:
            scores[np.ix_(query_indices, item_indices)] += np.outer(
                query_weights, item_weights
            )
        else:
            # Densify a long posting list once, then update whole rows of scores.
            dense_weights = np.zeros(items.row_count, dtype)
            dense_weights[item_indices] = item_weights
            scores[query_indices] += np.outer(query_weights, dense_weights)
    return scores


def _accumulator_type(queries: pa.Table, items: pa.Table) -> np.dtype:
    """Return the weights' dtype, or ``object`` (arbitrary-precision integers) if a score could overflow it."""
    score_bound = 1.0
    for table in (queries, items):
        weights, lengths = list_view(table["weights"])
        l1_norms = np.bincount(
            np.repeat(np.arange(len(table)), lengths), np.abs(weights.astype(float))
        )
        score_bound *= float(l1_norms.max(initial=1))
    return (
        np.dtype(object)
        if weights.dtype.kind == "i" and score_bound > _LONG.max / 2
        else weights.dtype
    )
