"""Approximate nearest neighbour search by cosine similarity, using windows along several shifted Hilbert curves.

Spark range-sorts the keys of all vectors along each curve, giving every vector one position per curve. A query's
candidates are the items within a window of its positions. Candidates are reranked exactly, one curve page at a
time, and merged. The required window size depends on the data, so it is calibrated against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from refinery.llm.arrays import list_view, run_start_mask
from refinery.llm.exchange import materialize_and_free_shuffle
from refinery.llm.hilbert import Curves
from refinery.llm.vectors import all_finite, merge_top_k, kth_highest
from refinery.operators.joins import join_on
from refinery.operators.ranking import add_running_totals, top_n_per_group

MIN_WINDOW = 64
TILE_QUERIES = 4096

_ROW_KEY = ["is_item", "id", "digest"]
_PAGE = ["curve", "page"]
_PAGE_ROWS = (256, 4096)
_SCORE_CELLS = 1 << 16
_KEY_BATCH_SIZE = 1024
# Well above the floating-point difference between two summation orders for a dot product of unit vectors.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CurveIndex:
    """Materialized queries and items, with ``is_item``, ``id``, ``vector`` and their curve positions in ``places``.

    An item's position is the number of items before it. A query gets the position of the first item whose key is
    greater than or equal to its own.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls, queries: DataFrame, items: DataFrame, curves: Curves = Curves()
    ) -> "CurveIndex":
        """Index every row with a valid ``id`` and ``vector``. Only keys are sorted, with ties broken by id."""

        @arrow_udf("array<long>")
        def curve_keys(vectors: pa.Array) -> pa.Array:
            batches = (
                vectors.slice(start, _KEY_BATCH_SIZE)
                for start in range(0, len(vectors), _KEY_BATCH_SIZE)
            )
            keys = np.concatenate(
                [curves.keys(_Vectors.of(batch).units) for batch in batches]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * curves.count, keys.ravel()
            )

        rows = (
            _select_valid_vectors(queries, is_item=False)
            .unionByName(_select_valid_vectors(items, is_item=True))
            .distinct()
        )
        keyed = materialize_and_free_shuffle(
            rows.withColumn("digest", xxhash64("vector")).withColumn(
                "keys", curve_keys("vector")
            )
        )
        points = keyed.select(*_ROW_KEY, posexplode("keys").alias("curve", "key"))
        item_flag = col("is_item").cast("long")
        ranked = add_running_totals(points, ["curve"], ["key", *_ROW_KEY], item_flag)
        positions = sort_array(
            collect_list(struct("curve", (col("running") - item_flag).alias("place")))
        )["place"]
        row_positions = ranked.groupBy(*_ROW_KEY).agg(positions.alias("places"))
        return cls(
            materialize_and_free_shuffle(
                keyed.join(row_positions, _ROW_KEY).select(
                    "is_item", "id", "vector", "places"
                )
            )
        )

    def window_for(
        self,
        k: int,
        recall: float,
        sample_queries: int = 256,
        exclude_self: bool = True,
    ) -> int:
        """Return the smallest window that achieves the target ``recall`` at ``k``, but at least ``MIN_WINDOW``.

        Ground truth for up to ``sample_queries`` queries is computed by brute force in one pass over all items.
        """
        sample = (
            self.rows.filter(~col("is_item"))
            .orderBy(xxhash64("id", "vector"))
            .limit(sample_queries)
            .toArrow()
        )
        gaps = (
            _true_neighbour_gaps(sample, self.rows.filter("is_item"), k, exclude_self)
            if len(sample)
            else []
        )
        return max(MIN_WINDOW, k + 1, *sorted(gaps)[: math.ceil(recall * len(gaps))])

    def search(
        self,
        k: int,
        window: int,
        exclude_self: bool = True,
        tile_queries: int = TILE_QUERIES,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours among the items within ``window`` positions on any curve.

        ``tile_queries`` limits memory use per task and does not affect the result.
        """

        def rerank(tile: pa.Table) -> pa.Table:
            queries = tile.filter(pc.invert(tile["is_item"]))
            items = tile.filter(tile["is_item"]).sort_by("id")
            query_idx, item_idx, scores = _find_nearest(
                queries, items, k, exclude_self, window
            )
            return pa.table(
                {
                    "query_id": queries["id"].take(query_idx),
                    "id": items["id"].take(item_idx),
                    "score": scores,
                }
            )

        tiles = self.tiles(window, tile_queries).groupBy(*_PAGE, "turn")
        return merge_top_k(
            tiles.applyInArrow(rerank, "query_id long, id long, score double"), k
        )

    def tiles(self, window: int, tile_queries: int = TILE_QUERIES) -> DataFrame:
        """Replicate each row to every tile it belongs to. Tiles are keyed by ``curve``, ``page`` and the salt ``turn``.

        A page has a bounded number of items, but queries can be skewed, as identical vectors share the same positions.
        Queries are salted into groups of about ``tile_queries``, and the page's items are replicated to each group.
        """
        page_size = int(np.clip(window, *_PAGE_ROWS))
        points = self.rows.select(
            "is_item", "id", "vector", posexplode("places").alias("curve", "place")
        )
        radius = when(col("is_item"), 0).otherwise(window)
        first = greatest(col("place") - radius, lit(0))
        last = col("place") + radius
        paged = points.withColumn(
            "page", explode(sequence(floor(first / page_size), floor(last / page_size)))
        )

        salt_counts = (
            paged.filter(~col("is_item"))
            .groupBy(*_PAGE)
            .agg(ceil(count("*") / tile_queries).alias("turns"))
        )
        skewed_pages = materialize_and_free_shuffle(
            salt_counts.filter(col("turns") > 1)
        )
        n_salts = coalesce("turns", lit(1))
        query_salt = array(pmod(xxhash64("id", "vector"), n_salts))
        salts = when(col("is_item"), sequence(lit(0), n_salts - 1)).otherwise(
            query_salt
        )
        return join_on(paged, skewed_pages, _PAGE, "left").select(
            *paged.columns, explode(salts).alias("turn")
        )


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    sample_queries: int = 256,
    curves: Curves = Curves(),
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``id`` and exact cosine ``score``.

    Both inputs need an integer ``id`` and a ``vector``. Every row is indexed, and the window is sized to achieve
    ``recall`` on up to ``sample_queries`` queries: it is narrow for clustered data and spans much of each curve for
    data without structure. Ties go to the smaller id, and ``exclude_self`` skips items with the query's id.

    Rows are ignored if the id is null or the vector is null, empty, zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate ids use their highest score. If either input is empty, so is the result.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    index = CurveIndex.build(queries, items, curves)
    return index.search(
        k, index.window_for(k, recall, sample_queries, exclude_self), exclude_self
    )


def _select_valid_vectors(df: DataFrame, is_item: bool) -> DataFrame:
    valid_df = df.filter(
        col("id").isNotNull()
        & all_finite("vector")
        & exists("vector", lambda value: value != 0)
    )
    # Upcast single-precision vectors only inside tasks, which halves the shuffle size.
    vector_type = (
        "array<float>"
        if dict(df.dtypes)["vector"] == "array<float>"
        else "array<double>"
    )
    return valid_df.select(
        lit(is_item).alias("is_item"),
        col("id").cast("long"),
        col("vector").cast(vector_type),
    )


def _true_neighbour_gaps(
    queries: pa.Table, items: DataFrame, k: int, exclude_self: bool
) -> list[int]:
    """Return the minimum distance along any curve between each sampled query and each of its true neighbours."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("id")
            query_idx, item_idx, scores = _find_nearest(queries, batch, k, exclude_self)
            query_pos, item_pos = (
                list_view(side["places"])[0].reshape(len(side), -1)
                for side in (queries, batch)
            )
            gaps = np.abs(query_pos[query_idx] - item_pos[item_idx]).min(axis=1)
            yield pa.record_batch(
                {
                    "query": query_idx,
                    "id": batch["id"].take(item_idx),
                    "score": scores,
                    "gap": gaps,
                }
            )

    candidates = items.mapInArrow(
        search_batches, "query long, id long, score double, gap long"
    )
    return [
        row.gap
        for row in top_n_per_group(
            candidates, ["query"], [desc("score"), "id", "gap"], k
        ).collect()
    ]


@dataclass(frozen=True)
class _Vectors:
    """Double-precision vectors. Each is scaled by a power of two, which is exact and prevents overflow."""

    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(
        cls, vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
    ) -> "_Vectors":
        components, lengths = list_view(vectors)
        values = np.zeros((len(lengths), dim or lengths.max()))
        values[np.arange(values.shape[1]) < lengths[:, None]] = components
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(values, np.sqrt(_row_dot_products(values, values)))

    @property
    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right so that results are bit-identical across batches."""
    return np.cumsum(left * right, axis=1)[:, -1]


def _find_nearest(
    queries: pa.Table,
    items: pa.Table | pa.RecordBatch,
    k: int,
    exclude_self: bool,
    window: int | None = None,
) -> tuple[np.ndarray, ...]:
    """Return query indices, item indices and cosines for each query's ``k`` nearest ids. Items must be sorted by id."""
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if not len(queries) or not len(items):
        return results[0]
    dim = max(
        pc.max(pc.list_value_length(side["vector"])).as_py()
        for side in (queries, items)
    )
    query_vecs = _Vectors.of(queries["vector"], dim)
    item_vecs = _Vectors.of(items["vector"], dim)
    query_units = query_vecs.units
    item_units = item_vecs.units
    ids = items["id"].to_numpy()
    id_starts = np.flatnonzero(run_start_mask(ids))
    batch_size = max(1, _SCORE_CELLS // len(items))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        approx_scores = query_units[start : start + batch_size] @ item_units.T
        if exclude_self:
            approx_scores[batch["id"].to_numpy()[:, None] == ids] = -np.inf
        if window is not None:
            approx_scores[
                np.abs(batch["place"].to_numpy()[:, None] - items["place"].to_numpy())
                > window
            ] = -np.inf
        max_by_id = (
            np.maximum.reduceat(approx_scores, id_starts, axis=1)
            if len(id_starts) < len(ids)
            else approx_scores
        )
        query_idx, item_idx = np.nonzero(
            approx_scores > kth_highest(max_by_id, k) - _ROUNDING_TOLERANCE
        )
        query_idx += start
        cosines = _row_dot_products(
            query_vecs.values[query_idx], item_vecs.values[item_idx]
        ) / (query_vecs.norms[query_idx] * item_vecs.norms[item_idx])
        top_k = _top_k_pair_indices(query_idx, ids[item_idx], cosines, k)
        results.append((query_idx[top_k], item_idx[top_k], cosines[top_k]))
    return tuple(np.concatenate(arrays) for arrays in zip(*results, strict=True))


def _top_k_pair_indices(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the index of the highest-scoring pair for each of a query's top ``k`` ids. Ties go to the smaller id."""
    order = np.lexsort([-scores, ids, queries])
    order = order[run_start_mask(queries[order], ids[order])]
    order = order[np.lexsort([ids[order], -scores[order], queries[order]])]
    return order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]
