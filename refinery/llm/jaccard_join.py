"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated before the join. Distinct sets are compared within size-banded tiles
(``jaccard_tiles``), where signature popcounts bound the overlap before sorted arrays are intersected (``shingles``).
Large tiles are split into blocks, and a task compares at most two blocks at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from refinery.llm.documents import DOCUMENT_KEY, document_key, unpack_row, pack_row
from refinery.llm.exchange import (
    limit_arrow_batch_size,
    materialize_and_free_shuffle,
    shuffle_partitions,
)
from refinery.llm.jaccard_tiles import compute_set_stats, assign_tiles
from refinery.llm.shingles import Similarity, find_similar_pairs_in_tile
from refinery.operators.graph import connected_components
from refinery.operators.joins import join_on

# One in this many sets is also replicated to its parent block, to connect large groups that span several blocks.
_VISITORS = 8
_LINKS = pa.schema(
    {"set_id": pa.binary(), "other_set_id": pa.binary(), "jaccard": pa.float64()}
)
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join of a corpus, prepared once and queried as groups or pairs.

    ``members`` includes every input row, even with a null or duplicate ``doc_id``. Texts that are null or have no
    words yield an empty shingle set and match nothing, not even each other. The similarity threshold is inclusive.
    Texts may be of any length, and empty input produces empty results.
    """

    members: DataFrame
    seated: DataFrame
    similarity: Similarity

    @classmethod
    def of(
        cls,
        docs_df: DataFrame,
        similarity: Similarity = Similarity(),
        *,
        block_sets: int = 256,
        task_shingles: int = 3_000_000,
    ) -> "JaccardJoin":
        """Assign documents to tiles. ``block_sets`` and ``task_shingles`` limit task size without affecting results."""
        limit_arrow_batch_size(docs_df.sparkSession)
        texts_df = docs_df.select(
            col("doc_id").cast("long"), *document_key(), col("text").cast("binary")
        )
        members_df, frequent_df = compute_set_stats(texts_df, similarity)
        return cls(
            members_df,
            assign_tiles(
                texts_df, members_df, frequent_df, similarity, block_sets, task_shingles
            ),
            similarity,
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

        Pairs that are already connected are skipped, so runtime is linear in the number of near-duplicates.
        """
        return self._grouped().select(
            "doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
        )

    def leaders(self) -> DataFrame:
        """Return the minimum ``document_key`` of each group, which identifies its representative document."""
        return self._grouped().select("leader.id", "leader.digest").distinct()

    def classes(self) -> DataFrame:
        """Map each row's ``doc_id`` to the ``class_id`` used in ``pairs``: the minimum id with the same shingle set."""
        joined_df = join_on(self.members, self._class_ids(), ["set_id"], "left")
        return joined_df.select(
            "doc_id", coalesce("class_id", "doc_id").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of distinct sets once: ``class_id``, the larger ``other_class_id``, and ``jaccard``.

        The output is quadratic in the size of a near-duplicate group; ``groups`` avoids computing all pairs.
        """
        other_ids_df = self._class_ids().toDF("other_set_id", "other_class_id")
        joined_df = join_on(
            join_on(self._all_links(), self._class_ids(), ["set_id"]),
            other_ids_df,
            ["other_set_id"],
        )
        id_cols = ["class_id", "other_class_id"]
        return joined_df.select(
            least(*id_cols).alias(id_cols[0]),
            greatest(*id_cols).alias(id_cols[1]),
            "jaccard",
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other similar rows. As expensive as ``pairs``."""
        row_counts_df = self.members.groupBy("set_id").agg(count("*").alias("rows"))
        edges_df = materialize_and_free_shuffle(self._all_links().drop("jaccard"))
        symmetric_df = edges_df.union(edges_df.select("other_set_id", "set_id"))
        neighbors_df = join_on(
            symmetric_df, row_counts_df.toDF("other_set_id", "rows"), ["other_set_id"]
        ).select("set_id", "rows")
        degrees_df = (
            neighbors_df.union(row_counts_df)
            .groupBy("set_id")
            .agg((F.sum("rows") - 1).alias("n_links"))
        )
        return (
            join_on(self.members, degrees_df, ["set_id"], "left")
            .select("doc_id", "n_links")
            .fillna(0, "n_links")
        )

    def _all_links(self) -> DataFrame:
        assignments_df = self._seats().withColumns(
            {"label": col("set_id"), "block": _block_id(col("blocks"))}
        )
        return self._compare(
            _replicate_to_block_pairs(assignments_df, col("blocks")), merge=False
        ).distinct()

    def _seats(self) -> DataFrame:
        return self.seated.select("set_id", "text", inline("seats"))

    def _class_ids(self) -> DataFrame:
        return self.members.groupBy("set_id").agg(F.min("doc_id").alias("class_id"))

    def _grouped(self) -> DataFrame:
        """Return ``members`` with each group's representative document in the ``leader`` column."""
        doc_key = struct(*DOCUMENT_KEY, "doc_id")
        labelled_df = _with_component_label(self.members, self._components())
        representatives_df = labelled_df.groupBy("label").agg(
            F.min(doc_key).alias("leader")
        )
        return join_on(labelled_df, representatives_df, ["label"], "left").withColumn(
            "leader", coalesce("leader", doc_key)
        )

    def _components(self) -> DataFrame:
        """Find connected components within blocks, then compare across blocks only where sets remain disconnected."""
        block = _block_id(col("blocks"))
        replica_block = when(
            F.hash("tile", "set_id") % _VISITORS == 0, shiftright(block, 1)
        ).otherwise(block)
        assignments_df = self._seats().withColumn(
            "block", explode(array_distinct(array(block, replica_block)))
        )
        intra_block_df = assignments_df.withColumns(
            {"label": col("set_id"), "cell": xxhash64("tile", "block")}
        )
        edges_df = self._compare(intra_block_df, merge=True).drop("jaccard").distinct()
        components_df = connected_components(edges_df, "set_id", "other_set_id")

        multi_block_df = self.seated.withColumn(
            "seats", F.filter("seats", lambda assignment: assignment["blocks"] > 1)
        )
        multi_block_df = _with_component_label(
            multi_block_df.filter(size("seats") > 0), components_df
        )
        assignments_df = multi_block_df.select(
            "set_id", "text", "label", inline("seats")
        )
        multi_label_tiles_df = materialize_and_free_shuffle(
            _find_multi_label_tiles(assignments_df)
        )
        if multi_label_tiles_df.isEmpty():
            return components_df
        cross_edges_df = self._compare(
            _build_minority_label_cells(assignments_df, multi_label_tiles_df),
            merge=True,
        ).drop("jaccard")
        known_edges_df = components_df.filter(col("node") != col("component"))
        return connected_components(
            known_edges_df.union(cross_edges_df.distinct()), "node", "component"
        )

    def _compare(self, assignments_df: DataFrame, merge: bool) -> DataFrame:
        """Run ``find_similar_pairs_in_tile`` on the sets in each ``cell`` and return the resulting edges."""
        similarity = self.similarity

        def compare_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = groupby(
                (row for batch in batches for row in batch.to_pylist()),
                itemgetter("cell"),
            )
            edges = (
                edge
                for _, rows in cells
                for edge in _find_similar_pairs(list(rows), similarity, merge)
            )
            while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
                yield pa.record_batch(list(zip(*edge_batch, strict=True)), _LINKS)

        cells_df = assignments_df.select("cell", "set_id", "label", "indexed", "text")
        cells_df = cells_df.repartition(
            shuffle_partitions(assignments_df.sparkSession), "cell"
        ).sortWithinPartitions("cell")
        return cells_df.mapInArrow(
            compare_cells, "set_id binary, other_set_id binary, jaccard double"
        )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each ``JaccardJoin.groups`` group, preserving all columns.

    Documents without words are retained. Rows with the same id and text are deduplicated.
    """
    deduped_df = docs_df.select(pack_row(), *document_key()).dropDuplicates(
        DOCUMENT_KEY
    )
    return unpack_row(
        deduped_df.join(JaccardJoin.of(docs_df, similarity).leaders(), DOCUMENT_KEY), {}
    )


def _find_similar_pairs(
    rows: list[dict], similarity: Similarity, merge: bool
) -> Iterator[tuple[bytes, bytes, float]]:
    for row in rows:
        row["set"] = similarity.shingles(row.pop("text"))
    # Use a total ordering so that a retried task finds the same spanning forest.
    rows.sort(key=lambda row: (len(row["set"]), row["set_id"]))
    label_to_index = {}
    labels = np.array(
        [label_to_index.setdefault(row["label"], len(label_to_index)) for row in rows]
    )
    is_indexed = np.array([row["indexed"] for row in rows])
    for i, j, jaccard in find_similar_pairs_in_tile(
        [row["set"] for row in rows], is_indexed, labels, similarity, merge
    ):
        yield *sorted([rows[i]["set_id"], rows[j]["set_id"]]), jaccard


def _with_component_label(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a ``label`` column with each set's component, falling back to ``set_id`` for sets with no edges."""
    joined_df = join_on(
        df, components_df.withColumnRenamed("node", "set_id"), ["set_id"], "left"
    )
    return joined_df.withColumn("label", coalesce("component", "set_id"))


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("tile", "set_id"), num_blocks)


def _replicate_to_block_pairs(
    assignments_df: DataFrame, num_blocks: Column
) -> DataFrame:
    """Replicate each row to every ``cell`` that pairs its ``block`` with one of the first ``num_blocks`` blocks."""
    replicated_df = assignments_df.withColumn(
        "partner", explode(sequence(lit(0), num_blocks - 1))
    )
    return replicated_df.withColumn(
        "cell",
        xxhash64("tile", least("block", "partner"), greatest("block", "partner")),
    )


def _find_multi_label_tiles(assignments_df: DataFrame) -> DataFrame:
    """Return multi-label tiles with their most frequent label (``main``) and the block count for all other labels."""
    label_counts_df = assignments_df.groupBy("tile", "blocks", "label").agg(
        count("*").alias("sets")
    )
    minority_count = F.sum("sets") - F.max("sets")
    tiles_df = label_counts_df.groupBy("tile").agg(
        F.max(struct("sets", "label"))["label"].alias("main"),
        ceil(F.max("blocks") * minority_count / F.sum("sets")).alias("stray_blocks"),
    )
    return tiles_df.filter(col("stray_blocks") > 0)


def _build_minority_label_cells(
    assignments_df: DataFrame, multi_label_tiles_df: DataFrame
) -> DataFrame:
    """Build cells that pair each minority-label set with every other set in its tile."""
    is_minority = col("label") != col("main")
    num_minority_blocks = col("stray_blocks")
    num_blocks = col("blocks")
    block = when(is_minority, _block_id(num_minority_blocks)).otherwise(
        num_minority_blocks + _block_id(num_blocks)
    )
    blocked_df = join_on(assignments_df, multi_label_tiles_df, ["tile"]).withColumn(
        "block", block
    )
    return _replicate_to_block_pairs(
        blocked_df, num_minority_blocks + when(is_minority, num_blocks).otherwise(0)
    )
