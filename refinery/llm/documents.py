"""Column expressions shared by the document operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

DOCUMENT_KEY = ["id", "digest"]
_MAX_ID = 2**63 - 1


def document_key() -> list[Column]:
    """Return the composite key (``id``, ``digest``) that identifies and orders documents despite null or duplicate ids.

    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text are
    treated as the same document.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64("text").alias("digest"),
    ]


def sort_by_document_key(df: DataFrame) -> DataFrame:
    """Sort within partitions by ``document_key`` so that batching and output are deterministic across task retries."""
    return df.sortWithinPartitions(*DOCUMENT_KEY)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, delimited by ASCII whitespace. Null counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``pack_row`` struct and add the result columns, replacing input columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns.update({name.lower(): col(name) for name in result_cols})
    # Use two projections: in a single one, a reference to an intermediate column could resolve to an unpacked column.
    return df.select(
        "row", *(expr.alias(name) for name, expr in result_cols.items())
    ).select(*columns.values())
