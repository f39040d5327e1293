"""Unions by column name that preserve row counts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from refinery.errors import DataCheckError, MissingColumnsError


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise ``MissingColumnsError`` if any column is missing. ``label`` identifies the input in the message."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{label} lacks the columns {', '.join(missing)}")


def union_all(
    dfs: Iterable[DataFrame], columns: Sequence[str] | None = None
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    If ``columns`` is given, every input must have those columns, and any others are dropped.
    """
    dfs = list(dfs)
    if columns is not None:
        for index, df in enumerate(dfs, start=1):
            require_columns(df, columns, f"part {index}")
        dfs = [df.select(*columns) for df in dfs]
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_sparse(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different schemas, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending ``label_column`` with the label of each row's source."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single query."""
    counts = union_labelled(
        {label: df.groupBy().count() for label, df in dfs.items()}, "part"
    )
    return dict(counts.collect())


def check_rows_conserved(combined: DataFrame, dfs: Mapping[str, DataFrame]) -> None:
    """Raise ``DataCheckError`` unless the row count of ``combined`` equals the total across ``dfs``."""
    counts = count_rows({**dfs, "_combined": combined})
    combined_count = counts.pop("_combined")
    if combined_count != sum(counts.values()):
        raise DataCheckError(
            f"the whole has {combined_count} rows, but its parts have {counts}"
        )
