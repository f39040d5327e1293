"""Row-level cleaning transformations. All are shuffle-free and support streaming DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer

from refinery.functions.casts import convert
from refinery.functions.logic import all_of
from refinery.functions.strings import LIST_SEPARATOR, alphanumeric, split_list
from refinery.functions.times import TIME_FORMAT


def cast_columns(
    df: DataFrame, types: Mapping[str, str], time_format: str = TIME_FORMAT
) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null."""
    return df.withColumns(
        {
            name: convert(df.schema[name], dtype, time_format)
            for name, dtype in types.items()
        }
    )


def strip_non_alphanumeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep only ASCII letters and digits in the given columns. Distinct values may become equal."""
    return df.withColumns({name: alphanumeric(name) for name in columns})


def drop_negative(
    df: DataFrame, columns: Iterable[str], *, keep_nulls: bool = False
) -> DataFrame:
    """Drop rows where any of the given columns is negative or, unless ``keep_nulls`` is set, null."""
    cols = [F.col(name) for name in columns]
    return df.filter(
        all_of((col >= 0) | col.isNull() if keep_nulls else col >= 0 for col in cols)
    )


def explode_list(
    df: DataFrame,
    column: str,
    separator: str = LIST_SEPARATOR,
    *,
    keep_null: bool = False
) -> DataFrame:
    """Explode a delimited string into one row per item. Null yields no row, or one null item with ``keep_null``."""
    explode = explode_outer if keep_null else F.explode
    return df.withColumn(column, explode(split_list(column, separator)))
