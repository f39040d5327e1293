"""SHA-256 digests for wide values, and table-level checksums.

When a long string is only compared for equality, its 32-byte digest is shuffled or kept in the
state store instead. Unlike a 64-bit hash, it doesn't collide at any realistic row count.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampType

from refinery.functions.logic import total


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of a string, or null for null input."""
    return unhex(sha2(text, 256))


def row_digest(fields: Iterable[StructField]) -> Column:
    """Hash multiple columns into one digest that matches for rows ``distinct`` considers equal."""
    return text_digest(
        to_json(
            struct(*(_normalize_for_hash(field).alias(field.name) for field in fields))
        )
    )


def fingerprint(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the schema, row count and an order-independent checksum."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, x) from (x, null).
    row_hash = xxhash64(*df.columns, *(F.col(name).isNull() for name in df.columns))
    return [
        lit(df.schema.simpleString()).alias("types"),
        count("*").alias("num_rows"),
        total(row_hash.cast("decimal(38,0)")).cast("string").alias("checksum"),
    ]


def _normalize_for_hash(field: StructField) -> Column:
    col = F.col(field.name)
    match field.dataType:
        case TimestampType():
            return unix_micros(col)
        case DoubleType() | FloatType():
            # Adding zero normalizes -0.0 to 0.0.
            return col + 0.0
    return col
