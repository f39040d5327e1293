"""Safe casts that return null for invalid values, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import StringType, StructField

from refinery.functions.times import TIME_FORMAT, parse_time, utc_day

# Supported target types and accepted boolean strings.
TYPE_NAMES = ("string", "int", "double", "date", "boolean", "timestamp")
TRUE_STRINGS = ("true", "t", "yes", "y", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "0")


def parse_boolean(text: Column) -> Column:
    """Parse a boolean string, ignoring case and surrounding whitespace. Unrecognized values become null."""

    def matches_any(literals: tuple[str, ...]) -> Column:
        return text.rlike(rf"(?i)\A\s*(?:{'|'.join(literals)})\s*\z")

    return when(matches_any(TRUE_STRINGS), True).when(matches_any(FALSE_STRINGS), False)


def convert(
    field: StructField, type_name: str, time_format: str = TIME_FORMAT
) -> Column:
    """Cast the column described by ``field`` to one of ``TYPE_NAMES``.

    Date and timestamp strings must match ``time_format`` and are interpreted as UTC.
    """
    if type_name not in TYPE_NAMES:
        raise ValueError(
            f"cannot convert {field.name} to {type_name!r}; use one of {', '.join(TYPE_NAMES)}"
        )
    col = F.col(field.name)
    match field.dataType, type_name:
        case StringType(), "timestamp":
            return parse_time(col, time_format)
        case StringType(), "date":
            return utc_day(parse_time(col, time_format))
        case StringType(), "boolean":
            return parse_boolean(col)
    return col.try_cast(type_name)
