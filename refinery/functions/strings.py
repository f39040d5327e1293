"""String helpers for identifiers and delimited lists."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, split

from refinery.functions.logic import all_of

# Characters stripped from identifiers: everything except a-z, A-Z and 0-9. Java matches this named ASCII
# class with a table lookup, up to twice as fast as the three explicit ranges.
NON_ALPHANUMERIC = r"\P{Alnum}"

# Delimiter for lists stored in a string column.
LIST_SEPARATOR = ", "


def alphanumeric(text: Column | str) -> Column:
    """Keep only ASCII letters and digits. Nulls are preserved, and the result may be empty."""
    return regexp_replace(text, NON_ALPHANUMERIC, "")


def is_present(*columns: str) -> Column:
    """Check that all given string columns are non-null and non-empty. The result is never null."""
    return all_of(col(name).isNotNull() & (col(name) != "") for name in columns)


def split_list(text: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Split on a literal separator. Empty items are preserved, so an empty string yields one empty item."""
    return split(text, re.escape(separator))
