"""Text normalization and word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, lower, regexp_replace, rtrim, split, when

# Token delimiters, and the pattern for characters stripped from lowercased text.
WHITE_SPACE = " \t\n\x0b\f\r"
NOT_LETTER_OR_SPACE = r"[^a-z\s]"


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and remove everything except ASCII letters and whitespace."""
    return regexp_replace(lower(text), NOT_LETTER_OR_SPACE, "")


def split_words(text: Column) -> Column:
    """Split on each whitespace character. Consecutive whitespace produces empty tokens."""
    return split(text, r"\s")


def tokenize(text: Column) -> Column:
    """Split text like Spark ML's ``Tokenizer``, but using native expressions and returning null for null input.

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty string yields one
    empty token, and a whitespace-only string yields none.
    """
    trimmed = rtrim(text, lit(WHITE_SPACE))
    return when((trimmed == "") & (text != ""), array()).otherwise(split_words(trimmed))
