"""Helpers for testing with small synthetic corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names of the operators' intermediate columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "digest",
    "lines",
    "covered",
    "draw",
    "found",
    "cut",
    "ranges",
    "weight",
    "set_id",
    "a.b",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of id, text and, optionally, language and source."""
    records = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, row, strict=False),
            n_chars=row[1] and len(row[1]) or None,
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def assert_extra_columns_preserved(result_df: DataFrame, *extra_columns: str) -> None:
    """Assert that each column added by ``with_conflicting_columns`` appears once and is unchanged."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    rows = result_df.collect()
    assert rows and all(
        row[name] == name
        for row in rows
        for name in [*CONFLICTING_COLUMNS, *extra_columns]
    )


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words of two to seven letters."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, num_words, alphabet))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
