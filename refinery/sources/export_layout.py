"""Map the entries of an export folder to datasets.

An entry is a file (``review_4.json``), a folder of part files treated as a single file, or a
subfolder that is named after a dataset and holds its files (``review/4.json``).
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

from refinery.errors import DataCheckError
from refinery.schemas import DATASET_SCHEMAS, FIELD_ALIASES, FieldAliases
from refinery.sources.files import Folder

# Statuses for entries that don't map to a dataset.
SKIPPED = "skipped"
UNCLAIMED = "unclaimed"
AMBIGUOUS = "ambiguous"

_DATASET_NAME_PATTERN = f"(?<![a-z])({'|'.join(DATASET_SCHEMAS)})(?:e?s)?(?![a-z])"


@dataclass(frozen=True)
class ExportLayout:
    """File and field naming conventions for an export.

    ``files`` maps name patterns, with ``*`` as a wildcard, to a dataset or to ``SKIPPED``; the first match
    wins. Any other entry must contain exactly one dataset name as a whole word (case-insensitive, singular
    or plural). ``aliases`` holds alternative field names. An unmatched or ambiguous entry fails the load,
    or is only reported if ``strict`` is false.
    """

    files: Mapping[str, str] = field(default_factory=dict)
    aliases: FieldAliases = field(default_factory=FIELD_ALIASES.copy)
    strict: bool = True

    def __post_init__(self):
        if unknown := set(self.files.values()) - {*DATASET_SCHEMAS, SKIPPED}:
            raise ValueError(f"there are no datasets {', '.join(sorted(unknown))}")

    def claim(self, entry: Column) -> Column:
        """Resolve an entry name to its dataset, or to ``SKIPPED``, ``UNCLAIMED`` or ``AMBIGUOUS``."""
        matches = array_distinct(
            regexp_extract_all(lower(entry), lit(_DATASET_NAME_PATTERN))
        )
        by_name = when(size(matches) > 1, AMBIGUOUS).otherwise(get(matches, 0))
        by_pattern = (
            when(entry.rlike(_glob_to_regex(pattern)), dataset)
            for pattern, dataset in self.files.items()
        )
        return coalesce(*by_pattern, by_name, lit(UNCLAIMED))

    def claims(self, spark: SparkSession, export_dir: str) -> DataFrame:
        """List each entry's ``name`` with its dataset or status as ``claim``.

        Like Spark, this ignores marker and checksum files, whose names start with ``_`` or a dot.
        """
        names = [
            name
            for name in Folder(spark, export_dir).names()
            if not name.startswith(("_", "."))
        ]
        entries_df = spark.createDataFrame(
            pa.table({"name": pa.array(names, pa.string())})
        )
        return entries_df.withColumn("claim", self.claim(col("name")))

    def entries(self, spark: SparkSession, export_dir: str) -> dict[str, list[str]]:
        """Group entries by dataset. If ``strict``, raise ``DataCheckError`` for unmatched or ambiguous entries."""
        labels = dict(self.claims(spark, export_dir).collect())
        errors = [
            f"{name} is {label}"
            for name, label in labels.items()
            if label in (UNCLAIMED, AMBIGUOUS)
        ]
        if errors and self.strict:
            raise DataCheckError(
                f"in {export_dir}, {', '.join(errors)}; assign each to a dataset or skip it"
            )
        return {
            dataset: [name for name, label in labels.items() if label == dataset]
            for dataset in DATASET_SCHEMAS
        }


def _glob_to_regex(pattern: str) -> str:
    return rf"\A{'.*'.join(map(re.escape, pattern.split('*')))}\z"
