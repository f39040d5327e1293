"""Readers for the input tables, stored as one Parquet table per name in a folder."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from refinery.operators.combine import require_columns, union_all
from refinery.schemas import DATASET_SCHEMAS, INPUT_TABLES
from refinery.session import run_concurrently

# File stream source options. By default Spark skips a new file that is a week older than the newest it has seen.
STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxBytesPerTrigger": str(64 << 30),
    "maxFileAge": "36500d",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, failing if any declared column is missing.

    Uses the stored schema, because applying the declared one would read a missing column as nulls.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, INPUT_TABLES[name].names, name)
    return df


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_input, spark, data_dir, name) for name in names)
    )


def read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet files that land in the folder ``<data_dir>/<name>.parquet`` as a stream."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(**STREAM_OPTIONS)
    return reader.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class RawData:
    """The five datasets as exported, before any cleaning."""

    business: DataFrame
    checkin: DataFrame
    review: DataFrame
    tip: DataFrame
    user: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawData":
        """Read the five ``*_raw`` tables in ``data_dir``."""
        return cls(
            *read_inputs(
                spark, data_dir, *(f"{dataset}_raw" for dataset in DATASET_SCHEMAS)
            )
        )

    def by_table_name(self) -> dict[str, DataFrame]:
        """Return the datasets keyed by table name."""
        return {f"{dataset}_raw": getattr(self, dataset) for dataset in DATASET_SCHEMAS}


@dataclass(frozen=True)
class Deliveries:
    """Incremental updates delivered after the initial export, each with a ``batch_date`` and ``update_id``."""

    business: DataFrame
    review: DataFrame
    user: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        """Read the three ``*_updates`` tables in ``data_dir``."""
        return cls(
            *read_inputs(
                spark, data_dir, "business_updates", "review_updates", "user_updates"
            )
        )

    def without(self, batch_dates: Sequence[date]) -> "Deliveries":
        """Filter out the deliveries with the given batch dates."""
        return (
            Deliveries(
                *(
                    df.filter(~col("batch_date").isin(*batch_dates))
                    for df in self._tables()
                )
            )
            if batch_dates
            else self
        )

    def all_on(self, run_date: date) -> "Deliveries":
        """Add a constant ``run_date`` column, the effective date of every row."""
        return self._with_run_date(lit(run_date))

    def not_before(self, min_date: date) -> "Deliveries":
        """Add a ``run_date`` column set to the later of ``batch_date`` and ``min_date``."""
        return self._with_run_date(greatest("batch_date", lit(min_date)))

    def rows_per_date(self) -> dict[date, int]:
        """Count the records per batch date. There is at most one delivery per calendar day."""
        return dict(
            union_all(self._tables(), ["batch_date"])
            .groupBy("batch_date")
            .count()
            .collect()
        )

    def _with_run_date(self, run_date: Column) -> "Deliveries":
        return Deliveries(
            *(df.withColumn("run_date", run_date) for df in self._tables())
        )

    def _tables(self) -> list[DataFrame]:
        return [self.business, self.review, self.user]
