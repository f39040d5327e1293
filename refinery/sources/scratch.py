"""Scratch storage shared by all executors, for intermediate results that must survive executor loss."""

import tempfile
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from refinery.session import run_concurrently
from refinery.sources.files import Folder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared folder. If none is set, only local mode falls back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage that is deleted when the application ends."""
    return Folder(spark, get_shared_root(spark)).create_temporary("refinery")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new temporary folder if it is ``None``."""
    return create_temp_folder(spark) if out_dir is None else str(out_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates the lineage, and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    location = f"{create_temp_folder(spark)}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
