"""Run a built-in corpus job and save its result: ``python -m refinery.llm <job> --data <folder> --out <folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from refinery.catalog import discover_jobs, get_job_summary
from refinery.llm import queries
from refinery.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified on the command line and write its result as Parquet."""
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser(
        prog="refinery.llm",
        description="Prepare documents and embeddings for training language models.",
        epilog="\n".join(
            f"{name}\n    {get_job_summary(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of those listed below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet or embeddings.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the result's Parquet files"
    )
    args = parser.parse_args(argv)
    jobs[args.job](spark or build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
