"""Command-line interface with one subcommand per schedulable task."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from refinery.catalog import batch_jobs, options, get_job_summary, stream_jobs
from refinery.operators.history import as_of
from refinery.plans.deliveries import DeliveryLoader
from refinery.plans.etl import FullRun, files_to_history, merge_files
from refinery.plans.file_deliveries import deliver_files
from refinery.plans.history import history_initial_load, open_history, summarise_history
from refinery.plans.inferred_loading import load_inferred
from refinery.plans.withdrawals import roll_back_delivery
from refinery.schemas import DATASET_SCHEMAS, FIELD_ALIASES
from refinery.session import build_session
from refinery.sources.backups import create_backup, restore
from refinery.sources.export_layout import SKIPPED, ExportLayout
from refinery.sources.inputs import Deliveries
from refinery.sources.publications import publish_snapshot
from refinery.sources.tables import Table

_FOLDER_HELP = {
    "export": "folder of JSON-lines files, named after their dataset or lying in its subfolder",
    "data": "folder with the Parquet input tables",
    "source": "folder to watch: a JSON export for json_ingest, else the folder with the Parquet input tables",
    "out": "folder of the saved tables",
    "backups": "folder of the dated backups",
    "to": "folder from which other tools read the publications",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and print a preview of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("refinery").setLevel(logging.INFO)
    result_df = args.action(spark or build_session(), args)
    if result_df is not None:
        result_df.show(truncate=40)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load, clean and join a JSON export, then initialize the history table."""
    return summarise_history(
        files_to_history(spark, args.export, args.out, args.date, _build_layout(args))
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a later full JSON export, and give the pairs that are new or have a later review a new version."""
    return summarise_history(
        merge_files(spark, args.export, args.out, args.date, _build_layout(args))
    )


def _apply_json_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply JSON files of new and changed records to the history table."""
    return summarise_history(
        deliver_files(spark, args.export, args.out, args.date, _build_layout(args))
    )


def _infer_schema(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a JSON export into <out>/inferred using schema inference, and report extra and missing columns."""
    return load_inferred(
        spark, args.export, f"{args.out}/inferred", _build_layout(args)
    ).filter(col("status") != "ok")


def _init_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and join the raw Parquet tables, then initialize the history table."""
    return summarise_history(
        history_initial_load(spark, args.data, args.out, args.date)
    )


def _apply_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply unprocessed deliveries to the history table and report how many rows are still pending."""
    loader = DeliveryLoader.open(spark, args.data, args.out, late_date=args.late_date)
    return summarise_history(loader.catch_up()).withColumn(
        "waiting_rows", lit(loader.waiting_rows)
    )


def _revert_delivery(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll back a faulty delivery from the history table, preserving later deliveries."""
    history = open_history(spark, args.out)
    deliveries = Deliveries.read(spark, args.data)
    return summarise_history(
        roll_back_delivery(history, deliveries, args.date, args.data)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a snapshot of the current history table as plain Parquet for downstream consumers."""
    return summarise_history(
        publish_snapshot(open_history(spark, args.out), args.to, args.date)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume all stages from cleaning to the merge, saving every table."""
    return FullRun(spark, args.data, args.out, args.date, args.merge_date).run()


def _as_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save a point-in-time snapshot of the unified table as of the given date."""
    snapshot_df = as_of(open_history(spark, args.out).read(), args.date)
    return Table(spark, f"{args.out}/as_of/{args.date}").overwrite(snapshot_df)


def _backup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Back up the history table as of the given date, unless a backup for that date already exists."""
    history_df, metadata = open_history(spark, args.out).state_on(args.date)
    create_backup(history_df, metadata, args.backups, args.date)
    return summarise_history(history_df)


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore a dated backup as the latest version of the history table."""
    return summarise_history(
        restore(open_history(spark, args.out), args.backups, args.date)
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any batch job or model, and save its result as the table <out>/results/<name>."""
    job = batch_jobs()[args.name]
    job_kwargs = {name: getattr(args, name) for name in options(job)}
    if "out_dir" in inspect.signature(job).parameters:
        job_kwargs["out_dir"] = args.out
    result_df = job(spark, args.data, **job_kwargs)
    return (
        result_df
        if args.no_copy
        else Table(spark, f"{args.out}/results/{args.name}").overwrite(result_df)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job that updates tables as new files arrive."""
    job = stream_jobs()[args.name]
    trigger = {"availableNow": True} if args.once else None
    job_kwargs = {name: getattr(args, name) for name in options(job)}
    if _takes_layout(job):
        job_kwargs["layout"] = _build_layout(args)
    job(spark, args.source, args.out, trigger, **job_kwargs).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="refinery", description="Clean, integrate and version review site data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *folders: str, date_help: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        _add_folder_args(subparser, *folders)
        if date_help:
            today = datetime.now(UTC).date()
            subparser.add_argument(
                "--date",
                type=date.fromisoformat,
                default=today,
                help=f"{date_help} (default: today)",
            )
        return subparser

    _add_layout_args(
        add_command(
            "load", _load, "export", "out", date_help="start date of the first versions"
        )
    )
    _add_layout_args(
        add_command(
            "merge", _merge, "export", "out", date_help="start date of the new versions"
        )
    )
    _add_layout_args(
        add_command(
            "deliver-json",
            _apply_json_deliveries,
            "export",
            "out",
            date_help="start date of the new versions",
        )
    )
    _add_layout_args(add_command("infer", _infer_schema, "export", "out"))
    add_command(
        "start",
        _init_history,
        "data",
        "out",
        date_help="start date of the first versions",
    )
    deliver_parser = add_command("deliver", _apply_deliveries, "data", "out")
    deliver_parser.add_argument(
        "--late-date",
        type=date.fromisoformat,
        help="run date for rows that would be left waiting",
    )
    withdraw_parser = add_command("withdraw", _revert_delivery, "data", "out")
    withdraw_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        required=True,
        help="date of the faulty delivery",
    )
    add_command("publish", _publish, "out", "to", date_help="date of the publication")
    run_parser = add_command("run", _run, "data", "out")
    run_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        required=True,
        help="start date of the first versions",
    )
    run_parser.add_argument(
        "--merge-date",
        type=date.fromisoformat,
        required=True,
        help="start date of the merged versions",
    )
    add_command("as-of", _as_of, "out", date_help="day to look at")
    add_command("backup", _backup, "out", "backups", date_help="date of the backup")
    add_command("restore", _restore, "out", "backups", date_help="date of the backup")
    for job_parser, _ in _offer(add_command("job", _run_job), batch_jobs()):
        _add_folder_args(job_parser, "data", "out")
        job_parser.add_argument(
            "--no-copy", action="store_true", help="save only what the job itself saves"
        )
    for stream_parser, job in _offer(add_command("stream", _stream), stream_jobs()):
        _add_folder_args(stream_parser, "source", "out")
        stream_parser.add_argument(
            "--once",
            action="store_true",
            help="stop when all files that have landed are processed",
        )
        if _takes_layout(job):
            _add_layout_args(stream_parser)
    return parser


def _takes_layout(job: Callable) -> bool:
    return "layout" in inspect.signature(job).parameters


def _add_layout_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--alias", type=_alias, action="append", default=[], help=_alias.__doc__
    )
    parser.add_argument(
        "--files",
        type=_parse_file_mapping,
        action="append",
        default=[],
        help=_parse_file_mapping.__doc__,
    )
    parser.add_argument(
        "--report-strays",
        action="store_true",
        help="list files of no dataset instead of stopping",
    )


def _build_layout(args: argparse.Namespace) -> ExportLayout:
    aliases = {
        dataset: dict(FIELD_ALIASES.get(dataset, {})) for dataset in DATASET_SCHEMAS
    }
    for dataset, field, alias in args.alias:
        aliases[dataset][field] = alias
    return ExportLayout(dict(args.files), aliases, strict=not args.report_strays)


def _parse_file_mapping(text: str) -> tuple[str, str]:
    """The dataset of files whose names don't tell it, such as review=user_review_* or skipped=photo*."""
    dataset, _, pattern = text.partition("=")
    if dataset not in (*DATASET_SCHEMAS, SKIPPED) or not pattern:
        raise argparse.ArgumentTypeError(
            f"{text!r} is neither <dataset>=<pattern> nor {SKIPPED}=<pattern>"
        )
    return pattern, dataset


def _alias(text: str) -> tuple[str, str, str]:
    """A second spelling of a field in the files, such as user.member_since=joined."""
    qualified_field, _, alias = text.partition("=")
    dataset, _, field = qualified_field.partition(".")
    if (
        dataset not in DATASET_SCHEMAS
        or field not in DATASET_SCHEMAS[dataset].names
        or not alias
    ):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not <dataset>.<declared field>=<spelling>"
        )
    return dataset, field, alias


def _add_folder_args(parser: argparse.ArgumentParser, *folders: str) -> None:
    for folder in folders:
        parser.add_argument(f"--{folder}", required=True, help=_FOLDER_HELP[folder])


def _offer(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> list[tuple[argparse.ArgumentParser, Callable]]:
    """Add a subparser per job, list the job summaries in the help text, and return (subparser, job) pairs."""
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {get_job_summary(job)}" for name, job in jobs.items()
    )
    subparsers = parser.add_subparsers(
        dest="name", required=True, metavar="name", help="one of those listed below"
    )
    job_parsers = []
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, description=get_job_summary(job))
        for option, default in options(job).items():
            kwargs = (
                {"type": date.fromisoformat}
                if isinstance(default, date)
                else {"nargs": "+"}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                help=f"default: {default}",
                **kwargs,
            )
        job_parsers.append((subparser, job))
    return job_parsers
