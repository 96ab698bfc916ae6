"""Command-line interface: `python -m tillworks {load,staged,kpi,run,jobs}`."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import JOBS
from tillworks.plans.load import TASKS, run_load, summarize_serving_tables
from tillworks.plans.publish import STAGED_DATASETS, Target
from tillworks.plans.staging import check_staged_files
from tillworks.reports.kpis import category_report, country_report, payment_report
from tillworks.scratch import temporary_intermediates
from tillworks.session import build_session
from tillworks.sources.catalog import CatalogTable
from tillworks.sources.database import Database
from tillworks.sources.lake import Lake
from tillworks.sources.parquet import create_parquet_writer
from tillworks.streaming.runtime import StreamOptions


def parse_instant(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: parse_instant,
}
# Maps each KPI to its report function and the dimension table it reads alongside orders.
_KPIS = {
    "country": (country_report, "customers"),
    "category": (category_report, "products"),
    "payment": (payment_report, "products"),
}
MAX_DISPLAY_ROWS = 100


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return a job's configurable parameters, expanding `options` into the `StreamOptions` fields."""
    params = dict(list(inspect.signature(job).parameters.items())[2:])
    return (
        {**inspect.signature(StreamOptions).parameters, **params}
        if params.pop("options", None)
        else params
    )


def parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` strings into a job's keyword arguments. For batch jobs, `run_time` defaults to now."""
    parameters = _get_job_parameters(job)
    arguments: dict[str, object] = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it takes {sorted(parameters)}."
            )
        annotation = parameters[name].annotation
        arguments[name] = _PARSERS[(typing.get_args(annotation) or [annotation])[0]](
            raw_value
        )
    if "options" in inspect.signature(job).parameters:
        fields = [field.name for field in dataclasses.fields(StreamOptions)]
        arguments["options"] = StreamOptions(
            **{name: arguments.pop(name) for name in fields if name in arguments}
        )
    elif "run_time" in parameters:
        arguments.setdefault("run_time", datetime.now(UTC))
    return arguments


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        for parameter in _get_job_parameters(job).values():
            print(f"    --set {parameter.name}={parameter.default}")


def _open_target(spark: SparkSession, args: argparse.Namespace) -> Target:
    return (
        Database(spark, args.database).table
        if args.database
        else Lake.open(spark, args.lake).table
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        create_parquet_writer(df).save(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _load(args: argparse.Namespace) -> None:
    spark = build_session()
    if args.customers_table:
        customers = CatalogTable(spark, args.customers_table).read()
    else:
        customers = spark.read.load(args.customers_path, format=args.customers_format)
    lake = Lake.open(spark, args.lake, multi_line_csv=args.multi_line_csv)
    target = _open_target(spark, args)
    options = {"replace_customers": args.replace_customers, "through": args.through}
    with temporary_intermediates():
        run_load(
            customers,
            lake,
            target,
            args.run_time,
            retry_delay_seconds=args.retry_delay,
            **options,
        )
    if args.through == TASKS[-1]:
        summarize_serving_tables(target).show(truncate=False)


def _staged(args: argparse.Namespace) -> None:
    check_staged_files(Lake.open(build_session(), args.lake), args.datasets).show(
        truncate=False
    )


def _kpi(args: argparse.Namespace) -> None:
    report, dimension = _KPIS[args.report]
    target = _open_target(build_session(), args)
    _write_or_show(
        report(target("orders").read(), target(dimension).read()), args.output
    )


def _run(args: argparse.Namespace) -> None:
    try:
        arguments = parse_job_arguments(JOBS[args.job], args.set)
    except ValueError as error:
        raise SystemExit(f"tillworks: {error}") from error
    spark = build_session()
    with temporary_intermediates():
        _write_or_show(JOBS[args.job](spark, args.data, **arguments), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Retail order jobs on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    output_help = (
        "new folder for the result as Parquet; without it the first rows are shown"
    )

    load = commands.add_parser(
        "load", help="load customers, products and orders into the serving tables"
    )
    load.set_defaults(action=_load)
    load.add_argument(
        "--lake",
        required=True,
        help="lake whose raw zone holds the product CSV and order JSON",
    )
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--customers-table",
        help="the warehouse's customer table, by its name in a Spark catalog",
    )
    source.add_argument(
        "--customers-path",
        help="the customers, by their path or name in a Spark data source",
    )
    load.add_argument(
        "--customers-format", default="parquet", help="data source of --customers-path"
    )
    load.add_argument(
        "--database",
        help="<JDBC catalog>.<schema> to serve from; without it, tables in the lake",
    )
    load.add_argument(
        "--run-time",
        required=True,
        type=parse_instant,
        help="names the run; repeat it to resume",
    )
    load.add_argument(
        "--replace-customers",
        action="store_true",
        help="instead of failing on ids already served",
    )
    load.add_argument(
        "--multi-line-csv",
        action="store_true",
        help="quoted product fields may hold line breaks",
    )
    load.add_argument(
        "--through", choices=TASKS, default=TASKS[-1], help="the last task to run"
    )
    load.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed task is retried",
    )

    staged = commands.add_parser(
        "staged", help="count the staged files and rows, and show what is missing"
    )
    staged.set_defaults(action=_staged)
    staged.add_argument("datasets", nargs="*", default=STAGED_DATASETS)
    staged.add_argument(
        "--lake", required=True, help="lake that holds the staging zone"
    )

    kpi = commands.add_parser("kpi", help="answer a KPI from the serving tables")
    kpi.set_defaults(action=_kpi)
    kpi.add_argument("report", choices=_KPIS)
    kpi_source = kpi.add_mutually_exclusive_group(required=True)
    kpi_source.add_argument("--lake", help="lake that holds the serving tables")
    kpi_source.add_argument(
        "--database", help="<JDBC catalog>.<schema> that holds the serving tables"
    )
    kpi.add_argument("--output", help=output_help)

    run = commands.add_parser("run", help="run one job on a folder of source tables")
    run.set_defaults(action=_run)
    run.add_argument("job", choices=sorted(JOBS), metavar="job")
    run.add_argument("--data", required=True, help="folder that holds <table>.parquet")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument("--output", help=output_help)

    commands.add_parser("jobs", help="list the jobs and their parameters").set_defaults(
        action=_list_jobs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    args.action(args)
