"""Command-line interface: `python -m buyerflow report | extract | run | list`."""

import argparse
import inspect
import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException

from buyerflow.catalog import discover_jobs
from buyerflow.plans.ingest import extract_warehouse
from buyerflow.plans.inputs import Inputs
from buyerflow.plans.report import run_report
from buyerflow.session import build_session
from buyerflow.settings import DEFAULT_WINDOW, LabelMap, ReportSettings, ReportWindow
from buyerflow.sources.tables import ReportTables
from buyerflow.sources.warehouse import Warehouse
from buyerflow.streaming.runner import StreamOptions


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("buyerflow").setLevel(logging.INFO)
    try:
        args.command(args)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="buyerflow")
    commands = parser.add_subparsers(required=True)

    window = argparse.ArgumentParser(add_help=False)
    window.add_argument(
        "--start", type=date.fromisoformat, help="first day of the first month"
    )
    window.add_argument(
        "--end", type=date.fromisoformat, help="first day after the last month"
    )

    report = commands.add_parser(
        "report", parents=[window], help="write the monthly CSV report"
    )
    report.add_argument("--data", help="folder with the input tables")
    report.add_argument(
        "--tables",
        nargs=3,
        metavar=("TXNS", "REGISTRATIONS", "PRODUCTS"),
        help="names of catalog tables, used instead of those in the folder",
    )
    report.add_argument(
        "--zone", help="the time zone by whose calendar instants are dated"
    )
    report.add_argument(
        "--column",
        nargs=3,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN", "SOURCE"),
        help="read a column from one with another name, e.g. txns customer_id buyer",
    )
    report.add_argument("--output", required=True, help="the CSV file to write")
    report.add_argument(
        "--as-coded", action="store_true", help="follow the legacy rules"
    )
    report.add_argument(
        "--include-other", action="store_true", help="add lines for Other"
    )
    report.add_argument("--currency", default=ReportSettings.currency)
    report.add_argument("--success-status", default=ReportSettings.success_status)
    for table in ("platform", "category"):
        help_text = (
            f"a JSON object of raw name to label, used instead of the {table}_map table"
        )
        report.add_argument(
            f"--{table}-map", type=_load_label_map, metavar="FILE", help=help_text
        )
    report.set_defaults(command=_report_command)

    extract = commands.add_parser(
        "extract", help="copy the inputs from BUYERFLOW_JDBC_URL"
    )
    extract.add_argument("--output", required=True, help="the data folder to copy into")
    extract.add_argument("--connections", type=int, default=Warehouse.connections)
    extract.set_defaults(command=_extract_command)

    run = commands.add_parser("run", parents=[window], help="run any job")
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name from `buyerflow list`",
    )
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument(
        "--save", help="write the result to this new Parquet folder, not the screen"
    )
    run.add_argument(
        "--output-dir", help="where a job that keeps tables should keep them"
    )
    run.add_argument("--interval", help="keep a stream running, e.g. '5 minutes'")
    run.set_defaults(command=_run_command)

    commands.add_parser("list", help="list the jobs").set_defaults(
        command=_list_command
    )
    return parser


def _load_label_map(path: str) -> LabelMap:
    try:
        return LabelMap(dict(json.loads(Path(path).read_text(encoding="utf-8"))))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read a label map from {path}: {error}"
        ) from error


def _get_report_window(args: argparse.Namespace) -> ReportWindow:
    return ReportWindow(
        args.start or DEFAULT_WINDOW.start, args.end or DEFAULT_WINDOW.end
    )


def _report_command(args: argparse.Namespace) -> None:
    window = _get_report_window(args)
    if not args.data and not (args.tables and args.platform_map and args.category_map):
        raise ValueError(
            "give --data, or else --tables, --platform-map and --category-map"
        )
    spark = build_session()
    inputs = Inputs(spark, args.data)
    settings = ReportSettings(
        window,
        platforms=args.platform_map or inputs.platforms,
        categories=args.category_map or inputs.categories,
        as_coded=args.as_coded,
        include_other=args.include_other,
        currency=args.currency,
        success_status=args.success_status,
    )
    column_mapping = defaultdict(dict)
    for table, column, source in args.column:
        column_mapping[table][column] = source
    if args.tables:
        tables = ReportTables(*args.tables, zone=args.zone, columns=column_mapping)
    else:
        tables = ReportTables.in_folder(
            spark, args.data, zone=args.zone, columns=column_mapping
        )
    run_report(spark, tables, args.output, settings)


def _extract_command(args: argparse.Namespace) -> None:
    warehouse = Warehouse.from_environment(connections=args.connections)
    totals = extract_warehouse(build_session(), warehouse, args.output)
    totals.orderBy("source_table", "data_month").show(totals.count(), truncate=False)


def _run_command(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    overrides = {
        "window": _get_report_window(args) if args.start or args.end else None,
        "output_dir": args.output_dir,
        "options": StreamOptions(interval=args.interval) if args.interval else None,
    }
    flags = {
        "window": "--start or --end",
        "output_dir": "--output-dir",
        "options": "--interval",
    }
    job_kwargs = {name: value for name, value in overrides.items() if value}
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{args.job} does not take {flags[name]}")
    result = job(build_session(), args.data, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(50)


def _list_command(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:33} {inspect.getdoc(job).splitlines()[0]}")
