"""Command-line interface. See `python -m snapmart --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from snapmart.catalogue import REPORTS
from snapmart.functions.clock import GRAINS
from snapmart.plans import nightly
from snapmart.plans.detail.feed import publish_detail_changes
from snapmart.plans.detail.incremental import merge_programmes
from snapmart.plans.detail.migration import retype_column
from snapmart.plans.history.intervals import merge_history, rebuild_histories
from snapmart.plans.history.nightly_merge import refresh_histories
from snapmart.plans.markup.audit import publish_markup_findings
from snapmart.plans.marts.layer import publish_marts
from snapmart.plans.staging.audit import create_logs
from snapmart.plans.staging.compaction import compact
from snapmart.plans.staging.landing import import_answers, summarise_landing
from snapmart.session import get_session
from snapmart.sources.warehouse import Warehouse, read_table
from snapmart.streaming.capture import start_plan_capture
from snapmart.streaming.detail_matches import start_detail_matching
from snapmart.streaming.editors import start_editor_upsert
from snapmart.streaming.hourly import start_hourly_versions
from snapmart.streaming.programmes import start_current_programmes
from snapmart.streaming.share_trend import start_share_trend
from snapmart.tables import DETAIL_TABLES, LOGS, PLAN_LOG, UNIT_LOG
from snapmart.views import create_views

NIGHTLY_STEPS = {
    "capture": nightly.capture,
    "load": nightly.load,
    "refresh": nightly.refresh,
    "refresh-histories": refresh_histories,
}
WAREHOUSE_JOBS = {
    "marts": publish_marts,
    "audit-markup": publish_markup_findings,
    "change-feed": publish_detail_changes,
    "histories": rebuild_histories,
    "compact": compact,
}
STREAMS = {
    "stream-plans": start_plan_capture,
    "stream-editors": start_editor_upsert,
    "stream-programmes": start_current_programmes,
    "stream-hourly-versions": start_hourly_versions,
    "stream-share-trend": start_share_trend,
    "stream-detail-matches": start_detail_matching,
}

# Report and job parameters exposed as command-line options.
OPTIONS = {
    "grain": {"choices": GRAINS, "help": "the periods of a sliced trend"},
    "grains": {
        "nargs": "+",
        "choices": GRAINS,
        "help": "the periods of the trend cards and published trends",
    },
    "year": {"type": int, "help": "the academic year to report on"},
    "years": {
        "nargs": "+",
        "type": int,
        "help": "the academic years of a slice by level",
    },
    "intake": {"help": "the intake of a markup check, such as 2022"},
    "intakes": {
        "nargs": "+",
        "help": "the intakes of the markup audit; all by default",
    },
    "state": {
        "type": int,
        "help": "the id of the state that exempts a programme from markup",
    },
    "target": {"help": "a new folder for exported documents"},
}

_LOGS = {log.name: log for log in LOGS}
_DETAIL_TABLES = {table.name: table for table in DETAIL_TABLES}


def _get_doc_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(get_session(), args.warehouse)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _list_reports(args: argparse.Namespace) -> None:
    for name, report in REPORTS.items():
        print(f"{name:38}{_get_doc_summary(report)}")


def _get_supported_options(function: Callable) -> list[str]:
    return [name for name in OPTIONS if name in inspect.signature(function).parameters]


def _get_provided_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name, value in vars(args).items()
        if name in OPTIONS and value is not None
    }


def _run_report(args: argparse.Namespace) -> None:
    report = REPORTS[args.name]
    options = _get_provided_options(args)
    if unsupported := options.keys() - _get_supported_options(report):
        raise SystemExit(f"{args.name} doesn't take --{min(unsupported)}")
    _write_or_show(report(get_session(), args.tables, **options), args.output)


def _run_sql(args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(args)
    create_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def _run_nightly_step(args: argparse.Namespace) -> None:
    NIGHTLY_STEPS[args.command](_get_warehouse(args), args.tables)


def _run_warehouse_job(args: argparse.Namespace) -> None:
    WAREHOUSE_JOBS[args.command](_get_warehouse(args), **_get_provided_options(args))


def _merge_programmes(args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(args)
    versions = (
        read_table(warehouse.spark, args.tables, log) for log in (PLAN_LOG, UNIT_LOG)
    )
    merge_programmes(warehouse, args.batch, *versions)


def _merge_history(args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(args)
    log = _LOGS[args.log]
    merge_history(
        warehouse, log, args.batch, read_table(warehouse.spark, args.tables, log)
    )


def _retype(args: argparse.Namespace) -> None:
    table = _DETAIL_TABLES[args.table]
    if args.column not in table.columns:
        raise SystemExit(f"{table.name} has no column {args.column}")
    stored_table = table.with_columns(**{args.column: args.stored_as})
    retype_column(
        _get_warehouse(args), stored_table, args.column, table.columns[args.column]
    )


def _run_stream(args: argparse.Namespace) -> None:
    STREAMS[args.command](
        _get_warehouse(args), *args.inbox, every=args.every
    ).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    warehouse, tables, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse folder")
    tables.add_argument(
        "--tables",
        required=True,
        help="a warehouse, or a folder with a <table>.parquet per table",
    )
    output.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="snapmart", description="A curriculum warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, step in NIGHTLY_STEPS.items():
        subparsers.add_parser(
            name, parents=[warehouse, tables], help=_get_doc_summary(step)
        ).set_defaults(run=_run_nightly_step)

    subparsers.add_parser("list", help="List the reports.").set_defaults(
        run=_list_reports
    )
    command = subparsers.add_parser(
        "report", parents=[tables, output], help="Run one report."
    )
    command.add_argument("name", choices=REPORTS, metavar="name")
    for option, settings in OPTIONS.items():
        command.add_argument(f"--{option}", **settings)
    command.set_defaults(run=_run_report)

    command = subparsers.add_parser(
        "sql", parents=[warehouse, output], help="Query the warehouse in Spark SQL."
    )
    command.add_argument("statement")
    command.set_defaults(run=_run_sql)

    for name, job in WAREHOUSE_JOBS.items():
        command = subparsers.add_parser(
            name, parents=[warehouse], help=_get_doc_summary(job)
        )
        for option in _get_supported_options(job):
            command.add_argument(f"--{option}", **OPTIONS[option])
        command.set_defaults(run=_run_warehouse_job)

    command = subparsers.add_parser(
        "create", parents=[warehouse, tables], help=_get_doc_summary(create_logs)
    )
    command.set_defaults(
        run=lambda args: create_logs(_get_warehouse(args), args.tables, *LOGS)
    )

    command = subparsers.add_parser(
        "merge-programmes",
        parents=[warehouse, tables],
        help=_get_doc_summary(merge_programmes),
    )
    command.add_argument(
        "batch", help="a name for the plan and unit versions in --tables"
    )
    command.set_defaults(run=_merge_programmes)

    command = subparsers.add_parser(
        "merge-history",
        parents=[warehouse, tables],
        help=_get_doc_summary(merge_history),
    )
    command.add_argument("log", choices=_LOGS)
    command.add_argument("batch", help="a name for that log's rows in --tables")
    command.set_defaults(run=_merge_history)

    command = subparsers.add_parser(
        "retype",
        parents=[warehouse],
        help="Bring a stored column to its declared type.",
    )
    command.add_argument("table", choices=_DETAIL_TABLES)
    command.add_argument("column")
    command.add_argument(
        "--stored-as",
        required=True,
        help="the type that the files have now, such as int",
    )
    command.set_defaults(run=_retype)

    command = subparsers.add_parser(
        "import", parents=[warehouse], help=_get_doc_summary(import_answers)
    )
    command.add_argument("folder", help="the landing folder, with one answer per file")
    command.add_argument(
        "night", type=date.fromisoformat, help="the night to import, as YYYY-MM-DD"
    )
    command.set_defaults(
        run=lambda args: import_answers(_get_warehouse(args), args.folder, args.night)
    )

    command = subparsers.add_parser(
        "landing", parents=[warehouse, output], help=_get_doc_summary(summarise_landing)
    )
    command.add_argument(
        "folder",
        help="a folder of page answers, one per line, under run_date=YYYY-MM-DD",
    )
    command.set_defaults(
        run=lambda args: _write_or_show(
            summarise_landing(_get_warehouse(args), args.folder), args.output
        )
    )

    for name, start_stream in STREAMS.items():
        command = subparsers.add_parser(
            name, parents=[warehouse], help=_get_doc_summary(start_stream)
        )
        metavars = (
            ("PAGES", "DETAILS")
            if start_stream is start_detail_matching
            else ("FOLDER",)
        )
        command.add_argument(
            "--inbox",
            required=True,
            nargs=len(metavars),
            metavar=metavars,
            help="where files arrive",
        )
        command.add_argument(
            "--every", help='keep polling at this interval, such as "1 minute"'
        )
        command.set_defaults(run=_run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("snapmart").setLevel(logging.INFO)
    args.run(args)
