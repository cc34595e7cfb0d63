"""Command-line interface: one subcommand per job, plus `stream` and `show`.

Exit status 0 means success, 1 a run that ended as FAILED (such as a blocking quality check), 2 an invalid request.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from stridebook.errors import ConfigurationError, StridebookError
from stridebook.functions.times import utc_now
from stridebook.jobs import (
    benefits,
    chain,
    export,
    ingest,
    intake,
    notify,
    quality,
    routes,
    settings,
    staff,
)
from stridebook.jobs.diagnosis import diagnose_bonuses
from stridebook.jobs.readiness import require_ready
from stridebook.jobs.run_log import FAILED, Run
from stridebook.operators.checks import Check, build_checks
from stridebook.operators.remote import CallPolicy
from stridebook.plans.rules import SUITES
from stridebook.queries import Query, catalog
from stridebook.session import build_session
from stridebook.sources.csv_files import write_export
from stridebook.sources.services import HttpRouteService, Webhook
from stridebook.sources.warehouse import Warehouse
from stridebook.streaming import copies, declarations, monitor, progress, submissions
from stridebook.streaming.runner import EVERY_FIVE_MINUTES, TriggerConfig

STREAMS = {
    "bronze": copies.append_to_bronze,
    "announce": copies.announce_entries,
    "alerts": copies.alert_on_failures,
    "submissions": submissions.take_in_submissions,
    "entries": submissions.take_in_and_announce,
    "declarations": declarations.apply_declarations,
    "progress": progress.track_progress,
    "quality": monitor.monitor_activities,
}


def _read_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8").strip()
    except OSError as error:
        raise ConfigurationError(f"cannot read '{path}': {error.strerror}") from error


def _load_checks(path: str) -> list[Check]:
    return build_checks(json.loads(_read_file(path)))


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


OPTIONS = {
    "folder": {"help": "a folder on shared storage"},
    "table": {"help": "a table of the warehouse"},
    "query": {
        "choices": list(catalog()),
        "metavar": "QUERY",
        "help": "one of those listed below",
    },
    "stream": {"choices": list(STREAMS)},
    "values": {"nargs": "+", "type": _parse_key_value, "metavar": "KEY=VALUE"},
    "--kind": {
        "choices": list(ingest.RAW_TABLES),
        "help": "load this kind of sheet only",
    },
    "--only": {
        "action": "append",
        "default": [],
        "metavar": "TABLE",
        "help": "copy this table only",
    },
    "--mode": {"choices": list(ingest.BRONZE_MODES), "default": "overwrite"},
    "--skip-distances": {
        "action": "store_true",
        "help": "leave commuting distances null",
    },
    "--fill-routes": {
        "action": "store_true",
        "help": "add missing routes to the cache first, as fill-routes does",
    },
    "--params-version": {"help": "publish under this version name"},
    "--closing": {
        "type": _parse_utc_time,
        "help": "count only what was recorded before this time",
    },
    "--suite": {"choices": SUITES, "default": "all"},
    "--checks": {
        "type": _load_checks,
        "metavar": "FILE",
        "help": "a JSON list of checks to run instead",
    },
    "--fail-fast": {
        "action": "store_true",
        "help": "let a blocking quality check interrupt the chain",
    },
    "--no-fail-fast": {
        "action": "store_true",
        "help": "evaluate every rule and publish regardless",
    },
    "--skip-checks": {
        "action": "store_true",
        "help": "publish without evaluating any rule",
    },
    "--lookback": {
        "type": int,
        "default": notify.POLL_LOOKBACK_MINUTES,
        "metavar": "MINUTES",
    },
    "--activity-id": {"type": int, "help": "announce this one activity"},
    "--mailbox": {"choices": list(notify.MAILBOX_TIME_COLUMNS), "default": "outbox"},
    # Service URLs contain secrets, so they are read from a file rather than passed as command-line arguments.
    "--url-file": {
        "type": _read_file,
        "dest": "url",
        "metavar": "FILE",
        "help": "a file with the service's address",
    },
    "--connections": {
        "type": int,
        "default": CallPolicy.connections,
        "help": "calls in flight at once",
    },
    "--every": {
        "nargs": "?",
        "const": EVERY_FIVE_MINUTES.every,
        "metavar": "INTERVAL",
        "help": "keep running at this interval (%(const)s if left out) instead of draining and stopping",
    },
    "--calls-per-second": {"type": float, "help": "the service's rate limit"},
    "--replay": {
        "action": "store_true",
        "help": "take the service's recorded responses instead of calling it",
    },
    "--estimates": {
        "action": "store_true",
        "help": "drop estimated routes too, so that they are asked for again",
    },
    "--published": {
        "action": "store_true",
        "help": "check the stored benefits instead of computing them",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "--with": {
        "dest": "options",
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "OPTION=VALUE",
        "help": "set one of the query's options",
    },
    "--csv": {
        "metavar": "FOLDER",
        "help": "export the whole result there instead of printing it",
    },
}


@dataclass(frozen=True)
class Command:
    """A subcommand's help text, handler, accepted `OPTIONS` keys and required input tables."""

    help: str
    run: Callable[[Warehouse, argparse.Namespace], Run | None]
    options: Sequence[str] = ()
    inputs: Sequence[str] = ()


def _fill_routes(warehouse: Warehouse, args: argparse.Namespace) -> Run:
    if args.replay:
        return routes.replay_route_responses(warehouse, args.at)
    return routes.fill_route_cache(
        warehouse,
        args.at,
        HttpRouteService(args.url) if args.url else None,
        _build_call_policy(args),
    )


def _build_call_policy(args: argparse.Namespace) -> CallPolicy:
    return CallPolicy(
        connections=args.connections, calls_per_second=args.calls_per_second
    )


def _refresh_silver_gold(warehouse: Warehouse, args: argparse.Namespace) -> Run:
    fill_routes = partial(_fill_routes, warehouse, args) if args.fill_routes else None
    return chain.refresh_silver_and_gold(
        warehouse, args.at, args.skip_distances, fill_routes
    )


def _run_all(warehouse: Warehouse, args: argparse.Namespace) -> Run:
    fill_routes = partial(_fill_routes, warehouse, args) if args.fill_routes else None
    return chain.run_pipeline(
        warehouse,
        args.at,
        args.skip_distances,
        args.fail_fast,
        poll_time=args.at,
        fill_routes=fill_routes,
    )


def _deliver(warehouse: Warehouse, args: argparse.Namespace) -> Run:
    if args.replay:
        if args.mailbox != "outbox":
            raise ConfigurationError("responses are recorded for the outbox only")
        return notify.replay_chat_responses(warehouse, args.at)
    if not (args.url or args.dry_run):
        raise ConfigurationError("deliver needs --url-file, --replay or --dry-run")
    return notify.deliver_messages(
        warehouse, Webhook(args.url), args.at, args.mailbox, _build_call_policy(args)
    )


def _diagnose(warehouse: Warehouse, args: argparse.Namespace) -> None:
    diagnosis = diagnose_bonuses(warehouse)
    diagnosis.breakdown.show(args.rows, truncate=False)
    diagnosis.examples.show(truncate=False)


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    STREAMS[args.stream](warehouse, TriggerConfig(every=args.every)).awaitTermination()


def _show(warehouse: Warehouse, args: argparse.Namespace) -> None:
    query = catalog()[args.query]
    result_df = query(
        warehouse.spark,
        warehouse.folder,
        **_parse_query_options(query, dict(args.options)),
    )
    if args.csv and not args.dry_run:
        print(write_export(result_df, args.csv))
    else:
        result_df.show(args.rows, truncate=60)


def _get_query_option_types(query: Query) -> dict[str, type]:
    """Map each query parameter after the session and the folder to its type."""
    _, _, *options = inspect.signature(query).parameters.values()
    return {
        option.name: (get_args(option.annotation) or [option.annotation])[0]
        for option in options
    }


def _parse_query_options(
    query: Query, raw_options: dict[str, str]
) -> dict[str, object]:
    types = _get_query_option_types(query)
    try:
        return {
            name: (
                _parse_utc_time(text) if types[name] is datetime else types[name](text)
            )
            for name, text in raw_options.items()
        }
    except (KeyError, ValueError, ArithmeticError) as error:
        raise ConfigurationError(
            f"cannot use {raw_options}; the options of this query are {list(types)}"
        ) from error


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    table = warehouse.table(args.table)
    print(json.dumps({"rows": table.compact(), "superseded": table.superseded_paths()}))


SERVICE_OPTIONS = ("--url-file", "--connections", "--calls-per-second", "--replay")

COMMANDS = {
    "collect-sheets": Command(
        "read the CSV files in FOLDER/rh and FOLDER/sport into sheet_files",
        lambda warehouse, args: ingest.collect_sheets(warehouse, args.folder),
        ["folder"],
    ),
    "check-headers": Command(
        "list the required columns that delivered sheets lack",
        lambda warehouse, args: ingest.check_headers(warehouse),
        inputs=["sheet_files"],
    ),
    "ingest": Command(
        "replace the raw tables with the delivered sheets",
        lambda warehouse, args: ingest.load_sheets(warehouse, args.kind),
        ["--kind"],
        ["sheet_files"],
    ),
    "reload-raw": Command(
        "replace a raw table with a folder of CSV files of one layout",
        lambda warehouse, args: ingest.reload_raw(
            warehouse, args.folder, args.at, args.kind or "rh"
        ),
        ["folder", "--kind"],
    ),
    "bronze": Command(
        "copy the activity log to the bronze layer",
        lambda warehouse, args: ingest.snapshot_bronze(warehouse, args.only, args.mode),
        ["--only", "--mode"],
        ["activities"],
    ),
    "intake": Command(
        "turn entry-form requests into activities",
        lambda warehouse, args: intake.ingest_submissions(warehouse),
        inputs=["submissions"],
    ),
    "fill-routes": Command(
        "add missing commutes to the route cache",
        _fill_routes,
        SERVICE_OPTIONS,
        ["raw_rh", "config"],
    ),
    "purge-routes": Command(
        "drop driving and transit routes from the cache",
        lambda warehouse, args: routes.purge_route_cache(warehouse, args.estimates),
        ["--estimates"],
        ["route_cache"],
    ),
    "silver": Command(
        "clean the HR delivery",
        lambda warehouse, args: staff.publish_silver(warehouse, args.skip_distances),
        ["--skip-distances"],
        ["raw_rh", "raw_sport"],
    ),
    "merge-staff": Command(
        "merge the cleaned delivery into the staff table",
        lambda warehouse, args: staff.upsert_employees(warehouse, args.at),
        inputs=["silver_employees"],
    ),
    "gold": Command(
        "compute and publish the benefits",
        lambda warehouse, args: benefits.publish_benefits(
            warehouse, args.at.date(), args.params_version
        ),
        ["--params-version"],
        ["employees", "activities"],
    ),
    "close": Command(
        "publish the benefits as of a closing",
        lambda warehouse, args: benefits.publish_benefits_as_of(
            warehouse, args.closing, args.at.date()
        ),
        ["--closing"],
        ["employees", "activities"],
    ),
    "refresh": Command(
        "merge newly recorded activities into the published benefits",
        lambda warehouse, args: benefits.refresh_benefits(warehouse, args.at.date()),
        inputs=["employees", "activities"],
    ),
    "silver-gold": Command(
        "clean, merge and publish in one go",
        _refresh_silver_gold,
        ["--skip-distances", "--fill-routes", *SERVICE_OPTIONS],
        ["raw_rh", "raw_sport", "activities"],
    ),
    "diagnose": Command(
        "explain missing bonuses", _diagnose, ["--rows"], ["employees"]
    ),
    "rules": Command(
        "run the input rules on staff and activities",
        lambda warehouse, args: quality.run_input_rules(warehouse, args.at, args.suite),
        ["--suite"],
    ),
    "checks": Command(
        "run the publication checks, or checks declared in a file",
        lambda warehouse, args: quality.run_checks(
            warehouse, args.at, args.suite, args.checks, published=args.published
        ),
        ["--suite", "--checks", "--published"],
    ),
    "gate": Command(
        "publish the benefits only if the input rules allow it",
        lambda warehouse, args: quality.publish_with_quality_gate(
            warehouse,
            args.at,
            fail_fast=not args.no_fail_fast,
            skip_checks=args.skip_checks,
        ),
        ["--no-fail-fast", "--skip-checks"],
        ["employees", "activities"],
    ),
    "export": Command(
        "publish the dashboard datasets as CSV",
        lambda warehouse, args: export.export_dashboards(
            warehouse, args.folder, args.at.date()
        ),
        ["folder"],
        ["employees", "activities"],
    ),
    "poll": Command(
        "queue congratulations for the latest manual activities",
        lambda warehouse, args: notify.poll_activities(
            warehouse, args.at, args.lookback
        ),
        ["--lookback"],
        ["employees", "activities"],
    ),
    "resend": Command(
        "queue again the messages that failed",
        lambda warehouse, args: notify.resend_notifications(
            warehouse, args.activity_id
        ),
        ["--activity-id"],
        ["employees", "activities"],
    ),
    "deliver": Command(
        "post queued messages to the chat webhook",
        _deliver,
        ["--mailbox", *SERVICE_OPTIONS],
    ),
    "set": Command(
        "set parameters",
        lambda warehouse, args: settings.set_parameters(
            warehouse, dict(args.values), args.at
        ),
        ["values"],
    ),
    "apply-changes": Command(
        "apply the pending parameter changes",
        lambda warehouse, args: settings.apply_config_changes(warehouse),
        inputs=["config_changes"],
    ),
    "run-all": Command(
        "run everything from spreadsheets to messages",
        _run_all,
        ["--skip-distances", "--fail-fast", "--fill-routes", *SERVICE_OPTIONS],
    ),
    "stream": Command("run a streaming job", _run_stream, ["stream", "--every"]),
    "show": Command(
        "print or export a named query; the warehouse is not changed",
        _show,
        ["query", "--with", "--rows", "--csv"],
    ),
    "compact": Command(
        "rewrite a table as one write, and list the writes that can expire",
        _compact,
        ["table"],
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="stridebook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.help, description=command.help
        )
        subparser.add_argument(
            "--warehouse",
            required=True,
            metavar="FOLDER",
            help="the folder of tables to work on",
        )
        subparser.add_argument(
            "--inputs",
            metavar="FOLDER",
            help="make the warehouse a working copy of this folder",
        )
        subparser.add_argument(
            "--at",
            type=_parse_utc_time,
            default=utc_now(),
            help="run time (default: now, UTC)",
        )
        subparser.add_argument(
            "--dry-run",
            action="store_true",
            help="report what would be written, and write nothing",
        )
        for option in command.options:
            subparser.add_argument(option, **OPTIONS[option])
    show_parser = subparsers.choices["show"]
    show_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    show_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}({', '.join(_get_query_option_types(query))})\n      {query.__doc__}"
        for name, query in catalog().items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand, print its run record as JSON, and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stridebook").setLevel(logging.INFO)
    try:
        args = build_parser().parse_args(argv)
        warehouse = _open_warehouse(spark or build_session(), args)
        command = COMMANDS[args.command]
        require_ready(warehouse, command.inputs)
        run = command.run(warehouse, args)
    except StridebookError as error:
        print(f"stridebook: {error}", file=sys.stderr)
        return 2
    if run is None:
        return 0
    print(
        json.dumps(
            vars(run) | {"dry_run": args.dry_run}, default=str, ensure_ascii=False
        )
    )
    return 1 if run.status == FAILED else 0


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.inputs:
        return Warehouse(spark, args.inputs, args.dry_run).branch(args.warehouse)
    return Warehouse(spark, args.warehouse, args.dry_run)
