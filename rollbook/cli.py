"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollbook.catalog import QUERIES, STREAM_JOBS
from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.dates import DateRange, get_as_of_date
from rollbook.operators import gate
from rollbook.plans import load, revisions
from rollbook.plans.feeds import ExportIngestion, FeedStore, apply_corrections
from rollbook.plans.history import HistoryTable
from rollbook.plans.periods import MarkStore, ValidatedMarkStore
from rollbook.session import build_session
from rollbook.sources import inputs
from rollbook.sources.inputs import CatalogSource, Inputs, Source

Handler = Callable[[SparkSession, argparse.Namespace], int | None]

# Exit status when period marks have not arrived yet. The scheduler should retry later.
EXIT_WAITING = os.EX_TEMPFAIL

_DATE_ARG_SPEC = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_POLICY_ARG_SPEC = {
    "type": lambda path: Policy.from_json(Path(path).read_text(encoding="utf-8")),
    "default": DEFAULT_POLICY,
    "metavar": "FILE",
}
_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "job": {"choices": list(STREAM_JOBS)},
    "--data": {"help": "folder of the input tables"},
    "--database": {"help": "catalog database of the input tables, in place of --data"},
    "--input": {
        "action": "append",
        "default": [],
        "metavar": "INPUT=TABLE",
        "help": "catalog name of one input, such as student_roster=sis.students",
    },
    "--policy": {
        **_POLICY_ARG_SPEC,
        "help": "JSON file of states, presence rules and other settings",
    },
    "--current-policy": {**_POLICY_ARG_SPEC, "help": "the policy to compare with"},
    "--schema": {"required": True, "help": "database for the trial table and its view"},
    "--history": {"required": True, "help": "location of the history table"},
    "--table": {"help": "catalog name of the history table"},
    "--view": {"help": "catalog name of the latest-day view"},
    "--store": {"required": True, "help": "location of the tables that the job keeps"},
    "--feeds": {
        "help": "location of stored, corrected feeds to use in place of the raw ones"
    },
    "--date": {**_DATE_ARG_SPEC, "required": True, "help": "the school date"},
    "--first": {**_DATE_ARG_SPEC, "help": "first date; by default the earliest"},
    "--last": {**_DATE_ARG_SPEC, "help": "last date; by default yesterday"},
    "--clock": {**_DATE_ARG_SPEC, "help": "the date to take as today"},
    "--state": {"required": True, "help": "the state, such as WA"},
    "--run-name": {"help": "record progress under this name, and resume from it"},
    "--days-per-commit": {
        "type": int,
        "help": "write this many calendar days at a time",
    },
    "--every": {"help": "keep running with this interval, such as '5 minutes'"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "query parameter",
    },
    "--output": {
        "help": "new folder for the result as Parquet; by default a preview is shown"
    },
}
_SOURCE_OPTIONS = ("--data", "--database", "--input")
_HISTORY_OPTIONS = ("--history", "--table", "--view", "--policy")
_LOAD_OPTIONS = (*_SOURCE_OPTIONS, "--feeds", *_HISTORY_OPTIONS, "--clock")


def _load_day(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run pre-load checks for a date, overwrite it in history and publish the latest-day view."""
    decision = load.load_day(
        _read_inputs(spark, args),
        _get_history_table(spark, args),
        args.date,
        args.clock,
    )
    return _report_decisions({args.date: decision})


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill every scheduled date in a range, or in the whole calendar."""
    job = load.Load(
        _read_inputs(spark, args),
        _get_history_table(spark, args),
        DateRange(args.first, args.last or get_as_of_date(args.clock)),
        args.clock,
        args.run_name,
        args.days_per_commit,
    )
    return _report_decisions(job.run())


def _insert_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one state's rows to a date that was loaded without them."""
    history = _get_history_table(spark, args)
    load.insert_state_day(
        _read_inputs(spark, args), history, args.state, args.date, args.clock
    )


def _clear_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete one date from history."""
    _get_history_table(spark, args).clear_day(args.date)


def _import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append day facts from a legacy system to history, without metrics."""
    _get_history_table(spark, args).adopt(
        inputs.HISTORY.read(spark, _build_source(args))
    )


def _repair_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove duplicate history rows caused by repeated inserts."""
    for day in _get_history_table(spark, args).remove_repeats():
        print(day, "repaired")


def _reload_drifted(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload students whose stored facts differ from the sources, from the first drifted date."""
    num_students = revisions.reload_drifted(
        _read_inputs(spark, args), _get_history_table(spark, args), args.clock
    )
    print(f"reloaded {num_students} students")


def _add_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill metrics for every stored date, leaving the day facts unchanged."""
    source = _build_source(args)
    periods = inputs.PERIODS.read(spark, source)
    calendar = inputs.read_calendar(spark, source)
    revisions.backfill_metrics(_get_history_table(spark, args), periods, calendar)


def _try_policy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a trial history table under another policy and report the impact on each student."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [args.schema])
    location = f"{spark.catalog.getDatabase(args.schema).locationUri}/trial_history"
    trial_history = HistoryTable(
        spark, location, f"{args.schema}.trial_history", policy=args.policy
    )
    _write_or_show(
        revisions.compare_policies(
            _build_source(args), trial_history, args.current_policy, args.clock
        ),
        args,
    )


def _import_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the state feeds into the feed store so that corrections can be merged into them."""
    FeedStore(spark, args.store).add(
        inputs.read_feeds(spark, _build_source(args), args.policy)
    )


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge corrections into the stored feeds, and reload history from the first corrected date."""
    first_date = apply_corrections(
        Inputs.read(spark, _build_source(args), args.policy),
        _get_history_table(spark, args),
        FeedStore(spark, args.store),
        inputs.CORRECTIONS.read(spark, _build_source(args)),
        args.clock,
    )
    print(f"restated from {first_date}" if first_date else "no usable corrections")


def _land_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw export lines as typed rows and quarantine malformed lines."""
    ExportIngestion(spark, args.store).land(
        inputs.EXPORT_LINES.read(spark, _build_source(args))
    )


def _upsert_marks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert period rows into the current marks table."""
    MarkStore(spark, args.store).upsert(inputs.PERIODS.read(spark, _build_source(args)))


def _validate_marks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate period rows, splitting them into accepted and quarantined rows."""
    ValidatedMarkStore(spark, args.store).validate(
        inputs.PERIODS.read(spark, _build_source(args)),
        inputs.read_calendar(spark, _build_source(args)),
        inputs.ROSTER.read(spark, _build_source(args)),
        DateRange(args.first, args.last or get_as_of_date()),
        args.policy,
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrive in the input table directories."""
    job_class, tables = STREAM_JOBS[args.job]
    data_dir = _folder(args)
    init_params = inspect.signature(job_class).parameters
    job_kwargs = (
        {"calendar": inputs.read_calendar(spark, data_dir)}
        if "calendar" in init_params
        else {}
    )
    streams = [table.stream(spark, data_dir) for table in tables]
    job_class(spark, args.store, **job_kwargs).start(
        *streams, every=args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a packaged query."""
    query = QUERIES[args.name]
    _write_or_show(
        query(spark, _folder(args), **_parse_query_parameters(query, args.set)), args
    )


_COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {
    "load-day": (_load_day, (*_LOAD_OPTIONS, "--date")),
    "backfill": (
        _backfill,
        (*_LOAD_OPTIONS, "--first", "--last", "--run-name", "--days-per-commit"),
    ),
    "insert-state": (_insert_state, (*_LOAD_OPTIONS, "--state", "--date")),
    "clear-day": (_clear_day, (*_HISTORY_OPTIONS, "--date")),
    "import-history": (_import_history, (*_SOURCE_OPTIONS, *_HISTORY_OPTIONS)),
    "repair-history": (_repair_history, _HISTORY_OPTIONS),
    "reload-drifted": (_reload_drifted, _LOAD_OPTIONS),
    "add-metrics": (_add_metrics, (*_SOURCE_OPTIONS, *_HISTORY_OPTIONS)),
    "try-policy": (
        _try_policy,
        (
            *_SOURCE_OPTIONS,
            "--schema",
            "--policy",
            "--current-policy",
            "--clock",
            "--output",
        ),
    ),
    "import-feeds": (_import_feeds, (*_SOURCE_OPTIONS, "--store", "--policy")),
    "restate": (_restate, (*_SOURCE_OPTIONS, "--store", *_HISTORY_OPTIONS, "--clock")),
    "land-exports": (_land_exports, (*_SOURCE_OPTIONS, "--store")),
    "upsert-marks": (_upsert_marks, (*_SOURCE_OPTIONS, "--store")),
    "validate-marks": (
        _validate_marks,
        (*_SOURCE_OPTIONS, "--store", "--policy", "--first", "--last"),
    ),
    "follow": (_follow, ("job", "--data", "--store", "--every")),
    "query": (_query, ("name", "--data", "--set", "--output")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    return handler(build_session(), args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="School attendance on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the packaged queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _folder(args: argparse.Namespace) -> str:
    if not args.data:
        raise SystemExit("say where the input tables are, with --data")
    return args.data


def _build_source(args: argparse.Namespace) -> Source:
    if not (args.database or args.input):
        return _folder(args)
    if args.data:
        raise SystemExit("give either --data, or --database and --input")
    tables = dict(setting.partition("=")[::2] for setting in args.input)
    return CatalogSource(args.database or "default", tables)


def _read_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    raw_inputs = Inputs.read(spark, _build_source(args), args.policy)
    return (
        replace(raw_inputs, feeds=FeedStore(spark, args.feeds).read())
        if args.feeds
        else raw_inputs
    )


def _get_history_table(spark: SparkSession, args: argparse.Namespace) -> HistoryTable:
    return HistoryTable(spark, args.history, args.table, args.view, args.policy)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _report_decisions(decisions: Mapping[date, str]) -> int:
    for day, decision in decisions.items():
        print(day, decision)
    return EXIT_WAITING if gate.WAIT in decisions.values() else 0


def _parse_query_parameters(
    query: Callable, settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``key=value`` strings into keyword arguments typed like the query's defaults."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    param_types = {param.name: type(param.default) for param in optional_params}
    query_kwargs = {}
    for setting in settings:
        key, _, value = setting.partition("=")
        if key not in param_types:
            raise SystemExit(
                f"{query.__name__} has no parameter {key!r}, only {sorted(param_types)}"
            )
        query_kwargs[key] = (
            date.fromisoformat(value)
            if param_types[key] is date
            else param_types[key](value)
        )
    return query_kwargs
