"""The commands' arguments."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import UTC, datetime

from carbonpanel.cli import commands
from carbonpanel.models import graph
from carbonpanel.plans.daily import STEP_NAMES
from carbonpanel.queries import QUERIES
from carbonpanel.storage.warehouse import DEV, PROD, RAW, TARGETS
from carbonpanel.streaming.jobs import STREAMS

AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("carbonpanel", description="CO2 and energy data on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *argument_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_arguments in (*argument_sets, _session):
            add_arguments(subparser)
        return subparser

    for add_commands in (
        _add_runs,
        _add_loads,
        _add_builds,
        _add_streams,
        _add_queries,
    ):
        add_commands(add)
    return parser


def _add_runs(add: AddCommand) -> None:
    daily = add(commands.daily, _warehouse, _run_time, _download, _responses)
    daily.set_defaults(target=PROD)
    daily.add_argument(
        "--stop-after", choices=STEP_NAMES, metavar="STEP", help="%(choices)s"
    )
    daily.add_argument(
        "--retry-pause",
        type=float,
        metavar="SECONDS",
        help="instead of each step's own wait",
    )
    add(commands.run, _warehouse, _run_time, _download, _responses)


def _add_loads(add: AddCommand) -> None:
    add(commands.load_co2, _warehouse, _run_time, _download)
    load = add(commands.load_indicators, _warehouse, _run_time, _responses)
    load.add_argument(
        "--per-country", action="store_true", help="keep one watermark per country"
    )
    backfill = add(commands.backfill, _warehouse, _run_time, _responses)
    backfill.add_argument("first_year", type=int)
    backfill.add_argument("last_year", type=int)
    indicator = add(commands.add_indicator, _warehouse, _run_time, _responses)
    indicator.add_argument("code", help="the indicator service's series code")
    indicator.add_argument("column", help="the name of its column")
    add(commands.adopt, _warehouse, _data_dir)
    merge = add(commands.merge_revisions, _warehouse, _run_time, _revisions)
    merge.add_argument(
        "--refresh-marts",
        action="store_true",
        help="also update the fact and trend marts",
    )
    add(commands.history, _warehouse, _revisions)
    add(commands.upsert, _warehouse).add_argument(
        "records", help="Parquet table of records"
    )
    add(commands.compact, _warehouse)


def _add_builds(add: AddCommand) -> None:
    add(commands.build, _warehouse, _run_time, _selectors)
    check = add(commands.check, _warehouse, _run_time, _selectors)
    check.add_argument(
        "--store-failures",
        action="store_true",
        help="keep the rows that are out of range",
    )
    for command in (
        commands.gated_build,
        commands.quarantine_build,
        commands.freshness,
    ):
        add(command, _warehouse, _run_time)
    for command in (commands.panel, commands.catalog, commands.unused_folders):
        add(command, _warehouse)
    add(commands.diff_targets, _warehouse)


def _add_streams(add: AddCommand) -> None:
    stream = add(commands.stream, _warehouse)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("feed", help="folder in which the files arrive")
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )


def _add_queries(add: AddCommand) -> None:
    add(commands.sql, _warehouse, _output).add_argument("statement")
    query = add(commands.query, _output)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    _data_dir(query)
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in QUERIES.items()
    )


def _session(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit decides"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="folder on shared storage")
    parser.add_argument(
        "--target", choices=TARGETS, default=DEV, help="default: %(default)s"
    )
    parser.add_argument(
        "--raw-namespace", default=RAW, help="where the raw tables are kept"
    )
    parser.add_argument(
        "--suffix",
        default="",
        help="ends all database names, for warehouses that share a catalog",
    )


def _run_time(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-time", type=_moment, help="ISO 8601; UTC unless it names a zone"
    )


def _download(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv-files", help="the CO2 download as CSV files")
    source.add_argument(
        "--csv-lines", help="the CO2 download as a Parquet table of lines"
    )


def _responses(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--page-files", help="folder of <indicator code>/<page number>.json"
    )
    source.add_argument(
        "--responses", help="Parquet table of the indicator service's responses"
    )


def _revisions(parser: ArgumentParser) -> None:
    parser.add_argument("revisions", help="Parquet table of revisions")


def _data_dir(parser: ArgumentParser) -> None:
    parser.add_argument(
        "data_dir", help="folder that holds each table as <name>.parquet"
    )


def _selectors(parser: ArgumentParser) -> None:
    parser.add_argument(
        "selectors",
        nargs="*",
        type=_selector,
        help="layers or models; +name adds its inputs, and name+ what is derived from it",
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write all rows to this new folder, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _selector(text: str) -> str:
    try:
        graph.select(text)
    except ValueError as unknown:
        raise ArgumentTypeError(str(unknown)) from None
    return text
