"""The arguments of each subcommand."""

import json
import re
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

from starloom.cli import commands
from starloom.functions.instants import parse_instant
from starloom.jobs.history import HISTORY_LOOKBACK
from starloom.jobs.merge import MERGEABLE_TABLES
from starloom.jobs.publish import PUBLISHED_LAYERS
from starloom.jobs.tiers import EXPECTED_TIERS
from starloom.sources.database import ReadPlan

_TIME_UNITS = {"m": "minutes", "h": "hours", "d": "days"}


def build_parser() -> ArgumentParser:
    """The parser of all subcommands; ``command`` holds the function that runs the chosen one."""
    parser = ArgumentParser(
        "starloom", description="Incremental loads into a star schema."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit supplies it"
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    setup = add(commands.setup, _warehouse, _source)
    setup.add_argument(
        "--control", metavar="FILE", help="control rows as Parquet or .json"
    )
    setup.add_argument(
        "--keep-watermarks",
        action="store_true",
        help="fill bronze up to the rows' watermarks",
    )
    setup.add_argument(
        "--schemas", type=json_file, help="JSON file of tables and their columns as DDL"
    )
    setup.add_argument(
        "--catalog-prefix", help="keep tables current in PREFIX_bronze and so on"
    )
    add(commands.add_source, _warehouse).add_argument(
        "control_row", help="a JSON object"
    )
    add(commands.status, _warehouse)
    configure = add(commands.configure, _warehouse, _table)
    configure.add_argument("--active", action=BooleanOptionalAction)
    configure.add_argument("--rewind-to", type=parse_instant, metavar="INSTANT")

    run = add(commands.run, _warehouse, _source, _lookback)
    run.add_argument(
        "--merge", action="store_true", help="merge changes instead of rebuilding"
    )
    run.add_argument(
        "--tiers",
        type=int,
        nargs="+",
        default=EXPECTED_TIERS,
        help="tiers that must not be empty",
    )
    add(commands.tier_tables, _warehouse).add_argument("tier", type=int)
    add(commands.load_tier, _warehouse, _source, _lookback).add_argument(
        "tier", type=int
    )
    load_table = add(commands.load_table, _warehouse, _source, _lookback)
    load_table.add_argument(
        "control_row", help="one of the rows that tier-tables lists"
    )
    catch_up = add(commands.catch_up, _warehouse, _source, _table)
    catch_up.add_argument(
        "--span", type=duration, default="90d", help="period covered by a load"
    )
    add(commands.sync_deletes, _warehouse, _source, _table)
    add(commands.repair, _warehouse, _source, _output)
    add(commands.refresh_silver, _warehouse)
    add(commands.refresh_gold, _warehouse)
    add(commands.merge, _warehouse)
    add(commands.flatten, _warehouse)
    history = add(commands.merge_history, _warehouse, _source, _lookback)
    history.set_defaults(lookback=HISTORY_LOOKBACK)
    add(commands.quarantine, _warehouse, _source)

    follow = add(commands.follow, _warehouse, _landing, _table)
    follow.add_argument(
        "--derive", action="append", default=[], choices=MERGEABLE_TABLES
    )
    add(commands.follow_log, _warehouse, _landing, _table)
    add(commands.follow_history, _warehouse, _landing)
    add(commands.monitor_orders, _warehouse, _landing)
    add(commands.monitor_payments, _warehouse, _landing)

    query = add(commands.query, _output, _calendar)
    query.add_argument("--year", type=int, help="for reports on one year")
    query.add_argument("--model-folder", help="where a model is stored or read")
    query.add_argument(
        "name", choices=commands.QUERIES, metavar="name", help="%(choices)s"
    )
    query.add_argument("folder")
    add(commands.sql, _warehouse, _output).add_argument("statement")
    publish = add(commands.publish_layer, _warehouse)
    publish.add_argument("layer", choices=PUBLISHED_LAYERS)
    publish.add_argument("namespace")
    return parser


def duration(text: str) -> timedelta:
    """Read a whole number of minutes, hours or days, such as ``72h``."""
    match = re.fullmatch(r"(\d+)([mhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_TIME_UNITS[match[2]]: int(match[1])})


def json_file(path: str) -> dict[str, str]:
    """Read a local file that holds one JSON object."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    parser.add_argument(
        "--partition-fact", action="store_true", help="store the fact by day"
    )
    _calendar(parser)


def _calendar(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="range of days, in place of the stored date dimension's",
    )


def _source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="a folder, catalog:NAMESPACE or a JDBC URL"
    )
    parser.set_defaults(schemas={})
    parser.add_argument(
        "--names",
        type=json_file,
        help="JSON file of tables and what the source calls them",
    )
    database = parser.add_argument_group("database sources")
    database.add_argument(
        "--jdbc-properties",
        type=json_file,
        help="JSON file with user, password and the like",
    )
    database.add_argument("--jdbc-schema", help="database schema that holds the tables")
    database.add_argument("--connections", type=int, default=ReadPlan.connections)
    database.add_argument("--fetch-size", type=int, default=ReadPlan.fetch_size)
    database.add_argument(
        "--balanced",
        action=BooleanOptionalAction,
        default=ReadPlan.balanced,
        help="read equally full key ranges rather than equally wide ones",
    )


def _landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="folder in which source files arrive"
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )


def _table(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="name of a source table")


def _lookback(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lookback",
        type=duration,
        default="0h",
        help="period before the watermark to read again",
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder to write all rows to")
    parser.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "csv", "json")
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to show without --output"
    )
