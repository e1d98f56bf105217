"""Command-line interface: ``python -m tickbars <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickbars import defaults
from tickbars.commands import COMMANDS
from tickbars.queries import get_query_catalog
from tickbars.session import build_session
from tickbars.sources.files import require_disjoint_paths
from tickbars.sources.topic import FileTopic, resolve_topic
from tickbars.streaming.runner import await_and_stop_queries, summarize_progress
from tickbars.workspace import scratch_scope

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50

_LOCATION_HELP = {
    "feed": "Parquet files of captured feed messages",
    "frames": "text files with one socket frame per line",
    "captures": "table of capture runs",
    "topic": "the trade topic: kafka://host:port/name, or a folder",
    "records": "the trade topic, or Parquet files of its records",
    "trades": "Parquet files of typed trades",
    "products": "table of products",
    "rules": "table of alert rules",
    "lake": "folder of the candle lake",
    "table": "folder of the table to write",
    "target": "folder of the new lake",
    "clean": "folder for the rows that pass",
    "quarantine": "folder for the rows that fail",
    "checkpoint": "folder in which the stream keeps its progress",
    "tables": "folder that holds each table as <name>.parquet",
    "output": "folder to store the result in; without it the first rows are shown",
}


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


def key_value(text: str) -> tuple[str, str]:
    """Parse a KEY=VALUE string into a (key, value) pair."""
    key, value = text.split("=", 1)
    return key, value


def _duration_argument(default: timedelta | None, help_text: str) -> dict:
    return {
        "type": seconds,
        "metavar": "SECONDS",
        "default": default,
        "help": help_text,
    }


def _options(help_text: str) -> dict:
    return {
        "nargs": "+",
        "type": key_value,
        "default": [],
        "metavar": "KEY=VALUE",
        "help": help_text,
    }


_ARGUMENT_SPECS = {
    "box": _duration_argument(defaults.CAPTURE_DURATION, "how long a capture lasts"),
    "width": _duration_argument(defaults.CANDLE_WIDTH, "candle width"),
    "widths": {
        **_duration_argument(None, "candle widths"),
        "nargs": "+",
        "required": True,
    },
    "delay": _duration_argument(
        defaults.WATERMARK_DELAY, "how long to wait for late trades"
    ),
    "threshold": {
        "type": float,
        "default": defaults.ALERT_THRESHOLD,
        "help": "alert price",
    },
    "since": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "first UTC date to check",
    },
    "arrival_order": {
        "action": "store_true",
        "help": "open and close by offset, not by time",
    },
    "symbols": {
        "nargs": "+",
        "default": defaults.PRODUCTS,
        "help": "products to publish",
    },
    "channels": {
        "nargs": "+",
        "default": defaults.CHANNELS,
        "help": "message types to publish",
    },
    "name": {
        "required": True,
        "choices": get_query_catalog(),
        "metavar": "NAME",
        "help": "see below",
    },
    "symbol_groups": {
        "type": int,
        "default": 1,
        "help": "partitions of the table, fixed for life",
    },
    "time_limit": _duration_argument(None, "stop after this long"),
    "source_options": _options(
        "options of the stream's source, such as maxFilesPerTrigger=100"
    ),
    "topic_options": _options(
        "options for reading the topic, such as maxOffsetsPerTrigger=9000"
    ),
}


def _add_option(parser: argparse.ArgumentParser, name: str) -> None:
    if name in _LOCATION_HELP:
        parser.add_argument(
            f"--{name}", required=name != "output", help=_LOCATION_HELP[name]
        )
    elif name == "bounded":
        help_text = "keep waiting for input instead of ending after what is available"
        parser.add_argument(
            "--continuous", dest=name, action="store_false", help=help_text
        )
        _add_option(parser, "time_limit")
    else:
        parser.add_argument(f"--{name.replace('_', '-')}", **_ARGUMENT_SPECS[name])


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="tickbars", description="Trades, candles and alerts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in list(inspect.signature(command).parameters)[1:]:
            _add_option(subparser, option)
    _add_query_help(subparsers.choices["query"])
    return parser


def _add_query_help(parser: argparse.ArgumentParser) -> None:
    summaries = (
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in get_query_catalog().items()
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(summaries)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command."""
    options = dict(vars(args))
    command = COMMANDS[options.pop("command")]
    # Streaming queries returned by a command are awaited here, so apply their time limit here too.
    time_limit = options.pop("time_limit") if "bounded" in options else None
    options |= {
        name: dict(pairs)
        for name, pairs in options.items()
        if name.endswith("_options")
    }

    # Outputs overwrite their target paths, so no path may be nested inside another.
    locations = (options[name] for name in _LOCATION_HELP if options.get(name))
    paths = [
        location
        for location in locations
        if isinstance(resolve_topic(location), FileTopic)
    ]
    for first, second in combinations(paths, 2):
        require_disjoint_paths(spark, first, second)

    match command(spark, **options):
        case DataFrame() as result:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)
        case StreamingQuery() as query:
            _await_streams([query], time_limit)
        case tuple() as queries:
            _await_streams(queries, time_limit)


def _await_streams(
    queries: Sequence[StreamingQuery], time_limit: timedelta | None
) -> None:
    await_and_stop_queries(*queries, time_limit=time_limit)
    for query in queries:
        log.info("stream %s ended: %s", query.id, summarize_progress(query))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session. Errors result in a non-zero exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.INFO, format="%(levelname)s %(name)s: %(message)s"
    )
    logging.getLogger("py4j").setLevel(logging.WARNING)
    with build_session(f"tickbars {args.command}") as spark, scratch_scope(spark):
        run(spark, args)
