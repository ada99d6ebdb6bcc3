"""Command-line interface: ``python -m tillbook <command>``.

A failed quality gate is reported and the command exits normally. Only technical failures raise an exception.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from tillbook import commands
from tillbook.model import FEEDS
from tillbook.plans.discovery import FeedLocation
from tillbook.registry import discover_queries
from tillbook.session import build_session

_COMMANDS = (
    commands.publish,
    commands.check,
    commands.verify,
    commands.triage,
    commands.audit,
    commands.scan,
    commands.discover,
    commands.recover,
    commands.diagnose,
    commands.quarantine,
    commands.merge,
    commands.load,
    commands.analyse,
    commands.refresh,
    commands.convert,
    commands.facts,
    commands.history,
    commands.sql,
    commands.stage,
    commands.query,
    commands.ingest,
    commands.stream,
    commands.monitor,
)


def _feed(text: str) -> tuple[str, FeedLocation]:
    label, path = text.split("=", 1)
    name, _, tag = label.partition(":")
    default_tags = {feed.name: feed.record_tag for feed in FEEDS}
    return name, FeedLocation(path, tag or default_tags.get(name))


_FEED_HELP = "a feed's file or folder; TAG is the record element of an XML feed of your own; may be repeated"

# Maps each command parameter to its argparse argument name and options.
_OPTIONS = {
    "source": (
        "--source",
        {"required": True, "help": "folder with the delivery's CSV and XML files"},
    ),
    "tables": (
        "--tables",
        {"required": True, "help": "root folder of the published tables"},
    ),
    "exports": ("--exports", {"required": True, "help": "folder of CSV exports"}),
    "reports": ("--reports", {"required": True, "help": "folder of quality reports"}),
    "data": ("--data", {"required": True, "help": "data folder of Parquet tables"}),
    "landing": (
        "--landing",
        {"required": True, "help": "folder in which new files land"},
    ),
    "target": (
        "--target",
        {"required": True, "help": "folder that the job keeps its table in"},
    ),
    "rates": (
        "--rates",
        {
            "required": True,
            "help": "CSV file of currency, valid_from and rate in euros per unit",
        },
    ),
    "feed": (
        "--feed",
        {
            "required": True,
            "action": "append",
            "type": _feed,
            "metavar": "NAME[:TAG]=PATH",
            "help": _FEED_HELP,
        },
    ),
    "checks": (
        "--checks",
        {
            "type": Path,
            "help": "local JSON file of checks to run after the standard ones",
        },
    ),
    "output": (
        "--output",
        {"help": "new folder for the whole result as Parquet; without it, a preview"},
    ),
    "tag": (
        "--tag",
        {
            "help": "the XML element that holds one record; without it, CSV files are read"
        },
    ),
    "from_csv": (
        "--from-csv",
        {"action": "store_true", "help": "take --tables for a folder of CSV exports"},
    ),
    "month": (
        "--month",
        {"action": "append", "default": [], "help": "yyyy-MM; may be repeated"},
    ),
    "every": (
        "--every",
        {
            "help": "keep running at this interval, such as '1 minute'; without it, catch up"
        },
    ),
    "statement": ("statement", {"help": "Spark SQL"}),
    "name": (
        "name",
        {
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
    ),
    "job": ("job", {"choices": commands.LINE_STREAMS}),
}


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Check, publish and analyse retail sales feeds."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set it"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for parameter in list(inspect.signature(handler).parameters)[1:]:
            flag, options = _OPTIONS[parameter]
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    handler, master, spark_conf = (
        arguments.pop(name) for name in ("function", "master", "conf")
    )
    handler(build_session(master, dict(spark_conf)), **arguments)
