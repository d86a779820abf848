"""CLI entry point: argument parsing and Spark session setup."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream import commands
from tillstream.catalogue import discover_dataset_jobs
from tillstream.maintenance.compaction import TARGET_BYTES
from tillstream.session import build_session, get_local_settings
from tillstream.streaming.base import CHECKPOINT_SECONDS
from tillstream.streaming.supervision import TIMEOUT_SECONDS, MAX_TOLERATED_FAILURES

_ARGUMENTS = {
    "exports": {
        "nargs": "?",
        "help": "a CSV file, or a folder of them; by default $DATASET_PATH",
    },
    "landing": {"help": "the folder in which CSV files appear"},
    "held": {
        "help": "the folder that lists the faulty records, and with them the files that are dealt with"
    },
    "partitions": {"type": int, "help": "how many partitions the new log has"},
    "month": {"help": "a finished month of processing, as yyyy-MM"},
    "topic": {"help": "kafka://HOST:PORT/TOPIC, or the folder of a message log"},
    "output": {"help": "the folder to write to"},
    "checkpoint": {"help": "the folder that keeps the stream's position"},
    "aborted_files": {
        "help": "the folder that lists the exports which end at a faulty record"
    },
    "cap": {"type": int, "help": "the most messages that one commit takes"},
    "table": {"choices": list(commands.TRACKED_JOBS)},
    "savepoints": {"help": "the folder of savepoints"},
    "name": {"help": "a name that no savepoint in the folder has"},
    "roots": {"nargs": "+", "help": "folders of Parquet files"},
    "report": {"choices": list(commands.TABLE_REPORTS)},
    "lines": {"help": "the output folder of an ingest job"},
    "check": {"choices": list(commands.TOPIC_CHECKS)},
    "job": {
        "choices": list(discover_dataset_jobs()),
        "metavar": "job",
        "help": "a name that the jobs command lists",
    },
    "dataset": {"help": "a dataset folder"},
    "--once": {
        "action": "store_true",
        "help": "stop after the input that is there now",
    },
    "--interval": {
        "type": float,
        "default": CHECKPOINT_SECONDS,
        "help": "seconds between checkpoints",
    },
    "--timeout": {
        "type": float,
        "help": "seconds after which a checkpoint counts as failed, 0 for never",
    },
    "--tolerated-failures": {
        "type": int,
        "default": MAX_TOLERATED_FAILURES,
        "help": "failed checkpoints in a row",
    },
    "--max-messages": {"type": int, "help": "the most messages that one commit takes"},
    "--quarantine": {
        "help": "keep bad messages in this folder instead of dropping them"
    },
    "--restore": {
        "nargs": 2,
        "metavar": ("SAVEPOINTS", "NAME"),
        "help": "rewind first; needs a new checkpoint",
    },
    "--echo": {"action": "store_true", "help": "also print a line for every row"},
    "--journal": {
        "required": True,
        "help": "a folder on the roots' file system, outside all of them",
    },
    "--target-bytes": {
        "type": int,
        "default": TARGET_BYTES,
        "help": "the size of the new files",
    },
    "--save": {
        "help": "a new folder for the result as Parquet, instead of printing it"
    },
}
_STREAM_OPTIONS = ("--once", "--interval", "--timeout", "--tolerated-failures")
_COMMANDS = {
    commands.publish: ("exports", "topic"),
    commands.dry_run: ("exports",),
    commands.finish: ("exports", "topic", "held"),
    commands.watch: (
        "landing",
        "topic",
        "aborted_files",
        "checkpoint",
        *_STREAM_OPTIONS,
    ),
    commands.ingest: (
        "topic",
        "output",
        "checkpoint",
        "--quarantine",
        "--restore",
        "--max-messages",
        *_STREAM_OPTIONS,
    ),
    commands.catch_up: (
        "topic",
        "output",
        "checkpoint",
        "--max-messages",
        *_STREAM_OPTIONS,
    ),
    commands.archive: ("topic", "output", "checkpoint", "cap", *_STREAM_OPTIONS),
    commands.track: (
        "table",
        "topic",
        "output",
        "checkpoint",
        "--max-messages",
        *_STREAM_OPTIONS,
    ),
    commands.lengths: ("topic", *_STREAM_OPTIONS),
    commands.summaries: ("topic", "checkpoint", *_STREAM_OPTIONS),
    commands.typed_rows: ("topic", "output", "checkpoint", "--echo", *_STREAM_OPTIONS),
    commands.status: ("output", "checkpoint"),
    commands.savepoint: ("checkpoint", "savepoints", "name"),
    commands.savepoints: ("savepoints",),
    commands.audit: ("roots",),
    commands.scrub: ("roots", "output"),
    commands.run_book: ("exports", "output"),
    commands.leftovers: ("roots", "output"),
    commands.compact: ("roots", "--journal", "--target-bytes"),
    commands.migrate: ("roots", "output"),
    commands.backfill: ("exports", "output"),
    commands.recover: ("topic", "output"),
    commands.reshard: ("topic", "output", "partitions"),
    commands.load_star: ("lines", "output", "month"),
    commands.report: ("report", "lines", "--save"),
    commands.check_topic: ("check", "topic", "--save"),
    commands.jobs: (),
    commands.run: ("job", "dataset", "--save"),
}
# Other streams have no default timeout because their periodic table merges can take arbitrarily long.
_TIMED_COMMANDS = (commands.ingest, commands.catch_up, commands.archive)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillstream", description="From CSV exports, over topics, into Parquet tables."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings that suit it",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for cmd, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            cmd.__name__.replace("_", "-"), help=cmd.__doc__, description=cmd.__doc__
        )
        subparser.set_defaults(
            command=cmd, timeout=TIMEOUT_SECONDS if cmd in _TIMED_COMMANDS else None
        )
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("tillstream").setLevel(logging.INFO)
        settings = get_local_settings(options.local) if options.local else {}
        spark = build_session(
            settings=settings | dict(pair.split("=", 1) for pair in options.conf)
        )
    return options.command(spark, options) or 0
