"""Command-line interface: `millrace JOB INPUT_DIR OUTPUT_DIR [options]`.

Each job's options are derived from its keyword-only parameters, and its help from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from millrace.locations import Location
from millrace.plans.catalog import JOBS, Job
from millrace.scratch import temporary_tables
from millrace.session import build_session
from millrace.sinks.files import write_table
from millrace.streaming.feeds import Feed, Live, Replay

RESULT_TABLE = "result"

_CLI_OPTION_TYPES = (int, float, str, tuple)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = {name: getattr(args, name) for name in _get_cli_options(job)}
    if _has_parameter(job, "feed"):
        try:
            options["feed"] = _feed(args)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = build_session(f"millrace {args.job}")
    with temporary_tables():
        if _has_parameter(job, "output_dir"):
            job(spark, args.input_dir, args.output_dir, **options)
        else:
            result_df = job(spark, args.input_dir, **options)
            write_table(result_df, Location(spark, args.output_dir) / RESULT_TABLE)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "millrace", description="Event analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        outputs = (
            "its tables"
            if _has_parameter(job, "output_dir")
            else f"the table `{RESULT_TABLE}`"
        )
        subparser.add_argument("input_dir", help="the folder that holds the input")
        subparser.add_argument(
            "output_dir", help=f"the folder in which the job writes {outputs}"
        )
        for option, default in _get_cli_options(job).items():
            _add_option(subparser, option, default)
        if _has_parameter(job, "feed"):
            _add_streaming_options(subparser)
    return parser


def _has_parameter(job: Job, name: str) -> bool:
    return name in inspect.signature(job).parameters


def _get_cli_options(job: Job) -> dict[str, object]:
    """Return the keyword-only parameters that can be set from the CLI, with their defaults."""
    return {
        name: param.default
        for name, param in inspect.signature(job).parameters.items()
        if param.kind is param.KEYWORD_ONLY
        and (
            isinstance(param.default, _CLI_OPTION_TYPES)
            or param.annotation == "str | None"
        )
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _add_streaming_options(parser: argparse.ArgumentParser) -> None:
    replay = parser.add_argument_group("replaying complete logs (the default)")
    replay.add_argument(
        "--batches", type=int, help=f"parts to deliver; default: {Replay.batches}"
    )
    replay.add_argument(
        "--stop-after", type=int, help="stop after this many; run again to go on"
    )
    live = parser.add_argument_group("following folders that producers add files to")
    live.add_argument(
        "--live", action="store_true", help="read what is new since the last run"
    )
    live.add_argument(
        "--poll-every", help="keep running at this interval, such as '10 seconds'"
    )
    live.add_argument(
        "--ends", action="store_true", help="no more input: close what is open"
    )
    live.add_argument(
        "--files-per-batch", type=int, help="the most files to take at once"
    )


def _feed(args: argparse.Namespace) -> Feed:
    def get_provided(*names: str) -> dict[str, object]:
        values = {name: getattr(args, name) for name in names}
        return {
            name: v for name, v in values.items() if v is not None and v is not False
        }

    replay_opts = get_provided("batches", "stop_after")
    live_opts = get_provided("poll_every", "ends", "files_per_batch")
    if replay_opts if args.live else live_opts:
        raise ValueError(
            "--batches and --stop-after are for replays; the others need --live"
        )
    return Live(**live_opts) if args.live else Replay(**replay_opts)
