"""Command-line interface: `python -m millrace.llm REPORT INPUT_DIR OUTPUT_DIR`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from millrace.llm.queries import REPORTS
from millrace.scratch import temporary_tables
from millrace.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        "millrace.llm", description="Reports on training data."
    )
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument("input_dir", help="the folder that holds the tables")
        subparser.add_argument("output_dir", help="a new folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)

    spark = build_session(f"millrace {args.report.__name__}")
    with temporary_tables():
        args.report(spark, args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
