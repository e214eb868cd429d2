"""Run one corpus report from the command line: ``python -m tickloom.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm.queries import REPORTS
from tickloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the report, and print or save its result."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="tickloom.llm",
        epilog="\n".join(
            f"{name:20}{report.__doc__}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=reports, metavar="REPORT")
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the input tables"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder, not the screen",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"tickloom {args.report}")
    result = reports[args.report](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
