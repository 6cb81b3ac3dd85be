"""Command-line entry point for the corpus jobs: ``python -m tunelake.llm JOB --source FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tunelake.llm.jobs import JOBS
from tunelake.session import build_session, local_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="python -m tunelake.llm", description="Jobs over a corpus of documents."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the source tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: show some rows)",
        )
        subparser.add_argument(
            "--local",
            action="store_true",
            help="run on this machine, with settings for small data",
        )
    args = parser.parse_args(argv)

    session_factory = local_session if args.local else build_session
    result_df = JOBS[args.job](session_factory(f"tunelake {args.job}"), args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=60)


if __name__ == "__main__":
    main()
