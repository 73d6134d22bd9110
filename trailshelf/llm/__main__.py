"""Run one corpus job over a warehouse folder and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from trailshelf.llm import jobs
from trailshelf.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m trailshelf.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in vars(jobs).items():
        if (
            inspect.isfunction(job)
            and job.__module__ == jobs.__name__
            and not name.startswith("_")
        ):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
            subparser.add_argument(
                "folder", help="the warehouse: a folder of Parquet tables"
            )
            subparser.add_argument("result", help="a new folder for the result")
            if "cache" in inspect.signature(job).parameters:
                subparser.add_argument(
                    "--cache", help="a folder that keeps counts between runs"
                )
            subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    job(create_session(f"trailshelf {job.__name__}"), **options).write.parquet(
        output_path
    )


if __name__ == "__main__":
    main()
