"""Run a training-data job from the command line: ``python -m corpusml.llm <job> <data> <output>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from corpusml.llm.jobs import JOBS
from corpusml.llm.token_counts import count_tokens
from corpusml.session import build_session
from corpusml.sources.storage import write_table


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, output_dir = (
        options.pop(name) for name in ("job", "data", "output")
    )
    write_table(
        job(build_session(f"corpusml {job.__name__}"), data_dir, **options), output_dir
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="corpusml.llm", description="Prepare a corpus for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*JOBS, count_tokens):
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data", help="folder of input tables or token files")
        job_parser.add_argument("output", help="new folder for the result")
        if "store" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--store",
                metavar="FOLDER",
                required=True,
                help="for the shards or the ledger",
            )
        if job is count_tokens:
            job_parser.add_argument(
                "--end-id",
                type=int,
                required=True,
                help="the id that follows each document",
            )
            job_parser.add_argument(
                "--dtype",
                default="<u2",
                help="NumPy type of the ids; default: %(default)s",
            )
    return parser


if __name__ == "__main__":
    main()
