"""Run any job from the command line: ``python -m corpusml <job> --data <folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from corpusml import reporting
from corpusml.plans import (
    articles,
    authenticity,
    corpora,
    intake,
    labelled_tweets,
    signals,
)
from corpusml.session import build_session
from corpusml.sources.storage import write_table
from corpusml.sources.tables import Inputs
from corpusml.streaming import jobs as streams
from corpusml.streaming import upsert

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for module in (
        intake,
        articles,
        authenticity,
        corpora,
        labelled_tweets,
        signals,
        streams,
        upsert,
    )
    for job in module.JOBS
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    job = JOBS[args.job]
    inputs = Inputs(args.data, dict(args.input), multiline=not args.single_line)
    if not args.quiet:
        logging.basicConfig(stream=sys.stdout, format="%(message)s")
        reporting.logger.setLevel(logging.INFO)

    spark = build_session(f"corpusml {args.job}", args.master)
    job_kwargs = {
        name: getattr(args, name)
        for name in ("output", "follow", *_get_job_options(job))
        if _has_parameter(job, name)
    }
    result_df = job(spark, inputs, **job_kwargs)
    if args.output and "output" not in job_kwargs:
        result_df = write_table(result_df, args.output)
    if args.show:
        result_df.show(args.show, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", metavar="FOLDER", help="folder that holds <table>.parquet"
    )
    common_parser.add_argument(
        "--input",
        metavar="TABLE=PATH",
        type=_table_and_path,
        action="append",
        default=[],
        help="read a table, or TABLE.train or TABLE.test, from this headed CSV or Parquet export",
    )
    common_parser.add_argument(
        "--single-line",
        action="store_true",
        help="take each physical CSV line as a record, which lets large files be read in parallel",
    )
    common_parser.add_argument(
        "--output", metavar="FOLDER", help="where to store the result"
    )
    common_parser.add_argument(
        "--show", metavar="N", type=int, default=20, help="result rows to print"
    )
    common_parser.add_argument(
        "--quiet", action="store_true", help="skip the previews and counts"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets one"
    )

    parser = argparse.ArgumentParser(
        prog="corpusml", description="Run a text or signal analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        if _has_parameter(job, "follow"):
            job_parser.add_argument(
                "--follow", action="store_true", help="keep waiting for new files"
            )
        for option, default in _get_job_options(job).items():
            flag = f"--{option.replace('_', '-')}"
            job_parser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_get_argparse_kwargs(default),
            )
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults. Each is exposed as a CLI option."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _get_argparse_kwargs(default: object) -> dict[str, object]:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "+"}
    return {"type": type(default)}


def _has_parameter(job: Callable[..., DataFrame], parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _table_and_path(argument: str) -> tuple[str, str]:
    table, _, path = argument.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"expected TABLE=PATH, got {argument!r}")
    return table, path
