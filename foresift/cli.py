"""Run a job from the command line. Its options are the keyword arguments of its function."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from foresift import streaming
from foresift.plans import fraud, movies, predictors
from foresift.session import start_session
from foresift.sources.workspace import Workspace

OPTION_HELP = {
    "output": "folder for the tables that the job writes",
    "models": "folder that holds the saved recommender tables",
    "bundle": "output folder of a training job, whose model is to be used",
    "manifest": "folder of the manifest to check against",
    "threshold": "decision threshold in place of the model's own",
    "every": "keep running and look for new files at this interval, such as '10 seconds'",
    "files_per_batch": "most files in one micro-batch",
    "stage": "run this stage only",
    "min_ratings": "fewest ratings of a movie in the master",
    "similarity": "least cosine of a close match",
    "part_bytes": "size of the parts that a long text is cut into",
    "size": "size of the sample",
    "k": "neighbours per row",
    "n": "length of each list",
}

Jobs = dict[str, Callable[..., DataFrame]]


def get_available_jobs() -> Jobs:
    packages = (fraud, movies, predictors, streaming)
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        arg_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        arg_kwargs = (
            {"action": "store_true"}
            if arg_type is bool
            else {"type": arg_type, "default": parameter.default}
        )
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            help=OPTION_HELP[name],
            required=required,
            **arg_kwargs,
        )


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foresift", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or get_available_jobs()).items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.add_argument(
            "data_dir", help="folder of input tables, each NAME.parquet or NAME.csv"
        )
        subparser.add_argument(
            "--result",
            help="folder in which to save the returned rows, instead of showing a few",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    offered = offered or get_available_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("foresift").setLevel(logging.INFO)
    spark = start_session(f"foresift {job_name}")
    try:
        result_df = offered[job_name](spark, **options)
    except FileNotFoundError as exc:
        raise SystemExit(f"foresift: {exc}") from None
    if result_dir:
        Workspace(spark, result_dir).save(job_name, result_df)
    else:
        result_df.show(truncate=40)
