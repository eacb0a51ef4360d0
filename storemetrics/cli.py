"""Command-line interface: ``python -m storemetrics JOB [options]``. Options are derived from job signatures."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from storemetrics.jobs import JOBS
from storemetrics.session import build_session
from storemetrics.sources.jdbc import Database
from storemetrics.streaming.runner import TriggerConfig

# Maps each parameter type to its argparse converter and metavar.
_ARGUMENT_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Mapping: (json.loads, "JSON"),
    Database: (Database.from_file, "SETTINGS.json"),
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job named in `argv` (default: the command-line arguments) and print or write its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_dir = options.pop("output")
    num_rows = options.pop("show")
    if "pace" in inspect.signature(job).parameters:
        options["pace"] = TriggerConfig(options.pop("every"), options.pop("max_files"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("storemetrics").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=False)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="storemetrics", description="Run a job, and print or write its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="N",
            help="or else print this many rows",
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters.values():
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type = parameter.annotation
        param_type = (
            get_args(param_type)[0]
            if isinstance(param_type, UnionType)
            else get_origin(param_type) or param_type
        )
        if param_type is TriggerConfig:
            parser.add_argument(
                "--every",
                metavar="INTERVAL",
                help='keep running at this pace, such as "1 minute"',
            )
            parser.add_argument(
                "--max-files",
                type=int,
                metavar="N",
                help="files per source and micro-batch",
            )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.annotation == Sequence[str]:
            help_text = f"default: {' '.join(parameter.default)}"
            parser.add_argument(
                flag,
                nargs="+",
                metavar="NAME",
                default=parameter.default,
                help=help_text,
            )
        elif param_type in _ARGUMENT_TYPES:
            converter, metavar = _ARGUMENT_TYPES[param_type]
            if parameter.default is parameter.empty:
                parser.add_argument(
                    flag, type=converter, metavar=metavar, required=True
                )
            else:
                help_text = (
                    None if parameter.default is None else "default: %(default)s"
                )
                parser.add_argument(
                    flag,
                    type=converter,
                    metavar=metavar,
                    default=parameter.default,
                    help=help_text,
                )
