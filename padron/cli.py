"""Run any job from the command line: ``python -m padron JOB INPUT [--output DIR]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from padron.folders import Folder
from padron.session import build_session
from padron.sinks.tables import store

_DOMAINS = (
    "plans",
    "inbox",
    "farms",
    "legacy",
    "land",
    "population",
    "rolls",
    "linkage",
    "streaming",
)


def discover_jobs(
    subjects: Sequence[str] = _DOMAINS,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each domain's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"padron.{domain}.queries") for domain in subjects
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser(subjects: Sequence[str]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option per parameter with an int, str or tuple default."""
    parser = argparse.ArgumentParser(
        prog="padron", description="Run a job on a folder of tables or raw files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(subjects).items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "input", help="the folder with the tables or the raw files"
        )
        command.add_argument(
            "--output",
            dest="output_dir",
            metavar="DIR",
            help="where to keep what the job makes",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        for param in inspect.signature(job).parameters.values():
            flag = f"--{param.name.replace('_', '-')}"
            default = param.default
            if isinstance(default, int | str):
                command.add_argument(flag, type=type(default), default=default)
            elif isinstance(default, tuple):
                command.add_argument(
                    flag, type=type(default[0]), nargs="+", default=default
                )
    return parser


def main(argv: Sequence[str] | None = None, subjects: Sequence[str] = _DOMAINS) -> None:
    args = _build_parser(subjects).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("padron").setLevel(logging.INFO)
    spark = build_session()
    job_params = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    result = args.job(spark, args.input, **job_kwargs)
    if args.output_dir:
        result = store(result, Folder.at(spark, args.output_dir), "result")
    result.show(args.show, truncate=40)
