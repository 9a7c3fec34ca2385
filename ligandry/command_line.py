"""Run any job from a shell: ``python -m ligandry <job> <input folder> [--option value ...]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from ligandry.plans import (
    describing,
    loading,
    modelling,
    neighbourhoods,
    profiles,
    screens,
    series,
    streams,
    studies,
)
from ligandry.session import build_session

_JOB_MODULES = (
    loading,
    describing,
    series,
    screens,
    neighbourhoods,
    profiles,
    modelling,
    streams,
    studies,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(
        "ligandry", description="Compound-library analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("input", help="the folder of input tables or files")
        subparser.add_argument(
            "--save-as", help="write the result to this new Parquet table"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=param.annotation if param.annotation in (int, float) else str,
                default=param.default,
                help="default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job_name, input_dir, output_path = (
        options.pop(option) for option in ("job", "input", "save_as")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ligandry").setLevel(logging.INFO)
    result = discover_jobs(modules)[job_name](build_session(), input_dir, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
