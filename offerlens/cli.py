"""Command-line interface: ``offerlens JOB [options]``. Options map to the job function's keyword arguments."""

import argparse
import datetime as dt
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from offerlens.plans import (
    answers,
    deals,
    demand,
    files,
    history,
    learning,
    live,
    markets,
    matching,
    sellers,
    tracking,
    upkeep,
)
from offerlens.session import build_session

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    history,
    deals,
    answers,
    live,
    files,
    upkeep,
    demand,
    markets,
    sellers,
    tracking,
    matching,
    learning,
)

_OPTION_HELP = {
    "checkpoint": "the folder from which the stream resumes (default: in the store)",
    "csv": "master CSV files to read instead of the offer_csv_lines table",
    "deliveries": "files to read instead of the price_series table",
    "folder": "a folder of JSON history files to read instead of the history_files table",
    "interval": "keep running and poll this often, such as '1 minute' (default: stop when caught up)",
    "output": "where to write (default: a scratch folder)",
    "quarantine": "where to write unusable responses (default: a scratch folder)",
    "requests": "files to read instead of the search_requests table",
    "responses": "files to read instead of the search_responses table",
    "search": "only this search, compared exactly (default: all)",
    "source": "the folder to watch instead of the data folder's table",
    "store": "the store's folder (without one, changes go to a scratch folder)",
}


def jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return jobs by name: public functions in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    converter = dt.date.fromisoformat if value_type is dt.date else value_type
    if parameter.kind is parameter.VAR_POSITIONAL:
        subparser.add_argument("words", nargs="*", help="the words of the search")
    elif value_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif parameter.default in (None, parameter.empty):
        subparser.add_argument(
            flag,
            required=parameter.default is parameter.empty,
            help=_OPTION_HELP[parameter.name],
        )
    else:
        subparser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="offerlens", description="Price comparison and deal analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data",
            default=".",
            help="the folder of input tables (default: the current one)",
        )
        subparser.add_argument(
            "--save",
            help="write the returned rows to this new Parquet folder instead of printing",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to print (default: %(default)s)",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    options = vars(build_parser(modules).parse_args(argv))
    name, data_dir, save_path, n_rows = (
        options.pop(key) for key in ("job", "data", "save", "rows")
    )
    search_terms = options.pop("words", [])
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("offerlens").setLevel(logging.INFO)
    try:
        result = jobs(modules)[name](
            build_session(f"offerlens {name}"), data_dir, *search_terms, **options
        )
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(n_rows, truncate=60)
    except (AnalysisException, FileExistsError, answers.NoOffersError) as error:
        print(f"offerlens {name}: {error}", file=sys.stderr)
        return 1
    return 0
