"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from tierwise.jobs import JOBS
from tierwise.session import build_session
from tierwise.sources.catalog import Source
from tierwise.streaming.runner import Feed

# argparse settings by type annotation. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    Source: {"metavar": "FOLDER"},
    Source | None: {"metavar": "FOLDER"},
    bool: {"action": "store_true"},
    Feed: {"type": Feed, "metavar": "FOLDER"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    tuple[str, ...]: {"nargs": "+"},
    Sequence[int] | None: {"type": int, "nargs": "+"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job and either write its result to Parquet or print the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result_dir")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = jobs[name](build_session(f"tierwise {name}"), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(num_rows, truncate=False)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser("tierwise", description="Run one Spark job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation not in _ARGPARSE_KWARGS_BY_TYPE:
            continue
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, **kwargs, **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
        )
    parser.add_argument(
        "--result-dir", help="write the result to this new Parquet folder"
    )
    parser.add_argument("--show", type=int, default=20, help="rows to print otherwise")
