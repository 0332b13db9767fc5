"""Command-line interface. Each job is a subcommand, with its additional parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from types import ModuleType

from pyspark.sql import DataFrame

from tidemill.plans import (
    employees,
    graph,
    history,
    indexing,
    retrieval,
    specimens,
    todos,
    uploads,
    vaults,
)
from tidemill.session import build_session

JOB_MODULES = (
    specimens,
    history,
    employees,
    todos,
    uploads,
    vaults,
    indexing,
    retrieval,
    graph,
)

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Find the public functions in ``modules`` that take ``spark`` and ``data_dir`` first and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(function.__annotations__)[:2] == ["spark", "data_dir"]
        and function.__annotations__["return"] == "DataFrame"
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    offered = offered or discover_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job = offered[options.pop("job")]
    cores = options.pop("local")
    output = options.pop("output")
    result_df = job(build_session(cores), options.pop("data_dir"), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemill", description="Run a job. `tidemill JOB --help` explains it."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (offered or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data",
        dest="data_dir",
        metavar="DIR",
        required=True,
        help="folder of the input datasets",
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="write the result to this new folder instead of showing it",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "work_dir":
            help_text = (
                "folder for what the job stores; give the same one to rerun or resume"
            )
            parser.add_argument("--work", dest=name, metavar="DIR", help=help_text)
        elif callable(default):
            help_text = f"default: {default.__module__}:{default.__name__}"
            parser.add_argument(
                flag,
                type=pkgutil.resolve_name,
                default=default,
                metavar="MODULE:NAME",
                help=help_text,
            )
        else:
            arg_type = _instant if isinstance(default, datetime) else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
