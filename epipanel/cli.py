"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from epipanel.jobs import JOBS
from epipanel.session import get_session
from epipanel.storage.folders import create_table

_PARSERS = {str: str, int: int, float: float, dt.date: dt.date.fromisoformat}
_HELP = {
    "source_dir": "folder with one <table>.parquet per source",
    "dump_dir": "folder with one <table>.csv per source",
    "panel_path": "where the panel is stored",
    "old_path": "where the earlier panel is stored",
    "new_path": "where the later panel is stored",
    "reach": "share of the search radius that is visited; 1 is exact",
    "table_path": "where the job's table is stored",
    "output_dir": "where the job's outputs are stored",
    "offenders_path": "where the rows that break a rule are stored",
    "poll_seconds": "keep running, and look for new files this often",
    "first_month": "such as 2020-03; the piece 'undated' comes after all months",
    "last_month": "such as 2020-12",
    "redo": "build finished months again too",
    "crlf": "the dumps' lines end in CR LF",
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "epipanel", description="Epidemic panel jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result as a new table"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the arguments, run the selected job, and save or print its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("epipanel").setLevel(logging.INFO)
    result = job(get_session(f"epipanel {job.__name__}"), **options)
    if save_path:
        result = create_table(result, save_path)
    if num_rows:
        result.show(num_rows, truncate=40)


def _add_parameters(
    parser: argparse.ArgumentParser, job: Callable[..., object]
) -> None:
    """Add a job's required parameters as positional arguments and the rest as options."""
    hints = typing.get_type_hints(job)
    _session, *params = inspect.signature(job).parameters.values()
    for param in params:
        arg_type, *_optional = typing.get_args(hints[param.name]) or [hints[param.name]]
        flag = f"--{param.name.replace('_', '-')}"
        help_text = _HELP.get(param.name)
        if param.default is param.empty:
            parser.add_argument(param.name, type=_PARSERS[arg_type], help=help_text)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            help_text = help_text or "default: %(default)s"
            parser.add_argument(
                flag, type=_PARSERS[arg_type], default=param.default, help=help_text
            )
