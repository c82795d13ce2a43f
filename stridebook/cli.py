"""Command-line interface for running jobs. Keyword-only job parameters become CLI options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import get_args, get_origin

from stridebook.catalog import get_jobs
from stridebook.session import get_session

_OPTION_HELP = {
    "as_of": "the run date",
    "cutoff": "the date for which the trend's weight is given",
    "days": "health days to show per athlete",
    "file_name": "the exact name of the health export",
    "file_pattern": "names of health exports, with * for any text and ? for any character",
    "files_per_batch": "most files of a table in one micro-batch",
    "first_load_before": "records stored before this date make the first load",
    "first_month": "a date in the first month to write",
    "landing": "a folder of athletes' files, laid out as athlete_id=<n>/<file name>",
    "last_month": "a date in the last month to write",
    "limit": "latest activities, of any type, to look at per athlete",
    "loads_before": "dates that cut a backlog into loads",
    "max_examples": "about how many labelled rows training may use",
    "output": "the job's own folder; without it, a new one under spark.checkpoint.dir",
    "peers": "similar athletes to find for each one",
    "penalty": "the cost of one more phase, in squared miles",
    "rebuild": "write finished months again",
    "rows": "rows to show per athlete",
    "segments": "the number of groups",
    "sheet_name": "the exact name of the log spreadsheet",
    "since": "the first date of the log",
    "tab_name": "the tab that holds the log",
    "table": "the table of the export to read",
    "tables": "the tables of the export to read; without any, all",
    "train_before": "the first date that training does not see",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="stridebook", description="Training logs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(get_jobs().items()):
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="store the result as Parquet in this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    kwargs = {
        "default": date.today() if parameter.name == "as_of" else parameter.default,
        "help": _OPTION_HELP[parameter.name],
    }
    if arg_type is bool:
        kwargs["action"] = "store_true"
    else:
        kwargs["type"] = date.fromisoformat if arg_type is date else arg_type
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "*"
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job, save_path, show_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("stridebook").setLevel(logging.INFO)

    result = job(get_session(), **options)
    if save_path:
        result.write.parquet(save_path)
        result = result.sparkSession.read.parquet(save_path)
    if show_rows:
        result.show(show_rows, truncate=40)
