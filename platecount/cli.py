"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from platecount.catalog import JOBS, Job
from platecount.errors import JobRejectedError
from platecount.plans.dashboard.downloads import fetch_download
from platecount.plans.pages.publishing import PAGES, fetch_document
from platecount.session import build_session
from platecount.sinks.table import Table
from platecount.sinks.warehouse import Warehouse
from platecount.sources.tables import SERVED_FROM_SETTING

EXIT_REJECTED = 2

_PARSERS = {str: str, int: int, date: date.fromisoformat}

_OPTION_HELP = {
    "batches": "parts in which a backlog is worked off",
    "country": "only this market",
    "fuel": "the fuel to follow, in any case",
    "groups": "the most groups to form",
    "horizon": "months to project ahead",
    "k": "places in the ranking",
    "landing_dir": "read the files below LANDING_DIR/<country>/ instead of the release tables",
    "month": "month to load, 01 to 12",
    "months_back": "numbers of latest observations to withhold",
    "n_years": "full years to compare",
    "new_since": "rows loaded from this day on are new, even if they were merged before",
    "out_dir": "the warehouse to write to and to continue from",
    "run_date": "the day that the run stands for",
    "thresholds": "shares in percent, between 0 and 100",
    "window": "observations in the rolling window",
    "year": "four-digit year",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("platecount").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (JobRejectedError, FileExistsError, FileNotFoundError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return EXIT_REJECTED
    return 0


def build_parser() -> ArgumentParser:
    """Build a parser with a subcommand per job, plus output and table maintenance subcommands."""
    parser = ArgumentParser(
        "platecount", description="Vehicle registration analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_job_options(subparser, job)

    page_parser = subparsers.add_parser(
        "page", help="Print a market's published JSON document."
    )
    page_parser.add_argument("out_dir", help="the warehouse that it was published to")
    page_parser.add_argument("report", choices=[page.name for page in PAGES])
    page_parser.add_argument("country")
    page_parser.set_defaults(run=_print_page)

    download_parser = subparsers.add_parser(
        "download", help=inspect.getdoc(_write_download)
    )
    download_parser.add_argument(
        "out_dir", help="the warehouse that export_downloads has written to"
    )
    download_parser.add_argument("request_id", type=int)
    download_parser.add_argument("file", help="the CSV file to create")
    download_parser.set_defaults(run=_write_download)

    for name, handler in (
        ("compact", _compact_table),
        ("unused", _print_unreferenced_dirs),
    ):
        subparser = subparsers.add_parser(name, help=inspect.getdoc(handler))
        subparser.add_argument("table", help="the table's folder")
        subparser.set_defaults(run=handler)
    return parser


def _add_job_options(parser: ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder with the input tables")
    type_hints = get_type_hints(job)
    for name, default in _get_job_defaults(job).items():
        [value_type] = set(get_args(type_hints[name]) or [type_hints[name]]) - {
            NoneType
        }
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_PARSERS[value_type],
            nargs="+" if get_origin(type_hints[name]) is Sequence else None,
            default=default,
            help=_OPTION_HELP[name]
            + ("" if default is None else " (default: %(default)s)"),
        )
    parser.add_argument(
        "--served-from",
        metavar="OUT_DIR",
        help="report on the served table of that warehouse",
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show", type=int, default=20, metavar="N", help="print N result rows"
    )
    output_group.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.set_defaults(run=_run_job, job=job)


def _get_job_defaults(job: Job) -> dict[str, Any]:
    """Return the defaults of the job's optional parameters.

    ``run_date`` defaults to today here, because jobs never read the system clock themselves.
    """
    return {
        name: date.today() if name == "run_date" else parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
    }


def _run_job(arguments: Namespace) -> None:
    options = {
        name: getattr(arguments, name) for name in _get_job_defaults(arguments.job)
    }
    settings = (
        {SERVED_FROM_SETTING: arguments.served_from} if arguments.served_from else {}
    )
    result_df = arguments.job(
        build_session(settings=settings), arguments.data_dir, **options
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=60)


def _print_page(arguments: Namespace) -> None:
    [page] = (page for page in PAGES if page.name == arguments.report)
    print(
        fetch_document(
            page, Warehouse(build_session(), arguments.out_dir), arguments.country
        )
    )


def _write_download(arguments: Namespace) -> None:
    """Write the CSV file for a download request and print its suggested filename."""
    warehouse = Warehouse(build_session(), arguments.out_dir)
    filename, lines = fetch_download(warehouse, arguments.request_id)
    with open(arguments.file, "x", encoding="utf-8", newline="") as file:
        file.writelines(lines)
    print(filename)


def _compact_table(arguments: Namespace) -> None:
    """Compact the small files left in a table by repeated appends."""
    Table(build_session(), arguments.table).compact()


def _print_unreferenced_dirs(arguments: Namespace) -> None:
    """List the directories that a table no longer references."""
    for directory in Table(build_session(), arguments.table).unused_folders():
        print(directory)
