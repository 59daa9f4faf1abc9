"""Command-line interface for listing jobs and running one on a directory or database of source tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from natalytics.catalog import discover_jobs
from natalytics.config import Site, StudyPeriod
from natalytics.operators.specification import Specification
from natalytics.session import build_session
from natalytics.sources.named import NamedTables
from natalytics.sources.warehouse import Warehouse
from natalytics.study import Job, Study

_MAX_DISPLAY_ROWS = 50


def _parse_period(text: str) -> StudyPeriod:
    try:
        return StudyPeriod.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _load_specification(path: str) -> Specification:
    try:
        return Specification.parse(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_table_rename(text: str) -> tuple[str, str]:
    table, catalog_name = text.split("=")
    return table, catalog_name


# Maps a job option's type annotation to the add_argument() kwargs used to parse it.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Counting": {"choices": ("boundary", "elapsed")},
    "Sequence[StudyPeriod]": {
        "type": _parse_period,
        "nargs": "+",
        "metavar": "START/END",
    },
    "Specification": {"type": _load_specification, "metavar": "JSON_FILE"},
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job.on).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="natalytics", description="Run a job of the hemorrhage study."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "source",
            help="the folder of the source tables or, with --catalog, their database",
        )
        subparser.add_argument(
            "--catalog",
            action="store_true",
            help="read tables and views of the session's catalog",
        )
        subparser.add_argument(
            "--table",
            type=_parse_table_rename,
            action="append",
            default=[],
            metavar="TABLE=CATALOG_NAME",
        )
        subparser.add_argument(
            "--input-version",
            help="a text that changes whenever the catalog's tables do",
        )
        subparser.add_argument(
            "--period",
            type=_parse_period,
            metavar="START/END",
            help="END is not included",
        )
        subparser.add_argument(
            "--site", type=Path, help="a JSON file with the site's codes"
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            kwargs = (
                {"required": True}
                if option.default is option.empty
                else {"default": option.default}
            )
            subparser.add_argument(
                flag, **kwargs, **_ARGPARSE_KWARGS_BY_TYPE.get(option.annotation, {})
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if (args.table or args.input_version) and not args.catalog:
        parser.error("--table and --input-version need --catalog")
    job, spark = jobs[args.job], build_session()
    if args.catalog:
        tables = NamedTables(
            spark, args.source, names=dict(args.table), version=args.input_version
        )
    else:
        tables = Warehouse(spark, args.source)
    site = (
        Site.from_json(args.site.read_text(encoding="utf-8")) if args.site else Site()
    )
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result = job.on(Study(spark, tables, args.period or StudyPeriod(), site), **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
