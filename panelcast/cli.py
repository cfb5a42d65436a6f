"""Run a query or job by name: ``python -m panelcast NAME --data DIR [--output DIR]``."""

import argparse
import inspect
import json
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from panelcast.functions.dates import DateRange
from panelcast.plans import (
    audit,
    baseline,
    bookings,
    boosted,
    demand,
    errors,
    features,
    forecasting,
    history,
    ingest,
    input_trials,
    labelled,
    linear,
    opening,
    outage,
    preparation,
    reconciliation,
    releasing,
    scoring,
    screening,
    staged,
    stores,
    upkeep,
)
from panelcast.session import create_session
from panelcast.sources.storage import write_table
from panelcast.sources.tables import InputError
from panelcast.streaming import jobs as streaming

# Listed in pipeline order.
_MODULES = (
    ingest,
    audit,
    stores,
    bookings,
    outage,
    preparation,
    reconciliation,
    demand,
    opening,
    history,
    features,
    upkeep,
    labelled,
    screening,
    baseline,
    errors,
    linear,
    staged,
    boosted,
    input_trials,
    forecasting,
    scoring,
    releasing,
    streaming,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries and jobs, keyed by name."""
    return {
        name: getattr(module, name) for module in _MODULES for name in module.__all__
    }


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the job named on the command line, or list the jobs in ``offered`` if none is given."""
    parser = _build_parser()
    offered = offered or get_jobs()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in offered.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    job = offered.get(args.job) or parser.error(f"there is no job named {args.job}")
    if not args.data:
        parser.error("--data is required")
    signature = inspect.signature(job)
    job_kwargs = dict(args.set)
    try:
        signature.bind(None, args.data, **job_kwargs)
    except TypeError as error:
        parser.error(f"{args.job} {error}")
    if "output_dir" in signature.parameters:
        job_kwargs.setdefault("output_dir", args.output)

    try:
        result = job(create_session(args.master), args.data, **job_kwargs)
    except (InputError, FileExistsError) as error:
        parser.exit(1, f"{error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(1, f"{error}\n")
    if args.output:
        result = write_table(result, f"{args.output}/result")
    result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Run a query or job by name."
    )
    parser.add_argument("job", nargs="?", help="leave out to list all jobs")
    parser.add_argument("--data", help="folder of the input tables")
    parser.add_argument(
        "--output", help="folder for the job's files and for the table 'result'"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a keyword argument of the job, as JSON or plain text; a date range is 2016-07-26..2016-10-26",
    )
    return parser


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, _parse_date_ranges(json.loads(value))
    except json.JSONDecodeError:
        return name, _parse_date_ranges(value)


def _parse_date_ranges(value: object) -> object:
    if isinstance(value, list):
        return [_parse_date_ranges(item) for item in value]
    if isinstance(value, dict):
        return {key: _parse_date_ranges(item) for key, item in value.items()}
    if isinstance(value, str) and re.fullmatch(r"[\d-]{10}\.\.[\d-]{10}", value):
        return DateRange(*map(date.fromisoformat, value.split("..")))
    return value
