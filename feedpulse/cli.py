"""Command-line interface with one subcommand per job and job parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from feedpulse.periods import Clock
from feedpulse.plans import (
    alerts,
    audience,
    backtests,
    cube,
    delivery,
    experiments,
    forecasts,
    impact,
    ingest,
    live,
    posts,
    reports,
    studies,
)
from feedpulse.session import build_session

_JOB_MODULES = (
    ingest,
    audience,
    posts,
    cube,
    reports,
    delivery,
    experiments,
    studies,
    alerts,
    impact,
    forecasts,
    backtests,
    live,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the job named in the arguments, then save or show its result."""
    options = vars(build_parser(datetime.now(timezone.utc), jobs).parse_args(argv))
    job_name = options.pop("job")
    save_to = options.pop("save_to")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedpulse").setLevel(logging.INFO)
    result_df = jobs[job_name](build_session(f"feedpulse {job_name}"), **options)
    if save_to:
        result_df.write.parquet(save_to)
    elif show_rows:
        result_df.show(show_rows, truncate=60)


def build_parser(now: datetime, jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser. Only the CLI defaults the run date and poll time to ``now``."""
    time_defaults = {
        "run_date": now.date(),
        "poll_time": now,
        "check_time": now,
        "run_times": (now,),
    }
    time_defaults["clock"] = Clock()
    parser = argparse.ArgumentParser(
        prog="feedpulse", description="Product analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        type_hints = get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                default = time_defaults.get(parameter.name, parameter.default)
                _add_option(
                    subparser, parameter.name, type_hints[parameter.name], default
                )
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    if isinstance(kind, UnionType):
        (kind,) = set(get_args(kind)) - {NoneType}
    is_sequence = get_origin(kind) is Sequence
    # Always require output_dir so that job output never lands silently in a temporary directory.
    required = default is inspect.Parameter.empty or name == "output_dir"
    display_default = (
        " ".join(map(str, default)) if is_sequence and default else default
    )
    subparser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_get_type_parser(get_args(kind)[0] if is_sequence else kind),
        nargs="+" if is_sequence else None,
        required=required,
        default=default,
        help=(
            None
            if required or default is None
            else f"default: {display_default}".replace("%", "%%")
        ),
    )


def _get_type_parser(kind: Any) -> Callable[[str], Any]:
    if get_origin(kind) is Mapping:
        return json.loads
    if kind in (date, datetime):
        return kind.fromisoformat
    return getattr(kind, "parse", kind)
