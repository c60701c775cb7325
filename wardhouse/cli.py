"""Command-line interface for listing jobs and running them against a warehouse."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from wardhouse.functions.times import DayRange
from wardhouse.jobs import JOBS, Job
from wardhouse.plans.settings import DEFAULT_SETTINGS, Settings
from wardhouse.session import build_session
from wardhouse.streaming.arrivals import Arrivals

log = logging.getLogger(__name__)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardhouse", description="Build and maintain a hospital data warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")

    run = subparsers.add_parser("run", help="run jobs, one after the other")
    run.add_argument("jobs", nargs="+", choices=JOBS, metavar="JOB")
    run.add_argument("--source", required=True, help="folder of the source extracts")
    run.add_argument(
        "--warehouse", required=True, help="folder in which the tables are kept"
    )
    run.add_argument(
        "--run-time",
        required=True,
        type=datetime.fromisoformat,
        help="local time, without a zone",
    )
    run.add_argument(
        "--only-new",
        action="store_true",
        help="derive only what came since the job last finished",
    )
    run.add_argument(
        "--since",
        type=date.fromisoformat,
        help="as --only-new, plus the records active from this day on",
    )
    run.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="leave polls and events from this time on for later",
    )
    run.add_argument(
        "--first-report-day",
        type=date.fromisoformat,
        default=DEFAULT_SETTINGS.first_report_day,
        help="start of daily reports",
    )
    run.add_argument(
        "--output",
        help="also write what each job returns to a new Parquet folder in this one",
    )

    job_args = run.add_argument_group("options for the jobs that take them")
    job_args.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="days to cover",
    )
    job_args.add_argument(
        "--months",
        nargs="+",
        type=date.fromisoformat,
        metavar="DAY",
        help="a day of each pay month",
    )
    job_args.add_argument(
        "--close-dates",
        nargs="+",
        type=date.fromisoformat,
        metavar="DAY",
        help="closes to book",
    )
    job_args.add_argument(
        "--readmission-days", type=int, help="the longest gap that makes a readmission"
    )
    job_args.add_argument(
        "--slice-days", type=int, help="reload this many days at a time"
    )
    job_args.add_argument(
        "--horizon-days", type=int, help="how far back a feed is revised"
    )
    job_args.add_argument(
        "--all-roles",
        action="store_true",
        default=None,
        help="one verified role covers its order",
    )
    job_args.add_argument("--replica-dir", help="folder of the replica's extracts")
    job_args.add_argument("--workbook-dir", help="folder of uploaded .xlsx files")
    job_args.add_argument(
        "--landing-dir", help="folder in which a stream's files arrive"
    )
    job_args.add_argument(
        "--every", help="keep a stream running, looking for files at this interval"
    )
    return parser


def _job_options(args: argparse.Namespace) -> dict[str, Any]:
    """Return the job-specific options that were set, keyed by job parameter name."""
    passthrough = "months close_dates readmission_days slice_days horizon_days all_roles replica_dir workbook_dir"
    options = {name: getattr(args, name) for name in passthrough.split()}
    options["days"] = DayRange(*args.days) if args.days else None
    options["arrivals"] = (
        Arrivals(args.landing_dir, args.every)
        if args.landing_dir or args.every
        else None
    )
    return {name: value for name, value in options.items() if value is not None}


def _bind_job_options(
    names: Sequence[str], options: dict[str, Any]
) -> list[tuple[Job, dict[str, Any]]]:
    """Pair each job with its options. Raise ValueError for a missing required option or one that no job accepts."""
    job_calls, unused_options = [], set(options)
    for name in names:
        signature = inspect.signature(JOBS[name])
        job_kwargs = {
            option: value
            for option, value in options.items()
            if option in signature.parameters
        }
        try:
            signature.bind("spark", "source_dir", **job_kwargs)
        except TypeError as error:
            raise ValueError(f"{name}: {error}") from error
        job_calls.append((JOBS[name], job_kwargs))
        unused_options -= set(job_kwargs)
    if unused_options:
        raise ValueError(f"none of the jobs takes {', '.join(sorted(unused_options))}")
    return job_calls


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. All arguments are validated before the first job starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        job_calls = _bind_job_options(args.jobs, _job_options(args))
        settings = Settings(
            args.warehouse,
            args.run_time,
            args.since,
            args.first_report_day,
            args.only_new,
            args.until,
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardhouse").setLevel(logging.INFO)
    spark = build_session()
    for job, options in job_calls:
        log.info("running %s", job.__name__)
        result_df = job(spark, args.source, settings, **options)
        if args.output:
            result_df.write.parquet(f"{args.output}/{job.__name__}")
