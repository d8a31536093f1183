"""Command-line interface for the full analysis, built-in queries, and incremental and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from shopperlens.errors import DataCheckError, SourceError
from shopperlens.jobs.full_analysis import run_analysis
from shopperlens.jobs.metrics_store import MetricsStore
from shopperlens.jobs.publish import publish
from shopperlens.plans.catalogue import all_queries
from shopperlens.plans.common import FIRST_DATE_SETTING, LAST_DAY_SETTING, Calendar
from shopperlens.session import build_session
from shopperlens.sources.schemas import TABLE_SCHEMAS
from shopperlens.sources.tables import Tables
from shopperlens.streaming.baskets import BasketAggregator
from shopperlens.streaming.campaigns import ResponseTracker
from shopperlens.streaming.job import StreamingJob
from shopperlens.streaming.lapse_alerts import LapseAlerts
from shopperlens.streaming.redemption_trips import RedemptionMatcher
from shopperlens.streaming.replay import read_parquet_stream
from shopperlens.streaming.segments import SegmentRefresh
from shopperlens.streaming.weekly_revenue import WeeklyRevenue

STREAMING_JOBS: dict[str, Callable[[Tables, str], StreamingJob]] = {
    "segments": lambda tables, job_dir: SegmentRefresh(
        tables.spark, job_dir, Calendar.of(tables.spark).reference_day
    ),
    "weekly-revenue": lambda tables, job_dir: WeeklyRevenue(tables.spark, job_dir),
    "baskets": lambda tables, job_dir: BasketAggregator(tables.spark, job_dir),
    "campaign-response": lambda tables, job_dir: ResponseTracker(
        tables.spark, job_dir, tables.targets, tables.campaigns
    ),
    "redemption-trips": lambda tables, job_dir: RedemptionMatcher(
        tables.spark, job_dir
    ),
    "lapse-alerts": lambda tables, job_dir: LapseAlerts(tables.spark, job_dir),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On a source error or failed data check, print the message and exit with status 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shopperlens").setLevel(logging.INFO)
    try:
        options.command(options)
    except (SourceError, DataCheckError) as error:
        parser.exit(1, f"error: {error}\n")


def list_queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def analyse(options: argparse.Namespace) -> None:
    """Write the household export and every standard report."""
    run_analysis(
        build_session(),
        options.input_dir,
        options.output_dir,
        options.reference_day,
        null_tokens=options.null_token,
        file_names=dict(options.file_name),
        strict=options.strict,
        single_file=options.single_file,
    )


def run(options: argparse.Namespace) -> None:
    """Run one ready-made query."""
    query = all_queries()[options.query]
    needs_output_dir = "output_dir" in inspect.signature(query).parameters
    result = query(
        _create_session(options),
        options.input_dir,
        *([options.output_dir] if needs_output_dir else []),
    )
    if options.output_dir:
        publish(result, options.output_dir, options.query)
    else:
        result.show()


def merge(options: argparse.Namespace) -> None:
    """Merge one delivery of lines into the stored household metrics, and publish them."""
    spark = _create_session(options)
    store = MetricsStore(spark, options.store_dir)
    store.merge(
        options.delivery, Tables(spark, options.input_dir).purchases("load_day")
    )
    publish(
        store.metrics(Calendar.of(spark).reference_day),
        options.store_dir,
        "household_metrics",
    )


def stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    spark = _create_session(options)
    job = STREAMING_JOBS[options.job](Tables(spark, options.input_dir), options.job_dir)
    streams = (
        read_parquet_stream(
            spark,
            f"{options.input_dir}/{name}.parquet",
            TABLE_SCHEMAS[name],
            options.batch_bytes,
        )
        for name in job.inputs
    )
    job.start(*streams, every=options.every).awaitTermination()


def _create_session(options: argparse.Namespace) -> SparkSession:
    calendar_settings = {
        LAST_DAY_SETTING: options.last_day,
        FIRST_DATE_SETTING: options.first_date,
    }
    return build_session(
        settings={
            key: str(value)
            for key, value in calendar_settings.items()
            if value is not None
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopperlens", description="Loyalty-card analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    calendar_parser = argparse.ArgumentParser(add_help=False)
    calendar_parser.add_argument(
        "--last-day", type=int, help="last day that is reported on (default: 711)"
    )
    calendar_parser.add_argument(
        "--first-date",
        type=date.fromisoformat,
        help="date of day 1 (default: 2021-01-01)",
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=list(parents)
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_command("list", list_queries)

    add_arg = add_command("analyse", analyse)
    add_arg(
        "input_dir",
        help="folder with the five sources, as <table>.csv or <table>.parquet",
    )
    add_arg("output_dir")
    add_arg(
        "--reference-day",
        type=int,
        help="day that recency counts from (default: the day after the last line)",
    )
    add_arg(
        "--null-token",
        action="append",
        default=[],
        help="CSV text that means null; repeatable",
    )
    add_arg(
        "--file-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="read TABLE from NAME.*",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="fail if spend does not divide into five bins",
    )
    add_arg(
        "--single-file",
        action="store_true",
        help="export one sorted CSV file (small data only)",
    )

    add_arg = add_command("run", run, calendar_parser)
    add_arg("query", choices=all_queries(), metavar="query")
    add_arg("input_dir")
    add_arg(
        "output_dir",
        nargs="?",
        help="write the result here as Parquet instead of showing its start",
    )

    add_arg = add_command("merge", merge, calendar_parser)
    add_arg("input_dir", help="folder whose basket_lines are the delivery")
    add_arg("store_dir")
    add_arg(
        "--delivery",
        type=int,
        required=True,
        help="ascending number; one that was merged before has no effect",
    )

    add_arg = add_command("stream", stream, calendar_parser)
    add_arg("job", choices=STREAMING_JOBS)
    add_arg("input_dir", help="folder in which files land under <table>.parquet/")
    add_arg("job_dir")
    add_arg(
        "--every",
        help='keep running at this interval, such as "1 hour" (default: take what is there and stop)',
    )
    add_arg(
        "--batch-bytes",
        type=int,
        help="input per micro-batch (default: all that has landed)",
    )
    return parser
