"""Command-line interface: `python -m depthline`, or `spark-submit depthline/__main__.py` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from depthline.jobs.backfill import backfill
from depthline.jobs.build import build_models
from depthline.jobs.compaction import compact_topic
from depthline.jobs.export import export_snapshots
from depthline.jobs.gate import gated_build
from depthline.jobs.merge import merge_changes
from depthline.plans import book, changes, feed, models, replay, topic
from depthline.session import build_session
from depthline.sources.store import Store, publish
from depthline.streaming import activity, dashboard, sequenced
from depthline.streaming import feed as feed_streams
from depthline.streaming import topic as topic_streams
from depthline.streaming.runner import Pace, follow

STREAMS = {
    "level-records": feed_streams.start_level_records,
    "feed-quotes": feed_streams.start_feed_quotes,
    "feed-health": feed_streams.start_feed_health,
    "upsert-source": topic_streams.start_upsert_source,
    "live-book": topic_streams.start_live_book,
    "best-quotes": topic_streams.start_best_quotes,
    "nbbo": topic_streams.start_nbbo,
    "dashboard": dashboard.start_dashboard,
    "level-history": topic_streams.start_level_history,
    "conflation": topic_streams.start_conflation,
    "update-rates": activity.start_update_rates,
    "sessions": activity.start_sessions,
    "refresh-changes": activity.start_refresh_changes,
    "quote-ticks": sequenced.start_quote_ticks,
    "late-rows": sequenced.start_late_rows,
}

JOBS = {
    "build": build_models,
    "gate": gated_build,
    "merge": merge_changes,
    "backfill": backfill,
    "compact": compact_topic,
    "export": export_snapshots,
}

QUERIES = {
    name: function
    for module in (feed, topic, book, changes, replay, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Map each command that runs data tests to a SQL predicate matching the result rows that report a failure.
_GATE_FAILURE_CONDITIONS = dict.fromkeys(
    (gated_build, topic.scheduled_build_gate), "NOT build_passed"
)
_FAILURE_CONDITIONS = {
    **_GATE_FAILURE_CONDITIONS,
    **dict.fromkeys((build_models, topic.model_build), "NOT passed"),
    **{query: "true" for name, query in QUERIES.items() if name.startswith("check_")},
}


def read_panels(
    spark: SparkSession, target: str, bps: int = 100, product_id: str | None = None
) -> DataFrame:
    """Print the latest quote tiles and ladders published by the dashboard job under a target folder."""
    return dashboard.read_page(spark, target, bps, product_id).panels


def list_folders(spark: SparkSession, target: str, table: str) -> list[str]:
    """List the folders containing the current version of a table, for external readers."""
    return Store(spark, target).folders(table)


def list_expired(spark: SparkSession, target: str) -> list[str]:
    """List expired output from earlier runs under a target folder that is safe to delete."""
    return Store(spark, target).expired()


def read_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Print a table that a job has published under a target folder."""
    return Store(spark, target).read(table)


def run_sql(spark: SparkSession, target: str, statement: str) -> DataFrame:
    """Run SQL over the tables that a job has published under a target folder."""
    return Store(spark, target).sql(statement)


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, function: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with the function's required parameters as positional arguments and the rest as options."""
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function)
    hints = get_type_hints(function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        arg_type = next(iter(get_args(hints[parameter.name])), hints[parameter.name])
        if arg_type is Pace:
            command.add_argument(
                "--refresh-seconds",
                type=int,
                help="keep running at this period; else catch up",
            )
            command.add_argument(
                "--files-per-batch",
                type=int,
                help="the most input files in one micro-batch",
            )
        elif parameter.default is parameter.empty:
            command.add_argument(parameter.name, type=arg_type)
        else:
            option = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    if hints["return"] is DataFrame:
        command.add_argument(
            "--show",
            type=int,
            default=20,
            help="result rows to print (default: %(default)s)",
        )
    if function in _GATE_FAILURE_CONDITIONS:
        command.set_defaults(strict=True)
    elif function in _FAILURE_CONDITIONS:
        command.add_argument(
            "--strict",
            action="store_true",
            help="exit with status 1 if a data test failed",
        )
    return command


def add_commands(
    parser: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> None:
    """Register each function as a subcommand, adding a `--target` publish option if it has no `target` parameter."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        command = _add_command(subparsers, name, function)
        if "target" not in inspect.signature(function).parameters:
            command.add_argument(
                "--target", dest="publish_in", help="a folder to publish the result in"
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="depthline", description="Level-2 order-book analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for group_name, summary, functions in (
        ("stream", "Start a continuous job.", STREAMS),
        ("job", "Run a batch job that writes tables.", JOBS),
        ("query", "Run a ready-made query over a data folder.", QUERIES),
    ):
        add_commands(subparsers.add_parser(group_name, help=summary), functions)
    _add_command(subparsers, "show", read_table)
    _add_command(subparsers, "sql", run_sql)
    _add_command(subparsers, "page", read_panels)
    _add_command(subparsers, "folders", list_folders)
    _add_command(subparsers, "expired", list_expired)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Execute a parsed command and return its exit status."""
    kwargs = dict(vars(args))
    is_strict = kwargs.pop("strict", False)
    function = kwargs.pop("function")
    num_rows = kwargs.pop("show", None)
    target = kwargs.pop("publish_in", None)
    if "refresh_seconds" in kwargs:
        kwargs["pace"] = Pace(
            kwargs.pop("refresh_seconds"), kwargs.pop("files_per_batch")
        )
    result = function(spark, **kwargs)
    if isinstance(result, StreamingQuery):
        follow(result)
    elif isinstance(result, list):
        sys.stdout.writelines(f"{line}\n" for line in result)
    else:
        (publish(result, target, function.__name__) if target else result).show(
            num_rows, truncate=False
        )
    return int(is_strict and not result.where(_FAILURE_CONDITIONS[function]).isEmpty())


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    parser = parser or build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("depthline").setLevel(logging.INFO)
    try:
        sys.exit(run(build_session(), args))
    except ValueError as error:
        parser.error(str(error))
