"""Command-line interface with one subcommand per job and options generated from its signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from chargegap import schemas
from chargegap.plans import (
    archive,
    demand_refresh,
    feed_ingest,
    intake,
    publishing,
    releases,
    reports,
    station_register,
    training,
)
from chargegap.plans.full_refresh import full_refresh
from chargegap.queries.catalog import get_queries
from chargegap.session import build_session
from chargegap.sources import filesystem, scratch, tables
from chargegap.streaming import feed, stations
from chargegap.streaming.job import StreamJob

JOBS = {
    "full-refresh": full_refresh,
    "ingest-feed": feed_ingest.ingest_pages,
    "record-freshness": feed_ingest.record_freshness,
    "station-kpis": reports.station_kpis,
    "county-extremes": reports.county_extremes,
    "opportunity-lists": reports.opportunity_lists,
    "county-siting": reports.county_siting,
    "busy-watchlist": reports.busy_watchlist,
    "sql": reports.query_stations,
    "scan-station-files": intake.scan_station_files,
    "check-station-files": intake.check_station_files,
    "load-demand-files": intake.load_demand_files,
    "quarantine-stations": intake.quarantine_stations,
    "export-stations": intake.export_stations,
    "archive-snapshots": archive.archive_snapshots,
    "backfill-regions": archive.backfill_region_summaries,
    "sketch-stations": archive.store_station_sketches,
    "release-snapshot": releases.release_snapshot,
    "release-verdicts": releases.read_verdicts,
    "merge-snapshots": station_register.merge_snapshots,
    "superseded-versions": station_register.superseded_versions,
    "refresh-demand": demand_refresh.refresh_demand,
    "train-county-locator": training.train_county_locator,
    "train-dcfc-propensity": training.train_dcfc_propensity,
    "train-facility-classifier": training.train_facility_classifier,
    "score-stations": training.score_stations,
}

STREAMS = {
    "stream-feed-ingest": feed.FeedIngest,
    "stream-snapshot-readiness": feed.SnapshotReadiness,
    "stream-fetch-quality": feed.FetchQuality,
    "stream-current-stations": stations.CurrentStations,
    "stream-region-summary": stations.RegionSummary,
    "stream-siting-scores": stations.SitingScores,
    "stream-busy-watchlist": stations.BusyWatchlist,
    "stream-port-losses": stations.PortLosses,
}

# DataFrame parameters are passed as paths on the command line and read with these schemas.
_LOOKUP_SCHEMAS = {
    "crosswalk": schemas.ZIP_CROSSWALK,
    "counties": schemas.COUNTIES,
    "ev_counts": schemas.EV_COUNTS,
}

_Result = DataFrame | dict[str, publishing.WriteResult]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its result."""
    options = build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in get_queries().items():
            print(f"{name:32}{_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chargegap").setLevel(logging.INFO)
    spark = build_session(f"chargegap {options.command}", dict(options.conf))
    if options.save and filesystem.exists(spark, options.save):
        raise SystemExit(f"chargegap: {options.save} exists already")
    try:
        _output_result(_run_command(spark, options), options)
    except schemas.MissingColumnsError as error:
        raise SystemExit(f"chargegap: {error}") from error
    finally:
        scratch.release(spark)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "chargegap", description="Compare EV chargers with demand."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, KEY=VALUE",
    )
    common.add_argument(
        "--save", help="a new location for the rows: .csv, .json or Parquet"
    )
    common.add_argument(
        "--show", type=int, default=25, help="rows to print (default: 25)"
    )

    subparsers.add_parser("queries", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for group, targets in (
        (query_subparsers, get_queries()),
        (subparsers, JOBS | STREAMS),
    ):
        for name, target in targets.items():
            command_parser = group.add_parser(
                name,
                parents=[common],
                help=_summary(target),
                description=_get_description(target),
            )
            command_parser.set_defaults(target=target)
            _add_options(command_parser, target)
            if name in STREAMS:
                _add_options(command_parser, StreamJob.run)
    return parser


def _run_command(spark: SparkSession, options: argparse.Namespace) -> _Result:
    result = options.target(spark, **_build_arguments(spark, options.target, options))
    if isinstance(result, StreamJob):
        return result.run(**_build_arguments(spark, StreamJob.run, options))
    return result


def _output_result(result: _Result, options: argparse.Namespace) -> None:
    if not isinstance(result, DataFrame):
        result = publishing.summarize_outputs(SparkSession.active(), result)
    if options.save:
        result = publishing.write(result, options.save).table
    result.show(options.show, truncate=40)


def _get_cli_parameters(target: Callable) -> Iterator[inspect.Parameter]:
    for parameter in inspect.signature(target, eval_str=True).parameters.values():
        if parameter.name not in ("self", "spark"):
            yield parameter


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option for each parameter of ``target``, expanding dataclasses into their fields."""
    for parameter in _get_cli_parameters(target):
        flag = "--" + parameter.name.replace("_", "-")
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, required=True)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(param_type) is Sequence:
            (item_type,) = typing.get_args(param_type)
            parser.add_argument(
                flag, type=item_type, nargs="+", default=parameter.default
            )
        else:
            parser.add_argument(
                flag,
                type=param_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_arguments(
    spark: SparkSession, target: Callable, options: argparse.Namespace
) -> dict:
    """Build the keyword arguments for ``target`` from the parsed options."""
    arguments = {}
    for parameter in _get_cli_parameters(target):
        name = parameter.name
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            arguments[name] = param_type(**_build_arguments(spark, param_type, options))
        elif param_type is DataFrame:
            path = getattr(options, name)
            schema = _LOOKUP_SCHEMAS[name]
            arguments[name] = tables.read_table(spark, path, schema, loose_header=True)
        else:
            arguments[name] = getattr(options, name)
    return arguments


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _get_description(target: Callable) -> str:
    return inspect.getdoc(target).replace("``", "")


def _summary(target: Callable) -> str:
    return _get_description(target).splitlines()[0]
