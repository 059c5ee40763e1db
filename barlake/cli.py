"""Command-line interface with one subcommand per job, for schedulers or ``spark-submit``."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from barlake.functions.dates import date_keys_between
from barlake.functions.exchange import Exchange
from barlake.plans import extract, maintenance
from barlake.plans.analyst_sql import run_sql
from barlake.plans.daily import run_day
from barlake.plans.exchange_history import load_history
from barlake.plans.feed_repair import repair_from_feed
from barlake.plans.incremental import run_increment
from barlake.plans.rollback import roll_back_runs
from barlake.plans.transform import run_committed_transform, run_transform
from barlake.queries import (
    ingest,
    market,
    performance,
    quality,
    refinement,
    streams,
    tables,
)
from barlake.sources.inputs import Inputs
from barlake.sources.providers import FeedProvider, PacedProvider
from barlake.sources.ticker_lists import read_list_files, get_ticker_universe
from barlake.storage.lake import Lake
from barlake.streaming import monitors, quotes, trigger, volumes

Arguments = argparse.Namespace

TRANSFORMS = {
    "full": run_transform,
    "committed": run_committed_transform,
    "incremental": run_increment,
}

PARAMETER_TYPES = {
    "string": str,
    "int": int,
    "double": float,
    "boolean": {"true": True, "false": False}.__getitem__,
    "date": date.fromisoformat,
}
# Type inference for untyped values. Values with leading zeros, like ticker 0012, stay strings.
_LITERAL_PATTERNS = {
    "int": r"0|-?[1-9]\d*",
    "double": r"-?(0|[1-9]\d*)\.\d+",
    "boolean": "true|false",
}

# Maps each streaming job to its builder function and input table.
STREAMS = {
    "feed-landing": (quotes.feed_landing, "provider_bars"),
    "latest-quotes": (quotes.latest_quotes, "provider_bars"),
    "live-atr": (quotes.live_atr, "provider_bars"),
    "sector-volume": (volumes.sector_volume, "raw_stocks"),
    "lake-activity": (monitors.lake_activity, "storage_events"),
    "late-file-alerts": (monitors.late_file_alerts, "storage_events"),
    "write-sessions": (monitors.write_sessions, "storage_events"),
}

QUERIES = {
    name: function
    for module in (ingest, refinement, tables, quality, market, performance, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"barlake {arguments.command}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )
    arguments.run(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlake", description="A lake of daily stock bars."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("extract", _extract, _lake_options, _fetch_options, _run_date_option)
    day = add_command("day", _day, _lake_options, _fetch_options, _run_date_option)
    day.add_argument(
        "--transform-limit", type=seconds, help="seconds until the transform stops"
    )
    for name, handler in (("resume", _resume), ("backfill", _backfill)):
        range_parser = add_command(name, handler, _lake_options, _fetch_options)
        range_parser.add_argument("first", type=int, help="first run date, yyyyMMdd")
        range_parser.add_argument("last", type=int, help="last run date, yyyyMMdd")
    add_command(
        "transform",
        _transform,
        _lake_options,
        _run_date_option,
        _mode_option,
        _limit_option,
    )
    repair = add_command(
        "repair", _repair, _lake_options, _run_date_option, _mode_option
    )
    repair.add_argument("--inputs", required=True, help="folder of input tables")
    _exchange_options(repair)
    history = add_command("history", _history)
    history.add_argument("table", help="folder of the table to write")
    history.add_argument(
        "zones", nargs="+", metavar="SUFFIX=ZONE", help="as .SA=America/Sao_Paulo"
    )
    history.add_argument("--inputs", required=True, help="folder with provider_bars")

    watch = add_command(
        "watch", _watch, _lake_options, _mode_option, _interval_option, _limit_option
    )
    watch.add_argument(
        "--inputs", help="folder with storage_events; default: the commit log"
    )
    watch.add_argument(
        "--wait", type=float, default=0, help="seconds to wait for another writer"
    )
    stream = add_command(
        "stream", _stream, _lake_options, _interval_option, _exchange_options
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--inputs", required=True, help="folder of input tables")

    sql = add_command("sql", _sql, _lake_options, _limit_option)
    sql.add_argument("statement")
    sql.add_argument(
        "--param",
        type=parameter,
        action="append",
        default=[],
        metavar="NAME[:TYPE]=VALUE",
        help=f"TYPE is one of {', '.join(PARAMETER_TYPES)}; default: what the value looks like",
    )
    sql.add_argument(
        "--client-names", action="store_true", help="call columns Close, ATR, ..."
    )
    sql.add_argument(
        "--read-only", action="store_true", help="refuse a statement that can write"
    )
    add_command("import", _import, _lake_options).add_argument(
        "history", help="Parquet raw rows"
    )
    compact = add_command("compact", _compact, _lake_options)
    compact.add_argument(
        "--target-bytes", type=int, default=maintenance.TARGET_FILE_BYTES
    )
    rollback = add_command("rollback", _rollback, _lake_options, _run_date_option)
    rollback.add_argument(
        "runs", type=int, nargs="+", help="run dates to withdraw, yyyyMMdd"
    )
    vacuum = add_command("vacuum", _vacuum, _lake_options)
    vacuum.add_argument("target", help="root of the new lake")
    vacuum.add_argument("--target-database", required=True)

    query = add_command("query", _query)
    query.add_argument("name", choices=sorted(QUERIES), metavar="name")
    query.add_argument("--inputs", required=True, help="folder of input tables")
    query.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    return parser


def parameter(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE`` or ``NAME:TYPE=VALUE`` into a name and a typed value."""
    name, value = text.split("=", 1)
    name, _, declared_type = name.partition(":")
    inferred_types = (
        type_name
        for type_name, pattern in _LITERAL_PATTERNS.items()
        if re.fullmatch(pattern, value)
    )
    try:
        return name, PARAMETER_TYPES[declared_type or next(inferred_types, "string")](
            value
        )
    except KeyError as exc:
        raise ValueError(f"{exc} is not known") from None


def seconds(text: str) -> float | None:
    """Parse a duration in seconds, returning None for ``off``."""
    return None if text == "off" else float(text)


def _lake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument("--database", default=Lake.database, help="catalog database")
    parser.add_argument(
        "--folder-per-bar", action="store_true", help="partition by ticker too"
    )
    parser.add_argument(
        "--ticker-filters", action="store_true", help="write Bloom filters"
    )
    parser.add_argument(
        "--reader-seconds",
        type=seconds,
        default=Lake.reader_seconds,
        help="how long replaced files stay for running queries; off if nobody reads during writes",
    )


def _exchange_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--suffix", default=Exchange.suffix, help="ends the exchange's symbols"
    )
    parser.add_argument(
        "--zone", help="the exchange's time zone by name; default: UTC-03:00"
    )


def _fetch_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--inputs", help="folder with the provider's tables and ticker_lists"
    )
    source.add_argument(
        "--lookup", metavar="MODULE:FUNCTION", help="client of a live provider"
    )
    parser.add_argument("--lists", help="path or pattern of JSON ticker lists")
    parser.add_argument("--tasks", type=int, default=PacedProvider.tasks)
    parser.add_argument("--threads", type=int, default=PacedProvider.threads)
    parser.add_argument(
        "--isolate", action="store_true", help="call in processes; kill stuck ones"
    )
    for option, default, outcome in (
        ("--deadline", PacedProvider.deadline_seconds, "a call counts as failed"),
        ("--time-limit", extract.TIME_LIMIT_SECONDS, "a run is stopped"),
    ):
        parser.add_argument(
            option, type=seconds, default=default, help=f"seconds until {outcome}"
        )
    _exchange_options(parser)
    parser.add_argument(
        "--announce", action="store_true", help="add the commits to the commit log"
    )


def _run_date_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--run-date", type=int, help="yyyyMMdd; default: today in UTC")


def _limit_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--time-limit", type=seconds, help="seconds until a run is stopped"
    )


def _mode_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--mode", choices=TRANSFORMS, default="full")


def _interval_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="such as '1 minute'; default: stop once caught up"
    )


def _extract(spark: SparkSession, arguments: Arguments) -> None:
    """Fetch each listed ticker's newest bar into one committed raw partition."""
    report = _bind_fetch_job(extract.run_extract, spark, arguments)(arguments.run_date)
    _announce(spark, arguments, report)


def _day(spark: SparkSession, arguments: Arguments) -> None:
    """Run the extract and then the transform."""
    publish_commits = partial(_announce, spark, arguments)
    daily_job = _bind_fetch_job(run_day, spark, arguments)
    daily_job(
        arguments.run_date,
        on_commit=publish_commits,
        transform_limit=arguments.transform_limit,
    )


def _resume(spark: SparkSession, arguments: Arguments) -> None:
    """Redo the runs of a range of dates that have no completion marker."""
    run_dates = date_keys_between(arguments.first, arguments.last)
    _announce(
        spark, arguments, _bind_fetch_job(extract.resume, spark, arguments)(run_dates)
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Make up for the runs of a range of dates that have no raw partition."""
    report = _bind_fetch_job(extract.backfill, spark, arguments)(
        arguments.first, arguments.last
    )
    _announce(spark, arguments, report)


def _transform(spark: SparkSession, arguments: Arguments) -> None:
    """Refine the raw table and publish the result."""
    with _build_lake(spark, arguments).limited(arguments.time_limit) as lake:
        TRANSFORMS[arguments.mode](lake, run_date=arguments.run_date)


def _repair(spark: SparkSession, arguments: Arguments) -> None:
    """Store the missed and repaired bars of the provider's history, then run the transform."""
    inputs = Inputs(spark, arguments.inputs)
    lake = _build_lake(spark, arguments)
    provider = FeedProvider.from_inputs(inputs, exchange=_build_exchange(arguments))
    refresh = TRANSFORMS[arguments.mode]
    repair_from_feed(
        lake, provider, inputs.read("ticker_lists"), arguments.run_date, refresh
    )


def _history(spark: SparkSession, arguments: Arguments) -> None:
    """Load the final bars of several exchanges, each dated in its own time zone."""
    zones = dict(pair.rsplit("=", 1) for pair in arguments.zones)
    load_history(
        Inputs(spark, arguments.inputs).read("provider_bars"), arguments.table, zones
    )


def _watch(spark: SparkSession, arguments: Arguments) -> None:
    """Run the transform whenever a raw batch is committed."""
    lake = _build_lake(spark, arguments)
    inputs = (
        Inputs(spark, arguments.inputs)
        if arguments.inputs
        else trigger.get_commit_log(lake)
    )
    events = inputs.stream("storage_events", max_batch_bytes=None)
    refresh = TRANSFORMS[arguments.mode]
    job = trigger.refresh_trigger(
        lake, events, refresh, arguments.wait, arguments.time_limit
    )
    job.start(arguments.interval).awaitTermination()


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a live table or a monitor up to date."""
    inputs = Inputs(spark, arguments.inputs)
    build_job, table = STREAMS[arguments.job]
    if build_job is quotes.feed_landing:
        build_job = partial(
            build_job, tickers=get_ticker_universe(inputs.read("ticker_lists"))
        )
    if table == "provider_bars":
        build_job = partial(build_job, exchange=_build_exchange(arguments))
    job = build_job(_build_lake(spark, arguments), inputs.stream(table))
    job.start(arguments.interval).awaitTermination()


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Answer a statement over raw_stocks and refined_stocks, and store the result."""
    options = dict(arguments.param), arguments.client_names, arguments.read_only
    lake = _build_lake(spark, arguments)
    if result := run_sql(
        lake, arguments.statement, *options, time_limit=arguments.time_limit
    ):
        result.read().show(truncate=False)


def _import(spark: SparkSession, arguments: Arguments) -> None:
    """Load existing raw history into the lake and commit its runs."""
    history = spark.read.parquet(arguments.history)
    maintenance.import_history(_build_lake(spark, arguments), history, commit=True)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite the refined table with few files per trade date."""
    maintenance.compact_refined(_build_lake(spark, arguments), arguments.target_bytes)


def _rollback(spark: SparkSession, arguments: Arguments) -> None:
    """Withdraw bad runs from the raw table and repair the refined one."""
    roll_back_runs(_build_lake(spark, arguments), arguments.runs, arguments.run_date)


def _vacuum(spark: SparkSession, arguments: Arguments) -> None:
    """Copy the raw table to a new lake without the re-fetches that changed nothing."""
    target = Lake(spark, arguments.target, arguments.target_database)
    maintenance.vacuum_raw(_build_lake(spark, arguments), target)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = QUERIES[arguments.name](spark, arguments.inputs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _build_lake(spark: SparkSession, arguments: Arguments) -> Lake:
    partition_cols = (
        ("datatrade", "ticker") if arguments.folder_per_bar else Lake.refined_partitions
    )
    settings = {
        name: getattr(arguments, name) for name in ("reader_seconds", "ticker_filters")
    }
    return Lake(spark, arguments.lake, arguments.database, partition_cols, **settings)


def _build_exchange(arguments: Arguments) -> Exchange:
    return Exchange(arguments.suffix, zone=arguments.zone)


def _bind_fetch_job(
    job: Callable, spark: SparkSession, arguments: Arguments
) -> Callable:
    """Bind the lake, provider, ticker lists and time limit to a fetch job."""
    exchange = _build_exchange(arguments)
    if arguments.lookup:
        if not arguments.lists:
            raise SystemExit("--lookup needs --lists")
        provider = PacedProvider(
            resolve_name(arguments.lookup),
            arguments.tasks,
            arguments.threads,
            exchange=exchange,
            deadline_seconds=arguments.deadline,
            isolated=arguments.isolate,
        )
    else:
        provider = FeedProvider.from_inputs(
            Inputs(spark, arguments.inputs), exchange=exchange
        )
    if arguments.lists:
        ticker_lists = read_list_files(spark, arguments.lists)
    else:
        ticker_lists = Inputs(spark, arguments.inputs).read("ticker_lists")
    return partial(
        job,
        _build_lake(spark, arguments),
        provider,
        ticker_lists,
        time_limit=arguments.time_limit,
    )


def _announce(
    spark: SparkSession, arguments: Arguments, report: extract.ExtractReport
) -> None:
    if arguments.announce and report.row_counts:
        trigger.publish_commit_events(
            _build_lake(spark, arguments), list(report.row_counts)
        )
