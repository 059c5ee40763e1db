"""Streaming queries, each run until all available input has been processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barlake.plans.transform import run_transform
from barlake.queries.common import (
    RUN_DATE,
    create_lake_with_external_history,
    read_listed_tickers,
)
from barlake.sources.inputs import Inputs
from barlake.storage.lake import Lake
from barlake.streaming import monitors, quotes, volumes
from barlake.streaming.trigger import refresh_trigger


def refresh_on_commit(
    spark: SparkSession, data_dir: str, run_date: int = RUN_DATE
) -> DataFrame:
    """Run the transform when commit events arrive and return the refined table."""
    deliveries = Inputs(spark, data_dir).stream("storage_events", max_batch_bytes=None)
    refresh = partial(run_transform, run_date=run_date)
    return refresh_trigger(
        create_lake_with_external_history(spark, data_dir), deliveries, refresh
    ).catch_up()


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the provider feed exactly once, for listed tickers only."""
    feed = Inputs(spark, data_dir).stream("provider_bars")
    tickers = read_listed_tickers(spark, data_dir)
    return quotes.feed_landing(Lake.scratch(spark), feed, tickers).catch_up()


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest bar for each symbol."""
    feed = Inputs(spark, data_dir).stream("provider_bars")
    return quotes.latest_quotes(Lake.scratch(spark), feed).catch_up()


def stream_live_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest true range and average true range for each symbol."""
    feed = Inputs(spark, data_dir).stream("provider_bars")
    return quotes.live_atr(Lake.scratch(spark), feed).catch_up()


def stream_sector_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sector volume from incoming raw rows and their corrections."""
    raw = Inputs(spark, data_dir).stream("raw_stocks")
    return volumes.sector_volume(Lake.scratch(spark), raw).catch_up()


def stream_lake_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count writes, deletes and commits per lake zone and hour."""
    deliveries = Inputs(spark, data_dir).stream("storage_events")
    return monitors.lake_activity(Lake.scratch(spark), deliveries).catch_up()


def stream_late_file_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect raw data files written after their run's success marker."""
    deliveries = Inputs(spark, data_dir).stream("storage_events")
    return monitors.late_file_alerts(Lake.scratch(spark), deliveries).catch_up()


def stream_write_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the writes to each table to identify job runs and reruns."""
    deliveries = Inputs(spark, data_dir).stream("storage_events")
    return monitors.write_sessions(Lake.scratch(spark), deliveries).catch_up()
