"""Shared input readers and setup helpers for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.versions import get_current_bars
from barlake.sources.inputs import Inputs
from barlake.sources.providers import FeedProvider
from barlake.sources.ticker_lists import get_ticker_universe
from barlake.storage.lake import Lake

# Default run date for the queries.
RUN_DATE = 20240702


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return Inputs(spark, data_dir).read(table)


def read_raw_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_stocks")


def bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the given columns for the current version of each bar."""
    return get_current_bars(read_raw_stocks(spark, data_dir), *columns)


def lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ticker_lists")


def read_listed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_ticker_universe(lists(spark, data_dir))


def create_provider(spark: SparkSession, data_dir: str) -> FeedProvider:
    return FeedProvider.from_inputs(Inputs(spark, data_dir))


def create_lake_with_external_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake that reads the raw input in place as its raw table."""
    return Lake.scratch(spark, raw_history=Inputs(spark, data_dir).path("raw_stocks"))


def create_lake_with_copied_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with its own partitioned copy of the raw input, for jobs that modify it."""
    lake = Lake.scratch(spark)
    lake.raw.replace_partitions(read_raw_stocks(spark, data_dir))
    return lake
