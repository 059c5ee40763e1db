"""Queries that ingest bars from the provider into the raw table."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlake.functions.exchange import EXCHANGE
from barlake.operators.coverage import compute_retry_statistics
from barlake.plans import extract
from barlake.plans.exchange_history import load_history
from barlake.plans.feed_repair import repair_from_feed
from barlake.plans.maintenance import import_history
from barlake.queries.common import (
    RUN_DATE,
    create_lake_with_copied_history,
    read_listed_tickers,
    lists,
    create_provider,
    read_raw_stocks,
    read_input,
)
from barlake.schemas import RAW_STOCKS
from barlake.sources import feed, ticker_lists
from barlake.sources.providers import (
    SUCCESS_OUTCOMES,
    FETCHED,
    summarize_failed_attempts,
)
from barlake.storage.lake import Lake

log = logging.getLogger(__name__)

# Time zone of each exchange in the historical load, keyed by symbol suffix.
EXCHANGE_ZONES = {".SA": "America/Sao_Paulo", ".XQ": "America/Santiago"}


def daily_ingest(
    spark: SparkSession, data_dir: str, run_date: int = RUN_DATE
) -> DataFrame:
    """Run the extract for one day and return the committed partition."""
    lake = Lake.scratch(spark)
    extract.run_extract(
        lake, create_provider(spark, data_dir), lists(spark, data_dir), run_date
    )
    return lake.scan_raw().filter(col("dataproc") == run_date)


def ingest_rerun(
    spark: SparkSession, data_dir: str, run_date: int = 20240701
) -> DataFrame:
    """Rerun the extract for an already ingested date and return the full raw table."""
    lake = create_lake_with_copied_history(spark, data_dir)
    lake.publish_raw()
    try:
        extract.run_extract(
            lake, create_provider(spark, data_dir), lists(spark, data_dir), run_date
        )
    except extract.EmptyBatchError as error:
        log.warning("%s; its stored partition stays", error)
    return lake.scan_raw()


def ingest_backfill(
    spark: SparkSession, data_dir: str, first: int = 20240402, last: int = 20240708
) -> DataFrame:
    """Backfill runs missing from the raw table in a date range and return the added rows."""
    lake = create_lake_with_copied_history(spark, data_dir)
    report = extract.backfill(
        lake, create_provider(spark, data_dir), lists(spark, data_dir), first, last
    )
    return lake.raw.read_partitions(list(report.row_counts))


def batch_commit(
    spark: SparkSession, data_dir: str, run_date: int = RUN_DATE
) -> DataFrame:
    """Run the extract and return the batch size and completion marker."""
    lake = Lake.scratch(spark)
    extract.run_extract(
        lake, create_provider(spark, data_dir), lists(spark, data_dir), run_date
    )
    return extract.summarise_committed_runs(lake)


def feed_repair_run(
    spark: SparkSession, data_dir: str, run_date: int = RUN_DATE
) -> DataFrame:
    """Repair earlier runs from the provider's history and return the added rows with reasons."""
    lake = Lake.scratch(spark)
    is_prior_run = col("dataproc") < run_date
    import_history(
        lake, read_raw_stocks(spark, data_dir).filter(is_prior_run), commit=True
    )
    provider = create_provider(spark, data_dir)
    return repair_from_feed(lake, provider, lists(spark, data_dir), run_date).stored


def exchange_history_load(
    spark: SparkSession, data_dir: str, zones: Mapping[str, str] = EXCHANGE_ZONES
) -> DataFrame:
    """Write and return the final bars of several exchanges, using exchange-local trade dates."""
    updates = read_input(spark, data_dir, "provider_bars")
    return load_history(
        updates, Lake.scratch(spark).path("history/bars"), zones
    ).table.read()


def universe_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker universe from the ticker lists, warning about malformed lists."""
    documents = lists(spark, data_dir)
    ticker_lists.report_malformed_lists(documents)
    return ticker_lists.describe_universe(documents)


def provider_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listed ticker to its provider symbol."""
    return read_listed_tickers(spark, data_dir).withColumn(
        "symbol", EXCHANGE.symbol(col("ticker"))
    )


def latest_bar_fetch(
    spark: SparkSession, data_dir: str, run_date: int = RUN_DATE
) -> DataFrame:
    """Return the bars fetched on a run's first attempt."""
    responses = _fetch_responses(spark, data_dir, run_date)
    return responses.filter(col("outcome") == FETCHED).select(*RAW_STOCKS.names)


def retry_union(
    spark: SparkSession, data_dir: str, run_date: int = 20240704
) -> DataFrame:
    """Return the bars fetched on a run's first attempt or retry, with attempt counts."""
    responses = _fetch_responses(spark, data_dir, run_date)
    return responses.filter(col("outcome").isin(*SUCCESS_OUTCOMES)).drop("outcome")


def missing_tickers(
    spark: SparkSession, data_dir: str, run_date: int = 20240704
) -> DataFrame:
    """Return the tickers not fetched on a run's first attempt, with their final outcomes."""
    responses = _fetch_responses(spark, data_dir, run_date)
    return responses.filter(col("outcome") != FETCHED).select(
        "ticker", "attempts", "outcome"
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fetch failure counts and the retry recovery rate for each run."""
    failed_attempts = summarize_failed_attempts(
        read_input(spark, data_dir, "provider_failures")
    )
    return compute_retry_statistics(
        read_listed_tickers(spark, data_dir), failed_attempts
    )


def bar_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the full provider feed to the lake's column names and types."""
    return feed.get_conformed_bars(read_input(spark, data_dir, "provider_bars"))


def trade_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the local trade date from each update's bar timestamp."""
    updates = feed.normalize_updates(read_input(spark, data_dir, "provider_bars"))
    return updates.select("update_id", "bar_ts", "datatrade").distinct()


def profile_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each update with the company name and sector as of its publication time."""
    return feed.enrich_with_profiles(
        read_input(spark, data_dir, "provider_bars"),
        read_input(spark, data_dir, "company_profiles"),
    )


def _fetch_responses(spark: SparkSession, data_dir: str, run_date: int) -> DataFrame:
    return create_provider(spark, data_dir).fetch(
        read_listed_tickers(spark, data_dir), [run_date]
    )
