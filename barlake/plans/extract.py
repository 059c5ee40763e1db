"""Extract job: fetch the latest bar for each listed ticker into one raw partition per run date.

A run always writes the data, registers the table, registers the partitions and writes the commit
marker, in that order. An interrupted run leaves no marker, and a rerun overwrites its partial
output. An extract fails fast with ``TableLockedError`` if another job is writing the raw table.

A run that times out has its Spark jobs cancelled and raises ``TimeLimitError``. It is not retried,
writes no marker afterwards, and releases the lease for the next extract.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from barlake.functions.dates import date_keys_between, run_date_or_today
from barlake.schemas import FETCH_LOG, RAW_STOCKS, conform_to_schema, create_local_df
from barlake.sources.providers import SUCCESS_OUTCOMES, Provider, select_fetched_bars
from barlake.sources.ticker_lists import report_malformed_lists, get_ticker_universe
from barlake.storage.lake import RAW_TABLE, Lake
from barlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)

TIME_LIMIT_SECONDS = 30 * 60

_MAX_LOGGED_EXAMPLES = 10


class EmptyBatchError(RuntimeError):
    """Raised when a run fetches no bars. Nothing is written to the lake."""


@dataclass(frozen=True)
class ExtractReport:
    """Extract results. ``row_counts`` covers non-empty runs; ``missing`` lists tickers with no bar.

    ``timed_out_calls`` counts provider call timeouts per run date, including retries.
    """

    schema: StructType
    row_counts: dict[int, int]
    missing: DataFrame
    timed_out_calls: dict[int, int]


def run_extract(
    lake: Lake,
    provider: Provider,
    lists: DataFrame,
    run_date: int | None = None,
    time_limit: float | None = TIME_LIMIT_SECONDS,
) -> ExtractReport:
    """Fetch, write, publish and commit a single run. ``run_date`` defaults to today.

    A rerun fully overwrites its own partition and no other. Raises ``EmptyBatchError`` instead of
    overwriting the partition with an empty batch.
    """
    run_date = run_date_or_today(run_date)
    report = extract_runs(lake, provider, lists, [run_date], time_limit)
    if not report.row_counts:
        raise EmptyBatchError(f"Run {run_date} fetched no bar")
    return report


def resume(
    lake: Lake,
    provider: Provider,
    lists: DataFrame,
    run_dates: Sequence[int],
    time_limit: float | None = TIME_LIMIT_SECONDS,
) -> ExtractReport:
    """Skip committed run dates and extract the rest from scratch."""
    with lake.writing(RAW_TABLE) as lake:
        uncommitted_dates = [
            run_date for run_date in run_dates if not lake.is_committed(run_date)
        ]
        return extract_runs(lake, provider, lists, uncommitted_dates, time_limit)


def backfill(
    lake: Lake,
    provider: Provider,
    lists: DataFrame,
    first: int,
    last: int,
    time_limit: float | None = TIME_LIMIT_SECONDS,
) -> ExtractReport:
    """Backfill every calendar date in the range that has no raw partition."""
    with lake.writing(RAW_TABLE) as lake:
        existing_dates = set(lake.raw.partitions())
        missing_dates = [
            run_date
            for run_date in date_keys_between(first, last)
            if run_date not in existing_dates
        ]
        return extract_runs(lake, provider, lists, missing_dates, time_limit)


def extract_runs(
    lake: Lake,
    provider: Provider,
    lists: DataFrame,
    run_dates: Sequence[int],
    time_limit: float | None = TIME_LIMIT_SECONDS,
) -> ExtractReport:
    """Extract multiple runs in one pass, with a total timeout of ``time_limit`` seconds per run.

    No partition or commit marker is written for a date that returns no bars.
    """
    timeout_seconds = (
        None if time_limit is None else time_limit * max(len(run_dates), 1)
    )
    with lake.writing(RAW_TABLE) as writer, writer.limited(timeout_seconds) as lake:
        report = store_runs(lake, provider, lists, run_dates)
        commit_runs(lake, list(report.row_counts))
    return report


def store_runs(
    lake: Lake, provider: Provider, lists: DataFrame, run_dates: Sequence[int]
) -> ExtractReport:
    """Fetch the runs and write their data (the first phase of an extract)."""
    if not run_dates:
        return ExtractReport(RAW_STOCKS, {}, create_local_df(lake.spark, FETCH_LOG), {})
    report_malformed_lists(lists)
    responses_df = checkpoint(provider.fetch(get_ticker_universe(lists), run_dates))
    report = _build_report(responses_df)
    if report.row_counts:
        lake.raw.replace_partitions(select_fetched_bars(responses_df))
        lake.fetch_log.replace_partitions(responses_df)
    return report


def commit_runs(lake: Lake, run_dates: Sequence[int]) -> None:
    """Publish the raw table, then write the commit markers (the second phase of an extract)."""
    if run_dates:
        lake.publish_raw(run_dates)
    for run_date in run_dates:
        lake.commit(run_date)
        log.info("Committed run %d", run_date)


def summarise_committed_runs(lake: Lake) -> DataFrame:
    """Return the row count, volume, latest trade date and marker count of each published raw run."""
    is_committed = col("dataproc").isin(list(lake.commits()))
    return (
        lake.scan_raw()
        .groupBy("dataproc")
        .agg(
            count("*").alias("row_count"),
            F.sum("volume").alias("traded_volume"),
            F.max("datatrade").alias("newest_datatrade"),
        )
        .withColumn("marker_count", is_committed.cast("bigint"))
    )


def _build_report(responses_df: DataFrame) -> ExtractReport:
    is_success = col("outcome").isin(*SUCCESS_OUTCOMES)
    run_stats = responses_df.groupBy("dataproc").agg(
        count_if(is_success).alias("rows"),
        count_if(~is_success).alias("missing"),
        F.sum("timeouts" if "timeouts" in responses_df.columns else lit(0)).alias(
            "timeouts"
        ),
    )
    run_stats = sorted(run_stats.collect())
    missing_df = conform_to_schema(responses_df.filter(~is_success), FETCH_LOG)
    log.info("Raw batch schema: %s", RAW_STOCKS.simpleString())
    for run in run_stats:
        log.info(
            "Run %d fetched %d rows; %d tickers are missing; %d calls timed out", *run
        )
    if any(run.missing for run in run_stats):
        example_tickers = [row.ticker for row in missing_df.take(_MAX_LOGGED_EXAMPLES)]
        log.warning(
            "Tickers are still missing after the retry, among them %s", example_tickers
        )
    row_counts = {run.dataproc: run.rows for run in run_stats if run.rows}
    timeout_counts = {run.dataproc: run.timeouts for run in run_stats}
    return ExtractReport(RAW_STOCKS, row_counts, missing_df, timeout_counts)
