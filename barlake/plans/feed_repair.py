"""Reconcile the lake with the provider's history.

A daily run fetches only the latest bar per ticker, so it never picks up missed days or late
corrections. This job compares the full history with the lake and writes the differences as a
separate run, so older runs stay untouched and the repair can be rolled back like any other run.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from barlake.functions.dates import run_date_or_today
from barlake.operators.quality import with_failure_reasons
from barlake.operators.relational import collect_distinct_dates
from barlake.operators.versions import get_current_bars
from barlake.plans import ledger
from barlake.plans.extract import commit_runs
from barlake.plans.transform import read_published_raw, run_transform
from barlake.schemas import BAR_KEY, PRICES, RAW_STOCKS
from barlake.sources.providers import FeedProvider
from barlake.sources.ticker_lists import report_malformed_lists, get_ticker_universe
from barlake.storage.lake import RAW_TABLE, REFINED_TABLE, Lake
from barlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)

REASON_MISSING = "missing"
REASON_DIFFERS = "differs"

_QUOTE_COLUMNS = (*PRICES, "volume")


@dataclass(frozen=True)
class RepairReport:
    """``stored`` holds the new raw rows with their ``reason``; ``skipped`` holds invalid feed bars."""

    bars_added: int
    bars_corrected: int
    bars_skipped: int
    stored: DataFrame
    skipped: DataFrame


def repair_from_feed(
    lake: Lake,
    provider: FeedProvider,
    lists: DataFrame,
    run_date: int | None = None,
    refresh: Callable[..., object] = run_transform,
) -> RepairReport:
    """Write and commit missing or mismatched bars for the listed tickers, then call ``refresh``.

    Invalid feed bars are skipped, and existing bars absent from the feed are preserved. Repairs are
    upserted into the run date's partition if it is committed, and overwrite it otherwise. Later
    runs are not compared because they always take precedence over the repair. If nothing needs
    repair, no partition is added and the refined table is refreshed only if stale, so the job is
    idempotent.
    """
    run_date = run_date_or_today(run_date)
    with lake.writing(RAW_TABLE, REFINED_TABLE) as lake:
        report_malformed_lists(lists)
        feed_df = checkpoint(
            with_failure_reasons(provider.history(get_ticker_universe(lists), run_date))
        )
        is_valid = col("reasons") == ""
        is_committed = lake.is_committed(run_date)
        run_date_col = col("dataproc")
        existing_df = lake.raw.read().filter(
            run_date_col <= run_date if is_committed else run_date_col < run_date
        )
        repairs_df = checkpoint(
            find_required_repairs(feed_df.filter(is_valid), existing_df)
        )

        skipped_df = feed_df.filter(~is_valid)
        reason_counts = dict(repairs_df.groupBy("reason").count().collect())
        totals = (
            reason_counts.get(REASON_MISSING, 0),
            reason_counts.get(REASON_DIFFERS, 0),
            skipped_df.count(),
        )
        if reason_counts and is_committed:
            lake.raw.upsert(repairs_df, [*BAR_KEY, "dataproc"])
        elif reason_counts:
            lake.raw.replace_partitions(repairs_df)
        commit_runs(lake, [run_date] if reason_counts else [])
        if lake.raw.exists() and _is_refined_stale(lake):
            refresh(lake, run_date=run_date)
        lake.publish_refined()
    log.info("Repair %d added %d bars, corrected %d and skipped %d", run_date, *totals)
    return RepairReport(*totals, repairs_df, skipped_df)


def find_required_repairs(feed_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return feed bars that are missing from ``raw_df`` or differ from its latest prices or volume."""
    candidates_df = raw_df.filter(
        col("datatrade").isin(collect_distinct_dates(feed_df, "datatrade"))
    )
    current_df = get_current_bars(candidates_df, *_QUOTE_COLUMNS).select(
        *BAR_KEY, struct(*_QUOTE_COLUMNS).alias("stored")
    )
    reason = when(col("stored").isNull(), REASON_MISSING).otherwise(REASON_DIFFERS)
    return (
        feed_df.join(current_df, list(BAR_KEY), "left")
        .filter(~struct(*_QUOTE_COLUMNS).eqNullSafe(col("stored")))
        .select(*RAW_STOCKS.names, reason.alias("reason"))
    )


def _is_refined_stale(lake: Lake) -> bool:
    raw_checksums = ledger.compute_run_checksums(lake, read_published_raw(lake))
    return not lake.refined.exists() or ledger.reflected_runs(lake) != raw_checksums
