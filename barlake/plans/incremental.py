"""Incrementally update the refined table from new raw partitions, avoiding a full rebuild.

A small index table lists each ticker's trade dates, so only dates the new bars can affect are read,
even for corrections to old bars or newly added tickers. Only changed dates are rewritten, and the
result matches a full rebuild from the raw table.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_union, coalesce, col, sort_array

from barlake.functions.dates import run_date_or_today
from barlake.operators.refinement import bars_to_refined, refine
from barlake.operators.relational import collect_distinct_dates
from barlake.operators.versions import BAR_VALUE_COLUMNS, get_current_bars
from barlake.plans import ledger
from barlake.plans.ledger import Increment
from barlake.plans.patching import (
    dates_by_ticker,
    find_changed_bars,
    build_patched_partitions,
    read_stored_bars,
)
from barlake.plans.transform import read_published_raw
from barlake.storage.lake import REFINED_TABLE, Lake
from barlake.storage.scratch import cached, checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementReport:
    """Incremental update results. ``rewritten_dates`` is None after a full rebuild."""

    applied_runs: tuple[int, ...]
    rewritten_dates: tuple[int, ...] | None


def run_increment(
    lake: Lake, through: int | None = None, run_date: int | None = None
) -> IncrementReport:
    """Apply pending raw partitions up to and including ``through``.

    A full rebuild happens on the first run, after an interrupted increment, and when an applied run
    was rewritten or removed, since that can delete bar versions. A rebuild drops refined bars that
    are no longer in the raw table and moves trade date partitions with no remaining bars to
    ``retired/``. A commit marker alone does not trigger an update.
    """
    run_date = run_date_or_today(run_date)
    with lake.writing(REFINED_TABLE) as lake:
        raw_df, increment = read_published_raw(lake), Increment.next(lake)
        applied_checksums = increment.applied
        raw_checksums = ledger.compute_run_checksums(lake, raw_df)
        pending_runs = [
            run
            for run in raw_checksums
            if run not in applied_checksums and run <= (through or run)
        ]
        changed_runs = [
            run
            for run, checksum in applied_checksums.items()
            if raw_checksums.get(run) != checksum
        ]
        was_interrupted = increment.was_interrupted()
        if not (pending_runs or changed_runs or was_interrupted):
            return IncrementReport((), ())

        increment.begin()
        source_checksums = {
            run: raw_checksums[run]
            for run in [*applied_checksums, *pending_runs]
            if run in raw_checksums
        }
        raw_df = raw_df.filter(col("dataproc").isin(list(source_checksums)))
        if changed_runs or was_interrupted or not applied_checksums:
            rewritten_dates = _rebuild(lake, raw_df, increment, run_date)
        else:
            # Older runs cannot supersede the pending ones, but later runs can after a backfill.
            new_raw_df = raw_df.filter(col("dataproc") >= pending_runs[0])
            rewritten_dates = _patch_affected_dates(
                lake, new_raw_df, increment, run_date
            )
            source_checksums = (ledger.reflected_runs(lake) or {}) | source_checksums
        lake.publish_refined(rewritten_dates)

        processed_runs = tuple(sorted([*pending_runs, *changed_runs]))
        ledger.record_refined_runs(lake, source_checksums)
        increment.finish(
            {run: raw_checksums.get(run) for run in processed_runs or source_checksums}
        )
        log.info("Applied %d runs", len(processed_runs))
        return IncrementReport(processed_runs, rewritten_dates)


def _rebuild(
    lake: Lake, raw_df: DataFrame, increment: Increment, run_date: int
) -> None:
    refined_table = lake.refined
    refined_df = refine(raw_df, run_date)
    existing_dates = refined_table.partitions()
    if existing_dates and len(refined_table.partition_by) > 1:
        # With one partition per bar, a partition overwrite would leave deleted bars in place.
        with refined_table.staging(lake.retirement(), existing_dates) as staging_table:
            staging_table.replace_partitions(refined_df)
    else:
        refined_table.replace_partitions(refined_df)
        obsolete_dates = set(existing_dates).difference(
            collect_distinct_dates(raw_df, "datatrade") if existing_dates else ()
        )
        refined_table.retire_partitions(sorted(obsolete_dates), lake.retirement())
    increment.store_dates(dates_by_ticker(raw_df))


def _patch_affected_dates(
    lake: Lake, new_raw_df: DataFrame, increment: Increment, run_date: int
) -> tuple[int, ...]:
    """Rewrite the refined partitions affected by ``new_raw_df`` and return their trade dates."""
    refined_table = lake.refined
    with cached(get_current_bars(new_raw_df, *BAR_VALUE_COLUMNS)) as incoming_df:
        new_dates_df = dates_by_ticker(incoming_df).toDF("ticker", "new_days")
        joined_df = increment.dates_before().join(new_dates_df, "ticker", "full")
        merged_dates = array_union(
            *(coalesce(name, array()) for name in ("days", "new_days"))
        )
        trade_dates_df = increment.store_dates(
            joined_df.select("ticker", sort_array(merged_dates).alias("days"))
        )
        existing_df = read_stored_bars(
            refined_table, collect_distinct_dates(incoming_df, "datatrade")
        )
        changed_df = checkpoint(find_changed_bars(incoming_df, existing_df))

    affected_dates, patched_df = build_patched_partitions(
        refined_table, trade_dates_df, changed_df
    )
    if affected_dates:
        refined_table.write_arranged(bars_to_refined(patched_df, run_date))
    log.info("Rewrote %d trade dates", len(affected_dates))
    return tuple(affected_dates)
