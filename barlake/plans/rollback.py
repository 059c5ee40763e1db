"""Roll back bad extract runs and repair the refined table.

A withdrawn run's partition and commit marker are moved under ``withdrawn/`` rather than deleted.
They can be inspected there, and a repeated or restarted rollback uses them to find the run's bars.

Only those bars are resolved again, using the runs the refined table was built from, so a rollback
never publishes a run that a transform excluded. Full rows are read only in the affected range. If
the table is maintained incrementally, the rollback runs as an increment; otherwise it has to scan
the refined keys.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, array_except, coalesce, col, count_if, when

from barlake.functions.dates import run_date_or_today
from barlake.operators.refinement import bars_to_refined
from barlake.operators.relational import broadcast_if_small, collect_distinct_dates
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
from barlake.schemas import BAR_KEY, RAW_STOCKS
from barlake.storage import files
from barlake.storage.lake import RAW_TABLE, REFINED_TABLE, Lake
from barlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)

WITHDRAWN_FOLDER = "withdrawn"

_KEY_COLUMNS = list(BAR_KEY)


@dataclass(frozen=True)
class RollbackReport:
    """The raw runs withdrawn by this invocation and the counts of affected refined rows."""

    withdrawn_runs: tuple[int, ...]
    rows_deleted: int = 0
    rows_changed: int = 0


def roll_back_runs(
    lake: Lake, run_dates: Sequence[int], run_date: int | None = None
) -> RollbackReport:
    """Remove the given runs from the lake, as if they had never been written.

    Bars found only in these runs are deleted, and bars whose latest version came from them revert
    to the highest-ranked remaining version. Dependent indicators and totals are recomputed and
    stamped with ``run_date``. Only affected trade dates are rewritten. A run date without a
    partition is a no-op, so the rollback is idempotent and can be rerun after an interruption.
    """
    run_date = run_date_or_today(run_date)
    if not lake.raw.partition_by:
        raise ValueError(f"{lake.raw.location} is read in place and cannot lose runs")
    with lake.writing(RAW_TABLE, REFINED_TABLE) as lake:
        runs = sorted(set(run_dates) & set(lake.raw.partitions()))
        lake.raw.retire_partitions(runs, lake.new_folder(WITHDRAWN_FOLDER))
        raw_df = read_published_raw(lake)
        folders = _list_withdrawn_folders(lake, run_dates)
        counts = ()
        if folders and lake.refined.exists():
            withdrawn_df = lake.spark.read.schema(RAW_STOCKS).parquet(*folders)
            counts = _repair_refined(lake, raw_df, withdrawn_df, run_dates, run_date)
        lake.publish_refined()
    report = RollbackReport(tuple(runs), *counts)
    log.info("Rolled back: %s", report)
    return report


def _list_withdrawn_folders(lake: Lake, run_dates: Sequence[int]) -> list[str]:
    parent = lake.path(WITHDRAWN_FOLDER)
    return [
        files.escape_glob(f"{parent}/{rollback}/dataproc={day}")
        for day in set(run_dates)
        for rollback in files.list_flagged_subfolders(
            lake.spark, parent, f"dataproc={day}"
        )
    ]


def _repair_refined(
    lake: Lake,
    raw_df: DataFrame,
    withdrawn_df: DataFrame,
    run_dates: Sequence[int],
    run_date: int,
) -> tuple[int, int]:
    """Recompute the withdrawn bars and return the deleted and changed row counts."""
    refined = lake.refined
    refined_runs = ledger.reflected_runs(lake)
    is_usable = col("dataproc").isin(_get_usable_runs(lake, raw_df, refined_runs))
    changed_df, deleted_df = _resolve_withdrawn_bars(
        lake, raw_df.filter(is_usable), withdrawn_df
    )

    increment = Increment.next(lake)
    reverted_runs = increment.applied.keys() & set(run_dates)
    is_incremental = (
        reverted_runs
        and increment.applied == refined_runs
        and not increment.was_interrupted()
    )
    if is_incremental:
        increment.begin()
        ticker_dates_df = increment.store_dates(
            _remove_deleted_dates(increment.dates_before(), deleted_df)
        )
    else:
        tickers_df = broadcast_if_small(
            changed_df.select("ticker").union(deleted_df.select("ticker"))
        )
        ticker_dates_df = dates_by_ticker(refined.read()).join(
            tickers_df, "ticker", "left_semi"
        )
        ticker_dates_df = checkpoint(_remove_deleted_dates(ticker_dates_df, deleted_df))

    dates, bars_df = build_patched_partitions(
        refined, ticker_dates_df, changed_df, deleted_df
    )
    counts = deleted_df.count(), _overwrite_partitions(lake, dates, bars_df, run_date)
    if refined_runs and refined_runs.keys() & set(run_dates):
        remaining_runs = {
            day: checksum
            for day, checksum in refined_runs.items()
            if day not in run_dates
        }
        ledger.record_refined_runs(lake, remaining_runs)
    if is_incremental:
        increment.finish(dict.fromkeys(reverted_runs))
    return counts


def _get_usable_runs(
    lake: Lake, raw_df: DataFrame, refined_runs: dict[int, int] | None
) -> list[int]:
    """Return the refined runs, excluding any overwritten by an uncommitted run.

    Falls back to the committed runs if the refined runs are unknown.
    """
    committed_runs = lake.commits()
    if refined_runs is None:
        return list(committed_runs)
    raw_checksums = ledger.compute_run_checksums(lake, raw_df)
    return [
        day
        for day in refined_runs
        if raw_checksums.get(day) == refined_runs[day] or day in committed_runs
    ]


def _resolve_withdrawn_bars(
    lake: Lake, raw_df: DataFrame, withdrawn_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the withdrawn refined bars whose values change, and the keys of those to delete."""
    keys_df = checkpoint(withdrawn_df.select(*_KEY_COLUMNS).distinct())
    dates = collect_distinct_dates(keys_df, "datatrade")
    keys_df = broadcast_if_small(keys_df)
    stored_df = checkpoint(
        read_stored_bars(lake.refined, dates).join(keys_df, _KEY_COLUMNS, "left_semi")
    )
    versions_df = raw_df.filter(col("datatrade").isin(dates)).join(
        keys_df, _KEY_COLUMNS, "left_semi"
    )
    remaining_df = checkpoint(
        get_current_bars(versions_df, *BAR_VALUE_COLUMNS).join(
            stored_df, _KEY_COLUMNS, "left_semi"
        )
    )
    deleted_df = stored_df.select(*_KEY_COLUMNS).join(
        remaining_df, _KEY_COLUMNS, "left_anti"
    )
    return checkpoint(find_changed_bars(remaining_df, stored_df)), checkpoint(
        deleted_df
    )


def _remove_deleted_dates(
    ticker_dates_df: DataFrame, deleted_df: DataFrame
) -> DataFrame:
    deleted_dates_df = dates_by_ticker(deleted_df).toDF("ticker", "gone")
    remaining_dates = array_except("days", coalesce("gone", array()))
    return ticker_dates_df.join(deleted_dates_df, "ticker", "left").select(
        "ticker", remaining_dates.alias("days")
    )


def _overwrite_partitions(
    lake: Lake, dates: list[int], bars_df: DataFrame, run_date: int
) -> int:
    """Overwrite the partitions, stamp changed rows with ``run_date`` and return their count."""
    if not dates:
        return 0
    observation = Observation()
    bars_df = bars_df.observe(observation, count_if("differ").alias("rows"))
    processing_date = when(col("differ"), run_date).otherwise(col("dataproc"))
    with lake.refined.staging(lake.retirement(), dates) as staging_table:
        written_count = staging_table.write_arranged(
            bars_to_refined(bars_df, processing_date)
        )
    return observation.get["rows"] if written_count else 0
