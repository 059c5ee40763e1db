"""Run the daily extract and transform as a single scheduled job."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barlake.functions.dates import run_date_or_today
from barlake.plans.extract import TIME_LIMIT_SECONDS, ExtractReport, run_extract
from barlake.plans.transform import TransformReport, run_transform
from barlake.sources.providers import Provider
from barlake.storage.lake import RAW_TABLE, REFINED_TABLE, Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunReport:
    extract: ExtractReport
    transform: TransformReport


def run_day(
    lake: Lake,
    provider: Provider,
    lists: DataFrame,
    run_date: int | None = None,
    time_limit: float | None = TIME_LIMIT_SECONDS,
    on_commit: Callable[[ExtractReport], None] | None = None,
    transform_limit: float | None = None,
) -> DailyRunReport:
    """Run the extract, then run the transform once the commit marker exists.

    Both table leases are acquired up front, so a lock conflict fails before anything is modified.
    ``time_limit`` and ``transform_limit`` are the extract and transform timeouts, in seconds.
    ``on_commit`` is called after the extract commits, so it runs even if the transform fails.
    """
    run_date = run_date_or_today(run_date)
    with lake.writing(RAW_TABLE, REFINED_TABLE) as lake:
        extract_report = run_extract(lake, provider, lists, run_date, time_limit)
        if not lake.is_committed(run_date):
            raise RuntimeError(
                f"Run {run_date} has no completion marker; not transforming it"
            )
        if on_commit:
            on_commit(extract_report)
        with lake.limited(transform_limit) as time_limited_lake:
            transform_report = run_transform(time_limited_lake, run_date)
    log.info(
        "Day %d: %d raw rows, %d refined rows",
        run_date,
        extract_report.row_counts[run_date],
        transform_report.row_count,
    )
    return DailyRunReport(extract_report, transform_report)
