"""Queries that build the refined table from raw history: full transform, variants and steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barlake.operators import indicators, refinement, sectors
from barlake.operators.indicators import RANGE_COLUMNS
from barlake.operators.versions import get_current_bars
from barlake.plans.daily import run_day
from barlake.plans.incremental import run_increment
from barlake.plans.maintenance import import_history
from barlake.plans.rollback import roll_back_runs
from barlake.plans.transform import (
    run_committed_transform,
    run_transform,
    upsert_refined,
)
from barlake.queries.common import (
    RUN_DATE,
    bars,
    create_lake_with_external_history,
    create_lake_with_copied_history,
    lists,
    create_provider,
    read_raw_stocks,
    read_input,
)
from barlake.schemas import RAW_STOCKS
from barlake.sources.notifications import parse_commit_events
from barlake.storage.lake import Lake

_DAY_AND_TICKER = ("datatrade", "ticker")


def refine_stocks(
    spark: SparkSession, data_dir: str, run_date: int = RUN_DATE
) -> DataFrame:
    """Run the transform over all raw history and return the published refined table."""
    lake = create_lake_with_external_history(spark, data_dir)
    run_transform(lake, run_date)
    return lake.scan_refined()


def daily_lake_run(
    spark: SparkSession, data_dir: str, run_date: int = RUN_DATE
) -> DataFrame:
    """Add one day's extract to the raw history, transform it and return the refined table."""
    lake = create_lake_with_copied_history(spark, data_dir)
    run_day(lake, create_provider(spark, data_dir), lists(spark, data_dir), run_date)
    return lake.scan_refined()


def refined_upsert(
    spark: SparkSession,
    data_dir: str,
    first_load_through: int = 20240531,
    second_load_from: int = 20240101,
    run_date: int = RUN_DATE,
) -> DataFrame:
    """Refine the early runs, then upsert only the later ones to simulate expired partitions.

    Bars present only in the first load remain in the refined table.
    """
    lake = create_lake_with_external_history(spark, data_dir)
    run_transform(lake, first_load_through, only=col("dataproc") <= first_load_through)
    run_transform(lake, run_date, only=col("dataproc") >= second_load_from)
    return lake.scan_refined()


def refine_incremental(
    spark: SparkSession, data_dir: str, stops: Sequence[int] = (20240624, 20240628)
) -> DataFrame:
    """Refine the runs up to the first date in ``stops``, then process the rest incrementally."""
    lake = create_lake_with_external_history(spark, data_dir)
    for cutoff in (*stops, None):
        run_increment(lake, cutoff, RUN_DATE)
    lake.publish_refined()
    return lake.scan_refined().drop("dataproc")


def refine_committed_runs(
    spark: SparkSession, data_dir: str, run_date: int = RUN_DATE
) -> DataFrame:
    """Run the transform over the runs that have a storage event for their success marker."""
    lake = create_lake_with_external_history(spark, data_dir)
    commits = parse_commit_events(read_input(spark, data_dir, "storage_events"))
    run_committed_transform(lake, run_date, commits)
    return lake.scan_refined()


def raw_run_rollback(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[int] = (20240312, 20240515, 20240701),
) -> DataFrame:
    """Load and refine the history, roll back the given runs and return the refined table."""
    lake = Lake.scratch(spark)
    import_history(lake, read_raw_stocks(spark, data_dir), commit=True)
    run_transform(lake, RUN_DATE)
    roll_back_runs(lake, runs, RUN_DATE)
    return lake.scan_refined().drop("dataproc")


def refined_as_of(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = (20231231, 20240331, 20240630),
) -> DataFrame:
    """Return point-in-time snapshots of the refined table, excluding later corrections."""
    return refinement.refine_as_of(read_raw_stocks(spark, data_dir), cutoffs)


def correction_impact(
    spark: SparkSession, data_dir: str, cutoff: int = 20240331
) -> DataFrame:
    """Return the indicators published as of ``cutoff`` that later corrections restated."""
    return refinement.find_restated_indicators(read_raw_stocks(spark, data_dir), cutoff)


def refined_partition_write(
    spark: SparkSession, data_dir: str, run_date: int = RUN_DATE
) -> DataFrame:
    """Write refined rows partitioned by trade date and count the rows stored per partition."""
    lake = create_lake_with_external_history(spark, data_dir)
    upsert_refined(lake, refinement.refine(lake.raw.read(), run_date))
    return lake.refined.read().groupBy("datatrade").agg(count("*").alias("row_count"))


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's latest version, with its raw row count and first run date."""
    aggs = {"row_count": count("*"), "first_dataproc": F.min("dataproc")}
    return get_current_bars(read_raw_stocks(spark, data_dir), **aggs).select(
        *RAW_STOCKS.names, *aggs
    )


def column_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with columns renamed to match the refined table."""
    return read_raw_stocks(spark, data_dir).withColumnsRenamed(
        refinement.REFINED_COLUMN_MAPPING
    )


def run_date_stamp(
    spark: SparkSession, data_dir: str, run_date: int = RUN_DATE
) -> DataFrame:
    """Return each current bar with its extract and transform run dates."""
    fetched_bars = bars(spark, data_dir, "dataproc").withColumnRenamed(
        "dataproc", "fetched_on"
    )
    return refinement.with_run_date(fetched_bars, run_date)


def sector_volume_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current bar with its sector's total daily volume."""
    return sector_volume_share(spark, data_dir).drop(sectors.SECTOR_SHARE_COLUMN)


def sector_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current bar with its sector's total daily volume and its percentage share."""
    raw = read_raw_stocks(spark, data_dir)
    shares = sectors.with_sector_share(
        get_current_bars(raw, "sector", "volume"),
        few_sectors=sectors.can_broadcast_sector_totals(raw),
    )
    return shares.withColumnsRenamed(refinement.REFINED_COLUMN_MAPPING).select(
        *_DAY_AND_TICKER,
        "sector",
        "traded_volume",
        sectors.SECTOR_TOTAL_COLUMN,
        sectors.SECTOR_SHARE_COLUMN,
    )


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current bar's close and the previous close for the same ticker."""
    return indicators.with_previous_close(bars(spark, data_dir, "close_price"))


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current bar's true range and the prices used to compute it."""
    return indicators.with_true_range(bars(spark, data_dir, *RANGE_COLUMNS)).drop(
        "close_price"
    )


def average_true_range(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (5, 14, 50)
) -> DataFrame:
    """Return previous close, true range and its simple moving average for each window length."""
    atr_df = indicators.with_atr_lengths(bars(spark, data_dir, *RANGE_COLUMNS), lengths)
    return atr_df.select(
        *_DAY_AND_TICKER, "prev_close", "tr", *[f"atr_{n}" for n in lengths]
    )
