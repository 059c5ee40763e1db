"""Sector, volume and per-ticker analytics over the current bars."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import recursive, screening, sectors, sketches
from barlake.operators.indicators import RANGE_COLUMNS
from barlake.queries.common import bars, lists
from barlake.schemas import PRICES
from barlake.sources.ticker_lists import get_list_members


def sector_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, market share, concentration and median volume per sector and trading day."""
    return sectors.daily_summary(bars(spark, data_dir, "sector", "volume"))


def sector_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three tickers by volume for each sector and day."""
    return sectors.volume_leaders(bars(spark, data_dir, "sector", "volume"))


def monthly_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum traded volume and value by month, sector and ticker, with subtotals and a grand total."""
    return sectors.compute_monthly_rollup(
        bars(spark, data_dir, "sector", "volume", "close_price")
    )


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers daily by relative average true range (ATR), overall and within each sector."""
    return screening.rank_by_volatility(bars(spark, data_dir, *RANGE_COLUMNS, "sector"))


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of relative true range per sector and month, for volatility limits."""
    return sketches.compute_range_quantiles(
        bars(spark, data_dir, *RANGE_COLUMNS, "sector")
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar, ATR, average volume and 52-week range for screening."""
    columns = (*RANGE_COLUMNS, "volume", "sector", "long_name")
    return screening.snapshot(bars(spark, data_dir, *columns))


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly and monthly bars."""
    return screening.resample(bars(spark, data_dir, *PRICES, "volume"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a ticker's volume was at least three times its trailing average."""
    return screening.spikes(bars(spark, data_dir, "sector", "volume"))


def atr_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close-to-close moves of more than twice the prior ATR, with their forward returns."""
    return screening.find_breakouts(bars(spark, data_dir, *RANGE_COLUMNS))


def watchlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker list by month: coverage, volume and most traded member."""
    members = get_list_members(lists(spark, data_dir))
    return screening.summarise_watchlists_by_month(
        members, bars(spark, data_dir, "volume")
    )


def wilder_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's smoothed ATR alongside the lake's simple moving average ATR."""
    return recursive.with_wilder_atr(bars(spark, data_dir, *RANGE_COLUMNS))


def atr_trailing_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trailing stop set three ATRs from the close."""
    return recursive.compute_trailing_stops(bars(spark, data_dir, *RANGE_COLUMNS))
