"""Data completeness checks: gaps, freshness, feed reconciliation and fetch retry statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from barlake.functions.dates import days_between
from barlake.functions.exchange import EXCHANGE, Exchange
from barlake.schemas import BAR_KEY, INT, PRICES

COMPARED_COLUMNS = (*PRICES, "volume")


def build_trading_calendar(raw: DataFrame) -> DataFrame:
    """Return the distinct trading days, numbered, with the previous and next day for each.

    There is at most one row per calendar day, so it is safe to sort in one task and to broadcast.
    """
    date_window = Window.orderBy("datatrade")
    days = raw.select("datatrade").distinct()
    return days.withColumns(
        {
            "day_number": row_number().over(date_window),
            "later_days": row_number().over(Window.orderBy(desc("datatrade"))) - 1,
            "previous_day": lag("datatrade").over(date_window),
            "next_day": lead("datatrade").over(date_window),
        }
    )


def find_bar_gaps(raw: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each ticker's first and last bar."""
    ticker_days = raw.groupBy("ticker").agg(collect_set("datatrade").alias("days"))
    bars = ticker_days.select("ticker", explode("days").alias("datatrade"))
    previous_bar = lag(struct("datatrade", "day_number", "next_day"))
    return (
        bars.join(broadcast(build_trading_calendar(bars)), "datatrade")
        .withColumn(
            "before",
            previous_bar.over(Window.partitionBy("ticker").orderBy("datatrade")),
        )
        .select(
            "ticker",
            col("before.next_day").alias("gap_start"),
            col("previous_day").alias("gap_end"),
            (col("day_number") - col("before.day_number") - 1).alias("missing_days"),
            days_between(col("before.datatrade"), col("datatrade")).alias(
                "calendar_days"
            ),
        )
        .filter(col("missing_days") > 0)
    )


def compute_freshness(tickers: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the freshness status and lag in trading days of every listed or stored ticker."""
    latest_dates = raw.groupBy("ticker").agg(
        F.max("datatrade").alias("last_datatrade"),
        F.max("dataproc").alias("last_dataproc"),
    )
    lag_by_date = build_trading_calendar(raw).select(
        col("datatrade").alias("last_datatrade"), col("later_days").alias("days_behind")
    )
    is_listed = col("listed").isNotNull()
    status = (
        when(col("last_datatrade").isNull(), "never_stored")
        .when(~is_listed, "unlisted")
        .when(col("days_behind") == 0, "fresh")
        .otherwise("stale")
    )
    return (
        tickers.withColumn("listed", lit(True))
        .join(latest_dates, "ticker", "full")
        .join(broadcast(lag_by_date), "last_datatrade", "left")
        .select(
            "ticker",
            is_listed.alias("listed"),
            "last_datatrade",
            "last_dataproc",
            "days_behind",
            status.alias("status"),
        )
    )


def reconcile_bars(lake_bars: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Return bars that are missing from the lake or the feed, or differ in prices or volume."""
    lake, feed = col("lake"), col("feed")
    status = (
        when(lake.isNull(), "feed_only")
        .when(feed.isNull(), "lake_only")
        .otherwise("differs")
    )
    values = struct(*COMPARED_COLUMNS)
    return (
        lake_bars.select(*BAR_KEY, values.alias("lake"))
        .join(feed_bars.select(*BAR_KEY, values.alias("feed")), list(BAR_KEY), "full")
        .filter(~lake.eqNullSafe(feed))
        .select(
            *BAR_KEY,
            status.alias("status"),
            lake["close_price"].alias("lake_close"),
            feed["close_price"].alias("feed_close"),
            lake["volume"].alias("lake_volume"),
            feed["volume"].alias("feed_volume"),
        )
    )


def compute_retry_statistics(
    tickers: DataFrame, fetch_failures: DataFrame, exchange: Exchange = EXCHANGE
) -> DataFrame:
    """Compute fetch failure counts and the recovery rate for listed tickers per run date.

    A ticker counts as ``lost`` if both attempts failed, and as ``lost_again`` if they also both
    failed the day before. ``fetch_failures`` has one row per symbol and run date, with
    ``first_failed`` and ``both_failed``.
    """
    listed_symbols = tickers.select(
        exchange.symbol(col("ticker")).alias("symbol"), lit(True).alias("listed")
    )
    run_window = Window.partitionBy("symbol").orderBy("run_date")
    failed = col("listed") & col("both_failed")
    is_consecutive = (
        days_between(lag("run_date").over(run_window), col("run_date")) == 1
    )
    counts = (
        fetch_failures.join(listed_symbols, "symbol", "left")
        .withColumn(
            "lost_again", failed & lag("both_failed").over(run_window) & is_consecutive
        )
        .groupBy("run_date")
        .agg(
            count_if(col("listed") & col("first_failed")).alias("first_failed"),
            count_if(failed).alias("lost"),
            count_if("lost_again").alias("lost_again"),
        )
    )
    return counts.select(
        col("run_date").cast(INT),
        tickers.agg(count("*")).scalar().alias("requested"),
        "first_failed",
        "lost",
        (1 - try_divide("lost", "first_failed")).alias("recovery_rate"),
        "lost_again",
    )
