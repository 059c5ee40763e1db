"""Daily returns and derived metrics, computed from current bars.

Prices are used as stored, except by the two operators that take split and dividend events.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    lag,
    lit,
    product,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from barlake.functions.prices import finite, positive_or_null, simple_return
from barlake.operators.indicators import (
    trade_date_window,
    trailing_window,
    with_previous_close,
)
from barlake.operators.order_statistics import bracketed_median, median_bracket
from barlake.operators.relational import join_null_safe
from barlake.operators.sectors import SECTOR_DAY_KEYS
from barlake.schemas import BAR_KEY

TRADING_DAYS_PER_YEAR = 252

# A daily return outside these bounds is treated as a bad quote.
MIN_PLAUSIBLE_RETURN = -0.9
MAX_PLAUSIBLE_RETURN = 1.0

_DRAWDOWN_TOLERANCE = 1e-12


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` and ``daily_return``, which is null unless both closes are positive."""
    return with_previous_close(bars).withColumn(
        "daily_return", simple_return(col("close_price"), col("prev_close"))
    )


def is_plausible_return() -> Column:
    return col("daily_return").between(MIN_PLAUSIBLE_RETURN, MAX_PLAUSIBLE_RETURN)


def compute_plausible_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns and keep the bars whose return is within the plausible bounds."""
    return with_returns(bars).filter(is_plausible_return())


def compute_rolling_statistics(bars: DataFrame) -> DataFrame:
    """Compute daily returns, 20- and 50-bar moving averages, and annualised 20-bar volatility."""
    close = positive_or_null(col("close_price"))
    return_stddev = stddev_samp("daily_return").over(trailing_window(20))
    return with_returns(bars).select(
        *BAR_KEY,
        "daily_return",
        avg(close).over(trailing_window(20)).alias("sma_20"),
        avg(close).over(trailing_window(50)).alias("sma_50"),
        (return_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("volatility_20"),
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count advancing and declining tickers per day and compute the advance-decline line."""
    price_change = positive_or_null(col("close_price")) - positive_or_null(
        col("prev_close")
    )

    def sum_volume_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("volume"))), lit(0))

    daily_breadth = (
        with_previous_close(bars)
        .groupBy("datatrade")
        .agg(
            count_if(price_change > 0).alias("advancers"),
            count_if(price_change < 0).alias("decliners"),
            count_if(price_change == 0).alias("unchanged"),
            sum_volume_if(price_change > 0).alias("up_volume"),
            sum_volume_if(price_change < 0).alias("down_volume"),
        )
    )
    advance_decline_line = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("datatrade")
    )
    return daily_breadth.withColumn("advance_decline_line", advance_decline_line)


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    ticker_window = Window.partitionBy("ticker")
    close = col("close_price")
    trade_date = col("datatrade")
    drawdown = col("drawdown")
    is_trough = (drawdown >= col("deepest") - _DRAWDOWN_TOLERANCE) & (
        col("deepest") > 0
    )
    drawdowns = (
        bars.filter(close > 0)
        .withColumn("peak", F.max(close).over(trade_date_window()))
        .withColumn("drawdown", 1 - close / col("peak"))
        .withColumn("deepest", F.max(drawdown).over(ticker_window))
        .withColumn(
            "trough",
            F.min(when(is_trough, struct(trade_date, "peak"))).over(ticker_window),
        )
    )
    trough_date = col("trough.datatrade")
    peak = col("trough.peak")
    return drawdowns.groupBy("ticker").agg(
        F.max(drawdown).alias("max_drawdown"),
        F.min(when(close == peak, trade_date)).alias("peak_date"),
        F.min(trough_date).alias("trough_date"),
        F.min(when((trade_date > trough_date) & (close >= peak), trade_date)).alias(
            "recovery_date"
        ),
    )


def compute_sector_index(bars: DataFrame, base: float = 100) -> DataFrame:
    """Compute a price index per sector by compounding its members' median daily return."""
    returns = compute_plausible_returns(bars)
    daily_return = col("daily_return")
    brackets = returns.groupBy(*SECTOR_DAY_KEYS).agg(
        median_bracket(daily_return).alias("bracket")
    )
    sector_returns = (
        join_null_safe(returns, brackets, SECTOR_DAY_KEYS)
        .groupBy(*SECTOR_DAY_KEYS)
        .agg(
            count("*").alias("member_count"),
            bracketed_median(daily_return, col("bracket")).alias("median_return"),
        )
    )
    growth = product(1 + col("median_return")).over(trade_date_window(["sector"]))
    return sector_returns.withColumn("index_level", base * growth)


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add ``market_return``, the equal-weighted mean of the day's returns."""
    market_returns = returns.groupBy("datatrade").agg(
        avg("daily_return").alias("market_return")
    )
    # Safe to broadcast: at most one row per calendar day.
    return join_null_safe(returns, broadcast(market_returns), ["datatrade"])


def compute_betas(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute each ticker's least-squares beta, alpha and correlation against the market return."""
    ticker_return = col("daily_return")
    market_return = col("market_return")

    def variance_or_null(value: Column) -> Column:
        return when(F.min(value) < F.max(value), var_pop(value))

    covariance = covar_pop(ticker_return, market_return)
    beta = try_divide(covariance, variance_or_null(market_return))
    return (
        with_market_return(compute_plausible_returns(bars))
        .groupBy("ticker")
        .agg(
            count("*").alias("day_count"),
            beta.alias("beta"),
            (avg(ticker_return) - beta * avg(market_return)).alias("alpha"),
            try_divide(
                covariance,
                sqrt(variance_or_null(ticker_return) * variance_or_null(market_return)),
            ).alias("correlation"),
        )
        .filter(col("day_count") >= min_days)
    )


def adjust_for_splits(bars: DataFrame, events: DataFrame) -> DataFrame:
    """Back-adjust closes and volumes for splits. A split only adjusts bars before its date.

    ``events`` has at most one row per ticker and trade date, with ``stock_splits``.
    """
    splits = (
        events.filter(finite(col("stock_splits")) > 0)
        .groupBy("ticker")
        .agg(
            sort_array(collect_list(struct("datatrade", "stock_splits"))).alias(
                "splits"
            )
        )
    )
    later_splits = F.filter(
        "splits", lambda split: split["datatrade"] > col("datatrade")
    )
    cumulative_ratio = aggregate(
        later_splits["stock_splits"], lit(1.0), lambda acc, ratio: acc * ratio
    )
    split_factor = col("split_factor")
    return (
        bars.join(splits, "ticker", "left")
        .withColumn("split_factor", coalesce(cumulative_ratio, lit(1.0)))
        .select(
            *BAR_KEY,
            split_factor,
            try_divide("close_price", split_factor).alias("adjusted_close"),
            (col("volume") * split_factor).alias("adjusted_volume"),
        )
    )


def compute_total_return_index(
    bars: DataFrame, events: DataFrame, base: float = 100
) -> DataFrame:
    """Compute total returns between consecutive positive closes and compound them into an index.

    ``events`` has at most one row per ticker and trade date, with ``stock_splits`` and
    ``dividends``. An event on a day without a valid bar applies to the next valid bar, and
    dividends are reinvested at that bar's close.

    Splits are known only from a ticker's first event row to its last. ``is_covered`` flags the bars
    in that range. Other bars have a null return and index; the index starts at the first covered bar.
    """
    split, dividend = (
        positive_or_null(finite(col(name))) for name in ("stock_splits", "dividends")
    )
    corporate_actions = events.select(
        *BAR_KEY, split.alias("split"), dividend.alias("dividend")
    )
    event_date = when(col("close_price").isNull(), col("datatrade"))
    coverage_bounds = (
        agg_fn(event_date).over(Window.partitionBy("ticker"))
        for agg_fn in (F.min, F.max)
    )
    timeline = (
        bars.filter(col("close_price") > 0)
        .unionByName(corporate_actions, allowMissingColumns=True)
        .select(*BAR_KEY, "close_price", "split", "dividend")
        .withColumn(
            "is_covered", col("datatrade").between(*coverage_bounds).eqNullSafe(True)
        )
    )
    # Range frames include all rows with the same trade date, so same-day events apply to the bar.
    shares = coalesce(product("split").over(trade_date_window()), lit(1.0))
    cash = coalesce(
        F.sum(col("dividend") * col("shares")).over(trade_date_window()), lit(0.0)
    )
    position_value = when(col("is_covered"), col("close_price") * col("shares"))
    income = col("cash") - lag("cash").over(trade_date_window())
    growth = coalesce(
        product(1 + col("total_return")).over(trade_date_window()), lit(1.0)
    )
    return (
        timeline.withColumn("shares", shares)
        .withColumn("cash", cash)
        .filter(col("close_price").isNotNull())
        .withColumn(
            "total_return",
            simple_return(
                position_value + income, lag(position_value).over(trade_date_window())
            ),
        )
        .withColumn("index_level", when(col("is_covered"), base * growth))
        .select(*BAR_KEY, "is_covered", "total_return", "index_level")
    )
