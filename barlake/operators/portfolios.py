"""Daily prices for valuing holdings, and point-in-time strategy backtesting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    avg,
    broadcast,
    col,
    count_if,
    date_sub,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    product,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from barlake.functions.dates import date_key, date_from_key, month_key
from barlake.operators.indicators import (
    ATR_LENGTH,
    RANGE_COLUMNS,
    trade_date_window,
    with_atr,
)
from barlake.operators.order_statistics import with_position
from barlake.operators.relational import collect_distinct_dates, greatest_row_bounded
from barlake.operators.returns import (
    MAX_PLAUSIBLE_RETURN,
    MIN_PLAUSIBLE_RETURN,
    adjust_for_splits,
)
from barlake.operators.versions import (
    VERSION_ORDER,
    get_current_bars,
    with_finite_prices,
)
from barlake.schemas import BAR_KEY, INT
from barlake.storage.scratch import checkpoint

_RANGE_VERSION_ORDER = VERSION_ORDER[: VERSION_ORDER.index("low_price") + 1]


def price_panel(bars: DataFrame, trading_days: Sequence[int]) -> DataFrame:
    """Forward-fill each ticker's positive closes over all trading days, starting from its first.

    ``stale_days`` counts the trading days since the latest positive close. Each bar is exploded
    into the days up to its ticker's next bar, so gaps are filled without a join.
    """
    calendar = lit(list(trading_days)).cast("array<int>")
    indexed = bars.withColumn(
        "day", array_position(calendar, col("datatrade")).cast(INT)
    )
    valid_price = when(
        col("close_price") > 0, struct("close_price", "datatrade", "day")
    )
    intervals = indexed.select(
        "ticker",
        "day",
        "volume",
        last(valid_price, ignorenulls=True).over(trade_date_window()).alias("price"),
        lead("day", 1, len(trading_days) + 1)
        .over(trade_date_window())
        .alias("next_day"),
    ).filter(col("price").isNotNull())
    days = intervals.withColumn("shown", explode(sequence("day", col("next_day") - 1)))
    has_bar = col("shown") == col("day")
    return days.select(
        "ticker",
        element_at(calendar, col("shown")).alias("datatrade"),
        "price.close_price",
        col("price.datatrade").alias("price_date"),
        (col("shown") - col("price.day")).alias("stale_days"),
        has_bar.alias("has_bar"),
        when(has_bar, col("volume")).alias("traded_volume"),
    )


def backtest_volatility_portfolios(
    raw: DataFrame, events: DataFrame, count: int = 5
) -> DataFrame:
    """Compute monthly returns for ``count`` portfolios, ordered from lowest to highest volatility.

    Portfolios are formed on each month's first day from the rows stored by then. Returns use all
    data and are adjusted for the splits in ``events``; missing or implausible returns count as 0.
    """
    months = collect_distinct_dates(
        raw.select(month_key(col("datatrade")).alias("month")), "month"
    )
    # Range partitioning samples its input first, so checkpoint to avoid computing each ATR twice.
    members = _assign_portfolios(checkpoint(_compute_relative_atr(raw, months)), count)
    window = Window.partitionBy("ticker").orderBy("trade_month")
    assignment = struct("trade_month", "portfolio")
    prior_month = struct(
        _add_months(col("trade_month"), -1).alias("trade_month"), "portfolio"
    )
    members = members.withColumn(
        "is_new", ~lag(assignment).over(window).eqNullSafe(prior_month)
    )

    returns = members.join(
        _compute_monthly_returns(raw, events), ["ticker", "trade_month"], "left"
    )
    valid_return = when(
        col("earned").between(MIN_PLAUSIBLE_RETURN, MAX_PLAUSIBLE_RETURN), col("earned")
    )
    results = returns.groupBy("trade_month", "portfolio").agg(
        F.count("*").alias("member_count"),
        count_if("is_new").alias("new_count"),
        avg(zeroifnull(valid_return)).alias("mean_return"),
    )
    cumulative_window = Window.partitionBy("portfolio").orderBy("trade_month")
    return results.withColumn(
        "growth", product(1 + col("mean_return")).over(cumulative_window)
    )


def _add_months(month: Column, offset: int) -> Column:
    return month_key(date_key(add_months(date_from_key(month * 100 + 1), offset)))


def _compute_relative_atr(raw: DataFrame, months: Sequence[int]) -> DataFrame:
    """Compute each month's point-in-time relative ATR for tickers traded in the previous month."""
    # Deduplicate versions once per bar and first available month. Each remaining version is valid
    # until the next supersedes it, which avoids replicating the raw rows for every month.
    available_from = _add_months(
        month_key(date_key(date_sub(date_from_key(col("dataproc")), 1))), 1
    )
    valid_from = greatest(available_from, _add_months(month_key(col("datatrade")), 1))
    bars = with_finite_prices(raw).withColumn("known_from", valid_from)
    versions = greatest_row_bounded(
        bars, [*BAR_KEY, "known_from"], _RANGE_VERSION_ORDER, together=True
    )
    valid_to = lead("known_from").over(
        Window.partitionBy(*BAR_KEY).orderBy("known_from")
    )
    valid_months = F.filter(
        lit(list(months)).cast("array<int>"),
        lambda month: (month >= col("known_from"))
        & ~(month >= col("until")).eqNullSafe(True),
    )
    snapshots = versions.withColumn("until", valid_to).select(
        *BAR_KEY, *RANGE_COLUMNS, explode(valid_months).alias("trade_month")
    )
    series_keys = ("ticker", "trade_month")
    recency = row_number().over(
        Window.partitionBy(*series_keys).orderBy(desc("datatrade"))
    )
    recent_bars = snapshots.withColumn("age", recency).filter(
        col("age") <= ATR_LENGTH + 1
    )
    eligible = with_atr(recent_bars, series=series_keys).filter(
        (col("age") == 1)
        & (_add_months(month_key(col("datatrade")), 1) == col("trade_month"))
        & (col("close_price") > 0)
        & col("atr").isNotNull()
    )
    relative_atr = F.round(100 * col("atr") / col("close_price"), 6)
    return eligible.select(*series_keys, relative_atr.alias("relative_range"))


def _assign_portfolios(eligible: DataFrame, count: int) -> DataFrame:
    """Split each month's eligible tickers into ``count`` quantile portfolios by relative ATR.

    The sort is distributed, so no month has to fit in a single task.
    """
    keyed = eligible.select(
        struct("trade_month", "relative_range", "ticker").alias("key")
    )
    ranked = with_position(keyed, "key").select(
        "key.trade_month", "key.ticker", "position"
    )
    first_position = F.min("position").alias("first")
    ticker_count = F.count("*").alias("n")
    month_stats = ranked.groupBy("trade_month").agg(first_position, ticker_count)
    portfolio = 1 + floor(count * (col("position") - col("first")) / col("n"))
    # Broadcast the statistics, which have only one row per month.
    joined = ranked.join(broadcast(month_stats), "trade_month")
    return joined.select(
        "ticker", "trade_month", portfolio.cast(INT).alias("portfolio")
    )


def _compute_monthly_returns(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Compute returns between each month's last positive adjusted close and the preceding one."""
    adjusted = adjust_for_splits(get_current_bars(raw, "close_price", "volume"), events)
    closes = (
        adjusted.filter(col("adjusted_close") > 0)
        .groupBy("ticker", month_key(col("datatrade")).alias("trade_month"))
        .agg(max_by("adjusted_close", "datatrade").alias("close"))
    )
    prev_close = lag("close").over(Window.partitionBy("ticker").orderBy("trade_month"))
    return closes.select(
        "ticker", "trade_month", (col("close") / prev_close - 1).alias("earned")
    )
