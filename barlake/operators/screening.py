"""Stock screening tables, computed from current bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    col,
    count,
    datediff,
    floor,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    trunc,
    when,
)

from barlake.functions.dates import date_key, date_from_key, month_key
from barlake.functions.prices import positive_or_null, simple_return
from barlake.operators.indicators import (
    ATR_LENGTH,
    trade_date_window,
    with_atr,
    with_true_range,
)
from barlake.operators.order_statistics import with_ranks
from barlake.schemas import BAR_KEY, INT

_WIDE_INTEGER = "decimal(30, 0)"
_PRICE_TOLERANCE = 1e-9


def snapshot(
    bars: DataFrame, volume_bars: int = 20, range_days: int = 364
) -> DataFrame:
    """Return each ticker's latest bar, with its ATR, average volume and 52-week range."""
    ticker_window = Window.partitionBy("ticker")
    latest_date = date_from_key(F.max("datatrade").over(ticker_window))
    bars_with_age = with_true_range(bars).withColumns(
        {
            "bars_ago": count("*").over(ticker_window)
            - row_number().over(trade_date_window()),
            "days_ago": datediff(latest_date, date_from_key(col("datatrade"))),
        }
    )
    bars_ago = col("bars_ago")
    in_range = col("days_ago") < range_days

    def get_latest_value(column: str) -> Column:
        return F.max(when(bars_ago == 0, col(column)))

    return bars_with_age.groupBy("ticker").agg(
        F.max("datatrade").alias("datatrade"),
        get_latest_value("long_name").alias("name"),
        get_latest_value("sector").alias("sector"),
        get_latest_value("close_price").alias("close_price"),
        avg(when(bars_ago < ATR_LENGTH, col("tr"))).alias("atr"),
        avg(when(bars_ago < volume_bars, col("volume"))).alias(
            f"mean_volume_{volume_bars}"
        ),
        F.max(when(in_range, positive_or_null(col("high_price")))).alias("high_52w"),
        F.min(when(in_range, positive_or_null(col("low_price")))).alias("low_52w"),
    )


def rank_by_volatility(bars: DataFrame) -> DataFrame:
    """Rank each day's bars by ATR as a percentage of the close, highest first.

    Values are compared at six decimal places, so that floating-point noise does not break ties.
    """
    close = col("close_price")
    relative_atr = (
        with_atr(bars)
        .filter((close > 0) & col("atr").isNotNull())
        .select(
            "datatrade", "ticker", "sector", (100 * col("atr") / close).alias("atr_pct")
        )
        .withColumn("compared", F.round("atr_pct", 6))
    )
    scopes = {"market": ["datatrade"], "sector": ["datatrade", "sector"]}
    decile = 1 + floor(10 * (col("market_rank") - 1) / col("market_count"))
    return with_ranks(relative_atr, "compared", scopes).select(
        "datatrade",
        "ticker",
        "sector",
        "atr_pct",
        col("market_rank").cast(INT),
        col("sector_rank").cast(INT),
        decile.cast(INT).alias("decile"),
    )


def resample(bars: DataFrame) -> DataFrame:
    """Resample to weekly and monthly bars, using the first non-null open. Weeks start on Monday."""
    trade_date = date_from_key(col("datatrade"))
    periods = [
        struct(
            lit(name).alias("period"),
            date_key(trunc(trade_date, name)).alias("period_start"),
        )
        for name in ("week", "month")
    ]

    def date_if_not_null(column: str) -> Column:
        return when(col(column).isNotNull(), col("datatrade"))

    # Repartition before exploding each bar into two rows; the aggregation then needs no shuffle.
    return (
        bars.repartition("ticker")
        .select("*", inline(array(*periods)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", date_if_not_null("close_price")).alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("bar_count"),
        )
    )


def spikes(
    bars: DataFrame, factor: int = 3, length: int = 20, min_values: int = 10
) -> DataFrame:
    """Return bars whose volume is at least ``factor`` times the mean of the preceding bars."""
    lookback_window = trade_date_window().rowsBetween(-length, -1)
    volume = col("volume")
    volume_sum = col("total")
    volume_count = col("values")
    baseline = {
        "total": F.sum(volume).over(lookback_window),
        "values": count(volume).over(lookback_window),
    }
    # Use integer arithmetic so that a volume exactly on the threshold is included.
    is_spike = (
        volume.cast(_WIDE_INTEGER) * volume_count
        >= volume_sum.cast(_WIDE_INTEGER) * factor
    )
    return (
        bars.withColumns(baseline)
        .filter((volume_count >= min_values) & (volume_sum > 0) & is_spike)
        .select(
            *BAR_KEY,
            "sector",
            volume.alias("traded_volume"),
            (volume_sum / volume_count).alias("baseline_volume"),
            (volume / (volume_sum / volume_count)).alias("volume_ratio"),
        )
    )


def find_breakouts(bars: DataFrame, multiple: float = 2, horizon: int = 5) -> DataFrame:
    """Find closes that moved more than ``multiple`` times the prior ATR, with forward returns."""
    close = col("close_price")
    prior_atr = col("prior_atr")
    price_change = positive_or_null(close) - positive_or_null(col("prev_close"))
    return (
        with_atr(bars)
        .withColumns(
            {
                "prior_atr": lag("atr").over(trade_date_window()),
                "later_close": lead(close, horizon).over(trade_date_window()),
            }
        )
        .filter(
            (prior_atr > 0)
            & (F.abs(price_change) - multiple * prior_atr > _PRICE_TOLERANCE)
        )
        .select(
            *BAR_KEY,
            when(price_change > 0, "up").otherwise("down").alias("direction"),
            prior_atr,
            (price_change / prior_atr).alias("move_in_atr"),
            simple_return(col("later_close"), close).alias("forward_return"),
        )
    )


def summarise_watchlists_by_month(members: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the traded member count, total volume and most traded ticker per list and month.

    ``members`` has one row per ``list_id`` and ticker, with the list's ``member_count``.
    """
    monthly_volumes = bars.groupBy(
        "ticker", month_key(col("datatrade")).alias("trade_month")
    ).agg(F.sum("volume").alias("volume"))
    volume = col("volume")
    volume_desc_key = struct(volume.isNull(), bitwise_not(volume), "ticker")
    return (
        members.join(monthly_volumes, "ticker")
        .groupBy("list_id", "trade_month", "member_count")
        .agg(
            count("*").alias("traded_count"),
            F.sum(volume).alias("traded_volume"),
            F.min(volume_desc_key)["ticker"].alias("top_ticker"),
        )
    )
