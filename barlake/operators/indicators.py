"""True range and its simple moving average (ATR), computed over current bars.

Windows are row-based, not date-based: the previous bar is used regardless of its age, early bars
use a partial window, and nulls count towards the window length but are excluded from the mean. All
windows here share one shuffle by ticker.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, lag

from barlake.functions.prices import true_range

ATR_LENGTH = 14
RANGE_COLUMNS = ("high_price", "low_price", "close_price")


def trade_date_window(series: Sequence[str] = ("ticker",)) -> WindowSpec:
    """Return a window partitioned by ``series`` and ordered by ascending trade date."""
    return Window.partitionBy(*series).orderBy("datatrade")


def trailing_window(length: int, series: Sequence[str] = ("ticker",)) -> WindowSpec:
    """Return a window over the last ``length`` bars, including the current one."""
    return trade_date_window(series).rowsBetween(1 - length, Window.currentRow)


def with_previous_close(
    bars: DataFrame, series: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Add ``prev_close``. Null closes are propagated, not skipped."""
    return bars.withColumn(
        "prev_close", lag("close_price").over(trade_date_window(series))
    )


def with_true_range(bars: DataFrame, series: Sequence[str] = ("ticker",)) -> DataFrame:
    """Add ``prev_close`` and ``tr``."""
    return with_previous_close(bars, series).withColumn(
        "tr", true_range(col("high_price"), col("low_price"), col("prev_close"))
    )


def with_atr(
    bars: DataFrame, length: int = ATR_LENGTH, series: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Add ``prev_close``, ``tr`` and ``atr``, the simple average of ``tr`` over ``length`` bars."""
    bars_with_tr = with_true_range(bars, series)
    return bars_with_tr.withColumn(
        "atr", avg("tr").over(trailing_window(length, series))
    )


def with_atr_lengths(bars: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Add ``prev_close``, ``tr`` and one ``atr_<length>`` column per window length."""
    averages = {
        f"atr_{length}": avg("tr").over(trailing_window(length)) for length in lengths
    }
    return with_true_range(bars).withColumns(averages)
