"""Recursive indicators, which depend on their own previous value and cannot use window functions.

Each ticker's current bars, at most one per day, are collected into one row. A NumPy kernel then
iterates over time steps, vectorised across all tickers in an Arrow batch.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, when
from pyspark.sql.types import StructType

from barlake.operators.indicators import ATR_LENGTH, with_atr
from barlake.schemas import BAR_KEY, BOOLEAN, DOUBLE, declare

_PRICE_TOLERANCE = 1e-9

Kernel = Callable[[pa.RecordBatch, Iterator[np.ndarray]], list[pa.Array]]


def with_wilder_atr(bars: DataFrame, length: int = ATR_LENGTH) -> DataFrame:
    """Compute ``tr``, the simple ``atr`` and ``wilder_atr``, the smoothed ATR in charting tools.

    Wilder's ATR is seeded with the mean of a ticker's first ``length`` true ranges, then smoothed
    exponentially with a factor of ``1 / length``. A null true range leaves it unchanged.
    """
    atr_bars = with_atr(bars, length).select(*BAR_KEY, "tr", "atr")
    return _apply_kernel_by_ticker(
        atr_bars, partial(_wilder_atr_kernel, length), declare(wilder_atr=DOUBLE)
    )


def compute_trailing_stops(bars: DataFrame, multiple: float = 3) -> DataFrame:
    """Compute a trailing stop ``multiple`` ATRs from the close, starting on the long side.

    The stop only ever tightens. When the close crosses it, it flips to the other side.
    """
    valid_bars = (
        with_atr(bars)
        .filter((col("close_price") > 0) & col("atr").isNotNull())
        .select(*BAR_KEY, "close_price", "atr")
    )
    kernel_schema = declare(is_long=BOOLEAN, stop_price=DOUBLE, flipped=BOOLEAN)
    side = when(col("is_long"), "long").otherwise("short")
    return _apply_kernel_by_ticker(
        valid_bars, partial(_trailing_stop_kernel, multiple), kernel_schema
    ).select(*BAR_KEY, side.alias("side"), "stop_price", "flipped")


def _apply_kernel_by_ticker(
    bars: DataFrame, kernel: Kernel, kernel_schema: StructType
) -> DataFrame:
    """Add the columns that ``kernel`` computes from each ticker's bars, sorted by trade date."""
    value_columns = [name for name in bars.columns if name not in BAR_KEY]
    series = bars.groupBy("ticker").agg(
        sort_array(collect_list(struct("datatrade", *value_columns))).alias("bars")
    )
    output_schema = StructType(
        [*bars.select(*BAR_KEY, *value_columns).schema, *kernel_schema]
    )
    return series.mapInArrow(
        partial(_run_kernel, kernel, output_schema.names), output_schema
    )


def _run_kernel(
    kernel: Kernel, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["bars"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        steps = (
            offsets[lengths > step] + step for step in range(lengths.max(initial=0))
        )
        flat_bars = pa.RecordBatch.from_struct_array(batch["bars"].flatten())
        tickers = batch["ticker"].take(np.repeat(np.arange(len(lengths)), lengths))
        yield pa.record_batch(
            [tickers, *flat_bars.columns, *kernel(flat_bars, steps)], names
        )


def _wilder_atr_kernel(
    length: int, bars: pa.RecordBatch, steps: Iterator[np.ndarray]
) -> list[pa.Array]:
    """Compute Wilder's ATR. The nth array in ``steps`` indexes each ticker's nth bar."""
    is_valid = bars["tr"].is_valid().to_numpy(zero_copy_only=False)
    true_ranges = bars["tr"].fill_null(0.0).to_numpy()
    valid_count = is_valid.astype(np.int64)
    smoothed_sum = true_ranges.copy()
    next(steps, None)
    for idx in steps:
        valid_count[idx] += valid_count[idx - 1]
        prev_sum = smoothed_sum[idx - 1]
        # During the warm-up period, accumulate the true ranges without decay.
        decayed_sum = np.where(
            valid_count[idx] > length, prev_sum * (length - 1) / length, prev_sum
        )
        smoothed_sum[idx] = np.where(
            is_valid[idx], decayed_sum + true_ranges[idx], prev_sum
        )
    return [pa.array(smoothed_sum / length, mask=valid_count < length)]


def _trailing_stop_kernel(
    multiple: float, bars: pa.RecordBatch, steps: Iterator[np.ndarray]
) -> list[pa.Array]:
    close = bars["close_price"].to_numpy()
    distance = multiple * bars["atr"].to_numpy()
    side = np.ones(len(close))
    stop = close - distance
    flipped = np.zeros(len(close), dtype=bool)
    next(steps, None)
    for idx in steps:
        prev_side = side[idx - 1]
        prev_stop = stop[idx - 1]
        flipped[idx] = prev_side * (prev_stop - close[idx]) > _PRICE_TOLERANCE
        side[idx] = np.where(flipped[idx], -prev_side, prev_side)
        new_stop = close[idx] - side[idx] * distance[idx]
        tighter_stop = prev_side * np.maximum(
            prev_side * prev_stop, prev_side * new_stop
        )
        stop[idx] = np.where(flipped[idx], new_stop, tighter_stop)
    return [pa.array(side > 0), pa.array(stop), pa.array(flipped)]
