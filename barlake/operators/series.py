"""Collect per-ticker return series and convert them to NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, max_by, struct, when

from barlake.operators.returns import is_plausible_return, with_returns


def build_return_series(bars: DataFrame) -> DataFrame:
    """Collect each ticker's plausible returns, at most one per day, into a ``returns`` array.

    If the bars have a ``sector`` column, include its value from the latest bar.
    """
    observation = when(is_plausible_return(), struct("datatrade", "daily_return"))
    latest_sector = (
        [max_by("sector", "datatrade").alias("sector")]
        if "sector" in bars.columns
        else []
    )
    return (
        with_returns(bars)
        .groupBy("ticker")
        .agg(*latest_sector, collect_list(observation).alias("returns"))
    )


def get_trade_dates(returns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the sorted, distinct trade dates across all return series."""
    return np.sort(
        pc.unique(pc.struct_field(pc.list_flatten(returns), "datatrade")).to_numpy()
    )


def as_matrix(
    returns: pa.Array | pa.ChunkedArray, trade_dates: np.ndarray, missing: float
) -> np.ndarray:
    """Build a series-by-date return matrix; ``trade_dates`` must cover every date in the series."""
    observations = pc.list_flatten(returns)
    row_indices = np.repeat(
        np.arange(len(returns)), pc.list_value_length(returns).to_numpy()
    )
    column_indices = np.searchsorted(
        trade_dates, pc.struct_field(observations, "datatrade").to_numpy()
    )
    matrix = np.full((len(returns), len(trade_dates)), missing, dtype=np.float64)
    matrix[row_indices, column_indices] = pc.struct_field(
        observations, "daily_return"
    ).to_numpy()
    return matrix
