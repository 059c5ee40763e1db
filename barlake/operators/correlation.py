"""Find tickers in the same sector whose daily returns are correlated.

Each correlation uses only the days common to both tickers, so an index over whole series cannot
prune candidate pairs, and the computation is quadratic in sector size. Candidate pairs are never
materialised as rows, though. Each sector is split into blocks of bounded size, and each task
compares a pair of blocks (a tile) by matrix multiplication, emitting only the matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from barlake.operators.components import merge_labels, connected_components
from barlake.operators.relational import join_null_safe
from barlake.operators.series import as_matrix, build_return_series, get_trade_dates
from barlake.schemas import BIGINT, DOUBLE, INT, STRING, declare
from barlake.storage.scratch import checkpoint

_PAIRS_SCHEMA = declare(
    ticker_a=STRING,
    ticker_b=STRING,
    sector=STRING,
    common_days=BIGINT,
    correlation=DOUBLE,
)
_EDGES_SCHEMA = declare(node=STRING, root=STRING)

_TILE_KEYS = ("sector", "low", "high")
_CHUNK_ROWS = 128
# A variance this small relative to its sum of squares is rounding error and is treated as zero.
_ZERO_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ComovementAnalyzer:
    """Matches tickers whose return correlation reaches ``threshold`` over at least ``min_days``.

    A ticker's sector comes from its latest bar; tickers without a sector are never matched.
    ``block_size`` affects only how the work is partitioned, not the result.
    """

    threshold: float = 0.8
    min_days: int = 60
    block_size: int = 2048

    def pairs(self, bars: DataFrame) -> DataFrame:
        """Return all correlated pairs, with ``ticker_a`` sorting before ``ticker_b``."""
        tiles = self._tiles(checkpoint(build_return_series(bars)))
        return tiles.applyInArrow(lambda tile: self._tile_pairs(tile), _PAIRS_SCHEMA)

    def groups(self, bars: DataFrame) -> DataFrame:
        """Assign each ticker to a connected component, identified by its minimum ticker."""
        series = checkpoint(build_return_series(bars))
        edges = self._tiles(series).applyInArrow(
            lambda tile: self._tile_links(tile), _EDGES_SCHEMA
        )
        roots = connected_components(edges).withColumnRenamed("node", "ticker")
        sizes = roots.groupBy(col("root").alias("group_id")).agg(
            count("*").alias("others")
        )
        members = series.join(roots, "ticker", "left").select(
            "ticker", coalesce("root", "ticker").alias("group_id")
        )
        return join_null_safe(members, sizes, ["group_id"], "left").select(
            "ticker", "group_id", (coalesce("others", lit(0)) + 1).alias("group_size")
        )

    def _tiles(self, series: DataFrame) -> GroupedData:
        """Replicate each eligible series to every tile containing its block and group by tile."""
        eligible = series.filter(
            (col("sector") != "") & (size("returns") >= self.min_days)
        )
        block_counts = eligible.groupBy("sector").agg(
            ceil(count("*") / self.block_size).cast(INT).alias("blocks")
        )
        return (
            join_null_safe(eligible, block_counts, ["sector"])
            .withColumn("block", pmod(xxhash64("ticker"), "blocks").cast(INT))
            .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
            .select(
                "sector",
                least("block", "other").alias("low"),
                greatest("block", "other").alias("high"),
                "block",
                "ticker",
                "returns",
            )
            .repartition(*_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
        )

    def _tile_pairs(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        empty = (np.empty(0, np.int64),) * 3 + (np.empty(0),)
        left, right, days, correlation = map(
            np.concatenate, zip(empty, *self._matches(tile))
        )
        columns = [
            tile["ticker"].take(np.minimum(left, right)),
            tile["ticker"].take(np.maximum(left, right)),
            tile["sector"].take(left),
            days,
            correlation,
        ]
        return pa.table(columns, _PAIRS_SCHEMA.names)

    def _tile_links(self, tile: pa.Table) -> pa.Table:
        """Reduce the tile's matches to at most one edge per ticker, preserving connectivity."""
        tile = tile.sort_by("ticker")
        labels = np.arange(len(tile))
        for left, right, _, _ in self._matches(tile):
            labels = merge_labels(labels, left, right)
        nodes = np.flatnonzero(labels != np.arange(len(tile)))
        tickers = tile["ticker"]
        return pa.table(
            [tickers.take(nodes), tickers.take(labels[nodes])], _EDGES_SCHEMA.names
        )

    def _matches(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, common day counts and correlations of matching pairs, in chunks."""
        returns = as_matrix(
            tile["returns"], get_trade_dates(tile["returns"]), missing=np.nan
        )
        mask = (~np.isnan(returns)).astype(np.float64)
        centred = np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))
        block = tile["block"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left_indices = np.flatnonzero(block == low)
        right_indices = np.flatnonzero(block == high)
        right_values = centred[right_indices]
        right_mask = mask[right_indices]

        for start in range(0, len(left_indices), _CHUNK_ROWS):
            chunk = left_indices[start : start + _CHUNK_ROWS]
            offset = start if low == high else 0
            days, correlation = pairwise_correlation(
                centred[chunk], mask[chunk], right_values[offset:], right_mask[offset:]
            )
            is_match = (days >= self.min_days) & (correlation >= self.threshold)
            rows, columns = np.nonzero(
                np.triu(is_match, 1) if low == high else is_match
            )
            yield (
                chunk[rows],
                right_indices[offset + columns],
                days[rows, columns].astype(np.int64),
                correlation[rows, columns],
            )


def pairwise_correlation(
    x: np.ndarray, x_mask: np.ndarray, y: np.ndarray, y_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return common day counts and Pearson correlations for all row pairs of ``x`` and ``y``.

    Each correlation uses only the pair's common days. Missing values must be 0 in both the data
    and its mask. The correlation is NaN if either series is constant.
    """
    days = x_mask @ y_mask.T
    x_sum, y_sum = x @ y_mask.T, x_mask @ y.T
    x_sum_sq = (x * x) @ y_mask.T
    y_sum_sq = x_mask @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        x_sq_dev = x_sum_sq - x_sum**2 / days
        y_sq_dev = y_sum_sq - y_sum**2 / days
        correlation = (x @ y.T - x_sum * y_sum / days) / np.sqrt(x_sq_dev * y_sq_dev)
    has_variance = (x_sq_dev > _ZERO_VARIANCE_TOLERANCE * x_sum_sq) & (
        y_sq_dev > _ZERO_VARIANCE_TOLERANCE * y_sum_sq
    )
    return days, np.where(has_variance, np.minimum(correlation, 1.0), np.nan)
