"""Rank the bars that pass all data quality rules by how likely they are to be provider errors.

A real price move or a split persists, whereas a bad quote reverts on the next one. The features
therefore measure how far a bar's close and open deviate from the prices on *both* sides, plus its
range and volume, each relative to the ticker's typical values. The fewer bars a ticker has, the
more those estimates shrink towards the market-wide ones. A multivariate Gaussian is fitted to the
inliers of all tickers, and each bar is scored by its Mahalanobis distance from it.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    median,
    percentile_approx,
    sqrt,
    struct,
)

from barlake.operators.indicators import trade_date_window
from barlake.operators.order_statistics import with_ranks
from barlake.operators.quality import with_failure_reasons, with_unit_repair
from barlake.schemas import BAR_KEY
from barlake.storage.scratch import checkpoint

FEATURES = ("close_spike", "open_spike", "range", "volume")

# The market-wide prior has the same weight as this many of a ticker's own bars.
_MIN_MARKET_BARS = 5
# Bars exceeding this many typical deviations on any feature are excluded from the fit.
_FIT_LIMIT = 6.0
# Lower bounds that prevent every tick of a nearly flat ticker from scoring as an anomaly.
_MIN_MOVE = 0.002
_MIN_SPREAD = 0.1
_RIDGE = 1e-3


@dataclass(frozen=True)
class NormalBars:
    """The feature mean and covariance of non-anomalous bars."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, features: DataFrame) -> "NormalBars":
        is_inlier = greatest(*[F.abs(name) for name in FEATURES]) <= _FIT_LIMIT
        covariances = [
            covar_pop(left, right) for left in FEATURES for right in FEATURES
        ]
        moments = (
            features.filter(is_inlier).agg(*map(avg, FEATURES), *covariances).first()
        )
        values = np.array([value or 0.0 for value in moments])
        dim = len(FEATURES)
        return cls(values[:dim], values[dim:].reshape(dim, dim) + _RIDGE * np.eye(dim))

    def distance(self) -> Column:
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        components = [
            sum(float(weight) * offset for weight, offset in zip(row, self._offsets()))
            for row in whitening
        ]
        return sqrt(sum(F.pow(component, 2) for component in components))

    def oddest_feature(self) -> Column:
        stddevs = np.sqrt(np.diag(self.covariance))
        z_scores = [
            struct(
                (F.abs(offset) / float(stddev)).alias("size"), lit(name).alias("name")
            )
            for name, offset, stddev in zip(FEATURES, self._offsets(), stddevs)
        ]
        return greatest(*z_scores)["name"]

    def _offsets(self) -> list[Column]:
        return [col(name) - float(mean) for name, mean in zip(FEATURES, self.mean)]


def build_bar_features(bars: DataFrame) -> DataFrame:
    """Compute features for every bar not flagged by the quality rules or for unit repair.

    Flagged bars are filtered out first, so they do not distort the features of adjacent bars.
    """
    ticker_window = Window.partitionBy("ticker")
    log_close = log("close_price")
    levels = {
        "range": log(log("high_price") - log("low_price") + _MIN_MOVE),
        "volume": log1p("volume"),
    }
    prev_log_close, next_log_close = (
        shift_fn(log_close).over(trade_date_window()) for shift_fn in (lag, lead)
    )

    def measure_spike(value: Column, left: Column, right: Column) -> Column:
        """Return how far a value lies beyond its non-null neighbours; 0 if it lies between them."""
        above = value - greatest(left, right)
        below = least(left, right) - value
        return greatest(above, below, lit(0.0))

    valid_bars = with_failure_reasons(with_unit_repair(bars)).filter(
        (col("reasons") == "") & col("repaired_close").isNull()
    )
    raw_features = valid_bars.select(
        *BAR_KEY,
        (log_close - prev_log_close).alias("move"),
        measure_spike(log_close, prev_log_close, next_log_close).alias("close_spike"),
        measure_spike(log("open_price"), prev_log_close, log_close).alias("open_spike"),
        *(
            (level - median(level).over(ticker_window)).alias(name)
            for name, level in levels.items()
        ),
    )
    floors = {"move": _MIN_MOVE, **dict.fromkeys(levels, _MIN_SPREAD)}
    ticker_scales = {
        f"own_{name}": median(F.abs(name)).over(ticker_window) for name in floors
    }
    raw_features = checkpoint(
        raw_features.withColumns(
            {**ticker_scales, "moves": count("move").over(ticker_window)}
        )
    )
    market_scales = raw_features.agg(
        *(percentile_approx(F.abs(name), 0.5) for name in floors)
    ).first()

    weight = col("moves") / (col("moves") + _MIN_MARKET_BARS)
    scales = {}
    for (name, floor), market_scale in zip(floors.items(), market_scales):
        ticker_scale = greatest(col(f"own_{name}"), lit(floor))
        scales[name] = F.pow(ticker_scale, weight) * F.pow(
            lit(max(market_scale or 0, floor)), 1 - weight
        )
    return raw_features.select(
        *BAR_KEY,
        *(
            (col(name) / scales.get(name, scales["move"])).alias(name)
            for name in FEATURES
        ),
    )


def score_bars(bars: DataFrame) -> DataFrame:
    """Return ``score``, ``anomaly_rank`` and ``oddest_feature`` per ``build_bar_features`` row."""
    features = build_bar_features(bars)
    model = NormalBars.fit(features)
    scored = features.select(
        *BAR_KEY,
        F.round(model.distance(), 3).alias("score"),
        model.oddest_feature().alias("oddest_feature"),
    )
    return with_ranks(scored, "score", {"anomaly": []}).drop("anomaly_count")
