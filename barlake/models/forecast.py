"""Forecast a bar's true range from its ticker's earlier bars.

The model is a heterogeneous autoregression in log space (Corsi, "A Simple Approximate Long-Memory
Model of Realized Volatility", 2009): a linear combination of the previous day's range and its
weekly, monthly and quarterly means. All values are relative to the monthly mean, so one model fits
tickers at any price level.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    least,
    lit,
)

from barlake.functions.prices import finite, positive_or_null
from barlake.operators.indicators import trade_date_window, with_true_range
from barlake.schemas import BAR_KEY
from barlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)

_WEEK, _MONTH, _QUARTER = 5, 20, 60
# Log ratios are clipped to this bound so that one bad quote cannot dominate the fit or a forecast.
_CLIP_BOUND = 2.0
_MAX_LOG = 700.0


@dataclass(frozen=True)
class ForecastReport:
    """Backtest results. Errors are the mean ``|ln(forecast / actual)|``; None without forecasts."""

    forecasts: DataFrame
    model_error: float | None
    naive_error: float | None


def build_examples(bars: DataFrame) -> DataFrame:
    """Build labelled examples for bars whose current and previous true ranges are positive.

    Features are computed from earlier bars only.
    """
    log_range = F.log(positive_or_null(finite(col("tr"))))
    log_price = F.log(positive_or_null(col("prev_close")))

    def trailing_mean(value: Column, window_size: int) -> Column:
        return avg(value).over(trade_date_window().rowsBetween(-window_size, -1))

    feature_exprs = {
        "yesterday": lag("log_range").over(trade_date_window()),
        "week": trailing_mean(col("log_range"), _WEEK),
        "quarter": trailing_mean(col("log_range"), _QUARTER),
        # The mean range rescaled to the current price level, which adjusts to a split immediately.
        "rescaled": trailing_mean(col("log_relative"), _MONTH) + log_price,
    }
    features = (
        with_true_range(bars)
        .withColumns({"log_range": log_range, "log_relative": log_range - log_price})
        .withColumns(
            {
                **feature_exprs,
                "baseline": trailing_mean(col("log_range"), _MONTH),
                "naive_tr": lag("tr").over(trade_date_window()),
            }
        )
        .filter((col("tr") > 0) & (col("naive_tr") > 0))
    )

    def relative_to_baseline(name: str) -> Column:
        return _clip(coalesce(col(name) - col("baseline"), lit(0.0)), _CLIP_BOUND)

    return features.select(
        *BAR_KEY,
        col("tr").alias("actual_tr"),
        "naive_tr",
        coalesce("baseline", lit(0.0)).alias("baseline"),
        array(*map(relative_to_baseline, feature_exprs)).alias("features"),
        relative_to_baseline("log_range").alias("label"),
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model to ``build_examples`` output in one pass and save it to a new path."""
    regression = LinearRegression(solver="normal", regParam=1e-6)
    regression.fit(examples.withColumn("features", array_to_vector("features"))).save(
        model_path
    )


def score(examples: DataFrame, model_path: str | None) -> DataFrame:
    """Score ``build_examples`` output with a saved model; without one, predict the monthly mean."""
    log_forecast = col("baseline")
    if model_path is not None:
        model = LinearRegressionModel.load(model_path)
        terms = [
            col("features")[i] * float(w) for i, w in enumerate(model.coefficients)
        ]
        log_forecast += sum(terms, lit(model.intercept))
    predicted = exp(_clip(log_forecast, _MAX_LOG)).alias("predicted_tr")
    return examples.select(*BAR_KEY, "actual_tr", "naive_tr", predicted)


def backtest(bars: DataFrame, train_through: int, model_path: str) -> ForecastReport:
    """Train on bars up to a trade date; compare later forecasts with a previous-day baseline."""
    examples = checkpoint(build_examples(bars))
    train_df = examples.filter(col("datatrade") <= train_through)
    has_training_data = not train_df.isEmpty()
    if has_training_data:
        train(train_df, model_path)
    else:
        log.warning("No bars up to %d to train on", train_through)
    test_df = examples.filter(col("datatrade") > train_through)
    forecasts = score(test_df, model_path if has_training_data else None)
    errors = forecasts.agg(
        *[
            avg(F.abs(F.log(name) - F.log("actual_tr")))
            for name in ("predicted_tr", "naive_tr")
        ]
    ).first()
    log.info("Mean absolute log error: model %s, naive %s", *errors)
    return ForecastReport(forecasts, *errors)


def _clip(value: Column, bound: float) -> Column:
    return least(greatest(value, lit(-bound)), lit(bound))
