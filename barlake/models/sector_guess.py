"""Impute sectors missing from the provider's data, based on each ticker's returns.

Uses a nearest-centroid classifier. After subtracting the market return, a sector's centroid is the
mean daily return of its training tickers, and each ticker is assigned the sector whose centroid it
correlates with best. Every fifth labelled ticker is held out of training to measure accuracy.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from barlake.operators.order_statistics import with_position
from barlake.operators.relational import broadcast_if_small, greatest_row
from barlake.operators.returns import (
    is_plausible_return,
    with_market_return,
    with_returns,
)
from barlake.schemas import STRING
from barlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)

TRAIN = "train"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class ImputationReport:
    """``accuracy`` is None if no ticker was held out."""

    proposals: DataFrame
    held_out: int
    accuracy: float | None


def assign_ticker_roles(
    bars: DataFrame, min_bars: int = 60, holdout_every: int = 5
) -> DataFrame:
    """Return the latest sector and the ``role`` of each ticker with at least ``min_bars`` bars."""
    tickers = greatest_row(
        bars, ["ticker"], ["datatrade", "sector"], bar_count=count("*")
    )
    tickers = tickers.filter(col("bar_count") >= min_bars).select(
        "ticker", col("sector").alias("known_sector")
    )
    is_labelled = coalesce(col("known_sector") != "", lit(False))
    role = when(col("position") % holdout_every == 0, HOLDOUT).otherwise(TRAIN)
    labelled = with_position(tickers.filter(is_labelled), "ticker")
    unlabelled = tickers.filter(~is_labelled).withColumn("role", lit(UNLABELLED))
    return labelled.withColumn("role", role).drop("position").unionByName(unlabelled)


def impute_sectors(bars: DataFrame) -> ImputationReport:
    """Predict the sector of every held-out and unlabelled ticker."""
    bars = checkpoint(
        with_returns(bars).select("ticker", "datatrade", "sector", "daily_return")
    )
    roles = checkpoint(assign_ticker_roles(bars))
    is_training = col("role") == TRAIN
    residuals = with_market_return(bars.filter(is_plausible_return())).select(
        "ticker",
        "datatrade",
        (col("daily_return") - col("market_return")).alias("residual"),
    )
    centroids = checkpoint(
        residuals.join(roles.filter(is_training), "ticker")
        .groupBy("datatrade", col("known_sector").alias("sector"))
        .agg(avg("residual").alias("centroid"))
    )
    target_tickers = roles.filter(~is_training)
    best_matches = _best_matching_sectors(
        residuals.join(target_tickers, "ticker", "left_semi"), centroids
    )

    # Tickers without usable returns fall back to the most frequent training sector.
    sector_counts = roles.filter(is_training).groupBy("known_sector").count()
    most_frequent = sector_counts.orderBy(desc("count"), "known_sector").first()
    fallback = lit(most_frequent.known_sector if most_frequent else None).cast(STRING)
    predictions = checkpoint(
        target_tickers.join(best_matches, "ticker", "left").select(
            "ticker",
            "role",
            "known_sector",
            coalesce("sector", fallback).alias("predicted_sector"),
        )
    )
    is_correct = col("predicted_sector").eqNullSafe(col("known_sector")).cast("int")
    holdout_count, accuracy = (
        predictions.filter(col("role") == HOLDOUT)
        .agg(count("*"), avg(is_correct))
        .first()
    )
    log.info("Accuracy on %d held-out tickers: %s", holdout_count, accuracy)
    return ImputationReport(predictions, holdout_count, accuracy)


def _best_matching_sectors(residuals: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each ticker's best-correlated sector, down-weighting those with few shared days."""
    residual = col("residual")
    centroid = col("centroid")
    stddev_product = stddev_pop(residual) * stddev_pop(centroid)
    correlation = try_divide(covar_pop(residual, centroid), stddev_product)
    scores = (
        residuals.join(broadcast_if_small(centroids), "datatrade")
        .groupBy("ticker", "sector")
        .agg((correlation * sqrt(count("*") - 1)).alias("fit"))
        .filter(col("fit").isNotNull())
    )
    return greatest_row(scores, ["ticker"], ["fit", "sector"]).drop("fit")
