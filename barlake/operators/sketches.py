"""Approximate quantiles and distinct counts using mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from barlake.functions.dates import date_key, date_from_key, month_key
from barlake.operators.indicators import with_true_range
from barlake.schemas import BAR_KEY, BIGINT, INT, declare

RUN_SUMMARY_SCHEMA = declare(
    dataproc=INT, row_count=BIGINT, tickers=BinaryType(), bars=BinaryType()
)

# 2**14 registers give a standard error of 0.8 percent in at most 8 KiB per sketch.
_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_range_quantiles(bars: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of true range as a percentage of the close, per month and sector."""
    close = col("close_price")
    quantiles = percentile_approx(
        100 * col("tr") / close, list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        with_true_range(bars)
        .filter((close > 0) & col("tr").isNotNull())
        .groupBy(month_key(col("datatrade")).alias("trade_month"), "sector")
        .agg(
            count("*").alias("bar_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def run_summaries(raw: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of tickers and bars per run date."""
    # Hash the values first, because a sketch would skip the empty string.
    return raw.groupBy("dataproc").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
        hll_sketch_agg(xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
    )


def estimate_trailing_coverage(
    summaries: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count rows and estimate distinct tickers and bars in the window ending on each run date."""
    run_date = date_from_key(col("dataproc"))
    exploded = summaries.select(
        "*",
        explode(sequence(run_date, date_add(run_date, window_days - 1))).alias(
            "window_end"
        ),
    )
    return (
        exploded.groupBy(date_key(col("window_end")).alias("end"))
        .agg(F.max("dataproc").alias("dataproc"), *_merged())
        .filter(col("dataproc") == col("end"))
        .drop("end")
    )


def estimate_coverage_between(
    summaries: DataFrame, start_date: int, end_date: int
) -> DataFrame:
    """Count rows and estimate distinct tickers and bars over an inclusive range of run dates."""
    return summaries.filter(col("dataproc").between(start_date, end_date)).agg(
        *_merged()
    )


def _merged() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("tickers")).alias("approx_tickers"),
        hll_sketch_estimate(hll_union_agg("bars")).alias("approx_bars"),
    ]
