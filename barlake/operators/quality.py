"""Data quality checks for stored bars and health metrics for extract batches."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    lag,
    lit,
    size,
    sort_array,
    when,
)

from barlake.functions.dates import days_between
from barlake.functions.prices import finite
from barlake.operators.clustering import reduce_by_key
from barlake.operators.indicators import trade_date_window
from barlake.schemas import BAR_KEY, BIGINT, PRICES

# A quote in the wrong currency unit is off by this factor; the detection threshold is half of it.
UNIT_FACTOR = 100
_UNIT_ERROR_MIN_RATIO = 50
_NEIGHBOUR_BARS = 5
_MIN_CLOSES = 3


def build_validation_rules() -> dict[str, Column]:
    """Return failure conditions for raw rows, in reporting order. Null comparisons do not fail."""
    prices = open_price, high, low, close_price = [finite(col(name)) for name in PRICES]
    volume = col("volume")
    return {
        "missing_price": _any_of([price.isNull() for price in prices]),
        "nonpositive_price": _any_of([price <= 0 for price in prices]),
        "high_below_low": high < low,
        "outside_range": _any_of(
            [(price > high) | (price < low) for price in (open_price, close_price)]
        ),
        "bad_volume": volume.isNull() | (volume < 0),
        "future_trade": col("datatrade") > col("dataproc"),
    }


def with_failure_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated names of failed rules, or ``''`` for a valid row."""
    failures = [when(rule, name) for name, rule in build_validation_rules().items()]
    return raw.withColumn("reasons", concat_ws(",", *failures))


def compute_batch_health(raw: DataFrame) -> DataFrame:
    """Compute total, new, incomplete and repaired counts and the maximum lag per run date."""
    is_incomplete = (
        _any_of([finite(col(name)).isNull() for name in PRICES])
        | col("volume").isNull()
    )
    keys = [*BAR_KEY, "dataproc"]
    count_flags = {
        "row_count": lit(True),
        "incomplete_count": is_incomplete,
        "repaired_count": col("is_repaired").eqNullSafe(True),
    }
    rows = raw.select(
        *keys, *[flag.cast(BIGINT).alias(name) for name, flag in count_flags.items()]
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in count_flags])

    # The first-run window and the ticker count share a single shuffle by ticker.
    first_run = F.min("dataproc").over(Window.partitionBy(*BAR_KEY))
    versions = reduce_by_key(rows, keys, sum_counts, together=True).withColumns(
        {
            "bar_count": lit(1),
            "new_bar_count": (col("dataproc") == first_run).cast("int"),
        }
    )
    count_columns = (
        "row_count",
        "bar_count",
        "new_bar_count",
        "incomplete_count",
        "repaired_count",
    )
    aggregates = [
        *[F.sum(name).alias(name) for name in count_columns],
        F.min("datatrade").alias("datatrade"),
    ]
    run_metrics = (
        versions.groupBy("ticker", "dataproc")
        .agg(*aggregates)
        .groupBy("dataproc")
        .agg(count("*").alias("ticker_count"), *aggregates)
    )
    previous_row_count = lag("row_count").over(Window.orderBy("dataproc"))
    return run_metrics.select(
        "dataproc",
        "row_count",
        "ticker_count",
        *count_columns[1:],
        days_between(col("datatrade"), col("dataproc")).alias("max_lag_days"),
        (col("row_count") - previous_row_count).alias("row_change"),
    )


def find_unit_errors(bars: DataFrame) -> DataFrame:
    """Return current bars whose close is off from the rolling median by a factor of about 100."""
    unit_errors = with_unit_repair(bars).filter(col("repaired_close").isNotNull())
    return unit_errors.select(
        *BAR_KEY, "close_price", "typical_close", "repaired_close", "is_repaired"
    )


def with_unit_repair(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close and add ``repaired_close``, null unless the unit is wrong."""
    close = col("close_price")
    centred_window = trade_date_window().rowsBetween(-_NEIGHBOUR_BARS, _NEIGHBOUR_BARS)
    closes = col("closes")
    middle_values = [closes[floor((size(closes) - offset) / 2)] for offset in (1, 0)]
    ratio = close / col("typical_close")
    repaired_close = when(ratio > _UNIT_ERROR_MIN_RATIO, close / UNIT_FACTOR).when(
        ratio < 1 / _UNIT_ERROR_MIN_RATIO, close * UNIT_FACTOR
    )
    return (
        bars.filter(close > 0)
        .withColumn("closes", sort_array(collect_list(close).over(centred_window)))
        .withColumn(
            "typical_close", when(size(closes) >= _MIN_CLOSES, sum(middle_values) / 2)
        )
        .withColumn("repaired_close", repaired_close)
        .drop("closes")
    )


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions)
