"""Portfolio returns, one-day historical value at risk (VaR) and expected shortfall."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    inline,
    size,
    sort_array,
    struct,
    transform,
)

from barlake.operators.clustering import task_count
from barlake.operators.relational import join_null_safe
from barlake.operators.returns import (
    TRADING_DAYS_PER_YEAR,
    adjust_for_splits,
    compute_plausible_returns,
)

# A loss must exceed VaR by more than this, so that rounding errors do not count as breaches.
_TOLERANCE = 1e-9


def compute_split_adjusted_returns(bars: DataFrame, events: DataFrame) -> DataFrame:
    """Compute ``daily_return`` adjusted for the splits in ``events``, excluding bad quotes."""
    adjusted_bars = adjust_for_splits(bars, events).withColumnRenamed(
        "adjusted_close", "close_price"
    )
    return compute_plausible_returns(adjusted_bars).select(
        "ticker", "datatrade", "daily_return"
    )


def compute_equal_weight_returns(
    members: DataFrame, returns: DataFrame, estimated_days: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Count the distinct members with a return and average their returns, per ``list_id`` and day.

    Returns are summed as decimals, so that lists with the same members get identical results. A
    ticker on most lists is a skewed key that the join splits. Aggregation follows the repartition,
    since each join task sees most lists and would hold a partial sum for every list and day.
    ``estimated_days`` approximates the number of returns per ticker and only sets the task count.
    """
    decimal_returns = returns.withColumn(
        "daily_return", col("daily_return").cast("decimal(28, 26)")
    )
    joined = join_null_safe(
        members.select("list_id", "ticker"), decimal_returns, ["ticker"]
    )
    joined = joined.repartition(
        task_count(joined, members.count() * estimated_days), "list_id", "datatrade"
    )
    return joined.groupBy("list_id", "datatrade").agg(
        count("*").alias("priced_count"),
        (F.sum("daily_return").cast("double") / count("*")).alias("portfolio_return"),
    )


def value_at_risk(
    portfolio_returns: DataFrame, window: int = 100, tail: int = 5
) -> DataFrame:
    """Compute historical VaR and expected shortfall for days with a full lookback window.

    Both use the ``tail`` worst of a list's ``window`` preceding days. ``value_at_risk`` is the
    smallest of those losses, ``expected_shortfall`` is their mean, and ``breached`` flags days whose
    loss exceeds VaR. Each list has one row per day, which bounds the size of its collected series.
    """
    if not 0 < tail <= window:
        raise ValueError(f"The tail has to be 1 to {window} days, not {tail}")
    day_struct = struct("datatrade", "priced_count", "portfolio_return")
    series = portfolio_returns.groupBy("list_id").agg(
        sort_array(collect_list(day_struct)).alias("days")
    )
    series = series.withColumn("returns", col("days.portfolio_return"))

    def with_tail_returns(day: Column, index: Column) -> Column:
        lookback_returns = sort_array(F.slice("returns", index + 1, window))
        return day.withField("worst", F.slice(lookback_returns, 1, tail))

    evaluated_days = transform(
        F.slice("days", window + 1, size("days")), with_tail_returns
    )
    var_threshold = element_at("worst", tail)
    return series.select("list_id", inline(evaluated_days)).select(
        "list_id",
        "datatrade",
        "priced_count",
        "portfolio_return",
        (0 - var_threshold).alias("value_at_risk"),
        (0 - sum(col("worst")[n] for n in range(tail)) / tail).alias(
            "expected_shortfall"
        ),
        (col("portfolio_return") < var_threshold - _TOLERANCE).alias("breached"),
    )
