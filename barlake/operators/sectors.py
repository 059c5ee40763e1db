"""Volume by sector and day, from current bars. Empty and null sectors are grouped separately."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    desc,
    grouping_id,
    row_number,
    try_divide,
)

from barlake.functions.dates import month_key
from barlake.functions.prices import percent_share, positive_or_null
from barlake.operators.order_statistics import bracketed_median, median_bracket
from barlake.operators.relational import fits_broadcast, join_null_safe
from barlake.schemas import DOUBLE, INT

SECTOR_DAY_KEYS = ("datatrade", "sector")
SECTOR_TOTAL_COLUMN = "total_sector_traded_volume"
SECTOR_SHARE_COLUMN = "frac_sector_traded_volume"


def compute_sector_totals(bars: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum volume per sector and day. The total is null if all of its volumes are null."""
    return bars.groupBy(*within, *SECTOR_DAY_KEYS).agg(
        F.sum("volume").alias(SECTOR_TOTAL_COLUMN)
    )


def can_broadcast_sector_totals(raw: DataFrame, snapshot_count: int = 1) -> bool:
    """Check whether the sector totals of ``raw`` fit the broadcast limit. Scans two columns."""
    return fits_broadcast(raw.select(*SECTOR_DAY_KEYS).distinct(), snapshot_count)


def with_sector_share(
    bars: DataFrame, within: Sequence[str] = (), few_sectors: bool = False
) -> DataFrame:
    """Add the sector's total daily volume and each bar's percentage of it.

    Without a broadcast hint, Spark shuffles the bars before it knows the size of the totals. Pass
    the result of ``can_broadcast_sector_totals`` as ``few_sectors`` to avoid that shuffle.
    """
    totals = compute_sector_totals(bars, within)
    return with_volume_share(
        bars, broadcast(totals) if few_sectors else totals, [*within, *SECTOR_DAY_KEYS]
    )


def volume_leaders(bars: DataFrame, places: int = 3) -> DataFrame:
    """Return the top ``places`` tickers by volume per sector and day, with their volume shares."""
    # Spark applies the rank limit to each group before shuffling for this window.
    rank_window = Window.partitionBy(*SECTOR_DAY_KEYS).orderBy(desc("volume"), "ticker")
    leaders = (
        bars.filter(col("volume") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
    return with_volume_share(
        leaders, compute_sector_totals(bars), SECTOR_DAY_KEYS
    ).select(
        *SECTOR_DAY_KEYS,
        "place",
        "ticker",
        col("volume").alias("traded_volume"),
        SECTOR_SHARE_COLUMN,
    )


def daily_summary(bars: DataFrame) -> DataFrame:
    """Compute total and median volume, market share and Herfindahl index per sector and day."""
    volume = col("volume")
    brackets = bars.groupBy(*SECTOR_DAY_KEYS).agg(
        median_bracket(volume).alias("bracket")
    )
    sector_metrics = (
        join_null_safe(bars, brackets, SECTOR_DAY_KEYS)
        .groupBy(*SECTOR_DAY_KEYS)
        .agg(
            count("*").alias("ticker_count"),
            F.sum(volume).alias("traded_volume"),
            F.sum(F.pow(volume, 2)).alias("squares"),
            bracketed_median(volume, col("bracket")).alias("median_volume"),
        )
    )
    sector_volume = col("traded_volume").cast(DOUBLE)
    market_volume = F.sum("traded_volume").over(Window.partitionBy("datatrade"))
    return sector_metrics.select(
        *SECTOR_DAY_KEYS,
        "ticker_count",
        "traded_volume",
        try_divide(100 * sector_volume, market_volume).alias("market_share"),
        try_divide("squares", sector_volume * sector_volume).alias("concentration"),
        "median_volume",
    )


def compute_monthly_rollup(bars: DataFrame) -> DataFrame:
    """Roll up volume and value from month, sector and ticker (level 3) to grand total (level 0)."""
    dimensions = ("trade_month", "sector", "ticker")
    measures = ("bar_count", "traded_volume", "traded_value")
    # A rollup copies its input once per level, so pre-aggregate the bars by month.
    monthly_totals = (
        bars.withColumn("trade_month", month_key(col("datatrade")))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("bar_count"),
            F.sum("volume").alias("traded_volume"),
            F.sum(positive_or_null(col("close_price")) * col("volume")).alias(
                "traded_value"
            ),
        )
    )
    level = (len(dimensions) - bit_count(grouping_id())).cast(INT)
    rollup_totals = monthly_totals.rollup(*dimensions).agg(
        level.alias("level"), *[F.sum(name).alias(name) for name in measures]
    )
    return rollup_totals.select("level", *dimensions, *measures)


def with_volume_share(
    bars: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``totals`` on ``keys`` and add each bar's percentage of the total volume."""
    joined = join_null_safe(bars, totals, keys)
    return joined.withColumn(
        SECTOR_SHARE_COLUMN, percent_share(col("volume"), col(SECTOR_TOTAL_COLUMN))
    )
