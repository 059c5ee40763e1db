"""Transform raw history into one refined row per current bar, with volume share and true range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from barlake.functions.dates import to_date_key
from barlake.operators.indicators import ATR_LENGTH, with_atr
from barlake.operators.sectors import (
    SECTOR_SHARE_COLUMN,
    SECTOR_TOTAL_COLUMN,
    can_broadcast_sector_totals,
    with_sector_share,
)
from barlake.operators.versions import (
    BAR_VALUE_COLUMNS,
    get_bars_as_of,
    get_current_bars,
)
from barlake.schemas import BAR_KEY, REFINED_STOCKS, conform_to_schema

REFINED_COLUMN_MAPPING = {"long_name": "name", "volume": "traded_volume"}


def refine(raw: DataFrame, run_date: int, atr_length: int = ATR_LENGTH) -> DataFrame:
    """Build refined rows from the full history in ``raw``, with ``dataproc`` set to ``run_date``.

    A large history is shuffled once, by ticker. A small one is not checked for ticker skew, and
    so is shuffled twice: by bar key to deduplicate versions, and by ticker for the windows.
    """
    bars = with_atr(get_current_bars(raw, *BAR_VALUE_COLUMNS), atr_length)
    return bars_to_refined(
        with_sector_share(bars, few_sectors=can_broadcast_sector_totals(raw)), run_date
    )


def refine_as_of(raw: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Build a refined snapshot as of each cutoff run date, with ``dataproc`` set to that date."""
    bars = with_atr(
        get_bars_as_of(raw, cutoffs, *BAR_VALUE_COLUMNS), series=("as_of", "ticker")
    )
    bars_with_share = with_sector_share(
        bars, ["as_of"], can_broadcast_sector_totals(raw, len(cutoffs))
    )
    return bars_to_refined(bars_with_share, col("as_of"))


def with_run_date(rows: DataFrame, run_date: int | Column) -> DataFrame:
    """Set ``dataproc``, the processing date, to ``run_date``."""
    return rows.withColumn("dataproc", lit(run_date))


def bars_to_refined(bars: DataFrame, run_date: int | Column) -> DataFrame:
    """Set the run date on bars with indicators and conform them to the refined schema."""
    return conform_to_schema(
        with_run_date(bars, run_date).withColumnsRenamed(REFINED_COLUMN_MAPPING),
        REFINED_STOCKS,
    )


def refined_to_bars(refined: DataFrame) -> DataFrame:
    """Convert refined rows to current bars, so that reports need not deduplicate versions again."""
    bars = refined.withColumnsRenamed(
        {new: old for old, new in REFINED_COLUMN_MAPPING.items()}
    )
    return bars.drop(SECTOR_TOTAL_COLUMN, SECTOR_SHARE_COLUMN)


def find_restated_indicators(
    raw: DataFrame, cutoff: int, tolerance: float = 1e-9
) -> DataFrame:
    """Return bars whose indicators as of run ``cutoff`` were restated by later runs."""
    measures = {"tr": "tr", "atr": "atr", "sector_total": SECTOR_TOTAL_COLUMN}
    snapshot_dates = {"old": cutoff, "new": to_date_key(date.max)}
    pivot_columns = [
        F.max(when(col("dataproc") == as_of, col(column))).alias(f"{prefix}_{name}")
        for name, column in measures.items()
        for prefix, as_of in snapshot_dates.items()
    ]
    is_restated = lit(False)
    for name in measures:
        old = col(f"old_{name}")
        new = col(f"new_{name}")
        is_restated |= (old.isNull() != new.isNull()) | (F.abs(old - new) > tolerance)
    return (
        refine_as_of(raw, list(snapshot_dates.values()))
        .groupBy(*BAR_KEY)
        .agg(*pivot_columns, F.min("dataproc").alias("first_published"))
        .filter((col("first_published") == cutoff) & is_restated)
        .drop("first_published")
    )
