"""Deduplicate and compare bar versions. The raw table stores a new version on every fetch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from barlake.functions.dates import days_between
from barlake.functions.prices import finite
from barlake.operators.as_of import greatest_row_as_of
from barlake.operators.relational import greatest_row_bounded
from barlake.schemas import BAR_KEY, DOUBLE, PRICES, RAW_STOCKS

# The most recently fetched version of a bar takes precedence. The other columns only break ties
# within a run, so the result is deterministic regardless of input order.
VERSION_ORDER = (
    "dataproc",
    "volume",
    "close_price",
    "high_price",
    "low_price",
    "open_price",
    "is_repaired",
    "sector",
    "long_name",
)
BAR_VALUE_COLUMNS = VERSION_ORDER[1:]


def with_finite_prices(bars_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars_df.withColumns(
        {name: finite(col(name)) for name in PRICES if name in bars_df.columns}
    )


def get_current_bars(
    raw_df: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return the latest version for each ticker and trade date, preserving its null values.

    Pass ``columns`` to select a subset. Lower-priority tie-breakers cannot affect the selected
    values, so they are neither read nor shuffled.
    """
    columns = columns or VERSION_ORDER
    order_columns = _get_ordering_columns(columns)
    latest_df = greatest_row_bounded(
        with_finite_prices(raw_df), BAR_KEY, order_columns, **aggregates
    )
    return latest_df.select(*BAR_KEY, *columns, *aggregates)


def get_bars_as_of(
    raw_df: DataFrame, cutoffs: Sequence[int], *columns: str
) -> DataFrame:
    """Return the latest bars as of each run date in ``cutoffs``, with the cutoff in ``as_of``."""
    columns = columns or VERSION_ORDER
    latest_df = greatest_row_as_of(
        with_finite_prices(raw_df),
        BAR_KEY,
        _get_ordering_columns(columns),
        col("dataproc"),
        cutoffs,
    )
    return latest_df.select("as_of", *BAR_KEY, *columns)


def get_changed_versions(raw_df: DataFrame) -> DataFrame:
    """Return each bar's first version and every later version that differs from the previous one."""
    versions_df = _versions_with_previous(raw_df, BAR_VALUE_COLUMNS)
    has_changed = ~struct(*BAR_VALUE_COLUMNS).eqNullSafe(col("previous"))
    return versions_df.filter(has_changed).select(*RAW_STOCKS.names)


def find_revisions(raw_df: DataFrame) -> DataFrame:
    """Return one row for each price or volume revised by a later run."""
    fields = (*PRICES, "volume")
    field_diffs = [
        struct(
            lit(field).alias("field"),
            col(f"previous.{field}").cast(DOUBLE).alias("old_value"),
            col(field).cast(DOUBLE).alias("new_value"),
            col(field).eqNullSafe(col(f"previous.{field}")).alias("same"),
        )
        for field in fields
    ]
    return (
        _versions_with_previous(raw_df, fields)
        .filter(col("prev_dataproc").isNotNull())
        .select(*BAR_KEY, "dataproc", "prev_dataproc", inline(array(*field_diffs)))
        .filter(~col("same"))
        .select(
            *BAR_KEY,
            "dataproc",
            "field",
            "prev_dataproc",
            "old_value",
            "new_value",
            days_between(col("datatrade"), col("dataproc")).alias("days_after_trade"),
        )
    )


def compute_settlement_times(raw_df: DataFrame) -> DataFrame:
    """Count bars by the number of days from trade date until their prices and volume were final."""
    fields = (*PRICES, "volume")
    settled_df = (
        _versions_with_previous(raw_df, fields)
        .filter(~struct(*fields).eqNullSafe(col("previous")))
        .groupBy(*BAR_KEY)
        .agg(
            F.max("dataproc").alias("settled_on"), (count("*") > 1).alias("was_revised")
        )
    )
    histogram_df = settled_df.groupBy(
        days_between(col("datatrade"), col("settled_on")).alias("days_after_trade")
    ).agg(count("*").alias("bar_count"), count_if("was_revised").alias("revised_count"))
    cumulative_count = F.sum("bar_count").over(Window.orderBy("days_after_trade"))
    total_count = F.sum("bar_count").over(Window.partitionBy())
    return histogram_df.withColumn("settled_share", cumulative_count / total_count)


def build_company_periods(raw_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each ticker's name and sector; ``valid_to`` is exclusive."""
    order_columns = ["datatrade", "sector", "long_name"]
    snapshots_df = greatest_row_bounded(raw_df, ["ticker", "dataproc"], order_columns)
    ticker_window = Window.partitionBy("ticker").orderBy("dataproc")
    profile = struct("long_name", "sector")
    period_starts_df = snapshots_df.withColumns(
        {
            "is_start": ~profile.eqNullSafe(lag(profile).over(ticker_window)),
            "position": row_number().over(ticker_window),
            "end_position": count("*").over(Window.partitionBy("ticker")) + 1,
        }
    ).filter("is_start")
    next_position = coalesce(lead("position").over(ticker_window), "end_position")
    return period_starts_df.select(
        "ticker",
        col("dataproc").alias("valid_from"),
        lead("dataproc").over(ticker_window).alias("valid_to"),
        "long_name",
        "sector",
        (next_position - col("position")).alias("run_count"),
    )


def _get_ordering_columns(columns: Sequence[str]) -> tuple[str, ...]:
    return VERSION_ORDER[: max(VERSION_ORDER.index(name) for name in columns) + 1]


def _versions_with_previous(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per bar and run, and add the values of the bar's previous version."""
    order_columns = _get_ordering_columns(columns)[1:]
    versions_df = greatest_row_bounded(
        with_finite_prices(raw_df), [*BAR_KEY, "dataproc"], order_columns
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("dataproc")
    return versions_df.withColumns(
        {
            "previous": lag(struct(*columns)).over(bar_window),
            "prev_dataproc": lag("dataproc").over(bar_window),
        }
    )
