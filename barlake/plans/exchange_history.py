"""Load the provider's full history for multiple exchanges into one table of final daily bars."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from barlake.functions.exchange import Exchange
from barlake.operators.relational import greatest_row
from barlake.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    PRICE_FIELDS,
    STRING,
    conform_to_schema,
    declare,
)
from barlake.sources.feed import UPDATE_VALUE_COLUMNS, normalize_updates
from barlake.storage import lease
from barlake.storage.lake import Lake
from barlake.storage.table import Table

log = logging.getLogger(__name__)

EXCHANGE_BARS_SCHEMA = declare(
    exchange=STRING,
    ticker=STRING,
    datatrade=INT,
    utc_offset_seconds=INT,
    **PRICE_FIELDS,
    volume=BIGINT,
    is_repaired=BOOLEAN,
)

_KEY_COLUMNS = ("exchange", "ticker", "datatrade")


@dataclass(frozen=True)
class HistoryReport:
    """Load results. ``left_out`` counts distinct ``updates`` per ``symbol`` with an unknown suffix."""

    table: Table
    row_count: int
    updates_left_out: int
    left_out: DataFrame


def load_history(
    feed_df: DataFrame, location: str, time_zones: Mapping[str, str]
) -> HistoryReport:
    """Upsert the output of ``build_exchange_bars`` into ``location``, partitioned by trade date.

    Rows are matched on exchange, ticker and trade date, and all other rows are preserved, so the
    load is idempotent and exchanges can be loaded separately. Concurrent writers are rejected.
    """
    spark = feed_df.sparkSession
    bars_df = build_exchange_bars(feed_df, time_zones)
    table = Table(
        spark, location, EXCHANGE_BARS_SCHEMA, ("datatrade",), ("exchange", "ticker")
    )
    with lease.exclusive(spark, f"{location}/_leases", Lake.lease_seconds) as fence:
        row_count = replace(table, fences=(fence,)).upsert(bars_df, _KEY_COLUMNS)

    unmatched_df = feed_df.filter(
        _lookup_exchange_attribute(time_zones, lambda exchange: lit(True)).isNull()
    )
    skipped_df = unmatched_df.groupBy("symbol").agg(
        count_distinct("update_id").alias("updates")
    )
    skipped_count, example_symbol = skipped_df.agg(
        F.sum("updates"), F.min("symbol")
    ).first()
    log.info("Loaded %d bars into %s", row_count, location)
    if skipped_count:
        log.warning(
            "Left out %d updates with an unknown suffix, as that of %r",
            skipped_count,
            example_symbol,
        )
    return HistoryReport(table, row_count, skipped_count or 0, skipped_df)


def build_exchange_bars(feed_df: DataFrame, time_zones: Mapping[str, str]) -> DataFrame:
    """Return the latest published version of each bar, dated in its exchange's time zone.

    ``time_zones`` maps suffixes such as ``.SA`` to zone names such as ``America/Sao_Paulo``. Each
    symbol uses its longest exact suffix match; symbols with no match are dropped.
    """
    symbol, bar_ts = col("symbol"), col("bar_ts")
    attribute_getters = {
        "exchange": lambda exchange: lit(exchange.code),
        "ticker": lambda exchange: exchange.ticker(symbol),
        "datatrade": lambda exchange: exchange.trade_date(bar_ts),
        "utc_offset_seconds": lambda exchange: exchange.utc_offset_seconds(bar_ts),
    }
    columns = {
        name: _lookup_exchange_attribute(time_zones, getter)
        for name, getter in attribute_getters.items()
    }
    matched_df = (
        normalize_updates(feed_df)
        .withColumns(columns)
        .filter(col("exchange").isNotNull())
    )
    order_columns = (
        "published_at",
        "update_id",
        "utc_offset_seconds",
        *UPDATE_VALUE_COLUMNS,
    )
    return conform_to_schema(
        greatest_row(matched_df, _KEY_COLUMNS, order_columns), EXCHANGE_BARS_SCHEMA
    )


def _lookup_exchange_attribute(
    time_zones: Mapping[str, str], getter: Callable[[Exchange], Column]
) -> Column:
    """Return an attribute of the exchange matching the row's symbol, or null if none matches."""
    if not time_zones:
        raise ValueError("Name the time zone of at least one suffix")
    suffixes_longest_first = sorted(time_zones, key=len, reverse=True)
    exchanges = [
        Exchange(suffix, zone=time_zones[suffix]) for suffix in suffixes_longest_first
    ]
    return coalesce(
        *(
            when(exchange.lists(col("symbol")), getter(exchange))
            for exchange in exchanges
        )
    )
