"""Live tables fed by the provider's stream of bar updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import ArrayType

from barlake.functions.dates import date_key
from barlake.functions.exchange import EXCHANGE, Exchange
from barlake.operators.indicators import ATR_LENGTH, RANGE_COLUMNS, with_atr
from barlake.operators.relational import (
    collect_distinct_dates,
    greatest_row,
    join_null_safe,
)
from barlake.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    PRICE_FIELDS,
    PRICES,
    STRING,
    UTC_TIME,
    declare,
)
from barlake.sources.feed import (
    UPDATE_VALUE_COLUMNS,
    get_exchange_updates,
    normalize_updates,
)
from barlake.storage.lake import Lake
from barlake.storage.scratch import cached
from barlake.storage.table import Table
from barlake.streaming.live_table import BUCKETS, LiveTable
from barlake.streaming.runner import StreamJob

LANDED_UPDATES = declare(
    update_id=BIGINT,
    datatrade=INT,
    ticker=STRING,
    **PRICE_FIELDS,
    volume=BIGINT,
    is_repaired=BOOLEAN,
    dataproc=INT,
    batch_id=BIGINT,
)

LATEST_QUOTES = declare(
    symbol=STRING,
    update_id=BIGINT,
    datatrade=INT,
    **PRICE_FIELDS,
    volume=BIGINT,
    published_at=UTC_TIME,
)

_RECENT_BAR_SCHEMA = declare(
    datatrade=INT,
    published_at=UTC_TIME,
    update_id=BIGINT,
    **dict.fromkeys(RANGE_COLUMNS, DOUBLE),
)
LIVE_ATR = declare(
    symbol=STRING,
    datatrade=INT,
    close_price=DOUBLE,
    tr=DOUBLE,
    atr=DOUBLE,
    recent_bars=ArrayType(_RECENT_BAR_SCHEMA),
)


def feed_landing(
    lake: Lake, feed: DataFrame, tickers: DataFrame, exchange: Exchange = EXCHANGE
) -> StreamJob:
    """Ingest each update for a listed ticker exactly once, partitioned by publication date.

    A redelivery has the same publication date as its original, so the IDs already stored for that
    date are the only state needed to deduplicate it. Each batch writes its own subpartition.
    """
    table = Table(
        lake.spark,
        lake.path("raw/updates"),
        LANDED_UPDATES,
        ("dataproc", "batch_id"),
        ("ticker", "datatrade"),
    )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read_partitions(
            collect_distinct_dates(batch_df, "dataproc")
        )
        seen_df = existing_df.filter(col("batch_id") != batch_id)
        new_df = batch_df.distinct().join(seen_df, "update_id", "left_anti")
        listed_df = join_null_safe(new_df, tickers, ["ticker"], "left_semi")
        table.replace_partitions(listed_df.withColumn("batch_id", lit(batch_id)))

    updates_df = get_exchange_updates(feed, exchange).select(
        "update_id",
        "datatrade",
        "ticker",
        *UPDATE_VALUE_COLUMNS,
        date_key(col("published_at")).alias("dataproc"),
    )
    return StreamJob(
        lake,
        "feed_landing",
        updates_df,
        on_batch,
        lambda: table.read().drop("batch_id"),
    )


def latest_quotes(
    lake: Lake, feed: DataFrame, exchange: Exchange = EXCHANGE, buckets: int = BUCKETS
) -> StreamJob:
    """Maintain the latest bar for each symbol. The state store holds one row per symbol."""
    table = LiveTable(lake.spark, lake.path("live/quotes"), LATEST_QUOTES, buckets)
    order_cols = ("bar_ts", "published_at", "update_id", "datatrade", *PRICES, "volume")
    latest_df = greatest_row(normalize_updates(feed, exchange), ["symbol"], order_cols)
    return StreamJob(
        lake, "latest_quotes", latest_df, table.apply, table.read, "update"
    )


def live_atr(
    lake: Lake, feed: DataFrame, exchange: Exchange = EXCHANGE, buckets: int = BUCKETS
) -> StreamJob:
    """Maintain each symbol's current true range and ATR, including late bars and corrections.

    Each symbol's row stores its latest ``ATR_LENGTH + 1`` bars. Bars are only ever added or
    corrected, so older ones are never needed again and the state stays bounded.
    """
    table = LiveTable(lake.spark, lake.path("live/atr"), LIVE_ATR, buckets)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_get_recent_bars(batch_df).drop("age")) as incoming_df:
            state_df = table.look_up(incoming_df.select("symbol").distinct())
            recent_df = _get_recent_bars(
                incoming_df.union(state_df.select("symbol", inline("recent_bars")))
            )
            latest_df = greatest_row(
                with_atr(recent_df, series=["symbol"]),
                ["symbol"],
                ["datatrade", "close_price", "tr", "atr"],
                recent_bars=collect_list(struct(*_RECENT_BAR_SCHEMA.names)),
            )
            table.apply(latest_df, batch_id)

    updates_df = normalize_updates(feed, exchange).select(
        "symbol", *_RECENT_BAR_SCHEMA.names
    )
    return StreamJob(
        lake, "live_atr", updates_df, on_batch, lambda: table.read().drop("recent_bars")
    )


def _get_recent_bars(updates_df: DataFrame) -> DataFrame:
    """Return the last published version of each symbol's latest ``ATR_LENGTH + 1`` bars."""
    bars_df = greatest_row(
        updates_df, ["symbol", "datatrade"], _RECENT_BAR_SCHEMA.names[1:]
    )
    recency_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("datatrade"))
    )
    return bars_df.withColumn("age", recency_rank).filter(col("age") <= ATR_LENGTH + 1)
