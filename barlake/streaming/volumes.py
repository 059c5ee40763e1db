"""Daily sector volume, updated incrementally as raw rows arrive.

A correction must retract its bar's previous contribution, possibly from another sector, but
streaming aggregations do not support retractions. Each batch therefore writes to a ledger: a credit
for each bar's new current version and a debit for the superseded one. Totals are the ledger's sums.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from barlake.functions.dates import month_key
from barlake.operators.relational import collect_distinct_dates, greatest_row
from barlake.operators.sectors import SECTOR_DAY_KEYS, SECTOR_TOTAL_COLUMN
from barlake.operators.versions import VERSION_ORDER, get_current_bars
from barlake.schemas import BAR_KEY, BIGINT, INT, RAW_STOCKS, STRING, declare
from barlake.storage.lake import Lake
from barlake.storage.scratch import cached
from barlake.storage.table import Table
from barlake.streaming.runner import StreamJob

_VERSION_COLUMNS = VERSION_ORDER[: VERSION_ORDER.index("sector") + 1]

LEDGER = declare(
    **{name: RAW_STOCKS[name].dataType for name in (*BAR_KEY, *_VERSION_COLUMNS)},
    sign=INT,
    trade_month=INT,
    batch_id=BIGINT,
)
SECTOR_VOLUME = declare(
    datatrade=INT,
    sector=STRING,
    ticker_count=BIGINT,
    total_sector_traded_volume=BIGINT,
    trade_month=INT,
)


def sector_volume(lake: Lake, raw: DataFrame) -> StreamJob:
    """Maintain the bar count and total volume per sector and day."""
    ledger = Table(
        lake.spark,
        lake.path("live/sector_ledger"),
        LEDGER,
        ("trade_month", "batch_id"),
        ("datatrade", "ticker"),
    )
    totals = Table(
        lake.spark, lake.path("live/sector_volume"), SECTOR_VOLUME, ("trade_month",)
    )
    trade_month = month_key(col("datatrade"))

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_current_bars(batch_df, *_VERSION_COLUMNS)) as incoming_df:
            update_ledger_and_totals(incoming_df, batch_id)

    def update_ledger_and_totals(incoming_df: DataFrame, batch_id: int) -> None:
        trade_dates = collect_distinct_dates(incoming_df, "datatrade")

        def read_ledger() -> DataFrame:
            months = [trade_date // 100 for trade_date in trade_dates]
            return ledger.read_partitions(months).filter(
                col("datatrade").isin(trade_dates)
            )

        entries_df = _build_ledger_entries(
            incoming_df, read_ledger().filter(col("batch_id") < batch_id)
        )
        ledger.replace_partitions(
            entries_df.withColumns(
                {"trade_month": trade_month, "batch_id": lit(batch_id)}
            )
        )
        totals.upsert(
            _aggregate_ledger_entries(read_ledger()).withColumn(
                "trade_month", trade_month
            ),
            ["datatrade"],
        )

    return StreamJob(
        lake, "sector_volume", raw, on_batch, lambda: totals.read().drop("trade_month")
    )


def _build_ledger_entries(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return credits and debits for incoming bars that are new or supersede the ledger version."""
    keys = list(BAR_KEY)
    current_df = greatest_row(
        ledger_df.join(incoming_df, keys, "left_semi"), keys, _VERSION_COLUMNS
    )
    new_version = col("new")
    old_version = col("old")
    signed_versions = array(
        struct(lit(1).alias("sign"), new_version.alias("version")),
        struct(lit(-1).alias("sign"), old_version.alias("version")),
    )
    return (
        incoming_df.select(*keys, struct(*_VERSION_COLUMNS).alias("new"))
        .join(
            current_df.select(*keys, struct(*_VERSION_COLUMNS).alias("old")),
            keys,
            "left",
        )
        .filter(old_version.isNull() | (new_version > old_version))
        .select(*keys, inline(signed_versions))
        .filter(col("version").isNotNull())
        .select(*keys, "sign", "version.*")
    )


def _aggregate_ledger_entries(entries_df: DataFrame) -> DataFrame:
    sign, volume = col("sign"), col("volume")
    has_volumes = F.sum(when(volume.isNotNull(), sign)) > 0
    return (
        entries_df.groupBy(*SECTOR_DAY_KEYS)
        .agg(
            F.sum(sign).alias("ticker_count"),
            when(has_volumes, F.sum(sign * volume)).alias(SECTOR_TOTAL_COLUMN),
        )
        .filter(col("ticker_count") > 0)
    )
