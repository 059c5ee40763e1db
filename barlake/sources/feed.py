"""Normalize the provider's bar updates and company profiles to the lake's conventions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barlake.functions.documents import VARIANT, parse_json_object
from barlake.functions.exchange import EXCHANGE, Exchange
from barlake.operators.as_of import as_of_join
from barlake.operators.relational import greatest_row
from barlake.operators.versions import with_finite_prices
from barlake.schemas import PRICES, STRING, declare

# Maps the profile JSON keys to extract to their output column names.
PROFILE_KEYS = {"longName": "long_name", "sector": "sector"}
PROFILE_JSON_SCHEMA = declare(**dict.fromkeys(PROFILE_KEYS, VARIANT))
PROFILE_ORDER = ("valid_from", "profile_id", "long_name", "sector")

UPDATE_VALUE_COLUMNS = (*PRICES, "volume", "is_repaired")


def normalize_updates(feed: DataFrame, exchange: Exchange = EXCHANGE) -> DataFrame:
    """Apply lake column names, clean non-finite prices and add the exchange-local ``datatrade``."""
    renamed = with_finite_prices(feed).withColumnRenamed("repaired", "is_repaired")
    return renamed.withColumn("datatrade", exchange.trade_date(col("bar_ts")))


def get_exchange_updates(feed: DataFrame, exchange: Exchange = EXCHANGE) -> DataFrame:
    """Return normalized updates for one exchange's symbols, with a ``ticker`` column added."""
    symbol = col("symbol")
    exchange_updates = normalize_updates(feed, exchange).filter(exchange.lists(symbol))
    return exchange_updates.withColumn("ticker", exchange.ticker(symbol))


def get_conformed_bars(feed: DataFrame, exchange: Exchange = EXCHANGE) -> DataFrame:
    """Return the exchange's deduplicated updates as bars."""
    columns = ("update_id", "datatrade", "ticker", *UPDATE_VALUE_COLUMNS)
    return get_exchange_updates(feed, exchange).select(*columns).distinct()


def get_final_bars(
    feed: DataFrame, *columns: str, exchange: Exchange = EXCHANGE
) -> DataFrame:
    """Return the given columns of the latest published update per ticker and trade date."""
    order_by = ("published_at", "update_id", *columns)
    latest = greatest_row(
        get_exchange_updates(feed, exchange), ["ticker", "datatrade"], order_by
    )
    return latest.select("ticker", "datatrade", *columns)


def parse_profiles(profiles: DataFrame) -> DataFrame:
    """Replace each profile's ``info`` JSON with its top-level name and sector.

    A missing key or malformed JSON yields ``''``; a JSON null stays null.
    """
    parsed = profiles.withColumn(
        "info", parse_json_object(col("info"), PROFILE_JSON_SCHEMA)
    )
    fields = {
        column: when(col("info")[key].isNull(), "").otherwise(
            col("info")[key].cast(STRING)
        )
        for key, column in PROFILE_KEYS.items()
    }
    return parsed.withColumns(fields).drop("info")


def fill_missing_profiles(df: DataFrame) -> DataFrame:
    """Set name and sector to ``''`` for rows with no matching profile."""
    is_unmatched = col("profile_id").isNull()
    return df.withColumns(
        {
            column: when(is_unmatched, "").otherwise(col(column))
            for column in PROFILE_KEYS.values()
        }
    )


def enrich_with_profiles(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deduplicate updates and join the name and sector valid as of their publication time."""
    updates = feed.select("update_id", "symbol", "published_at").distinct()
    joined = as_of_join(
        updates, parse_profiles(profiles), "symbol", "published_at", PROFILE_ORDER
    )
    return fill_missing_profiles(joined).drop("valid_from")
