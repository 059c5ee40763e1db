"""Parse the JSON documents that list the tickers to fetch: ``{"tickers": ["...", ...]}``.

Tickers are used as is, without normalization. The union of all lists is the ticker *universe*.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    explode,
    explode_outer,
    size,
    xxhash64,
)

from barlake.functions.documents import VARIANT, parse_json_object, extract_json_strings
from barlake.functions.exchange import EXCHANGE, Exchange
from barlake.schemas import declare

log = logging.getLogger(__name__)

TICKER_LIST_JSON_SCHEMA = declare(tickers=VARIANT)

_MAX_LOGGED_EXAMPLES = 10


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON files at a path or glob pattern into the ``ticker_lists`` table schema."""
    documents = spark.read.text(path, wholetext=True)
    object_key = col("_metadata.file_path")
    return documents.select(
        xxhash64(object_key).alias("list_id"),
        object_key.alias("object_key"),
        col("value").alias("body"),
    )


def explode_list_entries(lists: DataFrame) -> DataFrame:
    """Return one row per ``list_id`` and ticker entry, including duplicates."""
    return lists.select("list_id", explode(_parse_tickers()).alias("ticker"))


def get_list_members(lists: DataFrame) -> DataFrame:
    """Return one row per ``list_id`` and distinct ticker, with the list's ``member_count``."""
    members = lists.select("list_id", array_distinct(_parse_tickers()).alias("members"))
    return members.select(
        "list_id",
        size("members").cast("bigint").alias("member_count"),
        explode_outer("members").alias("ticker"),
    ).filter(col("ticker").isNotNull())


def get_ticker_universe(lists: DataFrame) -> DataFrame:
    """Return the distinct tickers across all well-formed lists."""
    return explode_list_entries(lists).select("ticker").distinct()


def describe_universe(lists: DataFrame, exchange: Exchange = EXCHANGE) -> DataFrame:
    """Return each ticker with its provider symbol, list and entry counts, and lowest list ID."""
    return (
        explode_list_entries(lists)
        .groupBy("ticker")
        .agg(
            count_distinct("list_id").alias("list_count"),
            F.count("*").alias("entry_count"),
            F.min("list_id").alias("first_list_id"),
        )
        .select(
            "ticker",
            exchange.symbol(col("ticker")).alias("symbol"),
            "list_count",
            "entry_count",
            "first_list_id",
        )
    )


def find_malformed_lists(lists: DataFrame) -> DataFrame:
    """Return the lists that are not a well-formed JSON object with a ``tickers`` array."""
    return lists.filter(_parse_tickers().isNull()).select("list_id", "object_key")


def report_malformed_lists(lists: DataFrame) -> int:
    """Count malformed lists and log a warning if any exist, as their tickers are not fetched."""
    malformed = find_malformed_lists(lists)
    count = malformed.count()
    if count:
        examples = [row.object_key for row in malformed.take(_MAX_LOGGED_EXAMPLES)]
        log.warning("%d ticker lists are unreadable, among them %s", count, examples)
    return count


def _parse_tickers() -> Column:
    return extract_json_strings(
        parse_json_object(col("body"), TICKER_LIST_JSON_SCHEMA)["tickers"]
    )
