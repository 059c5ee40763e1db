"""Schema definitions for the lake's tables and inputs.

A *bar* is one ticker's open, high, low, close and volume on one trading day. Dates are stored as
``yyyyMMdd`` integers: ``datatrade`` is the trade date and ``dataproc`` is the processing (run)
date. Timestamps are timezone-naive and represent UTC.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
UTC_TIME = TimestampNTZType()

BAR_KEY = ("ticker", "datatrade")
PRICES = ("open_price", "high_price", "low_price", "close_price")


def declare(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        [f"CAST(`{field.name}` AS {field.dataType.simpleString()})" for field in schema]
    )


def create_local_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, so the optimizer knows its size."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


PRICE_FIELDS = dict.fromkeys(PRICES, DOUBLE)

RAW_STOCKS = declare(
    datatrade=INT,
    ticker=STRING,
    long_name=STRING,
    sector=STRING,
    **PRICE_FIELDS,
    volume=BIGINT,
    is_repaired=BOOLEAN,
    dataproc=INT,
)

REFINED_STOCKS = declare(
    name=STRING,
    sector=STRING,
    traded_volume=BIGINT,
    total_sector_traded_volume=BIGINT,
    frac_sector_traded_volume=DOUBLE,
    **PRICE_FIELDS,
    tr=DOUBLE,
    atr=DOUBLE,
    is_repaired=BOOLEAN,
    dataproc=INT,
    datatrade=INT,
    ticker=STRING,
)

# Maps raw and refined columns to the names used by market-data clients and SQL on their exports.
CLIENT_COLUMN_NAMES = {
    "long_name": "longName",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
    "is_repaired": "isRepaired",
    "traded_volume": "tradedVolume",
    "total_sector_traded_volume": "totalSectorTradedVolume",
    "frac_sector_traded_volume": "fracSectorTradedVolume",
    "tr": "TR",
    "atr": "ATR",
}

FETCH_LOG = declare(ticker=STRING, attempts=INT, outcome=STRING, dataproc=INT)

PROVIDER_BARS = declare(
    update_id=BIGINT,
    symbol=STRING,
    bar_ts=UTC_TIME,
    **PRICE_FIELDS,
    volume=BIGINT,
    dividends=DOUBLE,
    stock_splits=DOUBLE,
    repaired=BOOLEAN,
    published_at=UTC_TIME,
)

PROVIDER_FAILURES = declare(
    symbol=STRING, run_date=INT, attempt=INT, endpoint=STRING, message=STRING
)

COMPANY_PROFILES = declare(
    profile_id=BIGINT, symbol=STRING, valid_from=UTC_TIME, info=STRING
)

TICKER_LISTS = declare(list_id=BIGINT, object_key=STRING, body=STRING)

STORAGE_EVENTS = declare(delivery_id=BIGINT, sent_at=UTC_TIME, payload=STRING)
