"""Test data builders and helpers. All tickers, companies and prices are synthetic."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.functions.dates import shift_date_key
from barlake.schemas import RAW_STOCKS
from barlake.sources.inputs import INPUT_SCHEMAS


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RAW_STOCKS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_input(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    pq.write_table(
        make_arrow_table(rows, INPUT_SCHEMAS[table_name]),
        data_dir / f"{table_name}.parquet",
    )


def add_input_file(
    data_dir: Path, table_name: str, rows: pa.Table | Iterable[dict]
) -> None:
    """Append a Parquet part file to an input table stored as a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = make_arrow_table(rows, INPUT_SCHEMAS[table_name])
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )


def make_bar(
    ticker: str, datatrade: int, close: float | None = 10.0, **changes
) -> dict:
    """Build a raw stock row ingested the day after its trade date."""
    return {
        "datatrade": datatrade,
        "ticker": ticker,
        "long_name": f"{ticker} Inc",
        "sector": "Energy",
        "open_price": close,
        "high_price": None if close is None else close * 1.01,
        "low_price": None if close is None else close * 0.99,
        "close_price": close,
        "volume": 100,
        "is_repaired": False,
        "dataproc": shift_date_key(datatrade, 1),
        **changes,
    }


def make_price_path(
    ticker: str, returns: Sequence[float], start_date: int = 20240101, **changes
) -> list[dict]:
    """Build bars for consecutive days, with close prices that follow the given returns."""
    closes = 100 * np.cumprod([1, *(1 + np.asarray(returns))])
    return [
        make_bar(ticker, shift_date_key(start_date, i), float(close), **changes)
        for i, close in enumerate(closes)
    ]


def update(
    update_id: int, symbol: str, bar_ts: str, published_at: str, **changes
) -> dict:
    return {
        "update_id": update_id,
        "symbol": symbol,
        "bar_ts": datetime.fromisoformat(bar_ts),
        "open_price": 10.0,
        "high_price": 11.0,
        "low_price": 9.0,
        "close_price": 10.5,
        "volume": 100,
        "repaired": False,
        "published_at": datetime.fromisoformat(published_at),
        **changes,
    }


def make_ticker_list(list_id: int, *tickers: object) -> dict:
    body = json.dumps({"tickers": tickers}, indent=2)
    return {"list_id": list_id, "object_key": f"lists/{list_id}.json", "body": body}


def make_event_record(
    key: str,
    event_time: str = "2024-01-05T05:00:00.000Z",
    name: str = "ObjectCreated:Put",
    size: int = 1,
) -> dict:
    return {
        "eventName": name,
        "eventTime": event_time,
        "s3": {"object": {"key": key, "size": size}},
    }


def make_delivery(delivery_id: int, *records: object) -> dict:
    payload = json.dumps({"Records": records})
    return {
        "delivery_id": delivery_id,
        "sent_at": datetime(2024, 1, 5),
        "payload": payload,
    }


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark configs. They reset to defaults on exit, not to prior values."""
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in changes:
            spark.conf.unset(name)


def get_file_mtimes(location: str) -> dict[Path, int]:
    """Return the modification time of each file under ``location``, excluding lease files."""
    paths = (path for path in Path(location).rglob("*") if "leases" not in path.parts)
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def data_files(location: str) -> set[Path]:
    """Return the Parquet files under ``location``, excluding hidden paths that readers skip."""
    root = Path(location)
    return {
        path
        for path in root.rglob("*.parquet")
        if not any(part.startswith(("_", ".")) for part in path.relative_to(root).parts)
    }
