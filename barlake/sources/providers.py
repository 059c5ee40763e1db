"""Providers that fetch the latest bar for each ticker, retrying failed tickers once.

A provider returns one row per ticker and run date: the raw table's columns, ``attempts`` and
an ``outcome``. Failures are isolated per ticker.
"""

import random
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, explode, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.functions.dates import date_key, to_date, to_date_key, utc_midnight
from barlake.functions.exchange import EXCHANGE, Exchange
from barlake.operators.as_of import greatest_row_as_of
from barlake.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    PRICE_FIELDS,
    STRING,
    UTC_TIME,
    declare,
)
from barlake.sources import calls, feed
from barlake.sources.inputs import Inputs
from barlake.storage.scratch import checkpoint

FETCHED = "fetched"
RECOVERED = "recovered"
EMPTY = "empty"
FAILED = "failed"
SUCCESS_OUTCOMES = (FETCHED, RECOVERED)


class Provider(Protocol):
    def fetch(self, tickers: DataFrame, run_dates: Sequence[int]) -> DataFrame:
        """Fetch the latest bar for every distinct ``ticker`` on each run date.

        The outcome is ``fetched`` if the first attempt returned a bar and ``recovered`` if the
        retry did. It is ``empty`` if the provider responded without a bar, which is not retried,
        and ``failed`` if both attempts failed.
        """


@dataclass(frozen=True)
class FeedProvider:
    """Provider backed by tables of bar updates, failed requests and company profiles.

    A run reads only data published by ``run_time`` UTC on its date, so past runs can be replayed or
    backfilled. All run dates are processed in a single pass over the tables.
    """

    updates: DataFrame
    failures: DataFrame
    profiles: DataFrame
    exchange: Exchange = EXCHANGE
    run_time: timedelta = timedelta(hours=5)

    @classmethod
    def from_inputs(cls, inputs: Inputs, **settings) -> "FeedProvider":
        tables = ("provider_bars", "provider_failures", "company_profiles")
        return cls(*[inputs.read(table) for table in tables], **settings)

    def fetch(self, tickers: DataFrame, run_dates: Sequence[int]) -> DataFrame:
        join_keys = ["symbol", "dataproc"]
        failed_attempts = summarize_failed_attempts(
            self.failures.where(col("run_date").isin(list(run_dates)))
        )
        responses = (
            _requests(tickers, run_dates, self.exchange)
            .join(
                failed_attempts.withColumnRenamed("run_date", "dataproc"),
                join_keys,
                "left",
            )
            .join(
                self.newest_bars(run_dates).withColumn("has_bar", lit(True)),
                join_keys,
                "left",
            )
            .join(self.valid_profiles(run_dates), join_keys, "left")
        )
        return _build_fetch_results(
            feed.fill_missing_profiles(responses),
            retried=col("first_failed"),
            failed=col("both_failed"),
            has_bar=col("has_bar"),
        )

    def newest_bars(self, run_dates: Sequence[int]) -> DataFrame:
        """Return the latest published bar per symbol as of each run date, regardless of its age."""
        updates = feed.normalize_updates(self.updates, self.exchange)
        order_by = (
            "bar_ts",
            "published_at",
            "update_id",
            "datatrade",
            *feed.UPDATE_VALUE_COLUMNS,
        )
        return self._as_seen_by(run_dates, updates, "published_at", order_by)

    def valid_profiles(self, run_dates: Sequence[int]) -> DataFrame:
        """Return the profile in effect for each symbol as of each run date."""
        order_by = ("valid_from", "profile_id", "info")
        return feed.parse_profiles(
            self._as_seen_by(run_dates, self.profiles, "valid_from", order_by)
        )

    def history(self, tickers: DataFrame, run_date: int) -> DataFrame:
        """Return all bars of the distinct ``tickers`` as of the run's cutoff, in the raw schema."""
        published = self.updates.where(col("published_at") <= self.cutoff(run_date))
        bars = feed.get_final_bars(
            published, *feed.UPDATE_VALUE_COLUMNS, exchange=self.exchange
        )
        requests = _requests(tickers, [run_date], self.exchange)
        with_profiles = requests.join(
            self.valid_profiles([run_date]), ["symbol", "dataproc"], "left"
        )
        return schemas.conform_to_schema(
            bars.join(feed.fill_missing_profiles(with_profiles), "ticker"),
            schemas.RAW_STOCKS,
        )

    def cutoff(self, run_date: int) -> Column:
        """Return the latest publication timestamp visible to a run."""
        return utc_midnight(to_date(run_date)) + lit(self.run_time)

    def _as_seen_by(
        self,
        run_dates: Sequence[int],
        df: DataFrame,
        timestamp_column: str,
        order_by: Sequence[str],
    ) -> DataFrame:
        visible_from = col(timestamp_column)
        max_cutoff = self.cutoff(max(run_dates))
        # Adding this offset shifts a timestamp to the date of the first run it is visible to.
        next_run_offset = timedelta(days=1, microseconds=-1) - self.run_time
        first_run_date = date_key(visible_from + lit(next_run_offset))
        as_of_df = greatest_row_as_of(
            df.where(visible_from <= max_cutoff),
            ["symbol"],
            order_by,
            first_run_date,
            run_dates,
        )
        return as_of_df.withColumnRenamed("as_of", "dataproc")


class Request(NamedTuple):
    """A request to a live provider. ``details`` is the ticker's row in the input DataFrame."""

    symbol: str
    run_date: int
    attempt: int
    details: Mapping[str, Any] | None = None


Lookup = Callable[[Request], Mapping[str, Any] | None]

_RESPONSE_SCHEMA = declare(
    bar_ts=UTC_TIME,
    own_date=INT,
    **PRICE_FIELDS,
    volume=BIGINT,
    repaired=BOOLEAN,
    long_name=STRING,
    sector=STRING,
)
_CALL_RESULT_SCHEMA = StructType(
    [*declare(attempt=INT, timeouts=INT, error=STRING), *_RESPONSE_SCHEMA]
)
_REQUEST_COLUMNS = ["ticker", "symbol", "dataproc", "details"]


@dataclass(frozen=True)
class PacedProvider:
    """Provider that calls a market-data client on the executors, pausing after every call.

    ``lookup`` takes a ``Request`` and returns the latest bar as a mapping with ``bar_ts``, the OHLC
    prices, ``volume``, ``repaired`` and optionally ``long_name`` and ``sector``. It returns None if
    there is no bar; any exception counts as a failed attempt. The trade date uses the time zone of
    ``bar_ts``, or the exchange's time zone if ``bar_ts`` is UTC or naive.

    A call that exceeds ``deadline_seconds`` is also a failed attempt and is counted in the
    ``timeouts`` column. Threads cannot be killed, so the call keeps running until it returns or
    its Python worker exits, and its result is discarded.

    With ``isolated``, each thread calls the client in its own subprocess, which is killed on
    timeout. A call that hangs in native code or crashes the interpreter then also fails only
    its ticker, and an outage leaves no orphaned calls.

    At most ``tasks * threads`` calls are awaited concurrently, each followed by a random pause
    within ``pause_seconds``, so these three settings cap the request rate. Each pass is
    checkpointed, so only the calls of a lost task are ever re-executed.
    """

    lookup: Lookup
    tasks: int = 4
    threads: int = 1
    pause_seconds: tuple[float, float] = (0.5, 1.0)
    exchange: Exchange = EXCHANGE
    deadline_seconds: float | None = 30
    isolated: bool = False

    def fetch(self, tickers: DataFrame, run_dates: Sequence[int]) -> DataFrame:
        self.exchange.check_zone(tickers.sparkSession)
        failed = col("error").isNotNull()
        extra_columns = struct("*").alias("details"), lit(0).alias("timeouts")
        first_results = self._call_all(
            _requests(tickers, run_dates, self.exchange, *extra_columns), attempt=1
        )
        retry_results = self._call_all(first_results.where(failed), attempt=2)
        responses = feed.normalize_updates(
            first_results.where(~failed).unionByName(retry_results), self.exchange
        )
        return _build_fetch_results(
            responses.withColumn("datatrade", coalesce("own_date", "datatrade")),
            retried=col("attempt") == 2,
            failed=failed,
            has_bar=col("bar_ts").isNotNull(),
            extra=["error", "timeouts"],
        )

    def _call_all(self, requests: DataFrame, attempt: int) -> DataFrame:
        repartitioned = requests.select(*_REQUEST_COLUMNS, "timeouts").repartition(
            self.tasks, "symbol"
        )
        schema = StructType(
            [*requests.select(*_REQUEST_COLUMNS).schema, *_CALL_RESULT_SCHEMA]
        )
        return checkpoint(
            repartitioned.mapInArrow(partial(self._call_partition, attempt), schema)
        )

    def _call_partition(
        self, attempt: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(_CALL_RESULT_SCHEMA)
        client = partial(_fetch_response_fields, self.lookup)
        with_timeout = calls.in_processes if self.isolated else calls.in_threads
        with with_timeout(
            client, self.deadline_seconds
        ) as send_request, ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                results = pool.map(
                    partial(self._call, send_request, attempt, arrow_schema),
                    batch.to_pylist(),
                )
                result_batch = pa.RecordBatch.from_pylist(list(results), arrow_schema)
                columns = batch.select(_REQUEST_COLUMNS).columns + result_batch.columns
                yield pa.record_batch(columns, [*_REQUEST_COLUMNS, *arrow_schema.names])

    def _call(
        self,
        send_request: Callable[[Request], calls.CallResult],
        attempt: int,
        arrow_schema: pa.Schema,
        row: dict,
    ) -> dict:
        request = Request(row["symbol"], row["dataproc"], attempt, row["details"])
        bar, error, timed_out = send_request(request)
        time.sleep(random.uniform(*self.pause_seconds))
        result = {
            "attempt": attempt,
            "timeouts": row["timeouts"] + timed_out,
            "error": error,
        }
        try:
            return (
                result
                if bar is None
                else {**result, **_validate_response(bar, arrow_schema)}
            )
        except Exception as validation_error:
            return {**result, "error": repr(validation_error)}


def summarize_failed_attempts(failures: DataFrame) -> DataFrame:
    """Flag, per symbol and run date, whether the first attempt failed and whether both failed."""
    first_failed, second_failed = (
        bool_or(col("attempt") == attempt) for attempt in (1, 2)
    )
    return failures.groupBy("symbol", "run_date").agg(
        first_failed.alias("first_failed"),
        (first_failed & second_failed).alias("both_failed"),
    )


def select_fetched_bars(results: DataFrame) -> DataFrame:
    """Return the bars fetched successfully on either attempt, in the raw schema."""
    return schemas.conform_to_schema(
        results.where(col("outcome").isin(*SUCCESS_OUTCOMES)), schemas.RAW_STOCKS
    )


def _requests(
    tickers: DataFrame,
    run_dates: Sequence[int],
    exchange: Exchange,
    *extra_columns: Column
) -> DataFrame:
    return tickers.select(
        "ticker",
        *extra_columns,
        exchange.symbol(col("ticker")).alias("symbol"),
        explode(lit(sorted(set(run_dates)))).alias("dataproc"),
    )


def _build_fetch_results(
    responses: DataFrame,
    retried: Column,
    failed: Column,
    has_bar: Column,
    extra: Sequence[str] = (),
) -> DataFrame:
    outcome = (
        when(failed, FAILED)
        .when(has_bar & retried, RECOVERED)
        .when(has_bar, FETCHED)
        .otherwise(EMPTY)
    )
    return responses.select(
        *schemas.RAW_STOCKS.names,
        when(retried, 2).otherwise(1).alias("attempts"),
        outcome.alias("outcome"),
        *extra,
    )


def _fetch_response_fields(lookup: Lookup, request: Request) -> dict | None:
    """Materialize the response within the call, since a lazy mapping may fetch values on access."""
    bar = lookup(request)
    return (
        None
        if bar is None
        else {name: bar[name] for name in _RESPONSE_SCHEMA.names if name in bar}
    )


def _validate_response(bar: Mapping[str, Any], arrow_schema: pa.Schema) -> dict:
    """Convert the bar to the schema's types. An invalid value raises, failing only this call."""
    bar_ts: datetime = bar["bar_ts"]
    local_date = None
    if bar_ts.tzinfo is not None:
        local_date = None if bar_ts.tzname() == "UTC" else to_date_key(bar_ts)
        bar_ts = bar_ts.astimezone(timezone.utc).replace(tzinfo=None)
    values = {
        "long_name": "",
        "sector": "",
        **bar,
        "bar_ts": bar_ts,
        "own_date": local_date,
    }
    return {
        name: pa.scalar(
            values.get(name), arrow_schema.field(name).type, from_pandas=True
        ).as_py()
        for name in _RESPONSE_SCHEMA.names
    }
