"""Per-exchange conversions between tickers and provider symbols, and from UTC to trade dates."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    left,
    length,
    lit,
    localtimestamp,
)

from barlake.functions.dates import date_key


@dataclass(frozen=True)
class Exchange:
    """An exchange's provider symbol suffix and time zone. Defaults to Sao Paulo.

    A ``zone`` such as ``America/Santiago`` overrides the fixed ``utc_offset``. It applies
    historical daylight saving rules, so also set it when loading data from years that observed DST.
    """

    suffix: str = ".SA"
    utc_offset: timedelta = timedelta(hours=-3)
    zone: str | None = None

    @property
    def code(self) -> str:
        return self.suffix.removeprefix(".")

    def symbol(self, ticker: Column) -> Column:
        """Return the provider symbol for a ticker."""
        return concat(ticker, lit(self.suffix))

    def lists(self, symbol: Column) -> Column:
        """Return whether a symbol belongs to this exchange."""
        return symbol.endswith(self.suffix)

    def ticker(self, symbol: Column) -> Column:
        """Strip the trailing suffix from a symbol listed on this exchange."""
        return left(symbol, length(symbol) - len(self.suffix))

    def check_zone(self, spark: SparkSession) -> None:
        """Fail fast if Spark does not recognize the time zone, before any bars are processed."""
        if self.zone is not None:
            spark.range(1).select(self.local_time(localtimestamp())).collect()

    def local_time(self, utc_time: Column) -> Column:
        """Convert a UTC timestamp to exchange local time, regardless of the session time zone."""
        if self.zone is None:
            return utc_time + lit(self.utc_offset)
        return convert_timezone(lit("UTC"), lit(self.zone), utc_time)

    def trade_date(self, utc_time: Column) -> Column:
        """Return the local date key for a UTC timestamp."""
        return date_key(self.local_time(utc_time))

    def utc_offset_seconds(self, utc_time: Column) -> Column:
        """Return the UTC offset (local time minus UTC) in seconds at the given timestamp."""
        return (self.local_time(utc_time) - utc_time).cast("int")


EXCHANGE = Exchange()
