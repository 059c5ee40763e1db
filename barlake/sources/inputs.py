"""Read input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.storage.files import escape_glob

INPUT_SCHEMAS = {
    "raw_stocks": schemas.RAW_STOCKS,
    "provider_bars": schemas.PROVIDER_BARS,
    "provider_failures": schemas.PROVIDER_FAILURES,
    "company_profiles": schemas.COMPANY_PROFILES,
    "ticker_lists": schemas.TICKER_LISTS,
    "storage_events": schemas.STORAGE_EVENTS,
}

MAX_BATCH_BYTES = 16 * 2**30


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def stream(
        self, table: str, max_batch_bytes: int | None = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Stream the table's files, splitting any backlog into size-limited micro-batches."""
        # The streaming file source rejects a single-file path but accepts a glob pattern.
        pattern = f"{escape_glob(self.folder.rstrip('/'))}/{{{table}.parquet}}"
        # The default maxFileAge would skip late files more than a week older than the newest one.
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table]).option(
            "maxFileAge", "36500d"
        )
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(pattern)
