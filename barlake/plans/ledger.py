"""Track the refined table's processing state so jobs can update it incrementally."""

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from barlake.operators.relational import collect_distinct_dates
from barlake.schemas import BIGINT, INT, STRING, declare, create_local_df
from barlake.storage import files
from barlake.storage.lake import Lake
from barlake.storage.table import Table

APPLIED_RUNS_SCHEMA = declare(dataproc=INT, files_crc=BIGINT, increment=INT)
TRADE_DATES_SCHEMA = declare(ticker=STRING, days=ArrayType(INT), slot=INT)

_REFINED_RUNS_PATH = "audit/reflected_runs.json"


def compute_run_checksums(lake: Lake, raw_df: DataFrame) -> dict[int, int]:
    """Checksum the file names of each run date. Every write uses new names, so this detects reruns."""
    if not lake.raw.partition_by:
        return dict.fromkeys(collect_distinct_dates(raw_df, "dataproc"), 0)
    checksums = defaultdict(int)
    for path in raw_df.inputFiles():
        run_date, file_name = re.search(r"/dataproc=(\d+)/([^/]+)$", path).groups()
        checksums[int(run_date)] ^= zlib.crc32(file_name.encode())
    return dict(sorted(checksums.items()))


def reflected_runs(lake: Lake) -> dict[int, int] | None:
    """Return the checksums of the refined table's source runs by run date, or None if unknown."""
    path = lake.path(_REFINED_RUNS_PATH)
    text = files.read_text(lake.spark, path) if files.exists(lake.spark, path) else ""
    try:
        return dict(json.loads(text))
    except json.JSONDecodeError:
        return None


def record_refined_runs(lake: Lake, checksums: Mapping[int, int]) -> None:
    lake.check_fences()
    files.write_text(
        lake.spark, lake.path(_REFINED_RUNS_PATH), json.dumps(sorted(checksums.items()))
    )


def applied_runs(lake: Lake) -> Table:
    """Return the audit table of run dates and checksums applied by each increment.

    A run removed from the raw table gets a tombstone record with a null checksum.
    """
    return Table(
        lake.spark, lake.path("audit/applied_runs"), APPLIED_RUNS_SCHEMA, ("increment",)
    )


def trade_dates(lake: Lake) -> Table:
    """Return the table of sorted trade dates per ticker. Increments alternate between two slots."""
    return Table(
        lake.spark,
        lake.path("audit/trade_dates"),
        TRADE_DATES_SCHEMA,
        ("slot",),
        ("ticker",),
    )


@dataclass(frozen=True)
class Increment:
    """The next incremental update of the refined table, with the previously ``applied`` runs."""

    lake: Lake
    number: int
    applied: dict[int, int]

    @classmethod
    def next(cls, lake: Lake) -> "Increment":
        entries = sorted(
            applied_runs(lake).read().collect(), key=lambda row: row.increment
        )
        latest_checksums = (
            {row.dataproc: row.files_crc for row in entries}
            if lake.refined.exists()
            else {}
        )
        applied_checksums = {
            run_date: checksum
            for run_date, checksum in latest_checksums.items()
            if checksum is not None
        }
        return cls(lake, entries[-1].increment + 1 if entries else 0, applied_checksums)

    def was_interrupted(self) -> bool:
        return files.exists(self.lake.spark, self._flag)

    def begin(self) -> None:
        files.touch(self.lake.spark, self._flag)

    def dates_before(self) -> DataFrame:
        return self._dates(self.number - 1)

    def store_dates(self, dates_df: DataFrame) -> DataFrame:
        """Write each ``ticker``'s updated ``days`` to this increment's slot and read them back."""
        self.lake.check_fences()
        trade_dates(self.lake).write_arranged(
            dates_df.withColumn("slot", lit(self.number % 2))
        )
        return self._dates(self.number)

    def finish(self, checksums: Mapping[int, int | None]) -> None:
        self.lake.check_fences()
        entries = [
            (run_date, checksum, self.number)
            for run_date, checksum in checksums.items()
        ]
        entries_df = create_local_df(self.lake.spark, APPLIED_RUNS_SCHEMA, entries)
        applied_runs(self.lake).replace_partitions(entries_df)
        files.remove(self.lake.spark, self._flag)

    @property
    def _flag(self) -> str:
        return f"{applied_runs(self.lake).location}/_STARTED_{self.number}"

    def _dates(self, increment_number: int) -> DataFrame:
        return (
            trade_dates(self.lake)
            .read_partitions([increment_number % 2])
            .select("ticker", "days")
        )


def invalidate_refined(lake: Lake) -> None:
    """Force a full rebuild on the next increment because refined rows are being modified manually."""
    increment = Increment.next(lake)
    if increment.applied:
        increment.begin()
