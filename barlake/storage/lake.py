"""Data lake layout: tables, their catalog names and run completion markers."""

import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.storage import catalog, fencing, files, lease
from barlake.storage.scratch import new_scratch_path
from barlake.storage.table import Table

RAW_TABLE = "raw_stocks"
REFINED_TABLE = "refined_stocks"

# Directories under the lake root, and the file that marks a raw partition as complete.
RAW_FOLDER = "raw/stocks"
REFINED_FOLDER = "refined/stocks"
WAREHOUSE_FOLDER = "warehouse"
RETIRED_FOLDER = "retired"
LEASE_FOLDER = "leases"
SUCCESS_MARKER = "_SUCCESS"


def marker_key(run_date: int) -> str:
    """Return the path of a run's completion marker, relative to the lake root."""
    return f"{RAW_FOLDER}/dataproc={run_date}/{SUCCESS_MARKER}"


@dataclass(frozen=True)
class Lake:
    """A data lake stored under ``root`` and published in the catalog database ``database``.

    ``refined_partitions`` may be ``("datatrade", "ticker")``, for readers that expect a directory
    per bar; that layout writes one file per row. ``raw_history`` is the path of existing Parquet
    data to use in place as a read-only raw table. A killed job blocks other writers of its table
    for at most ``lease_seconds``.

    Tables can be queried by name while partitions are replaced. ``reader_seconds`` is the grace
    period during which the writer retains old files for in-flight queries. None assumes there are
    no concurrent readers, which avoids writing replaced partitions twice.

    Rows are sorted by ticker, so a single-ticker query reads one page per row group. With
    ``ticker_filters``, new files get Bloom filters to also skip row groups without that ticker.
    """

    spark: SparkSession
    root: str
    database: str = "stock_lake"
    refined_partitions: tuple[str, ...] = ("datatrade",)
    raw_history: str | None = None
    lease_seconds: float = 60
    reader_seconds: float | None = 5
    ticker_filters: bool = False
    # Set by ``writing`` and ``limited`` on the copy that they yield.
    leased: tuple[str, ...] = ()
    fences: tuple[fencing.Fence, ...] = ()

    @classmethod
    def scratch(cls, spark: SparkSession, **settings) -> "Lake":
        """Create a lake in the session's shared scratch directory, with a private database."""
        settings = {"reader_seconds": None, **settings}
        return cls(
            spark,
            new_scratch_path(spark, "lake"),
            f"lake_{uuid.uuid4().hex}",
            **settings,
        )

    def path(self, relative_path: str) -> str:
        return f"{self.root.rstrip('/')}/{relative_path}"

    def new_folder(self, parent: str) -> str:
        """Return a unique path under ``parent`` whose name sorts chronologically."""
        now = datetime.now(timezone.utc)
        return self.path(f"{parent}/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}")

    def store(self, parent: str, df: DataFrame) -> Table:
        """Write ``df`` to a new directory under ``parent``, preserving earlier results."""
        table = Table(self.spark, self.new_folder(parent), df.schema)
        df.write.parquet(table.location, compression="snappy")
        return table

    @property
    def raw(self) -> Table:
        """Every fetched version of every bar, partitioned by run date."""
        if self.raw_history:
            return Table(self.spark, self.raw_history, schemas.RAW_STOCKS)
        return self._table(RAW_TABLE, RAW_FOLDER, schemas.RAW_STOCKS, ("dataproc",))

    @property
    def refined(self) -> Table:
        """One row per current bar with its indicators."""
        partition_by = self.refined_partitions
        return self._table(
            REFINED_TABLE, REFINED_FOLDER, schemas.REFINED_STOCKS, partition_by
        )

    @property
    def tables(self) -> dict[str, Table]:
        """The single-writer tables, keyed by name."""
        return {RAW_TABLE: self.raw, REFINED_TABLE: self.refined}

    @property
    def fetch_log(self) -> Table:
        """Audit log of the fetch outcome for each ticker requested in a run."""
        location = self.path("audit/fetch_log")
        return Table(
            self.spark, location, schemas.FETCH_LOG, ("dataproc",), fences=self.fences
        )

    @contextmanager
    def writing(self, *names: str) -> Iterator["Lake"]:
        """Acquire exclusive write leases on these tables, or fail fast with ``TableLockedError``.

        Write through the yielded lake: it raises ``LeaseLostError`` if a lease expires, and jobs
        that receive it share its leases. Readers do not need a lease.
        """
        names = tuple(name for name in names if name not in self.leased)
        with ExitStack() as stack:
            lease_paths = (self.path(f"{LEASE_FOLDER}/{name}") for name in names)
            leases = (
                lease.exclusive(self.spark, lease_path, self.lease_seconds)
                for lease_path in lease_paths
            )
            fences = tuple(map(stack.enter_context, leases))
            writer = replace(
                self, leased=self.leased + names, fences=self.fences + fences
            )
            for name in names:
                writer.tables[name].take_over()
            yield writer

    @contextmanager
    def limited(self, seconds: float | None) -> Iterator["Lake"]:
        """Yield a lake whose jobs raise ``TimeLimitError`` after ``seconds`` (no limit if None)."""
        if seconds is None:
            yield self
            return
        with fencing.time_limit(self.spark, seconds) as fence:
            yield replace(self, fences=(*self.fences, fence))

    def check_fences(self) -> None:
        """Raise if the job has lost a lease or exceeded its time limit."""
        for fence in self.fences:
            fence()

    def retirement(self) -> str:
        """Return a new archive path for replaced partitions, retained until deleted manually."""
        return self.new_folder(RETIRED_FOLDER)

    def table_name(self, name: str) -> str:
        return catalog.quote_identifier(self.database, name)

    def declare(self, name: str, table: Table) -> None:
        """Create the database if it does not exist, then create or update the external table."""
        catalog.create_database(self.spark, self.database, self.path(WAREHOUSE_FOLDER))
        catalog.create_or_update_table(table, self.table_name(name))

    def publish(
        self, name: str, table: Table, changed_partitions: Sequence[int] | None = None
    ) -> None:
        """Create or update a table and register all partitions, or only ``changed_partitions``."""
        catalog.create_database(self.spark, self.database, self.path(WAREHOUSE_FOLDER))
        catalog.publish_table(table, self.table_name(name), changed_partitions)

    def publish_raw(self, run_dates: Sequence[int] | None = None) -> None:
        self.publish(RAW_TABLE, self.raw, run_dates)

    def publish_refined(self, trade_dates: Sequence[int] | None = None) -> None:
        self.publish(REFINED_TABLE, self.refined, trade_dates)

    def scan_raw(self) -> DataFrame:
        """Read the published raw table from the catalog."""
        return self._scan(RAW_TABLE, schemas.RAW_STOCKS.names)

    def scan_refined(self) -> DataFrame:
        """Read the published refined table from the catalog."""
        return self._scan(REFINED_TABLE, schemas.REFINED_STOCKS.names)

    def commit(self, run_date: int) -> None:
        """Mark a run's raw partition as complete. Replacing the partition removes the marker."""
        replace(self, raw_history=None).raw.set_flag(self.path(marker_key(run_date)))

    def is_committed(self, run_date: int) -> bool:
        return files.exists(self.spark, self.path(marker_key(run_date)))

    def commits(self) -> dict[int, int]:
        """Map each committed run date to its marker's modification time in epoch milliseconds."""
        markers = files.list_flagged_subfolders(
            self.spark, self.path(RAW_FOLDER), SUCCESS_MARKER
        )
        return {
            int(match[1]): mtime
            for name, mtime in sorted(markers.items())
            if (match := re.fullmatch(r"dataproc=(\d{8})", name))
        }

    def _table(
        self,
        name: str,
        relative_path: str,
        schema: StructType,
        partition_by: tuple[str, ...],
    ) -> Table:
        return Table(
            self.spark,
            self.path(relative_path),
            schema,
            partition_by,
            sort_by=tuple(
                column for column in schemas.BAR_KEY if column not in partition_by
            ),
            bloom_filters=("ticker",) if self.ticker_filters else (),
            fences=self.fences,
            redirect=(
                None if self.reader_seconds is None else partial(self._redirect, name)
            ),
        )

    def _redirect(self, name: str, table: Table) -> None:
        """Sync catalog partition locations, then allow in-flight queries a grace period."""
        catalog.sync_partition_locations(table, self.table_name(name))
        if self.reader_seconds:
            time.sleep(self.reader_seconds)
            # Sync again, since a reader in another process may have published stale locations.
            catalog.sync_partition_locations(table, self.table_name(name))

    def _scan(self, name: str, column_order: list[str]) -> DataFrame:
        # Restore the column order, since the catalog lists partition and added columns last.
        df = self.spark.table(self.table_name(name))
        return df.select([column for column in column_order if column in df.columns])
