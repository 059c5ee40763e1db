"""Ad-hoc SQL over the published tables."""

import logging
import re
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from barlake.plans import ledger
from barlake.plans.statements import (
    Parameters,
    can_change_session,
    overlap,
    find_write_locations,
)
from barlake.plans.transform import read_published_raw
from barlake.schemas import CLIENT_COLUMN_NAMES, RAW_STOCKS, REFINED_STOCKS
from barlake.storage import files
from barlake.storage.catalog import create_database, publish_view, quote_identifier
from barlake.storage.lake import RAW_TABLE, REFINED_TABLE, WAREHOUSE_FOLDER, Lake
from barlake.storage.table import Table

log = logging.getLogger(__name__)

RESULTS_FOLDER = "results"

# Maximum attempts when concurrent writers replace a query's files, and Spark's error class for it.
_MAX_READ_ATTEMPTS = 3
_FILE_NOT_FOUND_ERROR = "FAILED_READ_FILE.FILE_NOT_EXIST"
_ORDER_KEYWORD_PATTERN = re.compile(r"\bORDER\b", re.IGNORECASE)

# A session's current database is shared across threads, so switching it must be serialized.
_database_switch_lock = threading.Lock()


class ReadOnlyError(PermissionError):
    """Raised when a statement that can write is submitted in read-only mode. Nothing is modified."""


@dataclass(frozen=True)
class QueryResult:
    """A stored query result. Rows are ordered by file name, then by position within each file."""

    table: Table
    is_ordered: bool

    @property
    def location(self) -> str:
        return self.table.location

    @property
    def schema(self) -> StructType:
        return self.table.schema

    def read(self) -> DataFrame:
        """Read the result, restoring the statement's sort order if it specified one."""
        result_df = self.table.read()
        if not self.is_ordered:
            return result_df
        metadata = result_df.metadataColumn("_metadata")
        partition_id = regexp_extract(metadata["file_name"], r"part-(\d+)", 1).cast(
            "long"
        )
        return result_df.orderBy(
            partition_id, metadata["file_name"], metadata["row_index"]
        )


def run_sql(
    lake: Lake,
    statement: str,
    parameters: Parameters = None,
    client_names: bool = False,
    read_only: bool = False,
    time_limit: float | None = None,
) -> QueryResult | None:
    """Execute a SQL statement and write its result, if any, to a new directory under ``results/``.

    The statement can reference ``raw_stocks`` and ``refined_stocks``. Spark binds ``:name`` or
    ``?`` parameters as values, so they are never parsed as SQL. With ``client_names``, columns are
    exposed under aliases such as ``Close`` and ``tradedVolume``.

    A statement that can modify either table acquires that table's lease like any other writer, or
    raises ``TableLockedError``. Reads are never rejected. With ``read_only``, a statement that can
    write to any location raises ``ReadOnlyError``. After ``time_limit`` seconds, the statement is
    cancelled with ``TimeLimitError`` and its leases are released.

    Threads may run statements concurrently, including on different lakes. Queries and inserts run
    in a cloned session, which inherits views and settings without changing the original's current
    database. Other statements run serially in the original session, as do all statements while it
    has SQL variables. A query is retried if it runs longer than the lake's ``reader_seconds`` and
    its input files are removed.
    """
    read_published_raw(lake)
    lake.publish_refined()
    database = publish_client_views(lake) if client_names else lake.database
    write_locations = find_write_locations(lake.spark, statement, parameters, database)
    if write_locations and read_only:
        raise ReadOnlyError("The statement can write, and only reading is allowed")
    is_stateful = can_change_session(lake.spark, statement, parameters)
    run_statement = (
        _run_in_database
        if is_stateful or _has_session_variables(lake.spark)
        else _run_in_cloned_session
    )

    def execute_and_store(lake: Lake) -> QueryResult | None:
        lake.check_fences()
        result_df = run_statement(lake.spark, database, statement, parameters)
        if not result_df.columns:
            return None
        table = lake.store(
            RESULTS_FOLDER,
            result_df.toDF(*_deduplicate_column_names(result_df.columns)),
        )
        log.info("Stored the result in %s", table.location)
        return QueryResult(table, bool(_ORDER_KEYWORD_PATTERN.search(statement)))

    affected_tables = find_affected_tables(lake, write_locations)
    with lake.writing(*affected_tables) as writer, writer.limited(time_limit) as lake:
        if not write_locations:
            return (
                execute_and_store(lake)
                if is_stateful
                else _run_with_read_retries(lake, execute_and_store)
            )
        if REFINED_TABLE in affected_tables:
            ledger.invalidate_refined(lake)
        try:
            return execute_and_store(lake)
        finally:
            # The session caches file listings, and writes from a clone do not invalidate them.
            lake.spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()


def find_affected_tables(lake: Lake, write_locations: set[str]) -> list[str]:
    """Return the names of the lake tables whose locations overlap any of ``write_locations``."""
    return [
        name
        for name, table in lake.tables.items()
        if any(
            overlap(path, files.qualify_path(lake.spark, table.location))
            for path in write_locations
        )
    ]


def publish_client_views(lake: Lake) -> str:
    """Publish views of both tables with ``CLIENT_COLUMN_NAMES``; return the client database name."""
    database = f"{lake.database}_client"
    create_database(lake.spark, database, lake.path(WAREHOUSE_FOLDER))
    for name, schema in ((RAW_TABLE, RAW_STOCKS), (REFINED_TABLE, REFINED_STOCKS)):
        select_list = ", ".join(
            f"{column} AS {CLIENT_COLUMN_NAMES.get(column, column)}"
            for column in schema.names
        )
        query = f"SELECT {select_list} FROM {lake.table_name(name)}"
        publish_view(lake.spark, quote_identifier(database, name), query)
    return database


def _run_with_read_retries(
    lake: Lake, run_query: Callable[[Lake], QueryResult | None]
) -> QueryResult | None:
    for _ in range(_MAX_READ_ATTEMPTS - 1):
        try:
            return run_query(lake)
        except (Py4JJavaError, PySparkException) as error:
            if _FILE_NOT_FOUND_ERROR not in str(error):
                raise
        log.warning("A writer has replaced files under the query; starting it again")
        lake.publish_raw()
        lake.publish_refined()
    return run_query(lake)


def _has_session_variables(spark: SparkSession) -> bool:
    """Return whether the session has SQL variables, the only state a clone does not inherit."""
    return (
        not spark._jsparkSession.sessionState()
        .catalogManager()
        .tempVariableManager()
        .isEmpty()
    )


def _run_in_database(
    spark: SparkSession, database: str, statement: str, parameters: Parameters
) -> DataFrame:
    with _database_switch_lock:
        original_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(quote_identifier(database))
        try:
            return spark.sql(statement, args=parameters)
        finally:
            spark.catalog.setCurrentDatabase(quote_identifier(original_database))


def _run_in_cloned_session(
    spark: SparkSession, database: str, statement: str, parameters: Parameters
) -> DataFrame:
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.catalog.setCurrentDatabase(quote_identifier(database))
    return cloned_session.sql(statement, args=parameters)


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to duplicate column names, which query results allow but Parquet rejects."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
