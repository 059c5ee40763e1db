"""Storing, publishing and querying the lake's tables."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import objects
from barlake.plans import maintenance
from barlake.plans.analyst_sql import run_sql
from barlake.plans.transform import read_published_raw, run_transform
from barlake.queries.common import (
    RUN_DATE,
    create_lake_with_external_history,
    create_lake_with_copied_history,
    read_raw_stocks,
    read_input,
)
from barlake.sources.notifications import parse_commit_events, parse_object_changes
from barlake.storage.lake import Lake

SECTOR_ACTIVITY_STATEMENT = """
WITH stored AS (
    SELECT ticker, datatrade, count(*) AS versions
    FROM raw_stocks
    WHERE datatrade BETWEEN :first AND :last
    GROUP BY ticker, datatrade
)
SELECT sector,
       count(*) AS bar_count,
       count(DISTINCT ticker) AS ticker_count,
       sum(traded_volume) AS traded_volume,
       avg(atr) AS mean_atr,
       sum(versions) AS raw_row_count
FROM refined_stocks JOIN stored USING (ticker, datatrade)
WHERE datatrade BETWEEN :first AND :last
GROUP BY sector
"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, first: int = 20240101, last: int = 20240331
) -> DataFrame:
    """Publish both tables, query sector activity over a date range and store the result."""
    lake = create_lake_with_external_history(spark, data_dir)
    run_transform(lake, RUN_DATE)
    return run_sql(
        lake, SECTOR_ACTIVITY_STATEMENT, {"first": first, "last": last}
    ).read()


def raw_lake_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw history into a partitioned, published table and return partition statistics."""
    lake = Lake.scratch(spark)
    maintenance.import_history(lake, read_raw_stocks(spark, data_dir))
    return maintenance.summarise_partitions(lake)


def raw_partition_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw rows partitioned by run date and read them back from the files."""
    return create_lake_with_copied_history(spark, data_dir).raw.read()


def table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw rows partitioned by run date, publish the table and read it via the catalog."""
    return read_published_raw(create_lake_with_copied_history(spark, data_dir))


def partition_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partitions that the catalog discovers in a newly written raw table."""
    lake = create_lake_with_copied_history(spark, data_dir)
    lake.publish_raw()
    return maintenance.list_registered_partitions(lake)


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw history as an external table and scan it via the catalog."""
    return read_published_raw(create_lake_with_external_history(spark, data_dir))


def raw_version_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table without unchanged re-fetched rows and return it."""
    lake = Lake.scratch(spark)
    maintenance.vacuum_raw(create_lake_with_external_history(spark, data_dir), lake)
    return lake.scan_raw()


def commit_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage events that signal a committed raw batch."""
    return parse_commit_events(read_input(spark, data_dir, "storage_events"))


def commit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw partitions with success markers to find incomplete or missed runs."""
    return objects.compute_run_statuses(
        read_raw_stocks(spark, data_dir), commit_event_filter(spark, data_dir)
    )


def lake_object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and size of live objects per folder, to detect small-file problems."""
    return objects.build_folder_inventory(
        parse_object_changes(read_input(spark, data_dir, "storage_events"))
    )
