"""Import, schema evolution, compaction and vacuum jobs for the lake. None deletes a data file."""

import logging
import math
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    pmod,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from barlake.operators.clustering import already_clustered
from barlake.operators.relational import collect_distinct_dates
from barlake.operators.versions import get_changed_versions
from barlake.schemas import (
    CLIENT_COLUMN_NAMES,
    INT,
    RAW_STOCKS,
    conform_to_schema,
    declare,
    create_local_df,
)
from barlake.storage.lake import RAW_TABLE, REFINED_TABLE, Lake
from barlake.storage.table import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 512 * 2**20

_CLIENT_TO_LAKE_NAMES = {
    "Repaired?": "is_repaired",
    **{
        client_name: lake_name for lake_name, client_name in CLIENT_COLUMN_NAMES.items()
    },
}


class RowCountError(RuntimeError):
    """A rewritten table's row counts do not match its source. The source remains in use."""


@dataclass(frozen=True)
class CompactionReport:
    row_count: int
    files_before: int
    files_after: int


@dataclass(frozen=True)
class VacuumReport:
    rows_kept: int
    rows_dropped: int


class _PartitionSize(NamedTuple):
    rows: int
    files: int
    bytes: int


def import_history(lake: Lake, df: DataFrame, commit: bool = False) -> int:
    """Write raw rows unchanged, overwriting their run date partitions, and publish the raw table.

    The input may use client column names and may lack columns that were added later. The table is
    published with the union of its files' columns, so a later import with more columns evolves the
    schema without rewriting old files. ``commit`` marks the imported runs as complete. A large
    history that is already clustered by run is written without a shuffle.
    """
    df = df.withColumnsRenamed(_CLIENT_TO_LAKE_NAMES)
    input_schema = StructType(
        [field for field in RAW_STOCKS if field.name in df.columns]
    )
    with lake.writing(RAW_TABLE) as lake:
        existing_partitions = lake.raw.partitions()
        table = replace(lake.raw, schema=input_schema)
        clustered_df = already_clustered(df, "dataproc")
        if clustered_df is None:
            row_count = table.replace_partitions(df)
        else:
            row_count = table.write_arranged(
                conform_to_schema(clustered_df, input_schema)
            )
        # Files from earlier imports only need to be inspected if the input is missing a column.
        table_schema = (
            lake.raw.check_files()
            if existing_partitions and input_schema != RAW_STOCKS
            else input_schema
        )
        lake.publish(RAW_TABLE, replace(lake.raw, schema=table_schema))
        if commit:
            for run_date in collect_distinct_dates(
                conform_to_schema(df, input_schema), "dataproc"
            ):
                lake.commit(run_date)
    log.info("Imported %d raw rows", row_count)
    return row_count


def list_registered_partitions(lake: Lake) -> DataFrame:
    """Return the raw table partitions that are registered in the catalog."""
    partitions_df = lake.spark.sql(f"SHOW PARTITIONS {lake.table_name(RAW_TABLE)}")
    return partitions_df.select(
        substring_index("partition", "=", -1).cast(INT).alias("dataproc"),
        col("partition").alias("partition_name"),
    )


def summarise_partitions(lake: Lake) -> DataFrame:
    """Return statistics for each registered raw partition, read through the catalog."""
    stats_df = (
        lake.scan_raw()
        .groupBy("dataproc")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ticker").alias("ticker_count"),
            F.min("datatrade").alias("first_datatrade"),
            F.max("datatrade").alias("last_datatrade"),
            F.sum("volume").alias("traded_volume"),
        )
    )
    summary_df = list_registered_partitions(lake).join(stats_df, "dataproc", "left")
    return summary_df.fillna(0, ["row_count", "ticker_count"])


def compact_refined(
    lake: Lake, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionReport:
    """Rewrite the refined table with as few files per trade date as ``target_bytes`` allows.

    Staged partitions are moved into the table's folder only after their row counts are validated,
    and the table stays in the catalog throughout. The old files are moved under ``retired/``.
    """
    with lake.writing(REFINED_TABLE) as lake:
        table = lake.refined
        sizes_before = _get_partition_sizes(table)
        if not sizes_before:
            return CompactionReport(0, 0, 0)
        row_counts = {day: size.rows for day, size in sizes_before.items()}
        with table.staging(lake.retirement(), list(sizes_before)) as staging_table:
            staging_table.write_arranged(
                _repartition_by_file_size(table, sizes_before, target_bytes)
            )
            sizes_after = _get_partition_sizes(staging_table)
            if row_counts != {day: size.rows for day, size in sizes_after.items()}:
                raise RowCountError(
                    f"The compacted copy lacks rows of {table.location}"
                )
        lake.publish_refined()
    report = CompactionReport(
        sum(row_counts.values()),
        sum(size.files for size in sizes_before.values()),
        sum(size.files for size in sizes_after.values()),
    )
    log.info("Compacted %s: %s", table.location, report)
    return report


def vacuum_raw(source: Lake, target: Lake) -> VacuumReport:
    """Copy the raw table and its commit markers to a new lake, dropping unchanged re-fetches.

    Each bar's change history is preserved, so refining as of any date gives the same values.
    """
    with target.writing(RAW_TABLE) as target:
        if target.raw.partitions():
            raise ValueError(f"{target.raw.location} is not empty")
        raw_df = source.raw.read()
        retained_count = target.raw.replace_partitions(get_changed_versions(raw_df))
        target.publish_raw()
        for run_date in source.commits():
            target.commit(run_date)
    report = VacuumReport(retained_count, raw_df.count() - retained_count)
    log.info("Vacuumed into %s: %s", target.raw.location, report)
    return report


def _repartition_by_file_size(
    table: Table, sizes: dict[int, _PartitionSize], target_bytes: int
) -> DataFrame:
    file_counts = [math.ceil(size.bytes / target_bytes) for size in sizes.values()]
    file_ranges_df = create_local_df(
        table.spark,
        declare(datatrade=INT, file_count=INT, first_file=INT),
        zip(sizes, file_counts, accumulate(file_counts, initial=0)),
    )
    file_number = col("first_file") + pmod(xxhash64("ticker"), "file_count").cast(INT)
    # The broadcast lookup has one row per trade date. Each output file is written by one task.
    joined_df = table.read().join(broadcast(file_ranges_df), "datatrade")
    return joined_df.repartitionById(sum(file_counts), file_number).select(
        *table.schema.names
    )


def _get_partition_sizes(table: Table) -> dict[int, _PartitionSize]:
    if not table.partitions():
        return {}
    file_stats_df = (
        table.read()
        .groupBy("datatrade", "_metadata.file_path", "_metadata.file_size")
        .agg(count("*").alias("rows"))
    )
    partition_stats_df = file_stats_df.groupBy("datatrade").agg(
        F.sum("rows"), count("*"), F.sum("file_size")
    )
    return {
        day: _PartitionSize(*size)
        for day, *size in sorted(partition_stats_df.collect())
    }
