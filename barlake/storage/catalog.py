"""Register Parquet tables as external tables in Spark's catalog so they can be queried by name.

Published tables stay readable during updates: definitions and locations are altered in place.
"""

import logging
import threading
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from barlake.storage import files
from barlake.storage.catalog_entry import CatalogEntry, TableDefinition
from barlake.storage.table import Table

log = logging.getLogger(__name__)

# Table property that is set while partitions may point to the staging directory of a swap.
_SWAP_PROPERTY = "barlake.swapping"

# Serialize publishing across threads so that none acts on a stale listing.
_publish_lock = threading.RLock()


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted, dot-separated identifier that is safe to use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(spark: SparkSession, database: str, warehouse_path: str) -> None:
    """Create the database if it does not exist, with managed tables under ``warehouse_path``."""
    folder = _quote_literal(files.qualify_path(spark, f"{warehouse_path}/{database}"))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {folder}"
    )


def publish_table(
    table: Table, name: str, changed_partitions: Sequence[int] | None = None
) -> None:
    """Create or update the table and register its partitions. This is idempotent.

    Full partition discovery runs only for a table that is new to the catalog. Writers pass their
    top-level ``changed_partitions``; otherwise all directory names are compared with the catalog.
    """
    with _publish_lock:
        if create_or_update_table(table, name):
            discover_partitions(table, name)
        else:
            register_partitions(table, name, changed_partitions)


def sync_partition_locations(table: Table, name: str) -> None:
    """Update the catalog with the current partition locations, if the table is published."""
    with _publish_lock:
        entry = CatalogEntry(table.spark, name)
        if not entry.exists():
            return
        if _layout_matches_catalog(table, entry.definition()):
            register_partitions(table, name)
        else:
            create_or_update_table(table, name)


def create_or_update_table(table: Table, name: str) -> bool:
    """Create the external table or update its definition, without modifying data files.

    Returns whether it was created, in which case its partitions are not registered yet.
    """
    spark = table.spark
    entry = CatalogEntry(table.spark, name)
    if not entry.exists():
        _create_external_table(table, name)
        return True
    existing = entry.definition()
    if not existing.is_external:
        raise ValueError(
            f"{name} is not an external table; replacing it would delete its data"
        )

    target_columns = {
        column.name: column.dataType.simpleString() for column in table.schema
    }
    if not (
        _layout_matches_catalog(table, existing)
        and existing.columns.items() <= target_columns.items()
    ):
        log.info("Replacing the definition of %s", name)
        _replace(table, entry)
    elif new_columns := [
        column for column in table.schema if column.name not in existing.columns
    ]:
        log.info("Adding %s to %s", [column.name for column in new_columns], name)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_format_column_ddl(new_columns)})")
    return False


def discover_partitions(table: Table, name: str) -> None:
    """Run full partition discovery, as required for a table that is new to the catalog."""
    if table.partition_by and table.exists():
        table.spark.sql(f"REPAIR TABLE {name}")
    register_partitions(table, name)


def register_partitions(
    table: Table, name: str, changed_partitions: Sequence[int] | None = None
) -> None:
    """Add, drop and relocate only the partitions that differ between the catalog and storage."""
    spark = table.spark
    entry = CatalogEntry(table.spark, name)
    if table.partition_by:
        parent_paths, registered = (
            table.locations(changed_partitions),
            entry.partition_names(),
        )
        if changed_partitions is not None:
            changed_names = set(map(table.partition_name, changed_partitions))
            registered = {
                folder
                for folder in registered
                if folder.partition("/")[0] in changed_names
            }
        is_swapping = any(parent != table.location for parent in parent_paths.values())
        was_swapping = entry.has_property(_SWAP_PROPERTY)
        if is_swapping and not was_swapping:
            spark.sql(
                f"ALTER TABLE {name} SET TBLPROPERTIES ('{_SWAP_PROPERTY}' = 'true')"
            )

        locations = _qualify_partition_paths(spark, parent_paths)
        if is_swapping or was_swapping:
            entry.relocate_partitions(locations)
        if new_partitions := sorted(locations.keys() - registered):
            clauses = (
                f"{_format_partition_spec(partition)} LOCATION {_quote_literal(locations[partition])}"
                for partition in new_partitions
            )
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
        if stale_partitions := sorted(registered - locations.keys()):
            spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_format_partition_spec, stale_partitions))}"
            )
        if was_swapping and not is_swapping and changed_partitions is None:
            spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES ('{_SWAP_PROPERTY}')")
    spark.catalog.refreshTable(name)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a view. Avoids ``CREATE OR REPLACE``, which would briefly drop it."""
    with _publish_lock:
        command = "ALTER" if CatalogEntry(spark, name).exists() else "CREATE"
        spark.sql(f"{command} VIEW {name} AS {query}")


def _layout_matches_catalog(table: Table, definition: TableDefinition) -> bool:
    layout = files.qualify_path(table.spark, table.location), table.partition_by
    return definition.is_external and layout == (
        definition.location,
        definition.partition_by,
    )


def _create_external_table(table: Table, name: str) -> None:
    partition_columns = ", ".join(
        quote_identifier(column) for column in table.partition_by
    )
    table.spark.sql(
        f"CREATE TABLE {name} ({_format_column_ddl(table.schema.fields)}) USING parquet "
        + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
        + f"LOCATION {_quote_literal(files.qualify_path(table.spark, table.location))}"
    )


def _replace(table: Table, entry: CatalogEntry) -> None:
    """Replace a definition via a staging table, so a failed build leaves the old one in use."""
    spark = table.spark
    staging_entry = CatalogEntry(
        spark, quote_identifier(entry.database, f"{entry.table}_{uuid.uuid4().hex}")
    )
    _create_external_table(table, staging_entry.name)
    try:
        discover_partitions(table, staging_entry.name)
        if entry.can_become(staging_entry):
            entry.become(staging_entry)
        else:
            log.warning(
                "The metastore cannot alter partition columns; %s is made anew",
                entry.name,
            )
            spark.sql(f"DROP TABLE {entry.name}")
            spark.sql(f"ALTER TABLE {staging_entry.name} RENAME TO {entry.name}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging_entry.name}")


def _qualify_partition_paths(
    spark: SparkSession, parent_paths: Mapping[str, str]
) -> dict[str, str]:
    qualified_paths = {
        parent: files.qualify_path(spark, parent)
        for parent in set(parent_paths.values())
    }
    return {
        folder: f"{qualified_paths[parent]}/{folder}"
        for folder, parent in parent_paths.items()
    }


def _format_partition_spec(folder: str) -> str:
    """Build the SQL ``PARTITION`` clause for a path such as ``datatrade=20240105/ticker=A``."""
    levels = (level.split("=", 1) for level in folder.split("/"))
    values = (
        f"{quote_identifier(column)} = {_quote_literal(unquote(value))}"
        for column, value in levels
    )
    return f"PARTITION ({', '.join(values)})"


def _format_column_ddl(fields: list[StructField]) -> str:
    return ", ".join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in fields
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
