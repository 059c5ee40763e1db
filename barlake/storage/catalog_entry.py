"""Table metadata operations that take one step in Spark's catalog API but several in SQL.

SQL relocates partitions one at a time and can change a column's type only by dropping the table.
Readers would see the intermediate states, so these operations use the session catalog directly.
"""

import json
from collections.abc import Mapping
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from barlake.storage import files
from barlake.storage.jvm import copy_case_class, items, get_java_class, to_string_list


class TableDefinition(NamedTuple):
    """A table's catalog metadata. ``columns`` maps column names to SQL type strings."""

    location: str | None
    columns: dict[str, str]
    partition_by: tuple[str, ...]
    is_external: bool


class CatalogEntry:
    """Handle to the session catalog table with SQL identifier ``name``, which need not exist."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        state = spark._jsparkSession.sessionState()
        self.spark = spark
        self.name = name
        self._session_catalog = state.catalog()
        parsed = state.sqlParser().parseTableIdentifier(name)
        self._identifier = self._session_catalog.qualifyIdentifier(parsed)
        self.database, self.table = (
            self._identifier.database().get(),
            self._identifier.table(),
        )
        self._catalog = self._session_catalog.externalCatalog()

    def exists(self) -> bool:
        return self._catalog.databaseExists(self.database) and self._call("tableExists")

    def definition(self) -> TableDefinition:
        metadata = self._call("getTable")
        uri = metadata.storage().locationUri()
        schema = json.loads(metadata.schema().json())
        return TableDefinition(
            files.from_uri(self.spark, uri.get()) if uri.isDefined() else None,
            {
                column.name: column.dataType.simpleString()
                for column in StructType.fromJson(schema)
            },
            tuple(to_string_list(metadata.partitionColumnNames())),
            metadata.tableType().name() == "EXTERNAL",
        )

    def folders(self) -> set[str]:
        """Return the table path and partition paths, which may be outside it; empty for a view."""
        location = self.definition().location
        partition_locations = {
            files.from_uri(self.spark, partition.location())
            for partition in items(self._partitions())
        }
        return {location, *partition_locations} if location else partition_locations

    def default_folder(self) -> str:
        """Return the path the table would have if created without an explicit location."""
        return files.from_uri(
            self.spark, self._session_catalog.defaultTablePath(self._identifier)
        )

    def has_property(self, key: str) -> bool:
        return self._call("getTable").properties().contains(key)

    def partition_names(self) -> set[str]:
        """Return the registered partition names, formatted as relative directory paths."""
        return set(to_string_list(self._call("listPartitionNames", self._option(None))))

    def relocate_partitions(self, locations: Mapping[str, str]) -> None:
        """Update partition locations in a single catalog call, ignoring unregistered partitions."""
        partition_depth = len(self.definition().partition_by)
        relocated = []
        for partition in items(self._partitions()):
            location = files.from_uri(self.spark, partition.location())
            target_location = locations.get(
                "/".join(location.split("/")[-partition_depth:]), location
            )
            if target_location != location:
                uri = self._option(files.to_uri(self.spark, target_location))
                storage = copy_case_class(partition.storage(), locationUri=uri)
                relocated.append(copy_case_class(partition, storage=storage))
        self._call("alterPartitions", self._sequence(relocated))

    def can_become(self, other: "CatalogEntry") -> bool:
        """Check if in-place replacement is possible; Hive cannot alter partition columns."""
        in_memory = (
            self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        return (
            in_memory
            or self.definition().partition_by == other.definition().partition_by
        )

    def become(self, other: "CatalogEntry") -> None:
        """Copy the definition and partitions of ``other`` to this table, keeping it readable."""
        new_metadata = copy_case_class(
            other._call("getTable"), identifier=self._identifier
        )
        current = self.definition()
        target = other.definition()
        if (current.location, current.partition_by) != (
            target.location,
            target.partition_by,
        ):
            # While catalog partitions are replaced, readers find the old ones by listing files.
            self._alter(
                copy_case_class(self._call("getTable"), tracksPartitionsInCatalog=False)
            )
            old_specs = self._sequence(
                [partition.spec() for partition in items(self._partitions())]
            )
            ignore_if_not_exists = True
            purge = False
            retain_data = True
            ignore_if_exists = True
            self._call(
                "dropPartitions", old_specs, ignore_if_not_exists, purge, retain_data
            )
            self._call("createPartitions", other._partitions(), ignore_if_exists)
        self._alter(new_metadata)
        if self.definition().columns != target.columns:
            # The Hive metastore applies column changes only through alterTableSchema.
            self._call("alterTableSchema", new_metadata.schema())
            self._session_catalog.refreshTable(self._identifier)

    def _alter(self, definition: JavaObject) -> None:
        self._catalog.alterTable(definition)
        self._session_catalog.refreshTable(self._identifier)

    def _partitions(self) -> JavaObject:
        if not self.definition().partition_by:
            return self._sequence([])
        return self._call("listPartitions", self._option(None))

    def _call(self, method: str, *args: object):
        return getattr(self._catalog, method)(self.database, self.table, *args)

    def _option(self, value: JavaObject | None) -> JavaObject:
        return get_java_class(self.spark, "scala.Option").apply(value)

    def _sequence(self, values: list[JavaObject]) -> JavaObject:
        return get_java_class(self.spark, "PythonUtils").toSeq(values)
