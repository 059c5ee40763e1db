"""A partitioned Parquet table with an explicit schema and idempotent writes.

A file system cannot replace a folder atomically, so partitions that must stay durable and visible
are *swapped*: the new data is staged, readers are redirected to the staging folder while the
table's own folders change, and are then redirected back. An interrupted swap is recovered from its
staging folder. Between writes, the table consists of plain folders that any Parquet reader can use.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_or, col, count, explode, lit, when
from pyspark.sql.types import StructType

from barlake.functions.bitmaps import bit_mask, members, word_index
from barlake.schemas import conform_to_schema, create_local_df
from barlake.storage import files
from barlake.storage.fencing import Fence
from barlake.storage.lease import LeaseLostError

log = logging.getLogger(__name__)

_PENDING = "_pending"
# Staging folder layout: the new data, retained until the swap ends; folders to move into the table;
# the swap plan; and marker files for a swap that has started and one that a later job has finished.
_NEW = "new"
_MOVED = "moved"
_PLAN = "_plan.json"
_READY = "_READY"
_APPLIED = "_APPLIED"
# Suffixes for a marker that is not yet committed and for one that a later writer has revoked.
_DRAFT = ".draft"
_REVOKED = ".revoked"


class SchemaMismatchError(ValueError):
    """A table's files contain columns that are incompatible with its declared schema."""


@dataclass(frozen=True)
class _SwapPlan:
    """The partitions a swap changes. They are moved to ``retired`` if set, or else overwritten."""

    values: Sequence[int]
    retired: str | None = None
    emptied: Sequence[int] = ()
    merge_files: bool = False


@dataclass(frozen=True)
class Table:
    """A single-writer table of Snappy-compressed Parquet files under ``location``.

    Listing partitions and upserting require the first partition column to be an integer of bounded
    cardinality, such as a date key. An unpartitioned table is read-only.

    ``fences`` are called before every change visible to readers. Set ``redirect`` for a table that
    is read during writes. It is called when ``locations`` has changed, and returns once no reader
    uses the previous locations.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    fences: tuple[Fence, ...] = field(default=(), compare=False)
    redirect: Callable[["Table"], None] | None = field(default=None, compare=False)

    def exists(self) -> bool:
        return files.exists(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet.

        The schema is always explicit, because inference would read the ticker ``0012`` as 12.
        """
        if not self.exists():
            return create_local_df(self.spark, self.schema)
        return self._scan(self.location)

    def read_partitions(self, values: Sequence[int]) -> DataFrame:
        """Read the given top-level partitions without listing the files of the others."""
        selected_values = sorted(set(values) & set(self.partitions()))
        if not selected_values:
            return create_local_df(self.spark, self.schema)
        folders = [self.partition_folder(value) for value in selected_values]
        return self._scan(*folders, basePath=self.location)

    def partitions(self) -> list[int]:
        """Return the existing values of the first partition column."""
        values = [name.partition("=")[2] for name in self._folders(levels=1)]
        return sorted(int(value) for value in values if value.lstrip("-").isdigit())

    def partition_name(self, value: int) -> str:
        return f"{self.partition_by[0]}={value}"

    def partition_folder(self, value: int) -> str:
        return f"{self.location}/{self.partition_name(value)}"

    def locations(self, values: Sequence[int] | None = None) -> dict[str, str]:
        """Map each partition's folder name to the base path that readers should currently use.

        This is the table location, or the staging location during a swap. No data files are listed.
        """
        pending_swaps = self._unfinished_swaps()
        base_paths = dict.fromkeys(self._folders(values), self.location)
        for staging_path in pending_swaps:
            staged = self._part(staging_path, _NEW)
            plan = self._plan(staging_path)
            removed_values = (
                plan.values if plan.retired and staged.exists() else plan.emptied
            )
            for name in self._folders(removed_values):
                base_paths.pop(name, None)
            base_paths |= dict.fromkeys(staged._folders(values), staged.location)
        return base_paths

    def check_files(self) -> StructType:
        """Raise unless every stored column is in the declared schema with a matching type.

        Returns the declared columns present in at least one file. The others are read as null.
        """
        if self.partition_by and not self.partitions():
            return self.schema
        file_schema = (
            self.spark.read.option("mergeSchema", True).parquet(self.location).schema
        )
        expected = {column.name: column.dataType for column in self.schema}
        mismatches = [
            column.simpleString()
            for column in file_schema
            if column.name not in self.partition_by
            and expected.get(column.name) != column.dataType
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"{self.location} holds undeclared columns: {mismatches}"
            )
        return StructType(
            [column for column in self.schema if column.name in file_schema.names]
        )

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df`` and return the number of rows written."""
        return self.write_arranged(self._arranged(df))

    def write_arranged(self, df: DataFrame) -> int:
        """Like ``replace_partitions``, for a DataFrame that the caller has already repartitioned.

        With a ``redirect``, rows that replace existing ones are written again, without a shuffle.
        """
        if not self.partition_by:
            raise ValueError(
                f"{self.location} has no partition columns and is read-only"
            )
        if self.redirect is None:
            return self._write(df)
        with self._new_stage() as staging_path:
            staged = self._part(staging_path, _NEW)
            row_count = staged._write(df)
            partition_names = staged._folders(levels=1)
            if set(partition_names).isdisjoint(self._folders(levels=1)):
                staged._move(partition_names, self.location)
            else:
                self._swap(staging_path, _SwapPlan(staged.partitions()))
            return row_count

    def move_partitions(self, values: Sequence[int], target_path: str) -> None:
        """Move existing top-level partitions out of the table into ``target_path``."""
        self._move([self.partition_name(value) for value in values], target_path)

    def retire_partitions(self, values: Sequence[int], target_path: str) -> None:
        """Redirect readers, then move partitions out. A later job recovers an interrupted move."""
        if values:
            with self._new_stage() as staging_path:
                self._swap(staging_path, _SwapPlan(values, target_path, emptied=values))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Insert the rows of ``df``, replacing existing rows that match on ``keys``.

        Returns the input row count. Keys must be non-null and must determine the partition.
        ``df`` may be derived from this table. An interruption at any point loses no existing rows.
        """
        self.recover()
        if not self.partitions():
            return self.replace_partitions(df)
        with self._new_stage() as staging_path:
            staged = self._part(staging_path, _NEW)
            row_count = staged._write(self._arranged(df))
            if row_count:
                values = staged.partitions()
                if not set(keys) <= set(self.partition_by):
                    unmatched_df = self.read_partitions(values).join(
                        staged.read(), list(keys), "left_anti"
                    )
                    staged._write(self._arranged(unmatched_df), "append")
                self._swap(staging_path, _SwapPlan(values, merge_files=True))
            return row_count

    def partly_covered(self, keys_df: DataFrame) -> list[int]:
        """Return the partitions touched by ``keys_df`` that also contain keys missing from it.

        Only these partitions require merging incoming rows with existing ones.
        """
        self.recover()
        if not self.partitions():
            return []
        partition_col = self.partition_by[0]
        other_cols = [name for name in keys_df.columns if name != partition_col]
        is_incoming = col("is_given")
        bit = bit_mask(col(partition_col))
        existing_df = (
            self.read().select(*keys_df.columns).withColumn("is_given", lit(False))
        )
        all_keys_df = existing_df.union(keys_df.withColumn("is_given", lit(True)))
        # Compare each key's partitions as bitmaps to avoid shuffling every key individually.
        bitmaps_df = all_keys_df.groupBy(
            *other_cols, word_index(col(partition_col)).alias("word")
        ).agg(
            bit_or(bit).alias("known"),
            bit_or(when(is_incoming, bit).otherwise(0)).alias("given"),
        )
        unmatched_bits = col("known").bitwiseXOR(col("given"))
        partial_bits = bit_or(unmatched_bits).bitwiseAND(bit_or("given"))
        words_df = bitmaps_df.groupBy("word").agg(partial_bits.alias("bits"))
        partitions_df = words_df.select(explode(members(col("word"), col("bits"))))
        return sorted(value for (value,) in partitions_df.collect())

    def swap_partitions(self, df: DataFrame) -> int:
        """Like ``replace_partitions``, but crash-safe, for data that exists only in this table."""
        with self._new_stage() as staging_path:
            staged = self._part(staging_path, _NEW)
            row_count = staged._write(self._arranged(df))
            if row_count:
                self._swap(staging_path, _SwapPlan(staged.partitions()))
            return row_count

    @contextmanager
    def staging(self, archive_path: str, values: Sequence[int]) -> Iterator["Table"]:
        """Yield an empty table to write and validate, then swap it in for partitions ``values``.

        The staged files are moved in as they are. Partitions that it replaces or omits are moved to
        ``archive_path``. An exception in the block leaves the table unchanged.
        """
        with self._new_stage() as staging_path:
            staged = self._part(staging_path, _MOVED)
            yield staged
            if self.redirect:
                self._part(staging_path, _NEW)._write(staged.read())
            written = staged.partitions()
            emptied = sorted(set(values).difference(written))
            self._swap(
                staging_path, _SwapPlan([*written, *emptied], archive_path, emptied)
            )

    def set_flag(self, path: str) -> None:
        """Create an empty completion marker, unless another writer has taken over.

        A writer can stall right after passing its fence checks. A draft marker is therefore created
        before the checks and renamed into place after, so a writer taking over in between sees it.
        """
        if files.exists(self.spark, path):
            self._check_fences()
            return
        draft_path = f"{self.location}/{_PENDING}/{uuid.uuid4().hex}{_DRAFT}"
        files.touch(self.spark, draft_path)
        try:
            self._check_fences()
            if not files.claim(self.spark, draft_path, path):
                raise LeaseLostError(f"Another job has taken over {self.location}")
        except BaseException:
            files.remove(self.spark, draft_path)
            raise

    def take_over(self) -> None:
        """As the new lease holder, revoke earlier writers' draft markers and finish their swaps."""
        pending = f"{self.location}/{_PENDING}"
        for name in files.children(self.spark, pending) if self.partition_by else ():
            if name.endswith(_DRAFT):
                files.claim(
                    self.spark, f"{pending}/{name}", f"{pending}/{name}{_REVOKED}"
                )
        self.recover()

    def recover(self) -> None:
        """Complete any partition swaps that an earlier job left unfinished."""
        for staging_path in self._unfinished_swaps():
            self._finish(staging_path, self._plan(staging_path))
            log.warning("Finished a stopped write; %s can be deleted", staging_path)

    def _unfinished_swaps(self) -> list[str]:
        pending = f"{self.location}/{_PENDING}"
        started = (
            files.list_flagged_subfolders(self.spark, pending, _READY)
            if self.partition_by
            else {}
        )
        finished = (
            files.list_flagged_subfolders(self.spark, pending, _APPLIED)
            if started
            else {}
        )
        return [f"{pending}/{name}" for name in started if name not in finished]

    @contextmanager
    def _new_stage(self) -> Iterator[str]:
        """Yield a staging path and delete it on exit, unless its swap is unfinished."""
        self.recover()
        staging_path = f"{self.location}/{_PENDING}/{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            if not files.exists(self.spark, f"{staging_path}/{_READY}"):
                files.remove(self.spark, staging_path)

    def _part(self, staging_path: str, name: str) -> "Table":
        return replace(self, location=f"{staging_path}/{name}", redirect=None)

    def _plan(self, staging_path: str) -> _SwapPlan:
        return _SwapPlan(
            **json.loads(files.read_text(self.spark, f"{staging_path}/{_PLAN}"))
        )

    def _swap(self, staging_path: str, plan: _SwapPlan) -> None:
        files.write_text(
            self.spark, f"{staging_path}/{_PLAN}", json.dumps(asdict(plan))
        )
        self.set_flag(f"{staging_path}/{_READY}")
        self._finish(staging_path, plan)
        files.remove(self.spark, f"{staging_path}/{_READY}")

    def _finish(self, staging_path: str, plan: _SwapPlan) -> None:
        """Apply a swap. If it fails midway, readers stay on the staged data, which is complete."""
        if self.redirect:
            self.redirect(self)
        self._change_folders(staging_path, plan)
        files.touch(self.spark, f"{staging_path}/{_APPLIED}")
        if self.redirect:
            self.redirect(self)

    def _change_folders(self, staging_path: str, plan: _SwapPlan) -> None:
        if not plan.retired:
            target = replace(self, redirect=None)
            staged_df = self._part(staging_path, _NEW).read()
            write = (
                target.replace_partitions if plan.merge_files else target.write_arranged
            )
            write(staged_df)
            return
        staged = self._part(staging_path, _MOVED)
        existing_values = set(self.partitions())
        self.move_partitions(
            sorted(existing_values.intersection(plan.emptied)), plan.retired
        )
        for value in staged.partitions():
            self.move_partitions(
                [value] if value in existing_values else [], plan.retired
            )
            staged.move_partitions([value], self.location)

    def _check_fences(self) -> None:
        for fence in self.fences:
            fence()

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = conform_to_schema(df, self.schema)
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            # Unlike repartition, rebalance splits a skewed partition across multiple write tasks.
            return df.hint("rebalance", *self.partition_by)
        return df.repartition(*self.partition_by)

    def _write(self, df: DataFrame, mode: str = "overwrite") -> int:
        self._check_fences()
        observation = Observation()
        (
            df.observe(observation, count(lit(1)).alias("rows"))
            .sortWithinPartitions(*self.partition_by, *self.sort_by)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            .options(**self._bloom_options())
            .parquet(
                self.location, partitionBy=list(self.partition_by), compression="snappy"
            )
        )
        return observation.get.get("rows", 0)

    def _bloom_options(self) -> dict[str, object]:
        """Return the write options for adaptive Bloom filters.

        Parquet picks the smallest sufficient size of twelve candidates, so small files stay small.
        """
        options = {"adaptive.enabled": True}
        for column in self.bloom_filters:
            options |= {f"enabled#{column}": True, f"candidates.number#{column}": 12}
        return {
            f"parquet.bloom.filter.{name}": value for name, value in options.items()
        }

    def _move(self, partition_names: Sequence[str], target_path: str) -> None:
        for name in partition_names:
            self._check_fences()
            files.move(self.spark, f"{self.location}/{name}", f"{target_path}/{name}")

    def _folders(
        self, values: Sequence[int] | None = None, levels: int | None = None
    ) -> list[str]:
        """List relative partition paths, optionally filtered to the top-level ``values``."""

        def list_subfolders(folder: str, column: str) -> list[str]:
            names = files.children(self.spark, f"{self.location}/{folder}")
            return [folder + name for name in names if name.startswith(f"{column}=")]

        paths = list_subfolders("", self.partition_by[0])
        if values is not None:
            paths = sorted(set(paths).intersection(map(self.partition_name, values)))
        for column in self.partition_by[1:levels]:
            paths = [
                name
                for folder in paths
                for name in list_subfolders(f"{folder}/", column)
            ]
        return paths

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(**options)
        df = reader.parquet(*paths)
        # Restore the declared column order, since Spark puts partition columns last.
        return df.select(*self.schema.names) if self.partition_by else df
