"""A table with one row per symbol, optimized for small, frequent updates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from barlake.operators.relational import collect_distinct_dates, greatest_row
from barlake.schemas import BIGINT, INT, conform_to_schema
from barlake.storage import files
from barlake.storage.table import Table

BUCKETS = 64
SLOTS = 16

_BUCKETS_FLAG = "_BUCKETS_"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table that writes each batch's changes to a ring buffer of ``SLOTS`` slots.

    Once the last slot is written, all slots are compacted into a base table hash-partitioned by
    symbol. Reads return each symbol's row from its latest batch. ``buckets`` sets the number of
    base partitions for a new table; an existing table keeps the number it was created with.
    """

    spark: SparkSession
    location: str
    schema: StructType
    buckets: int = BUCKETS

    def read(self) -> DataFrame:
        return self._latest(self._base.read(), self._changes.read()).drop("batch_id")

    def look_up(self, symbols_df: DataFrame) -> DataFrame:
        """Return the rows for the given distinct symbols, scanning only the matching buckets."""
        self._base.recover()
        buckets = collect_distinct_dates(
            symbols_df.select(self._bucket().alias("bucket")), "bucket"
        )
        source_dfs = (self._base.read_partitions(buckets), self._changes.read())
        matched_dfs = (df.join(symbols_df, "symbol", "left_semi") for df in source_dfs)
        return self._latest(*matched_dfs).drop("batch_id")

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows. Batch IDs start at 0, have no gaps and may be replayed."""
        metadata = {"batch_id": lit(batch_id), "slot": lit(batch_id % SLOTS)}
        self._changes.replace_partitions(
            conform_to_schema(changes_df, self.schema).withColumns(metadata)
        )
        if batch_id % SLOTS == SLOTS - 1:
            compacted_df = self._latest(self._changes.read()).withColumn(
                "bucket", self._bucket()
            )
            self._base.upsert(compacted_df, ["symbol"])

    @property
    def _base(self) -> Table:
        return self._part("base", "bucket")

    @property
    def _changes(self) -> Table:
        return self._part("changes", "slot")

    def _part(self, name: str, partition_col: str) -> Table:
        schema = (
            StructType(list(self.schema))
            .add("batch_id", BIGINT)
            .add(partition_col, INT)
        )
        return Table(
            self.spark, f"{self.location}/{name}", schema, (partition_col,), ("symbol",)
        )

    def _latest(self, *parts: DataFrame) -> DataFrame:
        value_cols = [
            "batch_id",
            *(name for name in self.schema.names if name != "symbol"),
        ]
        df, *other_dfs = (part.select("symbol", *value_cols) for part in parts)
        for other_df in other_dfs:
            df = df.union(other_df)
        return greatest_row(df, ["symbol"], value_cols).select(
            *self.schema.names, "batch_id"
        )

    def _bucket(self) -> Column:
        names = files.children(self.spark, self.location)
        counts = [
            name.removeprefix(_BUCKETS_FLAG) for name in names if _BUCKETS_FLAG in name
        ]
        if not counts:
            files.touch(self.spark, f"{self.location}/{_BUCKETS_FLAG}{self.buckets}")
        return pmod(xxhash64("symbol"), lit(int(counts[0]) if counts else self.buckets))
