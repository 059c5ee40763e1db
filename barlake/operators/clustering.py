"""Partition large tables by row count, so that task size stays bounded as a table grows.

Spark sizes tasks by compressed bytes, both when it splits files and when it coalesces shuffle
partitions. Bars compress more than tenfold, so such a task holds millions of rows when it sorts.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

# Target rows per shuffle partition, and the maximum rows a task sorts directly from a scan.
TASK_ROWS = 500_000
SCAN_ROWS = 2_000_000
# Keys with more than HOT_ROWS rows are hot. Sources under SMALL_BYTES are not worth counting.
HOT_ROWS = 100_000
SMALL_BYTES = 8 * 2**20


def task_count(rows: DataFrame, row_count: int) -> int:
    """Return the task count for ``row_count`` rows, as a multiple of the session's core count."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / TASK_ROWS / cores), 1)


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    together: bool = False,
    repeatable: bool = True,
) -> DataFrame:
    """Apply ``aggregate``, an aggregation by ``keys``, in tasks of bounded size.

    A large table is shuffled once, by the first key only, so downstream windows over that key can
    reuse the partitioning. ``together`` forces that partitioning for small tables too. Hot keys are
    pre-aggregated to avoid skewed tasks: map-side, or after a separate shuffle if a file split has
    too many of their rows. Set ``repeatable`` to False if ``aggregate`` cannot be applied to its
    own output; hot keys then bypass the shuffle by key.
    """
    key = col(keys[0])
    partition_sizes = _count_rows_per_task(rows)
    if sum(partition_sizes) <= SCAN_ROWS:
        return aggregate(rows).repartition(key) if together else aggregate(rows)

    hot_key_counts = rows.groupBy(key).count().filter(col("count") > HOT_ROWS)
    is_hot = key.isNull() | key.isin(
        [row[0] for row in hot_key_counts.dropna().collect()]
    )
    hot_sizes, non_hot_sizes = (
        _count_rows_by_condition(rows, is_hot)
        if max(partition_sizes) > SCAN_ROWS
        else ([], partition_sizes)
    )
    hot_df = aggregate(_repartition_if_oversized(rows.filter(is_hot), hot_sizes))
    # Adjacent rows of a key are similar, so sorting halves the shuffle size. Use at least two
    # scans, because Spark would optimise away the sort of a single one.
    scans = _split_scans(
        rows.filter(~is_hot), key, max(math.ceil(max(non_hot_sizes) / SCAN_ROWS), 2)
    )
    non_hot_df = _union([scan.sortWithinPartitions(*keys) for scan in scans])
    num_partitions = task_count(rows, sum(partition_sizes))
    if repeatable:
        return aggregate(
            non_hot_df.unionByName(hot_df).repartition(num_partitions, key)
        )
    return aggregate(non_hot_df.repartition(num_partitions, key)).unionByName(hot_df)


def already_clustered(rows: DataFrame, column: str) -> DataFrame | None:
    """Return a large table in bounded-size partitions if each ``column`` value spans few of them.

    Such a table can be written partitioned by that column without a shuffle and still produce few
    files. The column must have bounded cardinality, such as a date key. Returns None if a shuffle
    is needed.
    """
    partition_sizes = _count_rows_per_task(rows)
    if sum(partition_sizes) <= SCAN_ROWS:
        return None
    groups = rows.groupBy(spark_partition_id(), column).count()
    aggregates = count("*"), count_distinct(column), F.max("count")
    group_count, distinct_count, max_group_size = groups.agg(*aggregates).first()
    if (
        group_count > 2 * (len(partition_sizes) + distinct_count)
        or max_group_size > SCAN_ROWS
    ):
        return None
    return _union(
        _split_scans(rows, col(column), math.ceil(max(partition_sizes) / SCAN_ROWS))
    )


def with_bucket(rows: DataFrame, column: str, group_size: int) -> DataFrame:
    """Add ``bucket``, hashing ``column`` to split ``group_size`` rows into task-sized buckets."""
    num_buckets = max(math.ceil(group_size / TASK_ROWS), 1)
    return rows.withColumn("bucket", pmod(xxhash64(column), lit(num_buckets)))


def _count_rows_per_task(rows: DataFrame) -> list[int]:
    """Count the rows in each partition of a large table. Streams and joins are skipped."""
    if rows.isStreaming:
        return []
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    if sources.size() > 1 or sources.head().stats().sizeInBytes() < SMALL_BYTES:
        return []
    return [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]


def _count_rows_by_condition(
    rows: DataFrame, condition: Column
) -> tuple[list[int], list[int]]:
    """Count the rows in each partition that do and do not match ``condition``."""
    aggregates = count_if(condition).alias("met"), count_if(~condition).alias("unmet")
    counts = rows.groupBy(spark_partition_id()).agg(*aggregates).collect()
    return [row["met"] for row in counts], [row["unmet"] for row in counts]


def _repartition_if_oversized(
    rows: DataFrame, partition_sizes: Sequence[int]
) -> DataFrame:
    """Repartition if any of ``partition_sizes`` exceeds ``SCAN_ROWS``.

    Rows are hashed by their values and source partition id, so only duplicates within one split
    stay together. Round-robin partitioning would make Spark sort each split to keep retries safe.
    """
    if max(partition_sizes, default=0) <= SCAN_ROWS:
        return rows
    return rows.repartition(
        task_count(rows, sum(partition_sizes)), spark_partition_id(), *rows.columns
    )


def _split_scans(rows: DataFrame, key: Column, num_scans: int) -> list[DataFrame]:
    """Split the rows into ``num_scans`` disjoint scans. The file split size bounds that number."""
    return [
        rows.filter(pmod(xxhash64(key), lit(num_scans)) == i) for i in range(num_scans)
    ]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.union(right), parts)
