"""Utilities for searching bounded-size vector blocks with the queries that probe them."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.llm.batches import flatten_lists
from barlake.operators.relational import join_null_safe

SCORES = "query_id long, vec_id long, score double"
VISITS_PER_TASK = 2048
_CELLS_AT_ONCE = 2**20


def clean_vectors(rows: DataFrame, allow_zero: bool = True) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles), dropping invalid and duplicate rows.

    Rows with a null id or with null or non-finite values are invalid. For duplicate ids, the
    lexicographically smallest vector is kept.
    """
    vectors = rows.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("embedding"),
    )
    is_valid = col("vec_id").isNotNull() & forall(
        "embedding", lambda x: F.abs(x) < float("inf")
    )
    if not allow_zero:
        is_valid &= exists("embedding", lambda x: x != 0)
    return (
        vectors.where(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def as_queries(vectors: DataFrame) -> DataFrame:
    return vectors.withColumnsRenamed({"vec_id": "query_id", "embedding": "query"})


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the max length)."""
    values, lengths = flatten_lists(vectors)
    max_length = max(lengths.max(initial=1), width or 1)
    matrix = np.zeros((len(lengths), max_length))
    matrix[np.arange(max_length) < lengths[:, None]] = values
    return matrix[:, :width]


def chunks(n_rows: int, width: int) -> Iterator[slice]:
    """Split ``n_rows`` rows of ``width`` values each into slices that fit in memory."""
    chunk_size = max(_CELLS_AT_ONCE // max(width, 1), 1)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute the inner product of each vector with ``query``.

    Sums run left to right so equal vectors score identically in every task. Overflow gives
    infinity.
    """
    return np.cumsum(vectors * query, axis=1)[:, -1]


def build_score_table(results: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Build a table with the ``SCORES`` schema from each query's id, neighbour ids and scores."""
    query_ids, vec_ids, scores = zip(*results)
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(ids) for ids in vec_ids]),
            "vec_id": np.concatenate(vec_ids),
            "score": np.concatenate(scores),
        }
    )


def search_blocks(
    blocks: DataFrame,
    probes: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Call ``search_fn`` with each block's rows and a bounded batch of the queries that probe it.

    Hot blocks are salted and replicated across tasks, and blocks with no probes are skipped.
    ``probes`` is evaluated twice, so it should be cheap to compute.
    """
    salt_counts = probes.groupBy("block").agg(
        ceil(count("*") / VISITS_PER_TASK).alias("lanes")
    )
    salt_values = explode(sequence(lit(0).cast("long"), col("lanes") - 1))
    replicated_blocks = blocks.join(salt_counts, "block").withColumn(
        "lane", salt_values
    )
    salted_probes = join_null_safe(probes, salt_counts, ["block"])
    salted_probes = salted_probes.withColumn(
        "lane", pmod(xxhash64("query_id"), "lanes")
    )

    def search_group(block: pa.Table, queries: pa.Table) -> pa.Table:
        return (
            search_fn(block, queries) if len(block) and len(queries) else empty_result
        )

    empty_result = to_arrow_schema(StructType.fromDDL(output_schema)).empty_table()
    # Fix the partition count to prevent size-based coalescing: a task's inputs are small, but its
    # cost is the product of their sizes.
    n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.drop("lanes")
        .repartition(n_partitions, "block", "lane")
        .groupBy("block", "lane")
        for df in (replicated_blocks, salted_probes)
    )
    return left.cogroup(right).applyInArrow(search_group, output_schema)
