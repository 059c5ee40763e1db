"""Exact top-k inner product search using vector-approximation files (Weber et al., 1998).

The index quantises each dimension of a vector block into cells and stores each component's cell id
alongside the exact vectors. Each cell bounds its component, which gives bounds on every score.

1. Filter: scan only the quantised cells of every block. A query's k-th highest lower bound becomes
   its pruning threshold, which all of its results must meet.
2. Refine: search the blocks whose highest upper bound meets the threshold. Read exact vectors in
   descending order of score upper bound (ascending distance lower bound) until no remaining vector
   can enter the top k.

The first pass never copies exact vectors, and each query-block pair yields at most k rows, however
many duplicates tie.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from barlake.llm.frames import top_k_per_query
from barlake.llm.vector_blocks import (
    SCORES,
    as_queries,
    chunks,
    inner_products,
    to_matrix,
    build_score_table,
    clean_vectors,
    search_blocks,
)
from barlake.storage.scratch import checkpoint

_INDEX_SCHEMA = (
    "block long, width long, ids binary, edges binary, cells binary, vectors binary"
)
_BOUNDS_SCHEMA = "query_id long, block long, possible double, guaranteed array<double>"
_ROUNDING_TOLERANCE = 1e-12


def write_index(
    vectors: DataFrame, index_path: str, bits: int = 5, block_rows: int = 8192
) -> None:
    """Write quantised and exact vectors to a new Parquet directory, one row per block.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, and shorter vectors are zero-padded. ``bits`` (at most 8) and
    ``block_rows`` affect search cost but never the results.
    """
    if not 1 <= bits <= 8:
        raise ValueError(f"A cell number has 1 to 8 bits, not {bits}")

    def encode_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        matrix = to_matrix(block["embedding"])
        edges, cells = _quantise(matrix, 2**bits)
        arrays = dict(
            ids=block["vec_id"].to_numpy(), edges=edges, cells=cells, vectors=matrix
        )
        header = {"block": block["block"][:1], "width": [matrix.shape[1]]}
        return pa.table(
            header | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    num_blocks = max(-(-vectors.count() // block_rows), 1)
    bucketed_df = clean_vectors(vectors).withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks))
    )
    (
        bucketed_df.groupBy("block")
        .applyInArrow(encode_block, _INDEX_SCHEMA)
        .write.option("parquet.page.size.row.check.min", 1)
        .parquet(index_path, compression="zstd")
    )


def top_k(queries_df: DataFrame, index_path: str, k: int) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries use the same schema and cleaning rules as the indexed vectors. Self-matches are
    excluded, and ties go to the smaller id. If there are fewer than ``k`` candidates, all are
    returned. Scores of integer vectors are exact up to 2**53. An empty index or query set yields
    no rows.
    """
    index_df = queries_df.sparkSession.read.schema(_INDEX_SCHEMA).parquet(index_path)
    valid_queries_df = checkpoint(as_queries(clean_vectors(queries_df)))
    last_block = index_df.agg(F.max("block")).first()[0] or 0
    query_blocks_df = valid_queries_df.withColumn(
        "block", explode(sequence(lit(0), lit(last_block)))
    )
    query_blocks_df = query_blocks_df.withColumn("block", col("block").cast("long"))

    def compute_bounds(block: pa.Table, queries: pa.Table) -> pa.Table:
        upper_bounds, lower_bounds = [], []
        for _, lower, upper in _iter_score_bounds(block, queries):
            upper_bounds += upper.max(axis=1).tolist()
            lower_bounds += list(
                np.partition(lower, -min(k, lower.shape[1]), axis=1)[:, -k:].copy()
            )
        bounds = {"possible": upper_bounds, "guaranteed": lower_bounds}
        return pa.table(
            {"query_id": queries["query_id"], "block": queries["block"]} | bounds
        )

    def refine_block(block: pa.Table, queries: pa.Table) -> pa.Table:
        ids = _read_block_array(block, "ids", np.int64)
        vectors = _read_block_array(block, "vectors", np.float64).reshape(len(ids), -1)
        query_bounds = (
            row
            for batch, _, upper in _iter_score_bounds(block, queries)
            for row in zip(batch, upper)
        )
        results = []
        for query_id, threshold, (query, upper) in zip(
            queries["query_id"].to_pylist(), queries["floor"].to_pylist(), query_bounds
        ):
            rows, scores, _ = refine_candidates(vectors, query, upper, threshold, k)
            results.append((query_id, ids[rows], scores))
        return build_score_table(results)

    bounds_df = checkpoint(
        search_blocks(
            index_df.drop("vectors"), query_blocks_df, compute_bounds, _BOUNDS_SCHEMA
        )
    )
    candidates_df = bounds_df.join(
        _pruning_thresholds(bounds_df, k), "query_id"
    ).filter("possible >= floor")
    refine_queries_df = candidates_df.select("query_id", "block", "floor").join(
        valid_queries_df, "query_id"
    )
    return top_k_per_query(
        search_blocks(index_df, refine_queries_df, refine_block, SCORES), k
    )


def refine_candidates(
    vectors: np.ndarray, query: np.ndarray, upper: np.ndarray, threshold: float, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Find the top ``k`` rows among those whose upper bound meets ``threshold``.

    Return their indices, their exact scores and the number of rows read.
    """
    candidates = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
    candidates = candidates[np.argsort(-upper[candidates], kind="stable")]
    rows = candidates[:0]
    scores = np.empty(0)
    num_read = 0
    while num_read < len(candidates) and (
        len(rows) < k or upper[candidates[num_read]] >= scores[-1]
    ):
        batch = candidates[num_read : num_read + max(k, num_read // 2)]
        num_read += len(batch)
        rows = np.concatenate([rows, batch])
        scores = np.concatenate([scores, inner_products(vectors[batch], query)])
        top_indices = np.lexsort((rows, -scores))[:k]
        rows = rows[top_indices]
        scores = scores[top_indices]
    return rows, scores, num_read


def _quantise(matrix: np.ndarray, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin each dimension by quantile. Return each cell's min and max, and each value's cell id."""
    edges = np.zeros((2, matrix.shape[1], num_cells))
    cells = np.empty(matrix.shape, np.uint8)
    for dimension, values in enumerate(matrix.T):
        sorted_values = np.sort(values)
        lows = np.unique(
            sorted_values[np.arange(num_cells) * len(sorted_values) // num_cells]
        )
        highs = sorted_values[
            np.append(np.searchsorted(sorted_values, lows[1:]), len(sorted_values)) - 1
        ]
        edges[:, dimension, : len(lows)] = lows, highs
        cells[:, dimension] = np.searchsorted(lows, values, "right") - 1
    return edges, cells


def _iter_score_bounds(
    block: pa.Table, queries: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of query vectors with their lower and upper score bounds for every block row.

    Both bounds are set to -inf for self-matches.
    """
    width = block["width"][0].as_py()
    ids = _read_block_array(block, "ids", np.int64)
    cells = _read_block_array(block, "cells", np.uint8).reshape(-1, width)
    low, high = _read_block_array(block, "edges", np.float64).reshape(2, width, -1)[
        :, range(width), cells
    ]
    centre = low / 2 + high / 2
    radius = high / 2 - low / 2 + _ROUNDING_TOLERANCE * np.maximum(abs(low), abs(high))
    query_matrix = to_matrix(queries["query"], width)
    query_ids = queries["query_id"].to_numpy()
    for batch in chunks(len(query_matrix), len(ids)):
        estimate = query_matrix[batch] @ centre.T
        max_error = abs(query_matrix[batch]) @ radius.T
        estimate[query_ids[batch, None] == ids] = -np.inf
        yield query_matrix[batch], estimate - max_error, estimate + max_error


def _pruning_thresholds(bounds_df: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th highest lower bound, or -inf if it has fewer than k candidates."""
    lower_bounds_df = bounds_df.select("query_id", explode("guaranteed").alias("score"))
    rank = row_number().over(Window.partitionBy("query_id").orderBy(desc("score")))
    top_k_df = lower_bounds_df.withColumn("rank", rank).filter(col("rank") <= k)
    threshold = when(count("*") == k, F.min("score")).otherwise(float("-inf"))
    return top_k_df.groupBy("query_id").agg(threshold.alias("floor"))


def _read_block_array(block: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(block[column][0].as_buffer(), dtype)
