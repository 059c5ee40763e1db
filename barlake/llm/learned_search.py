"""Approximate nearest neighbour search by inner product over learned partitions.

A classifier (the router) assigns each vector to its most probable partition. Each query probes its
most probable partitions, and their vectors are reranked by exact score. The number of probes is
tuned by measuring recall against a brute-force search of the full index.

Skewed partitions, such as those with many duplicates, are split into blocks for parallel search.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from barlake.llm.batches import convert_column, build_list_array, lengths_to_offsets
from barlake.llm.frames import top_k_per_query, bounded_sample
from barlake.llm.router import Router, fit_router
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

log = logging.getLogger(__name__)

_MIN_PARTITIONS = 64
_POINTS_PER_PARTITION = 32
_QUERIES_TO_SPLIT = 256


@dataclass(frozen=True)
class PartitionIndex:
    """Vector index partitioned by a learned router.

    ``rows`` holds each vector with its ``part`` and ``block``; ``sizes`` holds the row count of
    each partition.
    """

    router: Router
    rows: DataFrame
    sizes: np.ndarray
    block_rows: int

    def search(self, queries_df: DataFrame, k: int, probes: int) -> DataFrame:
        """Return the top ``k`` neighbours in ``probes`` partitions: query_id, rank, vec_id, score.

        Queries use the same cleaning rules as the indexed vectors. Self-matches are excluded, and
        ties go to the smaller id. Additional partitions are probed until a query has ``k``
        candidates or no partitions remain.
        """
        valid_queries_df = as_queries(clean_vectors(queries_df, allow_zero=False))
        routed_df = checkpoint(
            valid_queries_df.withColumn("parts", self._route(col("query"), k, probes))
        )
        probes_df = routed_df.select(
            "query_id", "query", explode("parts").alias("part")
        )
        max_salt = _block_count(self.sizes, self.block_rows) - 1
        probes_df = probes_df.withColumn("piece", explode(sequence(lit(0), max_salt)))
        probes_df = probes_df.select(
            "query_id", "query", _block(col("piece")).alias("block")
        )

        def rerank(block: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_block(block, queries, k)

        return top_k_per_query(
            search_blocks(self.rows.drop("part"), probes_df, rerank, SCORES), k
        )

    def recall_by_probes(
        self, queries_df: DataFrame, k: int, sample_size: int = 1024
    ) -> np.ndarray:
        """Return per-query recall at 1, 2, ... probes for up to ``sample_size`` queries.

        Ground truth comes from a brute-force search of the full index.
        """
        sample_df = bounded_sample(
            clean_vectors(queries_df, False), "vec_id", sample_size, seed=1
        )
        sample_df = checkpoint(sample_df)
        ground_truth_df = self.search(sample_df, k, self.router.parts).select(
            "query_id", "vec_id"
        )
        neighbours = (
            self.rows.select("vec_id", "part")
            .join(broadcast(ground_truth_df), "vec_id")
            .toArrow()
        )
        if not len(neighbours):
            return np.ones((1, self.router.parts))
        queries = sample_df.toArrow().sort_by("vec_id")
        ranking = self.router.ranking(
            to_matrix(queries["embedding"], self.router.width)
        )
        query_indices = np.searchsorted(
            queries["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
        )
        probe_ranks = np.argsort(ranking, axis=1)[
            query_indices, neighbours["part"].to_numpy()
        ]
        hits = np.zeros(ranking.shape)
        np.add.at(hits, (query_indices, probe_ranks), 1)
        hits = np.cumsum(hits[hits.any(axis=1)], axis=1)
        return hits / hits[:, -1:]

    def _route(self, query: Column, k: int, probes: int) -> Column:
        router, sizes = self.router, self.sizes

        def select_partitions(vectors: pa.Array) -> pa.Array:
            ranking = router.ranking(to_matrix(vectors, router.width))
            candidates_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            probe_mask = (np.arange(router.parts) < probes) | (candidates_before <= k)
            probe_mask &= sizes[ranking] > 0
            return build_list_array(
                ranking[probe_mask].astype(np.int32),
                lengths_to_offsets(probe_mask.sum(axis=1)),
            )

        return convert_column(query, "array<int>", lambda: select_partitions)


def build_index(
    vectors_df: DataFrame,
    parts: int | None = None,
    sample_size: int = 16_384,
    block_rows: int = 8192,
) -> PartitionIndex:
    """Fit the router on at most ``sample_size`` vectors, then index every vector.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Rows
    are deduplicated by id, and shorter vectors are zero-padded. By default, ``parts`` scales with
    the square root of the vector count, capped at the number of partitions the sample can support.
    Requesting more than that raises ``ValueError``.
    """
    valid_df = checkpoint(clean_vectors(vectors_df, allow_zero=False))
    sample = to_matrix(
        bounded_sample(valid_df, "vec_id", sample_size).toArrow()["embedding"]
    )
    max_partitions = len(sample) // _POINTS_PER_PARTITION
    if parts is None:
        parts = min(
            max(_MIN_PARTITIONS, math.isqrt(valid_df.count()) // 16), max_partitions
        )
    elif parts > max(max_partitions, 1):
        raise ValueError(
            f"A sample of {len(sample)} vectors cannot fill {parts} partitions"
        )
    router = fit_router(sample, parts)

    def assign_partitions(vectors: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(to_matrix(vectors, router.width)).argmax(axis=1), pa.int32()
        )

    partition_id = convert_column(col("embedding"), "int", lambda: assign_partitions)
    assigned_df = checkpoint(valid_df.withColumn("part", partition_id))
    counts = dict(assigned_df.groupBy("part").count().collect())
    sizes = np.array([counts.get(partition, 0) for partition in range(router.parts)])
    salt = pmod(xxhash64("vec_id"), _block_count(sizes, block_rows))
    return PartitionIndex(
        router, assigned_df.withColumn("block", _block(salt)), sizes, block_rows
    )


def search_nearest(
    index: PartitionIndex, queries_df: DataFrame, k: int, target_recall: float = 0.96
) -> DataFrame:
    """Search with the fewest probes whose measured recall meets ``target_recall``.

    Adds ``probes`` and ``measured_recall`` to the output of ``PartitionIndex.search``. With enough
    queries, half of the sample is used to tune the probe count and half is held out to measure
    recall. An empty index or query set yields no rows.
    """
    recalls = index.recall_by_probes(queries_df, k)
    splits = (
        (recalls[::2], recalls[1::2])
        if len(recalls) >= _QUERIES_TO_SPLIT
        else [recalls] * 2
    )
    tuning_recall, eval_recall = (split.mean(axis=0) for split in splits)
    probes = min(
        int(np.searchsorted(tuning_recall, target_recall)) + 1, len(eval_recall)
    )
    log.info(
        "%d of %d partitions give recall %.3f",
        probes,
        len(eval_recall),
        eval_recall[probes - 1],
    )
    metrics = {
        "probes": lit(probes),
        "measured_recall": lit(float(eval_recall[probes - 1])),
    }
    return index.search(queries_df, k, probes).withColumns(metrics)


def _block_count(sizes: np.ndarray, block_rows: int) -> Column:
    """Return the block count of the partition identified by the ``part`` column."""
    return lit([max(math.ceil(size / block_rows), 1) for size in sizes.tolist()])[
        col("part")
    ]


def _block(salt: Column) -> Column:
    return shiftleft(col("part").cast("long"), 32) + salt


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = to_matrix(block["embedding"])
    # Deduplicate before scoring so that identical vectors tie exactly and smaller ids rank first.
    unique_vectors, inverse_indices = np.unique(vectors, axis=0, return_inverse=True)
    query_matrix = to_matrix(queries["query"], vectors.shape[1])
    query_ids = queries["query_id"].to_numpy()
    results = []
    for batch in chunks(len(query_matrix), len(ids)):
        scores = np.nan_to_num(query_matrix[batch] @ unique_vectors.T)[
            :, inverse_indices
        ]
        scores[query_ids[batch, None] == ids] = -np.inf
        thresholds = np.partition(scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        for query_id, query, query_scores, threshold in zip(
            query_ids[batch], query_matrix[batch], scores, thresholds
        ):
            top_indices = np.flatnonzero(
                (query_scores >= threshold) & (query_scores > -np.inf)
            )
            top_indices = top_indices[
                np.argsort(-query_scores[top_indices], kind="stable")[:k]
            ]
            results.append(
                (
                    query_id,
                    ids[top_indices],
                    inner_products(vectors[top_indices], query),
                )
            )
    return build_score_table(results)
