"""Approximate nearest neighbour search by cosine similarity of daily returns.

K-means clusters all tickers into the cells of an inverted file (IVF) index, and each ticker is
compared with the members of its nearest few cells. With n tickers there are about sqrt(n) / 4
cells, so for a fixed probe count the number of comparisons grows as n ** 1.5. The probe count is
calibrated by comparing a bounded sample of tickers with all others. Returned similarities are
exact.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    exists,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from barlake.operators.relational import collect_distinct_dates
from barlake.operators.series import as_matrix, build_return_series
from barlake.schemas import INT, create_local_df
from barlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)

Batches = Iterator[pa.RecordBatch]

_VECTORS_SCHEMA = "ticker string, vector array<double>"
_MATCHES_SCHEMA = "ticker string, neighbour string, similarity double"
_TRIALS_SCHEMA = "trial long, asker long, similarity double"
_CHUNK_ROWS = 1024
_PROBE_GROWTH_FACTOR = 1.25


@dataclass(frozen=True)
class SearchQuality:
    """Quality of a search that probes ``probes`` of ``cells`` cells, relative to brute force.

    ``recall`` is the fraction of true neighbours found, counting equally similar ones as hits.
    ``similarity_share`` is the fraction of the true neighbours' total similarity achieved.
    """

    probes: int
    cells: int
    recall: float = 1.0
    similarity_share: float = 1.0


@dataclass(frozen=True)
class _Cells:
    """Unit-length centroids and sizes of the IVF cells. A billion tickers need under 8,000."""

    centres: Broadcast
    sizes: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> "_Cells":
        centroids = _fit_centroids(vectors)
        centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

        def assign(batches: Batches) -> Batches:
            for batch in _chunk_batches(batches):
                yield pa.record_batch(
                    {"cell": _assign_cells(_vectors_to_matrix(batch), centroids_bc)}
                )

        sizes = dict(
            vectors.mapInArrow(assign, "cell long").groupBy("cell").count().collect()
        )
        return cls(
            centroids_bc,
            np.array([sizes.get(cell, 0) for cell in range(len(centroids))]),
        )

    def probes_needed(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the minimum probe count at which each vector probes each cell.

        Cells are probed nearest first. Regardless of the probe count, enough cells are always
        probed to cover ``count`` other members.
        """
        ranking = np.argsort(-(vectors @ self.centres.value.T), axis=1, kind="stable")
        members_before = np.cumsum(self.sizes[ranking], axis=1) - self.sizes[ranking]
        probes_by_rank = np.where(
            members_before <= count, 1, np.arange(1, len(self.sizes) + 1)
        )
        min_probes = np.empty(ranking.shape, np.int32)
        np.put_along_axis(min_probes, ranking, probes_by_rank, axis=1)
        return min_probes


@dataclass(frozen=True)
class TickerSimilaritySearch:
    """Finds ``count`` neighbours per ticker with at least ``min_returns`` returns, not all zero.

    Each ticker probes at least ``probes`` cells, and more if needed to meet the
    ``similarity_share`` and ``recall`` targets (see ``SearchQuality``). Half of the ``sample_size``
    sampled tickers are used to tune the probe count, and the rest to evaluate it. With uncorrelated
    series, many candidates are almost as similar as the best, so a high ``recall`` costs nearly as
    much as brute force. Each task compares two blocks of about ``block_size`` tickers.
    """

    count: int = 5
    min_returns: int = 60
    probes: int = 10
    block_size: int = 2048
    similarity_share: float = 0.95
    recall: float = 0.9
    sample_size: int = 512

    def __post_init__(self) -> None:
        if self.count < 1 or self.probes < 1 or self.sample_size < 2:
            raise ValueError(
                "It takes at least one neighbour, one probe and a sample of two"
            )
        if not (0 <= self.similarity_share <= 1 and 0 <= self.recall <= 1):
            raise ValueError("similarity_share and recall lie between 0 and 1")

    def search(self, bars: DataFrame) -> DataFrame:
        """Return ``ticker``, ``place``, ``neighbour`` and ``similarity`` for each top match.

        Missing daily returns are treated as 0.
        """
        return self.measured_search(bars)[0]

    def measured_search(self, bars: DataFrame) -> tuple[DataFrame, SearchQuality]:
        """Return the ``search`` results and their quality relative to brute force."""
        has_nonzero = exists("returns", lambda point: point["daily_return"] != 0)
        series = build_return_series(bars).filter(
            (size("returns") >= self.min_returns) & has_nonzero
        )
        series = checkpoint(series.select("ticker", "returns"))
        days = collect_distinct_dates(series.select(inline("returns")), "datatrade")
        vectors = checkpoint(
            series.mapInArrow(
                partial(_to_unit_vectors, np.array(days)), _VECTORS_SCHEMA
            )
        )
        matches = create_local_df(
            bars.sparkSession, StructType.fromDDL(_MATCHES_SCHEMA)
        )
        quality = SearchQuality(probes=0, cells=0)
        if days:
            index = _Cells.of(vectors)
            quality = self._calibrate(vectors, index)
            log.info("Searching with %s", quality)
            matches = self._compare_in_tiles(
                self._visits(vectors, index, quality.probes)
            )
        top_k = _select_top_k(matches, self.count)
        return top_k.select("ticker", "place", "neighbour", "similarity"), quality

    def _calibrate(self, vectors: DataFrame, index: _Cells) -> SearchQuality:
        """Tune the probe count on a sample. The last trial probes every cell, so it is exact."""
        num_cells = len(index.sizes)
        if self.probes >= num_cells or index.sizes.sum() <= self.count + 1:
            return SearchQuality(num_cells, num_cells)
        trials = [self.probes]
        while trials[-1] < num_cells:
            trials.append(min(math.ceil(trials[-1] * _PROBE_GROWTH_FACTOR), num_cells))

        scores = self._try_probes(vectors, index, trials)
        tuning, holdout = scores[:, ::2], scores[:, 1::2]
        # Subtract two standard errors so that sampling noise does not select too few probes.
        recalls = _compute_recalls(tuning)
        lower_bound = recalls.mean(axis=1) - 2 * recalls.std(axis=1) / math.sqrt(
            recalls.shape[1]
        )
        meets_targets = (lower_bound >= self.recall) & (
            _compute_similarity_ratios(tuning) >= self.similarity_share
        )
        selected = int(meets_targets.argmax())
        recall = _compute_recalls(holdout)[selected].mean()
        ratio = _compute_similarity_ratios(holdout)[selected]
        return SearchQuality(trials[selected], num_cells, float(recall), float(ratio))

    def _try_probes(
        self, vectors: DataFrame, index: _Cells, trials: list[int]
    ) -> np.ndarray:
        """Compute the top similarities by trial, sampled ticker and rank in one full scan."""
        bucket = pmod(xxhash64("ticker"), int(index.sizes.sum()))
        # Prefilter by hash so that each task does not contribute a full sample to the limit.
        prefiltered = vectors.filter(bucket < 2 * self.sample_size + 100)
        sample = prefiltered.orderBy(bucket, "ticker").limit(self.sample_size).toArrow()
        min_probes = index.probes_needed(_vectors_to_matrix(sample), self.count)
        queries_bc = vectors.sparkSession.sparkContext.broadcast((sample, min_probes))

        scan = partial(
            _search_probe_trials, queries_bc, index.centres, trials, self.count
        )
        window = Window.partitionBy("trial", "asker").orderBy(desc("similarity"))
        ranked = vectors.mapInArrow(scan, _TRIALS_SCHEMA).withColumn(
            "place", row_number().over(window)
        )
        top_k = ranked.filter(col("place") <= self.count).toArrow()
        trial, query, similarity, rank = (column.to_numpy() for column in top_k.columns)
        scores = np.zeros((len(trials), len(sample), self.count))
        scores[trial, query, rank - 1] = similarity
        return scores

    def _visits(self, vectors: DataFrame, index: _Cells, probes: int) -> DataFrame:
        """Return one row per ticker and probed cell, with the cell's block counts."""

        def count_blocks(ticker_count: Column) -> Column:
            return ceil(ticker_count / self.block_size).cast(INT)

        route = partial(_route, index, probes, self.count)
        routed = vectors.mapInArrow(
            route, f"{_VECTORS_SCHEMA}, cell int, is_member boolean"
        )
        block_counts = routed.groupBy("cell").agg(
            count_blocks(F.count("*")).alias("visitor_blocks"),
            count_blocks(count_if("is_member")).alias("member_blocks"),
        )
        return routed.join(
            broadcast(block_counts.filter(col("member_blocks") > 0)), "cell"
        )

    def _compare_in_tiles(self, routed: DataFrame) -> DataFrame:
        """Compare every block of a cell's queries with every block of its members."""

        def replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
            all_blocks = sequence(lit(0), col(f"{other_side}_blocks") - 1)
            return df.select(
                "cell",
                pmod(xxhash64("ticker"), f"{side}_blocks")
                .cast(INT)
                .alias(f"{side}_block"),
                explode(all_blocks).alias(f"{other_side}_block"),
                lit(side == "member").alias("is_member"),
                "ticker",
                "vector",
            )

        def compare(tile: pa.Table) -> pa.Table:
            is_member = tile["is_member"]
            is_query = pc.invert(tile["is_member"])
            return _find_top_matches(
                tile.filter(is_query), tile.filter(is_member), self.count
            )

        return (
            replicate(routed, "visitor", "member")
            .unionByName(replicate(routed.filter("is_member"), "member", "visitor"))
            .groupBy("cell", "visitor_block", "member_block")
            .applyInArrow(compare, _MATCHES_SCHEMA)
        )


def _select_top_k(matches: DataFrame, count: int) -> DataFrame:
    window = Window.partitionBy("ticker").orderBy(desc("similarity"), "neighbour")
    ranked = matches.withColumn("place", row_number().over(window))
    return ranked.filter(col("place") <= count)


def _chunk_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            yield batch.slice(start, _CHUNK_ROWS)


def _vectors_to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def _to_unit_vectors(days: np.ndarray, batches: Batches) -> Batches:
    for batch in _chunk_batches(batches):
        matrix = as_matrix(batch["returns"], days, missing=0.0)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(days)
        vectors = pa.ListArray.from_arrays(offsets, matrix.ravel())
        yield pa.record_batch([batch["ticker"], vectors], ["ticker", "vector"])


def _fit_centroids(vectors: DataFrame) -> np.ndarray:
    """Fit unit-length k-means centroids, or pick an arbitrary one if the data fits in one cell."""
    num_cells = math.isqrt(vectors.count()) // 4
    if num_cells < 2:
        return np.array([vectors.first().vector])
    features = vectors.select(array_to_vector("vector").alias("features"))
    kmeans = KMeans(k=num_cells, initMode="random", maxIter=5, seed=1)
    centroids = np.array(kmeans.fit(features).clusterCenters())
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )


def _assign_cells(vectors: np.ndarray, centres: Broadcast) -> np.ndarray:
    """Assign each vector to the cell with the nearest centroid."""
    return (vectors @ centres.value.T).argmax(axis=1)


def _route(index: _Cells, probes: int, count: int, batches: Batches) -> Batches:
    for batch in _chunk_batches(batches):
        vectors = _vectors_to_matrix(batch)
        rows, cells = np.nonzero(index.probes_needed(vectors, count) <= probes)
        is_member = cells == _assign_cells(vectors, index.centres)[rows]
        routed = batch.take(rows).append_column("cell", pa.array(cells, pa.int32()))
        yield routed.append_column("is_member", pa.array(is_member))


def _search_probe_trials(
    asking: Broadcast,
    centres: Broadcast,
    trials: list[int],
    count: int,
    batches: Batches,
) -> Batches:
    """Yield the top similarities within a partition for each sampled ticker and probe count."""
    sample, min_probes = asking.value
    queries = _vectors_to_matrix(sample)
    top_k = np.full((len(trials), len(sample), count), -np.inf)
    for batch in _chunk_batches(batches):
        members = _vectors_to_matrix(batch)
        scores = queries @ members.T
        required_probes = min_probes[:, _assign_cells(members, centres)]
        self_idx = (
            pc.index_in(sample["ticker"], batch["ticker"]).fill_null(-1).to_numpy()
        )
        scores[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
        for trial, probes in enumerate(trials):
            merged = np.hstack(
                [top_k[trial], np.where(required_probes <= probes, scores, -np.inf)]
            )
            top_k[trial] = np.partition(merged, -count, axis=1)[:, -count:]
    trial, query, _ = valid_indices = np.nonzero(top_k > -np.inf)
    yield pa.record_batch(
        {"trial": trial, "asker": query, "similarity": top_k[valid_indices]}
    )


def _compute_recalls(scores: np.ndarray) -> np.ndarray:
    """Compute recall per trial and ticker against the last (exact) trial, counting ties as hits."""
    return (scores >= scores[-1, :, -1:]).mean(axis=2)


def _compute_similarity_ratios(scores: np.ndarray) -> np.ndarray:
    """Return one minus each trial's relative shortfall from the exact total similarity."""
    totals = scores.sum(axis=(1, 2))
    return 1 - (totals[-1] - totals) / (abs(totals[-1]) or 1.0)


def _find_top_matches(queries: pa.Table, members: pa.Table, count: int) -> pa.Table:
    """Return the ``count`` most similar members for each query, excluding self-matches."""
    rows = columns = np.empty(0, np.int64)
    scores = np.empty((0, 0))
    if len(queries) and len(members):
        scores = _vectors_to_matrix(queries) @ _vectors_to_matrix(members).T
        self_idx = (
            pc.index_in(queries["ticker"], members["ticker"]).fill_null(-1).to_numpy()
        )
        scores[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
        count = min(count, len(members))
        columns = np.argpartition(scores, -count, axis=1)[:, -count:].ravel()
        rows = np.repeat(np.arange(len(queries)), count)
        rows, columns = (
            rows[columns != self_idx[rows]],
            columns[columns != self_idx[rows]],
        )
    return pa.table(
        {
            "ticker": queries["ticker"].take(rows),
            "neighbour": members["ticker"].take(columns),
            "similarity": scores[rows, columns],
        }
    )
