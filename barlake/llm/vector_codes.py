"""Compress vectors to one byte per subvector with product quantisation, trained on all vectors.

Each subspace has a codebook that is refined by Lloyd's algorithm. Each subvector stores an upper
bound on the distance to its assigned centroid and a lower bound for all other centroids, along with
the iteration in which each bound was exact. The codebooks of all iterations are retained, so a
bound is loosened only by the net displacement since that iteration: the norm of the sum of a
centroid's updates, which never exceeds the sum of their norms (Newling and Fleuret, 2016). Only
subvectors whose bounds are inconclusive are rescanned against all centroids.

All sums use integers, so the result matches standard Lloyd's algorithm for any partitioning.
The vectors are never shuffled: per iteration, each task emits one sum per codebook component.
"""

import hashlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    floor,
    forall,
    size,
    transform,
)

from barlake.llm.batches import (
    flatten_bytes,
    convert_column,
    build_list_array,
    lengths_to_offsets,
    slice_bounds,
)
from barlake.llm.frames import temp_column_name, with_struct_fields
from barlake.llm.vector_blocks import chunks, to_matrix
from barlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)

# Per-subvector state carried between iterations. The bounds are distances, not squared distances.
BOUNDS_DTYPE = np.dtype(
    [
        ("entry", "u1"),
        ("upper", "<f4"),
        ("upper_at", "<u2"),
        ("lower", "<f4"),
        ("lower_at", "<u2"),
    ]
)
MAX_ENTRIES = 256

# Bounds are widened by this relative tolerance, which exceeds the float32 rounding error.
_BOUND_TOLERANCE = 1e-6
_ROUNDS_PER_CHECKPOINT = 8
_ENCODED_SCHEMA = "struct<code: binary, error: long>"


@dataclass(frozen=True)
class Codebooks:
    """``entries`` holds integers by (subspace, centroid, dimension), in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks saved by ``write``."""
        (row,) = spark.read.parquet(path).collect()
        return cls(np.array(row.components, np.int64).reshape(row.shape), row.scale)

    def write(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. Never overwrites, as existing codes would become undecodable."""
        shape = self.entries.shape
        components = self.entries.ravel()
        table = pa.table(
            {"scale": [self.scale], "shape": [shape], "components": [components]}
        )
        spark.createDataFrame(table).write.parquet(path)

    def sha256(self) -> str:
        """Return a digest of all components, used to match stored codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Encode new rows the same way as ``compress_vectors``. Extra dimensions are ignored.

        Raises ``ValueError`` if the codebooks were fitted on an empty table.
        """
        if not self.entries.size:
            raise ValueError(
                "These codebooks were fitted on no vector and have no entries"
            )

        def encode_batch(scaled_vectors: pa.Array) -> pa.Array:
            points = _to_subvectors(scaled_vectors, self.entries)
            return _encode_points(
                points, assign_centroids(points, None, self.entries[None]), self.entries
            )

        encoded = convert_column(
            _to_fixed_point(self.scale), _ENCODED_SCHEMA, lambda: encode_batch
        )
        return with_struct_fields(
            _filter_finite(vectors), encoded, "code", "error"
        ).drop("embedding")

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector; return null if the code is null or invalid for these codebooks."""
        parts, entries, subvector_dim = self.entries.shape

        def decode_batch(codes: pa.Array) -> pa.Array:
            indexes, offsets = flatten_bytes(codes)
            invalid_counts = np.diff(lengths_to_offsets(indexes >= entries)[offsets])
            is_valid = (np.diff(offsets) == parts) & (invalid_counts == 0)
            centroid_ids = indexes[offsets[:-1][is_valid, None] + np.arange(parts)]
            components = (
                self.entries[np.arange(parts), centroid_ids].ravel() + 0.5
            ) / self.scale
            return pc.if_else(
                is_valid,
                build_list_array(
                    components, lengths_to_offsets(is_valid) * parts * subvector_dim
                ),
                None,
            )

        return convert_column(code, "array<double>", lambda: decode_batch)


@dataclass(frozen=True)
class CompressionResult:
    """``rescans`` holds, per iteration, the number of subvectors compared with every centroid."""

    codes: DataFrame
    codebooks: Codebooks
    rescans: tuple[int, ...]


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> CompressionResult:
    """Replace ``embedding`` with ``code`` (one byte per subvector) and its squared ``error``.

    Each component x is converted to the integer floor(scale * x). The codebooks are initialised
    from the vectors with the ``entries`` smallest ids, or from all vectors if there are fewer. Each
    iteration assigns every subvector to its nearest centroid, breaking ties by lowest index, and
    updates every non-empty centroid to the mean of its subvectors, rounded down. A final assignment
    follows the last iteration.

    Vectors that are null or contain a null or non-finite value are dropped. All others are
    returned, and rows and ids are not deduplicated. Null ids sort last; equal ids sort by vector.
    Vectors are zero-padded to a common length divisible by ``parts``. An empty table yields no
    rows and empty codebooks. Raises ``ValueError`` if ``scale`` would overflow 64-bit sums.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"A code needs a part, and 1 to {MAX_ENTRIES} entries for each"
        )
    scaled_col = temp_column_name()
    bounds_col = temp_column_name()
    state = (
        _filter_finite(vectors)
        .withColumn(scaled_col, _to_fixed_point(scale))
        .drop("embedding")
        .persist()
    )
    history = _init_codebooks(state, scaled_col, parts, entries)[None]
    rescans = []

    for iteration in range(1, rounds + 1 if history.size else 0):
        prev_state = state
        state = state.withColumn(
            bounds_col, _assignment_step(state, scaled_col, bounds_col, history)
        )
        # If an executor is lost, its cached rows are recomputed from the last checkpoint at worst.
        state = (
            state.persist() if iteration % _ROUNDS_PER_CHECKPOINT else checkpoint(state)
        )
        updated_codebooks, rescan_count = _update_codebooks(
            state.select(scaled_col, bounds_col), history
        )
        history = np.concatenate([history, updated_codebooks[None]])
        rescans.append(rescan_count)
        prev_state.unpersist()

    encoded = _assignment_step(state, scaled_col, bounds_col, history, final=True)
    codes = checkpoint(
        with_struct_fields(state, encoded, "code", "error").drop(scaled_col, bounds_col)
    )
    state.unpersist()
    log.info("Parts compared with all entries, by round: %s", rescans)
    return CompressionResult(codes, Codebooks(history[-1], scale), tuple(rescans))


def assign_centroids(
    points: np.ndarray, bounds: np.ndarray | None, history: np.ndarray
) -> np.ndarray:
    """Return ``BOUNDS_DTYPE`` records by (vector, subspace) for the last codebooks in ``history``."""
    iteration = len(history) - 1
    codebooks = history[-1]
    if bounds is None:
        bounds = np.zeros(points.shape[:2], BOUNDS_DTYPE)
        needs_rescan = np.ones(points.shape[:2], bool)
    else:
        bounds, subspace = bounds.copy(), np.indices(bounds.shape)[1]
        own_shift, max_other_shift = _displacements(history)
        upper = (
            bounds["upper"] + own_shift[bounds["upper_at"], subspace, bounds["entry"]]
        )
        lower = (
            bounds["lower"]
            - max_other_shift[bounds["lower_at"], subspace, bounds["entry"]]
        )
        # Recomputing just the distance to the assigned centroid avoids most rescans.
        overlapping = upper >= lower
        residuals = (
            points[overlapping]
            - codebooks[subspace[overlapping], bounds["entry"][overlapping]]
        )
        bounds["upper"][overlapping] = np.sqrt(np.square(residuals).sum(axis=1)) * (
            1 + _BOUND_TOLERANCE
        )
        bounds["upper_at"][overlapping] = iteration
        needs_rescan = overlapping & (bounds["upper"] >= lower)

    for subspace, codebook in enumerate(codebooks):
        rescan_indexes = np.flatnonzero(needs_rescan[:, subspace])
        for chunk in chunks(len(rescan_indexes), len(codebook)):
            bounds[rescan_indexes[chunk], subspace] = _rescan(
                points[rescan_indexes[chunk], subspace], codebook, iteration
            )
    return bounds


def _displacements(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each centroid's net displacement since each iteration, and the largest of the others.

    Both arrays are indexed by (iteration, subspace, centroid).
    """
    shifts = np.linalg.norm(history - history[-1], axis=-1) * (1 + _BOUND_TOLERANCE)
    sorted_shifts = np.sort(np.pad(shifts, [(0, 0), (0, 0), (1, 0)]), axis=-1)
    largest = sorted_shifts[..., -1:]
    second_largest = sorted_shifts[..., -2:-1]
    return shifts, np.where(shifts == largest, second_largest, largest)


def _rescan(points: np.ndarray, codebook: np.ndarray, iteration: int) -> np.ndarray:
    sq_distances = np.square(codebook).sum(axis=1) - 2 * points @ codebook.T
    sq_distances += np.square(points).sum(axis=1, keepdims=True)
    rows = np.arange(len(points))
    nearest = sq_distances.argmin(axis=1)
    distances = np.sqrt(sq_distances)
    bounds = np.empty(len(points), BOUNDS_DTYPE)
    bounds["entry"], bounds["upper_at"], bounds["lower_at"] = (
        nearest,
        iteration,
        iteration,
    )
    bounds["upper"] = distances[rows, nearest] * (1 + _BOUND_TOLERANCE)
    distances[rows, nearest] = np.inf
    bounds["lower"] = distances.min(axis=1) * (1 - _BOUND_TOLERANCE)
    return bounds


def _filter_finite(vectors: DataFrame) -> DataFrame:
    return vectors.filter(forall("embedding", lambda x: F.abs(x) < float("inf")))


def _to_fixed_point(scale: int) -> Column:
    return transform("embedding", lambda x: floor(x.cast("double") * scale))


def _init_codebooks(
    state: DataFrame, scaled_col: str, parts: int, entries: int
) -> np.ndarray:
    aggregates = (
        F.max(size(scaled_col)),
        F.min(array_min(scaled_col)),
        F.max(array_max(scaled_col)),
    )
    count, dim, min_value, max_value = (
        n or 0 for n in state.agg(F.count("*"), *aggregates).first()
    )
    subvector_dim = max(-(-dim // parts), 1)
    max_abs = max(-min_value, max_value)
    if max(4 * max_abs**2 * dim, max_abs * count) >= 2**63:
        raise ValueError(
            f"Components of up to {max_abs} units overflow; use a smaller scale"
        )
    seeds = (
        state.orderBy(asc_nulls_last("vec_id"), scaled_col)
        .select(scaled_col)
        .limit(entries)
        .toArrow()
    )
    matrix = to_matrix(seeds[scaled_col], parts * subvector_dim).astype(np.int64)
    return matrix.reshape(-1, parts, subvector_dim).transpose(1, 0, 2)


def _assignment_step(
    state: DataFrame,
    scaled_col: str,
    bounds_col: str,
    history: np.ndarray,
    final: bool = False,
) -> Column:
    """Return each row's bounds after one assignment step, or its code and error if ``final``."""

    def assign_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for start, stop in slice_bounds(columns[0]):
            points = _to_subvectors(columns[0][start:stop], history[-1])
            prev_bounds = (
                _unpack_bounds(columns[1][start:stop]) if len(columns) > 1 else None
            )
            bounds = assign_centroids(points, prev_bounds, history)
            results.append(
                _encode_points(points, bounds, history[-1])
                if final
                else _pack_rows(bounds)
            )
        return pa.concat_arrays(results)

    input_cols = [name for name in (scaled_col, bounds_col) if name in state.columns]
    return arrow_udf(assign_batch, _ENCODED_SCHEMA if final else "binary")(*input_cols)


def _update_codebooks(state: DataFrame, history: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the updated codebooks and the rescan count of the preceding assignment step."""
    partial_sums = state.mapInArrow(
        partial(_compute_partial_sums, history), "cell long, total long"
    )
    cell_totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    totals = cell_totals["total"].to_numpy().reshape(*history[-1].shape[:2], -1)
    sums = totals[..., :-2]
    counts = totals[..., -2:-1]
    updated_codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), history[-1])
    return updated_codebooks, int(totals[..., -1].sum())


def _compute_partial_sums(
    history: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's component sums, member count and rescan count for each centroid."""
    parts, entries, subvector_dim = history[-1].shape
    totals = np.zeros((subvector_dim + 2, parts * entries), np.int64)
    for batch in batches:
        for start, stop in slice_bounds(batch[0]):
            points = _to_subvectors(batch[0][start:stop], history[-1])
            bounds = _unpack_bounds(batch[1][start:stop])
            cells = (np.arange(parts) * entries + bounds["entry"]).ravel()
            rescanned = (
                (bounds["lower_at"] == len(history) - 1).ravel().astype(np.int64)
            )
            for total, values in zip(
                totals, [*points.reshape(-1, subvector_dim).T, 1, rescanned]
            ):
                np.add.at(total, cells, values)
    yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.T.ravel()})


def _to_subvectors(scaled_vectors: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    parts, _, subvector_dim = codebooks.shape
    return (
        to_matrix(scaled_vectors, parts * subvector_dim)
        .astype(np.int64)
        .reshape(-1, parts, subvector_dim)
    )


def _encode_points(
    points: np.ndarray, bounds: np.ndarray, codebooks: np.ndarray
) -> pa.Array:
    residuals = points - codebooks[np.arange(len(codebooks)), bounds["entry"]]
    columns = [_pack_rows(bounds["entry"]), np.square(residuals).sum(axis=(1, 2))]
    return pa.StructArray.from_arrays(columns, ["code", "error"])


def _pack_rows(rows: np.ndarray) -> pa.Array:
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    buffers = [None, pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(row_type, len(rows), buffers).cast(pa.binary())


def _unpack_bounds(bounds: pa.Array) -> np.ndarray:
    return flatten_bytes(bounds)[0].view(BOUNDS_DTYPE).reshape(len(bounds), -1)
