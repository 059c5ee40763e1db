"""Run numpy and Arrow code inside tasks, with slice sizes independent of the session config."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 2**21

Converter = Callable[[pa.Array], pa.Array]


def slice_bounds(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[tuple[int, int]]:
    """Return bounds for slices of about ``size`` bytes or list elements, keeping values intact."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    stops = [
        *(np.flatnonzero(np.diff(cumulative_sizes // size)) + 1).tolist(),
        len(values),
    ]
    return ((start, stop) for start, stop in zip([0, *stops], stops) if stop > start)


def convert_column(
    column: Column, return_type: str, converter_factory: Callable[[], Converter]
) -> Column:
    """Convert a string or list column slice by slice. ``converter_factory`` runs once per task."""

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        converter = converter_factory()
        for batch in batches:
            for start, stop in slice_bounds(batch):
                yield converter(batch[start:stop])

    return arrow_udf(convert_batches, return_type)(column)


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items until they reach ``target_size``. The last batch may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and each value's offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
