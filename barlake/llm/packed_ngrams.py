"""Implement ``backoff_lm.score_corpus`` with many n-grams packed per row, at about six bytes each.

1. Documents are hashed into shards of a few megabytes (the ``slab`` column), and each shard is
   exploded into n-grams.
2. The n-grams are partitioned by their 64-bit hash and aggregated into count tables.
3. The counts are joined back to their shard, and word scores are summed per document.

A shard emits each distinct n-gram once, so even a word or phrase that makes up a third of the
corpus causes no partition skew. N-grams with the same shard and partition are shuffled as one row
of compressed arrays. There are as many partitions as shards, so rows get shorter as the corpus
grows, and packing is only worthwhile up to ``MAX_SHARDS``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from zstandard import COMPRESSOBJ_FLUSH_BLOCK as FLUSH_BLOCK
from zstandard import ZstdCompressor, ZstdDecompressor

from barlake.llm.batches import (
    Converter,
    convert_column,
    lengths_to_offsets,
    slice_bounds,
)
from barlake.llm.frames import text_or_empty
from barlake.llm.words import split_normalised_words, hash_strings, combine_hashes

MAX_SHARDS = 2**16

_PARTITION_KEYS = ("n", "bucket")
_NGRAMS_SCHEMA = "n long, bucket long, slab long, hashes binary, counts binary"
_TOTALS_SCHEMA = "n long, bucket long, slab long, counts binary"
_SCORES_SCHEMA = "doc_id long, n_words long, n_backoffs long, log_score double"


def compute_shard_count(docs: DataFrame, shard_bytes: int) -> int:
    total_bytes = docs.agg(F.sum(octet_length(text_or_empty()) + 16)).first()[0] or 1
    return math.ceil(total_bytes / shard_bytes)


def score_in_shards(
    docs: DataFrame, num_shards: int, order: int, backoff: float
) -> DataFrame:
    """Score each row against the n-gram counts of all other rows, using ``num_shards`` shards."""

    def score_shard(shard: pa.Table, shard_totals: pa.Table) -> pa.Table:
        return _score_shard_documents(shard, shard_totals, order, backoff)

    shards = _shard_documents(docs, num_shards)
    global_counts = (
        _count_shard_ngrams(shards, order, num_shards)
        .groupBy(*_PARTITION_KEYS)
        .applyInArrow(_sum_partition_counts, _TOTALS_SCHEMA)
    )
    return (
        shards.groupBy("slab")
        .cogroup(global_counts.groupBy("slab"))
        .applyInArrow(score_shard, _SCORES_SCHEMA)
    )


def _shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Assign each document to a shard and compress its text."""

    def make_compressor() -> Converter:
        compress = ZstdCompressor().compress
        return lambda texts: pa.array(map(compress, texts.to_pylist()), pa.binary())

    packed = convert_column(
        text_or_empty().cast("binary"), "binary", make_compressor
    ).alias("text")
    shard_id = pmod(xxhash64("doc_id", text_or_empty()), lit(num_shards)).alias("slab")
    return docs.select(shard_id, col("doc_id").cast("long").alias("doc_id"), packed)


def _count_shard_ngrams(shards: DataFrame, order: int, num_buckets: int) -> DataFrame:
    """Return each shard's distinct n-grams and their counts, grouped by hash partition."""

    def count_ngrams(docs: pa.Table) -> pa.Table:
        shard_id, rows = docs["slab"][0].as_py(), []
        word_hashes, _, positions = _tokenize_shard(docs)
        for n, (hashes, is_complete) in enumerate(
            _iter_ngram_hashes(word_hashes, positions, order)
        ):
            unique_hashes, counts = np.unique(hashes[is_complete], return_counts=True)
            bucket_ids, starts = np.unique(
                (unique_hashes >> 32) * num_buckets >> 32, return_index=True
            )
            partitions = zip(
                np.split(unique_hashes, starts[1:]), np.split(counts, starts[1:])
            )
            for bucket, (bucket_hashes, bucket_counts) in zip(
                bucket_ids.tolist(), partitions
            ):
                rows.append(
                    (
                        n,
                        bucket,
                        shard_id,
                        _pack(_delta_encode(bucket_hashes)),
                        _pack(bucket_counts),
                    )
                )
        return _build_ngram_table(rows)

    return shards.groupBy("slab").applyInArrow(count_ngrams, _NGRAMS_SCHEMA)


def _sum_partition_counts(rows: pa.Table) -> pa.Table:
    """Replace the per-shard n-gram counts in one partition with their corpus-wide totals."""
    shard_hashes = [np.cumsum(_unpack(packed.as_buffer())) for packed in rows["hashes"]]
    bounds = np.cumsum([len(part) for part in shard_hashes])
    hashes = np.concatenate(shard_hashes)
    sort_indices = np.argsort(hashes)
    counts = _unpack_and_concat(rows["counts"].to_pylist())
    starts = np.flatnonzero(_run_starts(hashes[sort_indices]))
    totals = np.add.reduceat(counts[sort_indices], starts)
    counts[sort_indices] = np.repeat(totals, np.diff(starts, append=len(sort_indices)))
    packed_totals = pa.array(map(_pack, np.split(counts, bounds[:-1])), pa.binary())
    return rows.select([*_PARTITION_KEYS, "slab"]).append_column(
        "counts", packed_totals
    )


def _score_shard_documents(
    docs: pa.Table, global_counts: pa.Table, order: int, backoff: float
) -> pa.Table:
    word_hashes, doc_indices, positions = _tokenize_shard(docs)
    global_counts = global_counts.sort_by("bucket")
    scores = np.zeros(len(word_hashes))
    backed_off = np.zeros(len(word_hashes), bool)
    context_counts = None
    for n, (hashes, is_complete) in enumerate(
        _iter_ngram_hashes(word_hashes, positions, order)
    ):
        totals = _unpack_and_concat(
            global_counts.filter(pc.field("n") == n)["counts"].to_pylist()
        )
        counts = np.zeros(len(word_hashes), np.int64)
        counts[is_complete] = _leave_one_out_counts(
            hashes[is_complete], doc_indices[is_complete], totals
        )
        if n == 1:
            scores = np.log(np.maximum(counts, 1) / np.maximum(context_counts, 1))
        elif n > 1:
            seen = np.flatnonzero(counts)
            scores[is_complete] += math.log(backoff)
            backed_off |= is_complete
            scores[seen], backed_off[seen] = (
                np.log(counts[seen] / context_counts[seen - 1]),
                False,
            )
        context_counts = counts

    def sum_per_document(values: np.ndarray | None, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(docs)).astype(dtype)

    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": sum_per_document(None, np.int64),
            "n_backoffs": sum_per_document(backed_off, np.int64),
            "log_score": sum_per_document(scores, np.float64),
        }
    )


def _leave_one_out_counts(
    hashes: np.ndarray, doc_indices: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each n-gram's count in other rows. ``totals`` aligns with the sorted distinct hashes."""
    sort_indices = np.argsort(hashes)
    ranks = np.cumsum(_run_starts(hashes[sort_indices]), dtype=np.int32) - 1
    # Sort by rank, then position, so that a document's occurrences of an n-gram are contiguous.
    sort_indices |= ranks.astype(np.int64) << 32
    sort_indices.sort()
    sort_indices &= 2**32 - 1
    starts = np.flatnonzero(_run_starts(ranks) | _run_starts(doc_indices[sort_indices]))
    in_doc_counts = np.diff(starts, append=len(sort_indices)).astype(np.int32)
    counts = np.empty(len(hashes), np.int64)
    counts[sort_indices] = totals[ranks] - np.repeat(in_doc_counts, in_doc_counts)
    return counts


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _tokenize_shard(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, row index and position within the row of every word in a shard."""
    decompress = ZstdDecompressor().decompress
    texts = pa.array(
        (decompress(text.as_buffer()) for text in docs["text"]), pa.large_utf8()
    )
    batches = [_hash_words(texts[start:stop]) for start, stop in slice_bounds(texts)]
    word_hashes, lengths = (np.concatenate(arrays) for arrays in zip(*batches))
    del texts, batches
    pa.default_memory_pool().release_unused()
    doc_indices = np.repeat(np.arange(len(docs), dtype=np.int32), lengths)
    doc_offsets = lengths_to_offsets(lengths).astype(np.int32)
    return (
        word_hashes,
        doc_indices,
        np.arange(len(doc_indices), dtype=np.int32) - doc_offsets[doc_indices],
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text."""
    word_ids, offsets, vocabulary = split_normalised_words(texts)
    return hash_strings(vocabulary)[word_ids], np.diff(offsets)


def _iter_ngram_hashes(
    word_hashes: np.ndarray, positions: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 0 to ``order``, yield the hash of the n-gram ending at each word and a validity mask.

    The count of the empty n-gram is the total number of words.
    """
    hashes = np.zeros(len(word_hashes), np.uint64)
    yield hashes, positions >= 0
    for n in range(1, order + 1):
        hashes = combine_hashes(np.roll(hashes, 1), word_hashes)
        yield hashes, positions >= n - 1


def _build_ngram_table(rows: list[tuple]) -> pa.Table:
    column_types = dict.fromkeys([*_PARTITION_KEYS, "slab"], pa.int64())
    column_types |= dict.fromkeys(["hashes", "counts"], pa.binary())
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def _delta_encode(hashes: np.ndarray) -> np.ndarray:
    return np.diff(hashes, prepend=np.uint64(0))


def _pack(values: np.ndarray) -> bytes:
    """Compress integers with one zstd block per byte plane, which works well for small values."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    stream = ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        stream.compress(plane.tobytes()) + stream.flush(FLUSH_BLOCK) for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def _unpack(packed: bytes | pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(ZstdDecompressor().decompress(packed), np.uint8).reshape(
        8, -1
    )
    return planes.T.copy().view("<u8").ravel()


def _unpack_and_concat(packed: list[bytes]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *map(_unpack, packed)]).astype(
        np.int64
    )
