"""Cluster near-duplicate documents using SimHash fingerprints and multi-index hashing.

Two fingerprints within a small Hamming distance must have a segment with an even smaller distance
(Norouzi, Punjani and Fleet, 2012). Each segment is indexed in a hash table, each bucket probes a
small Hamming ball around its value, and the resulting candidates are verified on all 64 bits.

Fingerprints are deduplicated before the search. Skewed buckets are split into bounded-size blocks
that are compared in separate tasks, which emit spanning edges instead of all matching pairs.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from barlake.llm.batches import convert_column, lengths_to_offsets
from barlake.llm.frames import join_lookup, text_or_empty
from barlake.operators.components import merge_labels, connected_components
from barlake.operators.relational import join_null_safe
from barlake.storage.scratch import checkpoint

_SEED = 42
_PAIRS_PER_BATCH = 2**20
_SMALL_TILE = 2**10
_BUCKET_KEYS = ("segment", "value")
# Matches a chunk of a long text, extended to the next word boundary.
_WINDOW_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text column as a signed long.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, including duplicates. A text with fewer than
    ``shingle_words`` words is treated as one shingle, and a text with no words has fingerprint 0.
    """

    def hash_text(text: bytes) -> int:
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in _iter_shingles(text, shingle_words):
            hashes = b"".join(
                map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
            )
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint32)
            n_shingles += len(bits)
        return int.from_bytes(
            np.packbits(bit_counts > n_shingles // 2).tobytes(), signed=True
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(hash_text, texts.cast(pa.large_binary()).to_pylist()), pa.int64()
        )

    return convert_column(text, "long", lambda: hash_batch)


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Cluster documents and return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts have
    fingerprint 0 and are matched normally. Duplicate rows are preserved, and rows that share an id
    belong to the same cluster. Rows with a null id get a null component and contribute no edges.
    Empty input returns no rows. ``block_size`` bounds task memory without affecting the result.
    """
    fingerprints = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    return cluster_fingerprints(checkpoint(fingerprints), max_distance, block_size)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = 512
) -> DataFrame:
    """Cluster materialised ``doc_id`` and ``fingerprint`` rows; see ``near_duplicate_classes``."""
    valid_rows = fingerprints.filter(col("doc_id").isNotNull())
    nodes = checkpoint(
        valid_rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    members = join_null_safe(fingerprints, nodes, ["fingerprint"], "left")

    fingerprint_counts = valid_rows.groupBy("doc_id").agg(
        count_distinct("fingerprint").alias("prints")
    )
    shared_id_rows = members.join(
        fingerprint_counts.filter(col("prints") > 1), "doc_id", "left_semi"
    )
    edges = _find_near_duplicate_edges(nodes, max_distance, block_size).union(
        shared_id_rows.select("doc_id", "node")
    )

    clusters = join_null_safe(members, connected_components(edges), ["node"], "left")
    component = when(col("doc_id").isNotNull(), coalesce("root", "node"))
    return clusters.select("doc_id", "fingerprint", component.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, plus all rows with a null id.

    Ties on id are broken by the lowest text hash.
    """
    clusters = near_duplicate_classes(docs, shingle_words, max_distance)
    is_canonical = col("doc_id") == col("component_id")
    canonical_ids = (
        clusters.filter(is_canonical).groupBy("doc_id").agg(count("*").alias("rows"))
    )
    canonical_ids = checkpoint(canonical_ids)

    def filter_by_ids(ids: DataFrame) -> DataFrame:
        return join_lookup(
            docs, ids.select("doc_id"), {"doc_id": col("doc_id")}, "inner"
        )

    deduplicated = filter_by_ids(canonical_ids.filter(col("rows") == 1)).union(
        docs.filter(col("doc_id").isNull())
    )
    duplicate_ids = canonical_ids.filter(col("rows") > 1)
    if duplicate_ids.isEmpty():
        return deduplicated
    lowest_hash_row = min_by(struct("*"), xxhash64(text_or_empty())).alias("row")
    return deduplicated.union(
        filter_by_ids(duplicate_ids)
        .groupBy("doc_id")
        .agg(lowest_hash_row)
        .select("row.*")
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield shingles one window at a time to avoid materialising all words of a long text."""
    words, is_short = [], True
    for window in _WINDOW_PATTERN.finditer(text):
        words = words[max(len(words) - size + 1, 0) :] + window[0].lower().split()
        if len(words) >= size:
            is_short = False
            yield zip(*(words[start:] for start in range(size)))
    if is_short and words:
        yield [words]


def _find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return ``node`` edges that give the same connected components as all near-duplicate pairs."""
    # This segment count guarantees that near-duplicates differ by at most one bit in some segment.
    n_segments = max(max_distance // 2 + 1, 2)
    segment_bits = -(-64 // n_segments)
    radius = max_distance // n_segments
    blocks = checkpoint(
        _build_segment_blocks(nodes, n_segments, segment_bits, block_size)
    )

    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius + 1)
        for bits in combinations(range(segment_bits), n_flips)
    ]
    probes = blocks.select(
        "segment",
        col("value").alias("own"),
        col("block").alias("own_block"),
        col("members").alias("left"),
        explode(lit(flip_masks).cast("array<long>")).alias("flip"),
    ).withColumn("value", col("own").bitwiseXOR(col("flip")))
    # Matching is symmetric, so probe only from the larger value. Singletons skip the self-join.
    needs_self_join = (col("own_block") > 0) | (F.size("left") > 1)
    probes = probes.filter(
        (col("value") < col("own")) | ((col("flip") == 0) & needs_self_join)
    )
    candidates = probes.drop("own").join(
        blocks.hint("shuffle_hash"), list(_BUCKET_KEYS)
    )
    candidates = candidates.filter(
        (col("flip") != 0) | (col("own_block") >= col("block"))
    )
    tiles = candidates.select("left", col("members").alias("right"))

    def is_near_duplicate(left: Column, right: Column) -> Column:
        return bit_count(left.fingerprint.bitwiseXOR(right.fingerprint)).between(
            1, max_distance
        )

    # In a large corpus most tiles are small false positives, so filter them before the shuffle.
    has_match = exists(
        "left",
        lambda left: exists("right", lambda right: is_near_duplicate(left, right)),
    )
    tiles = tiles.filter((F.size("left") * F.size("right") > _SMALL_TILE) | has_match)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_spanning_edges(batch, max_distance) for batch in batches)

    return tiles.repartition(xxhash64("left", "right")).mapInArrow(
        verify_candidates, "a long, b long"
    )


def _build_segment_blocks(
    nodes: DataFrame, n_segments: int, segment_bits: int, block_size: int
) -> DataFrame:
    """Build each segment's hash table, splitting buckets into blocks of about ``block_size``."""
    segment_values = [
        shiftrightunsigned("fingerprint", segment * segment_bits).bitwiseAND(
            2**segment_bits - 1
        )
        for segment in range(n_segments)
    ]
    member = struct("fingerprint", "node").alias("member")
    entries = nodes.select(
        member, posexplode(array(*segment_values)).alias(*_BUCKET_KEYS)
    )
    block_counts = entries.groupBy(*_BUCKET_KEYS).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    with_counts = join_null_safe(
        entries, block_counts.filter(col("blocks") > 1), _BUCKET_KEYS, "left"
    )
    block = pmod(xxhash64("member.node"), coalesce("blocks", lit(1))).alias("block")
    return with_counts.groupBy(*_BUCKET_KEYS, block).agg(
        collect_list("member").alias("members")
    )


def _spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare block pairs on all 64 bits and link matches to their component's smallest node."""
    sides = [pc.list_flatten(tiles[side]) for side in ("left", "right")]
    left_bits, right_bits = (
        side.field("fingerprint").to_numpy().view(np.uint64) for side in sides
    )
    ids = np.concatenate([side.field("node").to_numpy() for side in sides])
    nodes, node_indices = np.unique(ids, return_inverse=True)
    left_sizes, right_sizes = (
        pc.list_value_length(tiles[side]).to_numpy() for side in ("left", "right")
    )

    # Compare each left member with a run of right members, batching the runs to bound memory.
    run_starts = np.repeat(lengths_to_offsets(right_sizes)[:-1], left_sizes)
    run_lengths = np.repeat(right_sizes, left_sizes)
    split_points = (
        np.flatnonzero(
            np.diff(np.cumsum(run_lengths, dtype=np.int64) // _PAIRS_PER_BATCH)
        )
        + 1
    )
    labels = np.arange(len(nodes))
    for batch in np.split(np.arange(len(left_bits)), split_points):
        lengths = run_lengths[batch]
        left = np.repeat(batch, lengths)
        right = np.repeat(run_starts[batch] - lengths_to_offsets(lengths)[:-1], lengths)
        right += np.arange(len(right))
        is_match = np.bitwise_count(left_bits[left] ^ right_bits[right]) <= max_distance
        labels = merge_labels(
            labels,
            node_indices[left[is_match]],
            node_indices[len(left_bits) + right[is_match]],
        )
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[labels[non_roots]]})
