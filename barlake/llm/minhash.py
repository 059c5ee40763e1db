"""Cluster near-duplicates: min-max hash LSH finds candidates, exact Jaccard similarity verifies them.

1. One pass computes a digest of each text's shingle set and an LSH bucket for each signature band.
   Texts with identical sets are deduplicated to one representative, however many there are.
2. Every set that shares a bucket is assigned to one bounded-size *block* of its largest bucket. A
   task compares the block's sets, plus that bucket's first set, and returns spanning edges. This
   resolves small groups and connects a large group of near-duplicates in linear time.
3. If a bucket still spans several blocks and clusters, its members are replicated to its other
   blocks. Members of its largest cluster are not, which avoids comparing that cluster with itself
   again.

Any two sets that share a bucket are therefore compared or already connected, without capping bucket
size or materialising pairs as rows. Only the texts of sets that share a bucket are shuffled. Many
dissimilar sets in one bucket cost quadratic work, which is spread over tasks of bounded size.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from barlake.llm.batches import convert_column, build_list_array, lengths_to_offsets
from barlake.llm.frames import join_lookup, text_or_empty
from barlake.llm.shingle_sets import Banding, Shingles, count_shared_shingles
from barlake.llm.words import combine_hashes
from barlake.operators.components import merge_labels, connected_components
from barlake.operators.relational import broadcast_if_small, join_null_safe
from barlake.storage.scratch import checkpoint

BLOCK_BYTES = 2**20

_TEXTS_PER_BLOCK = 512
_DIGEST = ("n_shingles", "sum", "other_sum")
_TEXT_KEY = ("doc_id", "text_hash")
_SKETCH = "struct<n_shingles: long, sum: long, other_sum: long, buckets: array<long>>"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-7,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's smallest id).

    A-Z are lowercased and words are split on ASCII whitespace. A text's set is its distinct
    shingles, or its whole word sequence if that is shorter than one shingle. Sets match if their
    Jaccard similarity is at least ``threshold``. There are no false positives. LSH misses a pair
    exactly at the threshold with probability ``miss_rate``, and more similar pairs far less often.

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows are all returned,
    and rows that share an id are in the same cluster. A row with a null id is returned without a
    cluster and matches nothing. Empty input returns no rows. A task holds about twice
    ``block_bytes`` of text, or a few whole texts if they are longer, using about 100 bytes per word.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "A shingle needs a word; threshold and miss rate lie between 0 and 1"
        )
    banding = Banding.for_threshold(threshold, miss_rate)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketches = checkpoint(_compute_sketches(texts, shingle_words, banding, block_bytes))

    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    first_doc = F.min(struct(*_TEXT_KEY, "load", "buckets")).alias("first")
    sets = valid_sketches.groupBy(*_DIGEST).agg(first_doc).select(*_DIGEST, "first.*")
    sets = checkpoint(sets.withColumn("set", monotonically_increasing_id()))
    representatives = sets.select(*_DIGEST, col("doc_id").alias("original"))
    exact_edges = join_null_safe(valid_sketches, representatives, _DIGEST).select(
        "doc_id", "original"
    )

    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    near_edges = _find_near_duplicate_edges(
        sets, texts, partial(_spanning_edges, shingle_words, threshold_fraction)
    )
    components = connected_components(exact_edges.union(near_edges)).withColumnRenamed(
        "node", "doc_id"
    )
    return join_null_safe(sketches, components, ["doc_id"], "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    prefer: Column | None = None,
) -> DataFrame:
    """Keep the rows of one id per cluster, plus all rows with a null id, unchanged.

    The id with the highest ``prefer`` value, such as a quality score or text length, is kept. Nulls
    rank lowest. On a tie, or without ``prefer``, the smallest id is kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, threshold)
    if prefer is None:
        retained_ids = clusters.select(col("component_id").alias("doc_id")).distinct()
    else:
        scores = docs.select(
            col("doc_id").cast("long").alias("doc_id"), prefer.alias("merit")
        )
        scores = scores.groupBy("doc_id").agg(F.max("merit").alias("merit"))
        best_id = max_by("doc_id", struct("merit", bitwise_not("doc_id"))).alias(
            "doc_id"
        )
        scored = join_null_safe(clusters, scores, ["doc_id"])
        retained_ids = scored.groupBy("component_id").agg(best_id).select("doc_id")
    return join_lookup(docs, retained_ids, {"doc_id": col("doc_id")}, "inner")


def _compute_sketches(
    texts: DataFrame, size: int, banding: Banding, block_bytes: int
) -> DataFrame:
    """Compute each row's digest, LSH buckets and ``load`` (the fraction of a block it fills)."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles = Shingles.of(batch, size).distinct()
        hashes = shingles.hashes()
        counts = np.bincount(shingles.owners, minlength=len(batch))
        offsets = lengths_to_offsets(counts)
        prefix_sums = (
            np.cumulative_sum(h, include_initial=True)
            for h in (hashes, combine_hashes(hashes, 1))
        )
        sums = [
            np.diff(prefix_sum[offsets]).view(np.int64) for prefix_sum in prefix_sums
        ]
        keys = banding.buckets(hashes, offsets[:-1][counts > 0])
        buckets = build_list_array(
            keys.ravel().view(np.int64), lengths_to_offsets(counts > 0) * keys.shape[1]
        )
        return pa.StructArray.from_arrays(
            [counts, *sums, buckets], [*_DIGEST, "buckets"]
        )

    load = greatest(octet_length("text") / block_bytes, lit(1 / _TEXTS_PER_BLOCK))
    return texts.select(
        *_TEXT_KEY,
        least(load, lit(1.0)).alias("load"),
        convert_column(col("text"), _SKETCH, lambda: sketch_batch).alias("sketch"),
    ).select(*_TEXT_KEY, "load", "sketch.*")


def _find_near_duplicate_edges(
    sets: DataFrame, texts: DataFrame, compare: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Return ``doc_id`` edges that connect every pair of matching sets that share a bucket."""
    set_buckets = sets.select("set", explode("buckets").alias("bucket"))
    shared_buckets = set_buckets.groupBy("bucket").agg(
        count("*").alias("size"), F.min("set").alias("first")
    )
    shared_buckets = broadcast_if_small(
        checkpoint(shared_buckets.filter(col("size") > 1))
    )
    members = checkpoint(set_buckets.join(shared_buckets, "bucket"))

    largest_buckets = members.groupBy("set").agg(
        F.max(struct("size", "bucket", "first")).alias("home")
    )
    set_blocks = largest_buckets.select("set", "home.*").join(
        sets.select("set", *_TEXT_KEY, "load"), "set"
    )
    set_blocks = _split_groups_by_load(set_blocks, "bucket").withColumn(
        "block", xxhash64("bucket", "piece")
    )
    set_blocks = checkpoint(
        set_blocks.select("set", *_TEXT_KEY, "load", "first", "block")
    )
    candidate_keys = broadcast_if_small(set_blocks.select("set", *_TEXT_KEY))
    candidates = texts.join(candidate_keys, list(_TEXT_KEY)).dropDuplicates(["set"])
    candidates = checkpoint(candidates.select("set", "doc_id", "text"))

    def verify_candidates(tile_assignments: DataFrame) -> DataFrame:
        tile_texts = (
            tile_assignments.hint("shuffle_hash").join(candidates, "set").drop("set")
        )
        # Tiles are compute-heavy for their size, so fix the partition count to stop AQE coalescing.
        num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tiles = tile_texts.repartition(num_partitions, "tile").groupBy("tile")
        return tiles.applyInArrow(lambda tile: compare(tile), "a long, b long")

    block_members = (
        set_blocks.select("block", "set")
        .union(set_blocks.select("block", "first"))
        .distinct()
    )
    components = connected_components(
        verify_candidates(block_members.withColumnRenamed("block", "tile"))
    )
    clusters = join_null_safe(
        set_blocks, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    clusters = clusters.select(
        "set", "block", "load", coalesce("root", "doc_id").alias("class")
    )
    return components.union(
        verify_candidates(
            _visits(members.select("set", "bucket").join(clusters, "set"))
        )
    )


def _visits(members: DataFrame) -> DataFrame:
    """Assign sets to tiles for the remaining cross-block comparisons within each bucket.

    A tile holds one block's sets and a batch of sets replicated from other blocks.
    """
    spans_multiple = [
        (F.min(name) != F.max(name)).alias(name) for name in ("class", "block")
    ]
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(*spans_multiple)
        .filter(col("class") & col("block"))
    )
    members = checkpoint(
        join_null_safe(members, unresolved_buckets.select("bucket"), ["bucket"])
    )

    cluster_sizes = members.groupBy("bucket", "class").count().groupBy("bucket")
    largest_clusters = cluster_sizes.agg(
        F.max(struct("count", "class"))["class"].alias("largest")
    )
    in_largest_cluster = col("class") == col("largest")
    joined = join_null_safe(members, largest_clusters, ["bucket"])
    target_blocks = joined.groupBy("bucket", "block").agg(
        bool_or(in_largest_cluster).alias("someone_stays")
    )
    sets_to_replicate = joined.filter(~in_largest_cluster).select(
        "bucket", "set", "load", col("block").alias("own")
    )
    # If neither block has a member of the largest cluster, replicating in one direction is enough.
    should_replicate = expr("block < own OR (block > own AND someone_stays)")
    replicas = (
        join_null_safe(sets_to_replicate, target_blocks, ["bucket"])
        .filter(should_replicate)
        .select("block", "set", "load")
    )
    replicas = checkpoint(_split_groups_by_load(replicas.distinct(), "block"))

    tiles = replicas.select("block", "piece").distinct()
    local_sets = join_null_safe(
        tiles, members.select("block", "set").distinct(), ["block"]
    )
    tile_assignments = local_sets.unionByName(replicas.select("block", "piece", "set"))
    return tile_assignments.select(xxhash64("block", "piece").alias("tile"), "set")


def _split_groups_by_load(sets: DataFrame, group_col: str) -> DataFrame:
    """Add a salt column, ``piece``, that splits each group into parts with a ``load`` of about 1."""
    # Sum loads as integers so that the number of pieces is deterministic across task retries.
    total_load = F.sum(ceil(col("load") * 2**20)) / 2**20
    piece_counts = sets.groupBy(group_col).agg(ceil(total_load).alias("pieces"))
    joined = join_null_safe(sets, piece_counts, [group_col])
    return joined.withColumn("piece", pmod(xxhash64("set"), "pieces")).drop("pieces")


def _spanning_edges(size: int, threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Compare a tile's sets by exact Jaccard and link each match to its component's smallest id."""
    tile = tile.sort_by("doc_id")
    intersection_sizes = count_shared_shingles(
        tile["text"].combine_chunks(), size
    ).astype(np.int64)
    union_sizes = (
        intersection_sizes.diagonal()
        + intersection_sizes.diagonal()[:, None]
        - intersection_sizes
    )
    is_match = np.triu(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator,
        1,
    )
    labels = merge_labels(np.arange(len(tile)), *np.nonzero(is_match))
    ids = tile["doc_id"].to_numpy()
    is_non_root = labels != np.arange(len(tile))
    return pa.table({"a": ids[is_non_root], "b": ids[labels[is_non_root]]})
