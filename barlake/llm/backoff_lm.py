"""Score documents with a stupid-backoff n-gram model of a whole corpus (Brants et al., 2007).

Scoring uses joins and aggregations, and the model is never collected to the driver:

1. Explode each distinct text into its distinct n-grams and their end positions.
2. Aggregate the n-grams by 64-bit hash to build the count table.
3. Join the count table back to the exploded n-grams on that hash.
4. Score each position using its longest known n-gram, then sum the scores per text.

Counts are pre-aggregated within each task, and each n-gram is looked up once per text. Frequent
n-grams still produce skewed join keys, which adaptive query execution splits. Duplicate texts are
scored once. Every step shuffles a fixed number of bytes per word, regardless of corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    size,
    try_divide,
    when,
    xxhash64,
)

from barlake.llm import packed_ngrams
from barlake.llm.batches import (
    convert_column,
    build_list_array,
    lengths_to_offsets,
    slice_bounds,
)
from barlake.llm.frames import text_or_empty
from barlake.llm.words import split_normalised_words, hash_strings, combine_hashes
from barlake.operators.relational import join_null_safe
from barlake.storage.scratch import checkpoint

SHARD_BYTES = 8 * 2**20

_NGRAMS_SCHEMA = "text_key long, n int, hash long, uses long, places array<int>"
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class BackoffModel:
    """An n-gram count model covering n-grams of up to ``order`` words.

    ``counts`` is a regular DataFrame (``n``, ``hash``, ``count``) that can be queried, saved and
    reloaded.
    """

    counts: DataFrame
    order: int
    total_words: int


def count_ngrams(corpus: DataFrame, order: int = 3) -> BackoffModel:
    """Count all n-grams in each document's full text. N-grams do not cross document boundaries.

    Words are split on ASCII whitespace, stripped of leading and trailing ASCII punctuation, and
    lowercased. Duplicate rows are each counted, and empty input produces an empty model.
    """
    ngrams = _extract_ngrams(corpus, order).groupBy("n", "hash")
    counts = checkpoint(ngrams.agg(F.sum("uses").alias("count")))
    total_words = counts.filter(col("n") == 1).agg(F.sum("count")).first()[0]
    return BackoffModel(counts, order, total_words or 0)


def ngram_hash(phrase: str) -> int:
    """Return the ``hash`` that identifies a phrase in the count table."""
    words = split_normalised_words(pa.array([phrase]))
    phrase_hash = np.zeros(1, np.uint64)
    for word_hash in hash_strings(words.spellings)[words.numbers]:
        phrase_hash = combine_hashes(phrase_hash, word_hash)
    return phrase_hash.view(np.int64).item()


def score_documents(
    docs: DataFrame, model: BackoffModel, backoff: float = 0.4
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_backoffs``, ``log_score`` and ``perplexity`` per row.

    A word's score is the relative frequency of its longest known n-gram, multiplied by ``backoff``
    for each longer, unseen n-gram. Out-of-vocabulary words get a count of 1. ``log_score`` is the
    sum of the scores' natural logs, and ``n_backoffs`` is the number of words that backed off.

    Every row is scored, including duplicates and null IDs. Null texts and texts without words get a
    score of 0 and null perplexity. Empty input returns no rows. Each text must fit in task memory,
    at about 150 bytes per word. Texts and n-grams are both identified by 64-bit hashes.
    """
    matched_ngrams = _join_ngram_counts(
        _extract_ngrams(docs, model.order), model.counts
    )
    return _compute_scores(
        _document_lengths(docs),
        matched_ngrams,
        lit(model.total_words),
        model.order,
        backoff,
    )


def score_corpus(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    slab_bytes: int | None = SHARD_BYTES,
) -> DataFrame:
    """Score each row as in ``score_documents``, using leave-one-out counts from the corpus.

    Excluding a document's own n-grams keeps it from predicting itself; its duplicates still count.

    For up to ``MAX_SHARDS * slab_bytes`` of text, multiple n-grams are packed into each row, giving
    the same scores at about a tenth of the cost. Each task then needs ``25 * slab_bytes`` of
    memory. Pass ``slab_bytes=None`` to disable packing.
    """
    num_shards = (
        packed_ngrams.compute_shard_count(docs, slab_bytes) if slab_bytes else math.inf
    )
    if num_shards <= packed_ngrams.MAX_SHARDS:
        return _with_perplexity(
            packed_ngrams.score_in_shards(docs, num_shards, order, backoff)
        )

    ngrams = _extract_ngrams(docs, order)
    lengths = _document_lengths(docs)
    count_in_doc = size("places")
    counts = ngrams.groupBy("n", "hash").agg(
        F.sum("uses").alias("count"), F.max(count_in_doc).alias("most")
    )
    # Most n-grams occur in only one row. Their leave-one-out count is 0, so skip them in the join.
    shared_counts = counts.filter(col("count") > col("most")).drop("most")
    matched_ngrams = _join_ngram_counts(ngrams, shared_counts).withColumn(
        "count", col("count") - count_in_doc
    )
    total_words = lengths.agg(F.sum("n_words")).first()[0] or 0
    return _compute_scores(
        lengths, matched_ngrams, total_words - col("n_words"), order, backoff
    )


def _join_ngram_counts(ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    occurrences = ngrams.select("text_key", "hash", "places")
    return join_null_safe(occurrences, counts.hint("merge"), ["hash"]).drop("hash")


def _compute_scores(
    lengths: DataFrame,
    matched_ngrams: DataFrame,
    total_words: Column,
    order: int,
    backoff: float,
) -> DataFrame:
    """Score each word as out-of-vocabulary, then add the gain from its longest known n-gram."""
    orders = range(1, order + 1)
    log_total = log(greatest(total_words, lit(1)))
    # Repartition by text once so the per-position aggregation, window and sum share one shuffle.
    exploded = matched_ngrams.repartition("text_key").withColumn(
        "place", explode("places")
    )
    counts = array(*(F.max(when(col("n") == n, col("count"))) for n in orders))
    words = exploded.groupBy("text_key", "place").agg(
        F.max("n").alias("n"), counts.alias("counts")
    )
    previous_counts = lag("counts").over(
        Window.partitionBy("text_key").orderBy("place")
    )

    context_len = col("n") - 1
    frequency = get("counts", context_len) / coalesce(
        get("before", context_len - 1), lit(1)
    )
    has_full_context = (context_len > 0) & (
        context_len == least("place", lit(order - 1))
    )
    gains = words.withColumn("before", previous_counts).groupBy("text_key")
    gains = gains.agg(
        F.sum(log(frequency) - context_len * math.log(backoff)).alias("gain"),
        count_if(context_len > 0).alias("in_context"),
        count_if(has_full_context).alias("longest"),
    )

    scored = join_null_safe(lengths, gains, ["text_key"], "left").fillna(
        0, gains.columns
    )
    words_with_context = [greatest(col("n_words") - n, lit(0)) for n in orders[:-1]]
    penalties = sum(words_with_context, lit(0)) * math.log(backoff)
    log_score = (
        col("gain") + penalties - (col("n_words") - col("in_context")) * log_total
    )
    backoffs = (sum(words_with_context[:1]) - col("longest")).alias("n_backoffs")
    scores = scored.select("doc_id", "n_words", backoffs, log_score.alias("log_score"))
    return _with_perplexity(scores)


def _with_perplexity(scores: DataFrame) -> DataFrame:
    return scores.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def _document_lengths(docs: DataFrame) -> DataFrame:
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(split_normalised_words(texts).offsets))

    return checkpoint(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            xxhash64(text_or_empty()).alias("text_key"),
            convert_column(text_or_empty(), "long", lambda: count_words).alias(
                "n_words"
            ),
        )
    )


def _extract_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return one row per distinct text and n-gram.

    ``places`` holds the end positions, and ``uses`` counts occurrences across duplicate texts.
    """

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slice_bounds(batch["text"], _SLICE_BYTES):
                yield from _iter_ngram_batches(batch[start:stop], order)

    texts = docs.groupBy(text_or_empty().alias("text")).agg(count("*").alias("copies"))
    return texts.withColumn("text_key", xxhash64("text")).mapInArrow(
        explode_ngrams, _NGRAMS_SCHEMA
    )


def _iter_ngram_batches(texts: pa.RecordBatch, order: int) -> Iterator[pa.RecordBatch]:
    word_ids, offsets, vocabulary = split_normalised_words(texts["text"])
    word_hashes = hash_strings(vocabulary)[word_ids]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    positions = np.arange(len(word_hashes)) - offsets[text_indices]
    hashes = np.zeros(len(word_hashes), np.uint64)
    for n in range(1, order + 1):
        hashes = combine_hashes(np.roll(hashes, 1), word_hashes)
        ends = np.flatnonzero(positions >= n - 1)
        ends = ends[np.argsort(hashes[ends], kind="stable")]
        is_group_start = np.ones(len(ends), bool)
        is_group_start[1:] = (np.diff(hashes[ends]) != 0) | (
            np.diff(text_indices[ends]) != 0
        )
        first_indices = ends[is_group_start]
        group_offsets = np.append(np.flatnonzero(is_group_start), len(ends))
        yield pa.record_batch(
            {
                "text_key": texts["text_key"].take(text_indices[first_indices]),
                "n": np.full(len(first_indices), n, np.int32),
                "hash": hashes[first_indices].view(np.int64),
                "uses": np.diff(group_offsets)
                * texts["copies"].to_numpy()[text_indices[first_indices]],
                "places": build_list_array(
                    positions[ends].astype(np.int32), group_offsets
                ),
            }
        )
