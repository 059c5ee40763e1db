"""Per-word log-odds of toxic versus clean text, from multinomials with Dirichlet priors.

A *term* is a lowercase word or a prefix (stem) shared by several words. It is *discriminative* if
its frequency differs significantly between the classes. The prior is a two-level Dirichlet tree. A
weak prior covers the discriminative terms and one category for all ordinary words, so the observed
counts dominate. A strong prior, centred on the combined counts of both classes, covers the ordinary
words, which limits overfitting to the topics and languages of the toxic examples.

Terms are hashed into a fixed-size table. The top-ranked term in each slot has its own log-odds and
the rest share the log-odds of their pooled counts, so the table does not grow with the vocabulary
and no counts are dropped.
"""

import math
import re
import string
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    nvl,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from barlake.llm.batches import (
    convert_column,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from barlake.llm.words import TokenizedTexts, split_words
from barlake.operators.relational import broadcast_if_small
from barlake.storage.scratch import checkpoint

WORD = re.compile(r"\w+")
SLOTS = 2**18

_PUNCTUATION = string.punctuation.replace("_", "")
_STEM_LENGTHS = (4, 5, 6)
_WHOLE_WORD_MARKER = "$"
_MIN_FORMS = 3
# Matches the seed of Spark's xxhash64.
_SEED = 42


@dataclass(frozen=True)
class Lexicon:
    """Hash table of term log-odds, stored as arrays indexed by slot.

    ``hashes``, ``own`` and ``telling`` hold the top-ranked term's hash, its log-odds and whether it
    is discriminative. ``pooled`` holds the log-odds shared by the slot's other terms.
    """

    hashes: np.ndarray
    own: np.ndarray
    telling: np.ndarray
    pooled: np.ndarray

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Return the log-odds of each lowercase word's most toxic discriminative term.

        Falls back to the whole word's log-odds if none of its terms is discriminative.
        """
        word_terms = pc.binary_join_element_wise(words, _WHOLE_WORD_MARKER, "")
        scores, is_discriminative = self._look_up(word_terms)
        for stem_length in _STEM_LENGTHS:
            stems = pc.dictionary_encode(pc.utf8_slice_codeunits(words, 0, stem_length))
            stem_scores, stem_is_discriminative = (
                result[stems.indices] for result in self._look_up(stems.dictionary)
            )
            scores = np.where(
                stem_is_discriminative & (~is_discriminative | (stem_scores > scores)),
                stem_scores,
                scores,
            )
            is_discriminative |= stem_is_discriminative
        return scores.astype(float)

    def _look_up(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh64_intdigest, encoded, repeat(_SEED)), np.uint64
        ).view(np.int64)
        slots = hashes % len(self.hashes)
        is_match = self.hashes[slots] == hashes
        return (
            np.where(is_match, self.own[slots], self.pooled[slots]),
            is_match & self.telling[slots],
        )


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Return lowercased ``WORD`` matches, parsing each distinct whitespace-delimited token once."""
    token_ids, offsets, tokens = split_words(texts)
    # Most tokens are one ASCII word, possibly with punctuation. Only the rest need the Python regex.
    trimmed = pc.ascii_trim(tokens, _PUNCTUATION)
    regex_indices = np.flatnonzero(pc.invert(pc.ascii_is_alnum(trimmed)))
    matches = [
        WORD.findall(token)
        for token in tokens.take(regex_indices).to_numpy(zero_copy_only=False)
    ]
    matches = pa.array(matches, pa.list_(trimmed.type))
    match_offsets = len(trimmed) + matches.offsets.to_numpy()
    starts = np.arange(len(trimmed))
    lengths = np.ones(len(trimmed), np.int32)
    starts[regex_indices], lengths[regex_indices] = match_offsets[:-1], np.diff(
        match_offsets
    )

    words = pa.concat_arrays([trimmed, matches.flatten()]).take(
        concat_ranges(starts, lengths)
    )
    words = pc.dictionary_encode(pc.utf8_lower(words).cast(pa.string()))
    word_ids = words.indices.to_numpy()[
        concat_ranges(lengths_to_offsets(lengths)[token_ids], lengths[token_ids])
    ]
    pa.default_memory_pool().release_unused()
    return TokenizedTexts(
        word_ids, lengths_to_offsets(lengths[token_ids])[offsets], words.dictionary
    )


def fit_lexicon(
    examples: DataFrame,
    prior: float = 1.0,
    ordinary_prior: float = 64.0,
    min_odds: float = 16.0,
    slots: int = SLOTS,
) -> Lexicon:
    """Fit a lexicon on rows of ``doc_id``, ``text`` and ``toxic``.

    A term is discriminative if it is at least ``min_odds`` times as frequent in one class and the
    difference is significant. Its Dirichlet weight is ``prior``, while an ordinary word's is
    ``ordinary_prior * (count + 1)``. Each weight is split between the classes in proportion to
    their sizes. If either class is missing, all words score 0.
    """
    word_counts = checkpoint(_count_word_occurrences(examples))
    toxic_total, clean_total, vocab_size = word_counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    hashes = np.zeros(slots, np.int64)
    is_discriminative = np.zeros((2, slots), bool)
    counts = np.zeros((2, slots, 2))
    log_odds = np.zeros((2, slots), np.float32)
    if toxic_total and clean_total:
        terms = checkpoint(
            _select_discriminative_terms(
                word_counts, toxic_total, clean_total, vocab_size, prior, min_odds
            )
        )
        slot_table = _aggregate_slots(
            word_counts, broadcast_if_small(terms), slots
        ).toArrow()
        slot_ids, top_hashes, top_is_discriminative, *count_columns = (
            column.to_numpy() for column in slot_table.columns
        )
        hashes[slot_ids], is_discriminative[0, slot_ids] = (
            top_hashes,
            top_is_discriminative,
        )
        counts[:, slot_ids] = np.reshape(count_columns, (2, 2, -1)).transpose(0, 2, 1)

        ordinary_counts = counts[~is_discriminative]
        category_counts = np.vstack(
            [counts[is_discriminative], ordinary_counts.sum(axis=0)]
        )
        *discriminative_log_odds, ordinary_log_odds = _log_odds(
            category_counts, np.full(len(category_counts), prior)
        )
        conditional_log_odds = _log_odds(
            ordinary_counts, ordinary_prior * (ordinary_counts.sum(axis=1) + 1)
        )
        log_odds[is_discriminative], log_odds[~is_discriminative] = (
            discriminative_log_odds,
            ordinary_log_odds + conditional_log_odds,
        )
    return Lexicon(hashes, log_odds[0], is_discriminative[0], log_odds[1])


def _log_odds(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log ratio of the posterior means for each row of (toxic, clean) counts."""
    class_totals = np.maximum(counts.sum(axis=0), 1)
    smoothed = counts + np.outer(weights, class_totals / class_totals.sum())
    probabilities = smoothed / smoothed.sum(axis=0)
    return np.log(probabilities[:, 0] / probabilities[:, 1])


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Count each word's ``toxic`` and ``clean`` occurrences.

    Occurrences are deduplicated by their two neighbouring words, so duplicate documents and shared
    passages count once. ``first`` and ``last`` are the minimum and maximum toxic ``doc_id`` after
    deduplication.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        word_ids, offsets, vocabulary = tokenize_lowercase(texts)
        return build_list_array(vocabulary.take(word_ids), offsets)

    words = convert_column(col("text"), "array<string>", lambda: tokenize)
    tokenized = examples.select("doc_id", "toxic", words.alias("words"))
    neighbours = [
        nvl(get("words", col("place") + offset), lit("")) for offset in (-1, 1)
    ]
    exploded = tokenized.select("*", posexplode("words").alias("place", "word"))
    occurrences = exploded.groupBy("word", "toxic", xxhash64(*neighbours)).agg(
        F.min("doc_id").alias("doc_id")
    )
    toxic_id = when(col("toxic") == 1, col("doc_id"))
    return occurrences.groupBy("word").agg(
        F.sum("toxic").alias("toxic"),
        F.sum(1 - col("toxic")).alias("clean"),
        F.min(toxic_id).alias("first"),
        F.max(toxic_id).alias("last"),
    )


def _whole_word_term() -> Column:
    return concat("word", lit(_WHOLE_WORD_MARKER))


def _explode_terms() -> Column:
    word = col("word")
    stems = [
        when(F.length(word) >= length, substring(word, 1, length))
        for length in _STEM_LENGTHS
    ]
    return explode(array_compact(array(_whole_word_term(), *stems))).alias("term")


def _select_discriminative_terms(
    word_counts: DataFrame,
    toxic_total: int,
    clean_total: int,
    vocab_size: int,
    prior: float,
    min_odds: float,
) -> DataFrame:
    """Return the discriminative terms of either class, with their toxic-to-clean ``odds``."""
    by_term = word_counts.select("*", _explode_terms()).groupBy("term")
    term_stats = by_term.agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        count_if(col("toxic") > 0).alias("forms"),
        (F.min("first") != F.max("last")).alias("spread"),
    )
    toxic_fraction = toxic_total / (toxic_total + clean_total)
    toxic_count = col("toxic")
    clean_count = col("clean")
    odds = ((toxic_count + prior * toxic_fraction) / toxic_total) / (
        (clean_count + prior * (1 - toxic_fraction)) / clean_total
    )
    # Multiple-testing correction: the log-likelihood ratio against equal frequency in both classes
    # must be at least log(vocab_size).
    log_likelihood_ratio = sum(
        count
        * log(
            greatest(count, lit(1)) / ((toxic_count + clean_count) * expected_fraction)
        )
        for count, expected_fraction in (
            (toxic_count, toxic_fraction),
            (clean_count, 1 - toxic_fraction),
        )
    )
    is_word = col("term").endswith(_WHOLE_WORD_MARKER)
    indicates_toxic = (
        (odds >= min_odds) & col("spread") & (is_word | (col("forms") >= _MIN_FORMS))
    )
    indicates_clean = (odds <= 1 / min_odds) & is_word
    discriminative_terms = term_stats.filter(
        (indicates_toxic | indicates_clean)
        & (log_likelihood_ratio >= math.log(vocab_size))
    )
    return discriminative_terms.select("term", odds.alias("odds"))


def _aggregate_slots(
    word_counts: DataFrame, discriminative_terms: DataFrame, slots: int
) -> DataFrame:
    """Aggregate word counts by hash slot.

    Each row has the top-ranked term's hash, discriminative flag and class counts, followed by the
    pooled class counts of the other terms. Every word is counted under exactly one term, so the
    scores are a true log-likelihood ratio.
    """
    matched = word_counts.select("word", _explode_terms()).join(
        discriminative_terms, "term"
    )
    assigned_terms = matched.groupBy("word").agg(
        F.max(struct("odds", "term"))["term"].alias("term")
    )
    term_hash = xxhash64(coalesce("term", _whole_word_term())).alias("hash")
    class_sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    by_term = word_counts.join(assigned_terms, "word", "left").groupBy(
        term_hash, isnotnull("term").alias("telling")
    )

    total_count = col("toxic") + col("clean")
    top_term = F.max(struct("telling", total_count, "hash", "toxic", "clean")).alias(
        "own"
    )
    by_slot = by_term.agg(*class_sums).groupBy(pmod("hash", lit(slots)).alias("slot"))
    pooled_counts = [col(name) - col(f"own.{name}") for name in ("toxic", "clean")]
    return by_slot.agg(top_term, *class_sums).select(
        "slot", "own.hash", "own.telling", "own.toxic", "own.clean", *pooled_counts
    )
