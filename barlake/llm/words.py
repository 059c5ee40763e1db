"""Vectorised word tokenisation and hashing for code that runs on executors."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from barlake.llm.batches import lengths_to_offsets


class TokenizedTexts(NamedTuple):
    """Text ``n`` has token ids ``numbers[offsets[n]:offsets[n + 1]]``, indexing ``spellings``."""

    numbers: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace. Each distinct word gets a unique token id."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = pc.dictionary_encode(tokens.flatten())
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    ]
    return TokenizedTexts(
        encoded.indices.to_numpy()[is_word], offsets, encoded.dictionary
    )


def split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase words trimmed of ASCII punctuation; ``spellings`` may have duplicates."""
    token_ids, offsets, vocabulary = split_words(texts)
    normalised = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))
    is_word = (pc.binary_length(normalised).to_numpy() > 0)[token_ids]
    return TokenizedTexts(
        token_ids[is_word], lengths_to_offsets(is_word)[offsets], normalised
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string, which is deterministic across tasks."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values."""
    # The multipliers and shifts come from SplitMix64.
    hashes = left * np.uint64(0x9E3779B97F4A7C15)
    hashes += right
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes
