"""Compute min-max hash signatures and exact intersections of word shingle sets within a task."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlake.llm.batches import lengths_to_offsets, concat_ranges
from barlake.llm.vector_blocks import chunks
from barlake.llm.words import hash_strings, combine_hashes, split_words

# LSH bands are sized so a pair at the threshold collides in a band with about this probability.
_BAND_COLLISION_RATE = 0.25
_MAX_BAND_SIZE = 32


class Shingles(NamedTuple):
    """Shingle ``n`` belongs to text ``owners[n]`` and spans ``size`` symbols from ``starts[n]``.

    Symbol 0 pads texts shorter than one shingle; any other is 1 + an index into ``spellings``.
    """

    symbols: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    spellings: pa.Array
    size: int

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Extract all shingles, including duplicates, from non-null texts. Lowercases only A-Z."""
        word_ids, offsets, vocab = split_words(pc.ascii_lower(texts))
        lengths = np.diff(offsets)
        padded_lengths = np.where(lengths > 0, np.maximum(lengths, size), 0)
        symbols = np.insert(
            word_ids + 1, np.repeat(offsets[1:], padded_lengths - lengths), 0
        )
        counts = np.maximum(padded_lengths - size + 1, 0)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        return cls(
            symbols,
            concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts),
            text_indices,
            vocab,
            size,
        )

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the shingles as small integer ids, shared only by equal shingles."""
        shingle_ids = self.symbols[self.starts]
        for offset in range(1, self.size):
            packed_keys = (
                shingle_ids.astype(np.int64) << 32 | self.symbols[self.starts + offset]
            )
            shingle_ids = pc.dictionary_encode(pa.array(packed_keys)).indices.to_numpy()
        return shingle_ids

    def distinct(self) -> "Shingles":
        """Deduplicate the shingles within each text."""
        shingle_ids = self.numbers()
        start_by_id = np.empty(shingle_ids.max(initial=0) + 1, np.int64)
        start_by_id[shingle_ids] = self.starts
        text_indices, shingle_ids = _distinct_pairs(self.owners, shingle_ids)
        return self._replace(starts=start_by_id[shingle_ids], owners=text_indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across tasks."""
        word_hashes = np.insert(hash_strings(self.spellings), 0, 0)[self.symbols]
        hashes = np.zeros(len(self.starts), np.uint64)
        for offset in range(self.size):
            hashes = combine_hashes(hashes, word_hashes[self.starts + offset])
        return hashes


@dataclass(frozen=True)
class Banding:
    """Min-max hashing (Ji et al., 2013): ``groups * rows`` permutations, two LSH bands per group.

    Under a permutation, the minima of two sets match with probability equal to their Jaccard
    similarity, as do the maxima, so every permutation yields two hash values. The two matches are
    negatively correlated. A group's minima and maxima therefore form separate bands, which are less
    likely to both miss than two independent bands.
    """

    rows: int
    groups: int
    seed: int = 0

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose bands with a false negative rate of at most ``miss_rate`` at the threshold."""
        ideal_rows = (
            math.log(_BAND_COLLISION_RATE) / math.log(threshold)
            if threshold < 1
            else math.inf
        )
        rows = max(round(min(ideal_rows, _MAX_BAND_SIZE)), 1)
        band_miss_rate = max(1 - threshold**rows, miss_rate)
        return cls(rows, math.ceil(math.log(miss_rate) / math.log(band_miss_rate) / 2))

    def signatures(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima and maxima of the sets that begin at ``starts``."""
        hash_params = combine_hashes(
            np.arange(1, self.rows * self.groups + 1, dtype=np.uint64), self.seed
        )
        elements = (hashes >> 32).astype(np.uint32)
        signatures = np.empty((2, len(hash_params), len(starts)), np.uint32)
        permuted = np.empty_like(elements)
        for i, (multiplier, offset) in enumerate(
            hash_params.view(np.uint32).reshape(-1, 2)
        ):
            # An odd multiplier makes this a permutation of the 32-bit values.
            np.multiply(elements, multiplier | 1, out=permuted)
            permuted += offset
            np.minimum.reduceat(permuted, starts, out=signatures[0, i])
            np.maximum.reduceat(permuted, starts, out=signatures[1, i])
        return signatures

    def buckets(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key per set and band, hashed from the band's index and values."""
        bands = self.signatures(hashes, starts).reshape(
            2 * self.groups, self.rows, len(starts)
        )
        keys = np.repeat(
            np.arange(len(bands), dtype=np.uint64)[:, None], len(starts), axis=1
        )
        for row in range(self.rows):
            keys = combine_hashes(keys, bands[:, row])
        return keys.T


def count_shared_shingles(texts: pa.Array, size: int) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts; the diagonal holds the set sizes.

    Shingles are compared by their words, not by hashes.
    """
    shingles = Shingles.of(texts, size)
    shingle_ids, text_indices = _distinct_pairs(shingles.numbers(), shingles.owners)
    set_sizes = np.bincount(text_indices, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    text_indices = text_indices[is_shared[shingle_ids]]
    shingle_ids = shingle_ids[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids]

    shared_counts = np.zeros((len(texts), len(texts)), np.int32)
    for chunk in chunks(np.count_nonzero(is_shared), len(texts)):
        start, end = np.searchsorted(columns, [chunk.start, chunk.stop])
        incidence = np.zeros(
            (len(texts), columns[end - 1] + 1 - chunk.start), np.float32
        )
        incidence[text_indices[start:end], columns[start:end] - chunk.start] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(shared_counts, set_sizes)
    return shared_counts


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(major.astype(np.int64) << 32 | minor)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> 32, keys & (2**32 - 1)
