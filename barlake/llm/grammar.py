"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000), with random access."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from barlake.llm.batches import lengths_to_offsets, concat_ranges
from barlake.llm.words import combine_hashes


@dataclass(frozen=True)
class Grammar:
    """Re-Pair grammar for one shard.

    Symbol ``n`` is the terminal ``alphabet[n]`` or, beyond the alphabet, a nonterminal that expands
    to a pair in ``rules``. ``lengths`` holds each symbol's expanded length in tokens, and
    ``sequence`` is the compressed shard.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths.take(self.sequence))

    def tokens(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, expanding only overlapping symbols."""
        stop = self._starts[-1] if stop is None else min(stop, self._starts[-1])
        ids = np.empty(max(stop - start, 0), "<u4")
        first = np.searchsorted(self._starts, start, "right") - 1
        last = np.searchsorted(self._starts, stop)
        symbols = self.sequence[first:last]
        positions = self._starts[first:last] - start
        is_partial = start > 0 or stop < self._starts[-1]
        while len(symbols):
            if is_partial:
                in_range = (positions < len(ids)) & (
                    positions + self.lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_terminal = symbols < len(self.alphabet)
            ids[positions.compress(is_terminal)] = self.alphabet.take(
                symbols.compress(is_terminal)
            )
            rule_ids = symbols.compress(~is_terminal).astype(np.int64) - len(
                self.alphabet
            )
            left, right = self.rules.take(rule_ids, axis=0).T
            positions = positions.compress(~is_terminal)
            positions = np.concatenate([positions, positions + self.lengths.take(left)])
            symbols = np.concatenate([left, right])
        return ids


def compress(ids: np.ndarray, min_count: int = 6) -> Grammar:
    """Replace frequent pairs with new symbols until no pair occurs ``min_count`` times.

    A rule needs that many uses to offset its storage cost. Each iteration batches many Re-Pair
    steps by replacing every pair that is more frequent than the two pairs overlapping it.
    """
    present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(present)
    sequence = (np.cumsum(present, dtype=np.int32) - 1).take(ids)
    rules = [np.empty((0, 2), np.int64)]
    lengths = np.ones(len(alphabet), np.int64)
    # Symbols stay in place in a doubly linked list. Infrequent pairs never become frequent, so each
    # iteration only checks the positions of frequent pairs and those preceding new symbols.
    next_pos = np.arange(1, len(ids) + 1)
    prev_pos = np.arange(-1, len(ids))
    positions = np.arange(len(ids) - 1)
    is_active = np.ones(len(ids), bool)
    while len(positions):
        positions, pair_ids, is_counted, pairs = _find_frequent_pairs(
            sequence, positions, next_pos, min_count
        )
        selected = np.flatnonzero(
            is_counted & _local_maxima_mask(positions, next_pos, pair_ids)
        )
        meets_min_count = (
            np.bincount(pair_ids[selected], minlength=len(pairs)) >= min_count
        )
        selected = selected[meets_min_count[pair_ids[selected]]]

        replaced = positions[selected]
        sequence[replaced] = (np.cumsum(meets_min_count) - 1 + len(lengths))[
            pair_ids[selected]
        ]
        is_active[next_pos[replaced]] = False
        next_pos[replaced] = next_pos[next_pos[replaced]]
        prev_pos[next_pos[replaced]] = replaced
        rules.append(pairs[meets_min_count])
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])

        positions = positions.compress(is_active.take(positions))
        positions = np.sort(
            np.concatenate([positions, prev_pos[replaced]]), kind="stable"
        )
        positions = positions.compress(
            (np.diff(positions, prepend=-1) > 0) & (next_pos[positions] < len(ids))
        )
    return Grammar(
        alphabet, np.concatenate(rules), lengths, sequence.compress(is_active)
    )


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, next_pos: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find pairs with at least ``min_count`` non-overlapping occurrences.

    Return each occurrence's start position, its pair id and whether it was counted, followed by the
    distinct pairs. Pair ids are assigned in ascending order of frequency.
    """
    right_pos = next_pos.take(positions)
    left = sequence.take(positions)
    right = sequence.take(right_pos)
    base = np.int64(right.max() + 1)
    keys = left * base + right
    # In a run such as "aaaa", skip every second pair because it overlaps the previous one.
    repeats = (
        np.flatnonzero((keys[1:] == keys[:-1]) & (right_pos[:-1] == positions[1:])) + 1
    )
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    overlapping = repeats[(repeats - run_starts) % 2 == 0]

    sorted_keys, order = _sort_with_indices(keys)
    bounds = np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]])
    )
    counts = np.diff(bounds)
    np.subtract.at(
        counts,
        np.searchsorted(bounds, np.searchsorted(sorted_keys, keys[overlapping])),
        1,
    )
    frequent = np.flatnonzero(counts >= min_count)
    # Break ties by hash. If pair ids increased along a repeated passage, only one of its pairs
    # would be replaced per iteration.
    tiebreaker = (
        combine_hashes(frequent.astype(np.uint64), len(positions)) >> 32
    ).astype(np.int64)
    frequent = frequent[np.argsort(counts[frequent] << 32 | tiebreaker)]

    starts = bounds[frequent]
    sizes = bounds[frequent + 1] - bounds[frequent]
    pair_ids = np.full(len(positions), -1, np.int32)
    is_counted = np.ones(len(positions), bool)
    pair_ids[order.take(concat_ranges(starts, sizes))] = np.arange(
        len(sizes), dtype=np.int32
    ).repeat(sizes)
    is_counted[overlapping] = False
    selected = np.flatnonzero(pair_ids >= 0)
    pairs = np.column_stack(np.divmod(sorted_keys[starts], base))
    return (
        positions.take(selected),
        pair_ids.take(selected),
        is_counted.take(selected),
        pairs,
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When they fit, indices are packed into the low bits of the keys, which is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if keys.max() >> (63 - index_bits):
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


def _local_maxima_mask(
    positions: np.ndarray, next_pos: np.ndarray, pair_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions that do not overlap a more frequent pair."""
    overlaps = next_pos.take(positions[:-1]) == positions[1:]
    rank_diff = np.diff(pair_ids)
    is_local_max = np.ones(len(positions), bool)
    is_local_max[1:] &= ~overlaps | (rank_diff >= 0)
    is_local_max[:-1] &= ~overlaps | (rank_diff <= 0)
    return is_local_max
