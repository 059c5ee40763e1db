"""Detect periodic repetition in text, such as degenerate model output and spam.

A *run* is a maximal span of words with smallest period q. Runs are detected with string
synchronising sets (Kempa and Kociumaka, 2019). At each scale t = 4, 8, 16, ... a position is
selected if the first or last of the next t + 1 windows of t words has the minimum hash. Selection
depends only on the position's *context*, its next 2t words, so selected positions repeat within a
run. The distance between consecutive selected positions with equal contexts is a candidate period
if it is in (t, 2t]. Comparing the words then verifies the candidate and gives the run's boundaries.

Periods of up to 4 words are detected by direct comparison instead. Windows inside a run whose
period is at most t / 4 are *highly periodic* and never selected, which keeps the sets at about
2n / t positions. A text of n words requires about log n scales of array operations.

Detection takes a single pass over the documents, without a shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    sha2,
    transform,
    when,
)

from barlake.llm.batches import (
    flatten_bytes,
    convert_column,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from barlake.llm.frames import ASCII_WHITESPACE, text_or_empty, with_struct_fields
from barlake.llm.words import combine_hashes, split_words

# With fewer repeats, a run may not contain a selected position and its context twice.
MIN_REPEATS = 4

_FIRST_SCALE = 4
_MAX_HASH_SENTINEL = np.iinfo(np.uint32).max
_RUN_FIELDS = ("start", "length", "period")
_RUNS_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_TRIMMED_SCHEMA = "struct<text: string, cuts: array<struct<start: long, length: long>>>"
_IS_WHITESPACE = np.isin(np.arange(256), list(ASCII_WHITESPACE.encode()))


def find_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = 6
) -> DataFrame:
    """Add ``runs`` and ``collapsed``, the text with every run truncated to its first period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists the
    ``start``, ``length`` and ``period`` of every run of at least ``min_repeats`` periods and
    ``min_words`` words, sorted by start and then period. Runs may overlap or be nested.
    ``collapsed`` joins the remaining words with single spaces.

    Every row is returned and the result depends only on its text, so null ids and duplicate rows
    get no special handling. Null, empty and whitespace-only texts have no runs and collapse to an
    empty string. Empty input returns no rows. Each text must fit in one task's memory, at about
    80 bytes per word.
    """
    result_col = _map_texts(_find_runs_batch, _RUNS_SCHEMA, min_repeats, min_words)
    return with_struct_fields(docs, result_col, "runs", "collapsed")


def remove_repeats(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = 6
) -> DataFrame:
    """Remove the words that ``find_runs`` drops from ``text``, preserving lines and indentation.

    Each word is removed with its leading whitespace; nothing else changes. Adds ``cuts``, the
    0-based ``start`` and the ``length`` of each removed span, in characters of the input text.

    As in ``find_runs``, every row is returned and a null text becomes an empty string. Texts
    without runs are unchanged. A task needs an additional 20 bytes of memory per byte of text.
    """
    result_col = _map_texts(
        _remove_repeats_batch, _TRIMMED_SCHEMA, min_repeats, min_words
    )
    return with_struct_fields(docs, result_col, "text", "cuts")


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Return the run count, most repeated run and two digests for each row of ``find_runs``.

    Ties go to the first run, and the run fields are null for texts without runs.
    ``exponent_milli`` is that run's repeat count in thousandths, rounded down.
    """

    def pick_most_repeated(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return when(keep_best, best).otherwise(run)

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", *(run[name] for name in _RUN_FIELDS)), lit("\n"))

    best = aggregate("runs", get("runs", 0), pick_most_repeated).alias("best")
    return runs_df.select("doc_id", "runs", "collapsed", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def synchronising_set(
    window_hashes: np.ndarray, highly_periodic: np.ndarray, scale: int
) -> np.ndarray:
    """Return the synchronising positions, given the hash of every window of ``scale`` words."""
    ranks = (window_hashes >> 33).astype(np.uint32)
    ranks[highly_periodic] = _MAX_HASH_SENTINEL
    rolling_min, width = ranks, 1
    while width < scale:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= rolling_min[:-1]) & (endpoint_min != _MAX_HASH_SENTINEL)
    )


def _map_texts(
    batch_fn: Callable, return_type: str, min_repeats: int, min_words: int
) -> Column:
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"A run has at least {MIN_REPEATS} repeats, not {min_repeats}")
    thresholds = {"min_repeats": min_repeats, "min_words": min_words}
    return convert_column(
        text_or_empty(), return_type, lambda: partial(batch_fn, **thresholds)
    )


def _find_runs_batch(texts: pa.Array, min_repeats: int, min_words: int) -> pa.Array:
    word_ids, offsets, vocab = split_words(texts)
    starts, lengths, periods = _find_long_runs(
        word_ids, offsets, min_repeats, min_words
    )

    run_offsets = np.searchsorted(starts, offsets)
    local_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = build_list_array(
        pa.StructArray.from_arrays([local_starts, lengths, periods], _RUN_FIELDS),
        run_offsets,
    )
    keep_indices = np.flatnonzero(
        ~_coverage_mask(starts + periods, lengths - periods, len(word_ids))
    )
    remaining_words = build_list_array(
        vocab.take(word_ids[keep_indices]), np.searchsorted(keep_indices, offsets)
    )
    collapsed = pc.binary_join(remaining_words, pa.scalar(" ", vocab.type))
    return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])


def _remove_repeats_batch(
    texts: pa.Array, min_repeats: int, min_words: int
) -> pa.Array:
    word_ids, offsets, _ = split_words(texts)
    starts, lengths, periods = _find_long_runs(
        word_ids, offsets, min_repeats, min_words
    )
    cut_starts, cut_lengths = _find_true_spans(
        _coverage_mask(starts + periods, lengths - periods, len(word_ids))
    )

    data, byte_offsets = flatten_bytes(texts)
    # A text's first word is never dropped, so a cut starts at the end of a word in the same text.
    byte_starts, byte_ends = _word_ends(data, byte_offsets)[
        np.array([cut_starts, cut_starts + cut_lengths]) - 1
    ]
    keep_mask = ~_coverage_mask(byte_starts, byte_ends - byte_starts, len(data))
    buffers = map(
        pa.py_buffer, (lengths_to_offsets(keep_mask)[byte_offsets], data[keep_mask])
    )
    trimmed_texts = pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(
        texts.type
    )

    # In UTF-8, every byte except a continuation byte (10xxxxxx) starts a character.
    byte_to_char = lengths_to_offsets(data >> 6 != 2)
    cut_offsets = np.searchsorted(cut_starts, offsets)
    text_starts = np.repeat(byte_to_char[byte_offsets[:-1]], np.diff(cut_offsets))
    spans = [
        byte_to_char[byte_starts] - text_starts,
        byte_to_char[byte_ends] - byte_to_char[byte_starts],
    ]
    cuts = build_list_array(
        pa.StructArray.from_arrays(spans, ["start", "length"]), cut_offsets
    )
    return pa.StructArray.from_arrays([trimmed_texts, cuts], ["text", "cuts"])


def _word_ends(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Return each word's exclusive end offset in bytes, for texts delimited by ``byte_offsets``."""
    is_whitespace = _IS_WHITESPACE[data]
    is_boundary = np.append(is_whitespace, True)
    is_boundary[byte_offsets] = True
    return np.flatnonzero(~is_whitespace & is_boundary[1:]) + 1


def _find_long_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_repeats: int, min_words: int
) -> np.ndarray:
    """Return runs from ``_detect_runs`` that meet both thresholds, sorted by start, then period."""
    starts, lengths, periods = runs = _detect_runs(word_ids, offsets)
    order = np.lexsort((periods, starts))
    long_enough = lengths >= np.maximum(min_repeats * periods, min_words)
    return runs[:, order[long_enough[order]]]


def _detect_runs(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return starts in ``word_ids``, lengths and periods of runs with at least ``MIN_REPEATS``."""
    # Concatenate the texts, ending each with a unique sentinel so no run crosses a text boundary.
    # Sort longest first, so the texts that are long enough for a given scale form a prefix.
    order = np.argsort(-np.diff(offsets), kind="stable")
    word_counts = np.diff(offsets)[order]
    sentinels = -1 - np.arange(len(word_counts))
    symbols = np.insert(
        word_ids[concat_ranges(offsets[order], word_counts)],
        np.cumsum(word_counts),
        sentinels,
    )
    symbol_offsets = lengths_to_offsets(word_counts + 1)

    runs = np.hstack(
        [_short_period_runs(symbols, q) for q in range(1, _FIRST_SCALE + 1)]
    )
    for scale, window_hashes, context_hashes in _iter_scales(
        symbols, word_counts, symbol_offsets
    ):
        starts, lengths, _ = runs[
            :, (MIN_REPEATS * runs[2] <= scale) & (runs[1] >= scale)
        ]
        highly_periodic = _coverage_mask(starts, lengths - scale + 1, len(symbols))[
            : len(window_hashes)
        ]
        sync_positions = synchronising_set(window_hashes, highly_periodic, scale)
        positions, periods = _find_candidates(
            sync_positions, context_hashes[sync_positions], scale
        )
        runs = np.hstack([runs, _verify_candidates(symbols, positions, periods, scale)])

    text_indices = np.searchsorted(symbol_offsets, runs[0], "right") - 1
    runs[0] += offsets[order[text_indices]] - symbol_offsets[text_indices]
    return runs


def _iter_scales(
    symbols: np.ndarray, word_counts: np.ndarray, symbol_offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each scale with its window and context hashes, while any text is long enough."""
    window_hashes = symbols.astype(np.uint64)
    scale = 1
    while n_texts := np.count_nonzero(word_counts > MIN_REPEATS * scale):
        window_hashes = window_hashes[: symbol_offsets[n_texts] - scale + 1]
        context_hashes = combine_hashes(window_hashes[:-scale], window_hashes[scale:])
        if scale >= _FIRST_SCALE:
            yield scale, window_hashes, context_hashes
        window_hashes, scale = context_hashes, 2 * scale


def _short_period_runs(symbols: np.ndarray, period: int) -> np.ndarray:
    starts, match_lengths = _find_true_spans(symbols[:-period] == symbols[period:])
    long_enough = match_lengths >= (MIN_REPEATS - 1) * period
    starts = starts[long_enough]
    match_lengths = match_lengths[long_enough]
    # The period is minimal unless the repeating unit equals one of its own rotations.
    roots = symbols[starts[:, None] + np.arange(period)]
    is_minimal = np.ones(len(starts), bool)
    for shift in range(1, period):
        is_minimal &= (roots != np.roll(roots, shift, axis=1)).any(axis=1)
    return np.array([starts, match_lengths + period, np.full(len(starts), period)])[
        :, is_minimal
    ]


def _find_candidates(
    sync_positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate positions and periods at this scale, sorted by period, then position."""
    order = np.argsort(context_hashes, kind="stable")
    positions = sync_positions[order]
    context_hashes = context_hashes[order]
    periods = np.diff(positions)
    is_candidate = (
        (context_hashes[1:] == context_hashes[:-1])
        & (periods > scale)
        & (periods <= 2 * scale)
    )
    positions = positions[:-1][is_candidate]
    periods = periods[is_candidate]
    order = np.lexsort((positions, periods))
    return positions[order], periods[order]


def _verify_candidates(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray, scale: int
) -> np.ndarray:
    """Verify candidates by comparing words and return their runs. Each run is checked only once."""
    if not len(positions):
        return np.empty((3, 0), np.int64)
    # A run yields a candidate at least every ``scale`` words, so its candidates form one chain.
    # Its matching words start within one scale before the chain and end within three after it.
    breaks = np.flatnonzero((np.diff(periods) != 0) | (np.diff(positions) > 4 * scale))
    chain_starts = np.append(0, breaks + 1)
    chain_ends = np.append(breaks, len(positions) - 1)
    periods = periods[chain_starts]
    scan_starts = np.maximum(positions[chain_starts] - scale, 0)
    scan_lengths = (
        np.minimum(positions[chain_ends] + 3 * scale, len(symbols) - periods)
        - scan_starts
    )

    indices = concat_ranges(scan_starts, scan_lengths)
    shifts = np.repeat(periods, scan_lengths)
    is_match = symbols[indices] == symbols[indices + shifts]
    is_match[np.cumsum(scan_lengths) - 1] = False
    starts, match_lengths = _find_true_spans(is_match)
    runs = np.array([indices[starts], match_lengths + shifts[starts], shifts[starts]])
    return runs[:, runs[1] >= MIN_REPEATS * runs[2]]


def _find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every maximal span of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def _coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[concat_ranges(starts, lengths)] = True
    return mask
