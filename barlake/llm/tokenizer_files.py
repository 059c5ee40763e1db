"""Load ``tokenizer.json`` files and tokenize texts in bulk, encoding each distinct word once."""

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlake.llm.batches import (
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
    slice_bounds,
)

PieceEncoder = Callable[[pa.StringArray], pa.ListArray]

# Target size of a group of texts encoded together. Larger groups deduplicate more words.
GROUP_BYTES = 48 * 2**20
_PIECE_BATCH_BYTES = 2**18

# Common pre-tokenizer patterns that never match across a word boundary: one for whitespace runs,
# and one for contractions, letters, single digits or punctuation.
_WORDWISE_PATTERNS = (
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> dict:
    """Load a tokenizer spec with truncation and padding disabled. Only the driver reads it."""
    return json.loads(Path(path).read_text("utf-8")) | {
        "truncation": None,
        "padding": None,
    }


def is_wordwise(spec: dict) -> bool:
    """Return whether a text can be split after any word without changing its token ids."""
    pre_tokenizers = list(_flatten_steps(spec["pre_tokenizer"]))
    has_split_step = any(
        step["type"] == "Split" or step.get("use_regex") for step in pre_tokenizers
    )
    all_word_local = all(
        map(_is_word_local, [*_flatten_steps(spec["normalizer"]), *pre_tokenizers])
    )
    added_tokens_safe = not any(
        token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
        for token in spec["added_tokens"]
    )
    return has_split_step and all_word_local and added_tokens_safe


def encode_by_pieces(
    texts: pa.Array | pa.ChunkedArray, encode_pieces: PieceEncoder, wordwise: bool
) -> Iterator[pa.ListArray]:
    """Yield token ids for one slice of texts at a time, encoding each distinct piece only once.

    A piece is a word with its leading whitespace if ``wordwise`` is set, otherwise a whole text.
    ``encode_pieces`` receives a bounded batch of pieces and returns a list of ids for each.
    """
    arrays = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    slices = [
        chunk[start:stop] for chunk in arrays for start, stop in slice_bounds(chunk)
    ]
    if not slices:
        return
    pieces, piece_offsets_by_slice = zip(
        *(_split_into_pieces(chunk, wordwise) for chunk in slices)
    )
    dict_encoded = pc.dictionary_encode(pa.chunked_array(pieces)).combine_chunks()
    piece_counts = [len(chunk) for chunk in pieces]
    del pieces

    distinct_pieces = dict_encoded.dictionary
    bounds = slice_bounds(distinct_pieces, _PIECE_BATCH_BYTES)
    encoded = [encode_pieces(distinct_pieces[start:stop]) for start, stop in bounds]
    encoded = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded])
    # View each piece's ids as a binary value so they can be gathered with a single copy.
    token_lookup = pa.BinaryArray.from_buffers(
        pa.binary(),
        len(encoded),
        [
            None,
            pa.py_buffer(4 * encoded.offsets.to_numpy()),
            encoded.values.buffers()[1],
        ],
    )
    for piece_offsets, start, n_pieces in zip(
        piece_offsets_by_slice, lengths_to_offsets(piece_counts), piece_counts
    ):
        ids, byte_offsets = flatten_bytes(
            token_lookup.take(dict_encoded.indices.slice(start, n_pieces))
        )
        yield build_list_array(ids.view(np.int32), byte_offsets[piece_offsets] // 4)


def _split_into_pieces(
    texts: pa.Array, wordwise: bool
) -> tuple[pa.StringArray, np.ndarray]:
    """Return zero-copy pieces of all texts and the index of each text's first piece."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = _word_end_mask(data) if wordwise else np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, text_offsets)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark spaces and newlines after a visible character, and full stops and commas after a-z.

    Only visible ASCII and two-byte characters from U+00C0 up count, as none of them is whitespace.
    """
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (current == ord(".")) | (current == ord(","))
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (after_visible & is_space) | (after_letter & is_punct)
    return is_word_end


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step.get("normalizers", step.get("pretokenizers")):
            yield from _flatten_steps(child)
    elif step:
        yield step


def _is_word_local(step: dict) -> bool:
    match step["type"]:
        case "NFC" | "NFD" | "Lowercase":
            return True
        case "ByteLevel":
            return not step["add_prefix_space"]
        case "Replace":
            return step["pattern"] == {"Regex": r"\s+"} and step["content"] == " "
        case "Split":
            return step["pattern"].get("Regex") in _WORDWISE_PATTERNS and (
                step["behavior"] == "Removed"
            )
    return False
