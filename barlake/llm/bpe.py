"""Byte-pair encoding (BPE) and decoding using the merges in a ``tokenizer.json`` file.

Each word has a segment tree whose leaves hold the rank and position of each adjacent pair, so the
root identifies the leftmost lowest-rank merge. A merge updates three leaves and their paths to the
root, so encoding a word of n characters takes O(n log n). Trees for words of similar length are
stacked in one array for vectorised updates, with a scalar fallback for the last few words. The
tokenizers library is only used for normalisation and pre-tokenization.

Documents are processed independently: there is no shuffle, and only the tokenizer is broadcast.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from barlake.llm.batches import (
    Converter,
    convert_column,
    batch_by_size,
    build_list_array,
    lengths_to_offsets,
)
from barlake.llm.frames import text_or_empty, with_struct_fields
from barlake.llm.tokenizer_files import (
    GROUP_BYTES,
    PieceEncoder,
    encode_by_pieces,
    is_wordwise,
    read_tokenizer,
)

_GAP = -1
_NO_MERGE = 2**62
_SMALL_BATCH_ROWS = 16
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, without adding BOS or EOS.

    Every row is encoded, including duplicates. Null or empty text yields no ids, and empty input
    yields no rows. Special-token strings in the text map to their token ids. A task holds a full
    text in memory, plus about 200 bytes per byte of the word being encoded.
    """
    broadcast_spec = _broadcast_tokenizer(docs_df, tokenizer_file)

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(json.loads(broadcast_spec.value), batches)

    return docs_df.withColumn(
        "ids", arrow_udf(encode_texts, "array<int>")(text_or_empty())
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, preserving special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. If the tokenizer
    file defines no decoder, tokens are joined with spaces.
    """
    broadcast_spec = _broadcast_tokenizer(df, tokenizer_file)
    decoded = convert_column(
        col("ids"), "string", lambda: _build_decoder(json.loads(broadcast_spec.value))
    )
    return df.withColumn("decoded", decoded)


def round_trip(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode each text in a single Python UDF, adding ``ids`` and ``decoded``."""
    broadcast_spec = _broadcast_tokenizer(docs_df, tokenizer_file)

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spec = json.loads(broadcast_spec.value)
        decode_ids = _build_decoder(spec)
        for ids in _encode_batches(spec, batches):
            yield pa.StructArray.from_arrays([ids, decode_ids(ids)], ["ids", "decoded"])

    result = arrow_udf(encode_and_decode, "struct<ids: array<int>, decoded: string>")(
        text_or_empty()
    )
    return with_struct_fields(docs_df, result, "ids", "decoded")


class MergeTable:
    """Ranked BPE merge rules for a vocabulary, applied to batches of words."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._rank_of = ranks
        self._pairs = np.array([*sorted(ranks), np.iinfo(np.int64).max])
        self._ranks = np.array([ranks.get(pair, 0) for pair in self._pairs.tolist()])
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        self._inner = _char_token_ids(vocab, "")
        self._final = _char_token_ids(vocab, suffix)

    def apply(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the concatenated token ids and per-word offsets."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word_ends = np.cumsum(lengths) - 1
        symbols = self._inner.take(code_points, mode="clip")
        symbols[word_ends] = self._final.take(code_points[word_ends], mode="clip")
        symbols, offsets = _remove_gaps(symbols, lengths_to_offsets(lengths))

        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            word_indices = np.flatnonzero(heights == height)
            valid_mask = np.arange(2**height) < lengths[word_indices, None]
            positions = (offsets[word_indices, None] + np.arange(2**height))[valid_mask]
            padded = np.full(valid_mask.shape, _GAP)
            padded[valid_mask] = symbols[positions]
            symbols[positions] = self._merge_rows(padded, height)[valid_mask]
        return _remove_gaps(symbols, offsets)

    def _merge_rows(self, symbols: np.ndarray, height: int) -> np.ndarray:
        """Merge ``_GAP``-terminated rows of 2**height symbols. Consumed symbols become ``_GAP``."""
        num_rows, width = symbols.shape
        next_pos = np.tile(np.arange(1, width + 1), (num_rows, 1))
        prev_pos = (next_pos - 2) % width
        tree = np.full((num_rows, 2 * width), _NO_MERGE)
        tree[:, width:-1] = self._leaves(
            symbols[:, :-1], symbols[:, 1:], np.arange(width - 1)
        )
        for level in reversed(range(height)):
            children = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        rows = np.arange(num_rows)
        levels = np.arange(height + 1)[:, None]
        while len(rows := rows[tree[rows, 1] < _NO_MERGE]) > _SMALL_BATCH_ROWS:
            rank, pos = np.divmod(tree[rows, 1], 2**32)
            before = prev_pos[rows, pos]
            consumed = next_pos[rows, pos]
            after = next_pos[rows, consumed]
            symbols[rows, pos], symbols[rows, consumed] = self._merged[rank], _GAP
            next_pos[rows, pos], prev_pos[rows, after] = after, pos

            left = np.array([before, pos, consumed])
            right = np.array([pos, after, after])
            leaves = self._leaves(symbols[rows, left], symbols[rows, right], left)
            for leaf_pos, leaf in zip(left, leaves):
                # Each ancestor is the running minimum of the leaf and the siblings along its path.
                path = (leaf_pos + width) >> levels
                path_values = np.concatenate([leaf[None], tree[rows, path[:-1] ^ 1]])
                tree[rows, path] = np.minimum.accumulate(path_values)
        for row in rows:
            self._merge_row(
                *(array[row].data for array in (symbols, next_pos, prev_pos, tree))
            )
        return symbols

    def _merge_row(
        self,
        symbols: memoryview,
        next_pos: memoryview,
        prev_pos: memoryview,
        tree: memoryview,
    ) -> None:
        """Merge a single word in pure Python, since NumPy call overhead would dominate."""
        width = len(symbols)
        merged_ids = self._merged.data
        while tree[1] < _NO_MERGE:
            rank, pos = divmod(tree[1], 2**32)
            before, consumed = prev_pos[pos], next_pos[pos]
            after = next_pos[consumed]
            symbols[pos], symbols[consumed] = merged_ids[rank], _GAP
            next_pos[pos], prev_pos[after] = after, pos

            for left, right in ((consumed, after), (before, pos), (pos, after)):
                rank = self._rank_of.get(symbols[left] << 32 | symbols[right])
                node = left + width
                min_key = _NO_MERGE if rank is None else rank << 32 | left
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        """Return packed (rank, position) sort keys. Pairs with a gap are negative, so never match."""
        pair = left << 32 | right
        idx = np.searchsorted(self._pairs, pair)
        return np.where(
            self._pairs[idx] == pair, self._ranks[idx] << 32 | position, _NO_MERGE
        )


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast:
    spec = read_tokenizer(tokenizer_file)
    _validate_tokenizer(spec)
    return df.sparkSession.sparkContext.broadcast(json.dumps(spec).encode())


def _validate_tokenizer(spec: dict) -> None:
    unsupported = [name for name in _MODEL_OPTIONS if spec["model"].get(name)]
    unsupported += [
        name for name in _TOKEN_OPTIONS if any(t[name] for t in spec["added_tokens"])
    ]
    if spec["model"]["type"] != "BPE":
        unsupported.append(f"a {spec['model']['type']} model")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {spec['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )


def _encode_batches(spec: dict, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
    encode_pieces = _build_piece_encoder(spec)
    wordwise = is_wordwise(spec)
    for group in batch_by_size(batches, lambda batch: batch.nbytes, GROUP_BYTES):
        yield from encode_by_pieces(pa.chunked_array(group), encode_pieces, wordwise)


def _build_piece_encoder(spec: dict) -> PieceEncoder:
    merges = MergeTable(spec["model"])
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    preprocessor = Tokenizer.from_str(json.dumps(spec | empty_model))
    normalizer = preprocessor.normalizer
    pre_tokenizer = preprocessor.pre_tokenizer
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )

    def pre_tokenize(text: str) -> list[str]:
        text = normalizer.normalize_str(text) if normalizer else text
        splits = (
            pre_tokenizer.pre_tokenize_str(text) if pre_tokenizer else [(text, None)]
        )
        return [word for word, _ in splits if word]

    def encode_pieces(pieces: pa.StringArray) -> pa.ListArray:
        words, ends, insertions = [], [0], []
        for piece in pieces.to_pylist():
            # The capture group puts plain text at even indices and special tokens at odd indices.
            first, *rest = special_pattern.split(piece)
            words += pre_tokenize(first)
            for token, text in zip(rest[::2], rest[1::2]):
                insertions.append((len(ends), len(words), special_tokens[token]))
                words += pre_tokenize(text)
            ends.append(len(words))
        ids, offsets = merges.apply(words)
        piece_indices, word_indices, special_ids = (
            np.array(insertions, np.int64).reshape(-1, 3).T
        )
        ids = np.insert(ids, offsets[word_indices], special_ids).astype(np.int32)
        return build_list_array(
            ids,
            offsets[ends] + np.cumsum(np.bincount(piece_indices, minlength=len(ends))),
        )

    return encode_pieces


def _build_decoder(spec: dict) -> Converter:
    id_to_token = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    byte_level = spec["decoder"] is not None
    char_to_byte = _byte_alphabet()

    def token_to_bytes(token: str) -> bytes:
        if byte_level and all(char in char_to_byte for char in token):
            return bytes(char_to_byte[char] for char in token)
        return token.encode()

    in_vocab = np.zeros(max(id_to_token) + 2, bool)
    in_vocab[list(id_to_token)] = True
    token_bytes = pa.array(
        [token_to_bytes(id_to_token.get(i, "")) for i in range(len(in_vocab))],
        pa.binary(),
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(_GAP).to_numpy()
        ids = np.where(in_vocab.take(ids, mode="clip"), np.maximum(ids, _GAP), _GAP)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids, offsets = _remove_gaps(ids, lengths_to_offsets(lengths))
        joined = pc.binary_join(
            build_list_array(token_bytes.take(ids), offsets),
            b"" if byte_level else b" ",
        )
        if byte_level:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )
        return joined.cast(pa.string())

    return decode_ids


def _char_token_ids(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of that character plus ``suffix``. The last entry is a gap."""
    ids = {
        ord(token[0]): i for token, i in vocab.items() if token and token[1:] == suffix
    }
    lookup = np.full(max(ids, default=0) + 2, _GAP)
    lookup[list(ids)] = list(ids.values())
    return lookup


def _remove_gaps(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    valid_indices = np.flatnonzero(symbols != _GAP)
    return symbols[valid_indices], np.searchsorted(valid_indices, offsets)


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onwards."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
