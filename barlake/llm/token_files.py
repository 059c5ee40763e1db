"""Write a corpus as grammar-compressed shards of token ids, and read it back with random access.

The output folder contains two Parquet tables. Each ``shards`` row holds a batch of whole documents:

- ``doc_ids`` and ``doc_lengths`` list the documents and their token counts;
- ``alphabet``, ``rules``, ``lengths`` and ``sequence`` are the ``Grammar`` fields, as little-endian
  unsigned integers: ``symbol_bytes`` wide in ``rules`` and ``sequence``, otherwise four bytes.

``manifest`` records each shard's ``start`` offset in the global token stream and is written last.
Spark's writer commits both tables, so task retries leave no partial or duplicate shards.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    octet_length,
    shiftright,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from barlake.llm.batches import (
    batch_by_size,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
)
from barlake.llm.frames import text_or_empty
from barlake.llm.grammar import Grammar, compress
from barlake.llm.tokenizer_files import (
    GROUP_BYTES,
    PieceEncoder,
    encode_by_pieces,
    is_wordwise,
    read_tokenizer,
)
from barlake.operators.relational import broadcast_if_small

_SHARDS_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, symbol_bytes long, "
    "alphabet binary, rules binary, lengths binary, sequence binary"
)
_MANIFEST_SCHEMA = "shard long, start long, n_tokens long"

# A space or newline followed by letters or visible ASCII. These encode the same when concatenated.
_WORD_PATTERN = r"^[ \n][\pL!-~]+$"
_WORDS = 256
_GROUPS_PER_TASK = 16


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**20,
) -> None:
    """Encode each full text with the tokenizers library and write the ids to a new ``folder``.

    Documents are sorted by ascending ``doc_id`` and each is terminated by ``end_id``. Null ids sort
    first, and rows with duplicate ids are all written, ordered by text hash. A null or empty text
    encodes to just ``end_id``. Each shard holds about ``shard_tokens`` tokens, or more if a single
    document exceeds that size. Empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    spec = read_tokenizer(tokenizer_file)
    wordwise = is_wordwise(spec)
    broadcast_spec = spark.sparkContext.broadcast(json.dumps(spec))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        encoded = _encode_documents(
            batches, _build_library_encoder(broadcast_spec.value, wordwise), wordwise
        )
        doc_batches = batch_by_size(
            encoded, lambda document: len(document[1]) + 1, shard_tokens
        )
        for shard_id, documents in enumerate(doc_batches, first_shard_id):
            yield _build_shard_row(shard_id, documents, end_id)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sort_keys = ("doc_id", xxhash64("text"))
    partitioned = texts.repartitionByRange(_task_count(texts), *sort_keys)
    shards = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        build_shards, _SHARDS_SCHEMA
    )
    (
        shards.write.option("parquet.block.size", 16 * 2**20)
        .option("parquet.page.size.row.check.min", 1)
        .option("parquet.enable.dictionary", False)
        .parquet(f"{folder}/shards")
    )
    _build_manifest(_read_shards(spark, folder)).write.parquet(f"{folder}/manifest")


def read_documents(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    The ids include the end id. They are returned as an array, or as packed little-endian unsigned
    32-bit integers if ``as_bytes`` is set.
    """

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            ids, offsets = _deserialise_grammar(shard).tokens(), lengths_to_offsets(
                shard["doc_lengths"]
            )
            if as_bytes:
                values = pa.array(
                    [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ]
                )
            else:
                values = build_list_array(ids.astype(np.int32), offsets)
            doc_ids = pa.array(shard["doc_ids"], pa.int64())
            starts = shard["start"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": np.diff(offsets),
                    "ids": values,
                }
            )

    shard_offsets = broadcast_if_small(
        _read_manifest(spark, folder).select("shard", "start")
    )
    ids_type = "binary" if as_bytes else "array<int>"
    shards = _read_shards(spark, folder).join(shard_offsets, "shard")
    return shards.mapInArrow(
        decompress_shards, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the range ``[start, stop)`` of the token stream, with one row per overlapping shard.

    Other shards are pruned using Parquet statistics, and only grammar rules that overlap the range
    are expanded.
    """

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            local_start = max(start - shard["start"], 0)
            ids = (
                _deserialise_grammar(shard)
                .tokens(local_start, stop - shard["start"])
                .astype(np.int32)
            )
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [ids]}
            )

    shard_start = col("start")
    shard_stop = col("start") + col("n_tokens")
    overlaps = greatest(shard_start, lit(start)) < least(shard_stop, lit(stop))
    overlapping_shards = (
        _read_manifest(spark, folder).filter(overlaps).select("shard", "start")
    )
    min_shard, max_shard = overlapping_shards.agg(
        F.min("shard"), F.max("shard")
    ).first()
    shards = _read_shards(spark, folder).filter(
        col("shard").between(min_shard, max_shard)
    )
    return shards.join(overlapping_shards, "shard").mapInArrow(
        decompress_range, "start long, ids array<int>"
    )


def _task_count(texts: DataFrame) -> int:
    """Return the task count: one per text group, capped at the number of shuffle partitions.

    The count is raised if needed to use all cores or to limit the number of groups per task.
    """
    spark = texts.sparkSession
    n_groups = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // GROUP_BYTES + 1
    capped_tasks = min(n_groups, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(
        capped_tasks,
        n_groups // _GROUPS_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )


def _build_library_encoder(spec: str, wordwise: bool) -> PieceEncoder:
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.post_processor = None

    def encode_pieces(pieces: pa.StringArray) -> pa.ListArray:
        # Concatenate words to amortise the per-call overhead, then split the tokens by offset.
        is_word = (
            pc.match_substring_regex(pieces, _WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & wordwise
        )
        is_batch_start = (
            ~is_word | np.roll(~is_word, 1) | (np.arange(len(pieces)) % _WORDS == 0)
        )
        batch_offsets = np.append(np.flatnonzero(is_batch_start), len(pieces))
        texts = pc.binary_join(build_list_array(pieces, batch_offsets), "").to_pylist()
        piece_offsets = lengths_to_offsets(pc.utf8_length(pieces).to_numpy())

        ids, token_starts, token_counts = [], [], []
        for text in texts:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [start for start, _ in encoding.offsets]
            token_counts.append(len(encoding))
        token_starts = np.array(token_starts, np.int64) + np.repeat(
            piece_offsets[batch_offsets[:-1]], token_counts
        )
        return build_list_array(
            np.array(ids, np.int32), np.searchsorted(token_starts, piece_offsets)
        )

    return encode_pieces


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encode_pieces: PieceEncoder, wordwise: bool
) -> Iterator[tuple[int | None, np.ndarray]]:
    for group in batch_by_size(batches, lambda batch: batch.nbytes, GROUP_BYTES):
        docs = pa.Table.from_batches(group)
        doc_ids = iter(docs["doc_id"].to_pylist())
        for token_lists in encode_by_pieces(docs["text"], encode_pieces, wordwise):
            ids, lengths = flatten_lists(token_lists)
            for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1]):
                yield next(doc_ids), doc_tokens


def _build_shard_row(
    shard_id: int, documents: list[tuple], end_id: int
) -> pa.RecordBatch:
    doc_ids, token_arrays = zip(*documents)
    lengths = np.array([len(ids) for ids in token_arrays])
    stream = np.insert(np.concatenate(token_arrays), np.cumsum(lengths), end_id)
    grammar = compress(stream)
    symbol_bytes = 2 if len(grammar.lengths) <= 2**16 else 4
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [len(stream)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_lengths": [lengths + 1],
            "symbol_bytes": [symbol_bytes],
            "alphabet": [grammar.alphabet.astype("<u4").tobytes()],
            "rules": [grammar.rules.astype(f"<u{symbol_bytes}").tobytes()],
            "lengths": [grammar.lengths.astype("<u4").tobytes()],
            "sequence": [grammar.sequence.astype(f"<u{symbol_bytes}").tobytes()],
        }
    )


def _deserialise_grammar(shard: dict) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes']}"
    return Grammar(
        np.frombuffer(shard["alphabet"], "<u4"),
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_dtype),
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _build_manifest(shards: DataFrame) -> DataFrame:
    """Compute shard offsets as a running total per write task plus the totals of earlier tasks."""
    shard_sizes = shards.select(
        "shard", "n_tokens", shiftright("shard", 32).alias("task")
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    task_totals = shard_sizes.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(
        Window.orderBy("task").rowsBetween(*preceding_rows)
    )
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("task").orderBy("shard").rowsBetween(*preceding_rows)
    )
    with_offsets = shard_sizes.join(
        task_totals.select("task", zeroifnull(task_offset).alias("base")), "task"
    )
    return with_offsets.select(
        "shard", (col("base") + zeroifnull(local_offset)).alias("start"), "n_tokens"
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
