"""Remove boilerplate lines shared by many documents, using only built-in Spark functions.

Lines are exploded, normalised and hashed, so later stages shuffle only 128-bit hashes and line
positions. Document frequency is computed with partial aggregation, so even a line that appears in a
third of the corpus causes no skew. The texts are shuffled once, to join with the positions to drop.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from barlake.llm.frames import (
    ASCII_WHITESPACE,
    join_lookup,
    temp_column_name,
    text_or_empty,
)
from barlake.operators.relational import join_null_safe
from barlake.storage.scratch import checkpoint

_LINE_HASH_COLUMNS = ("high", "low")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove from ``text`` every line whose key appears in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; lines with keys shorter than ``min_length`` code points are never removed. Adds
    ``n_lines`` (the line count before removal) and ``n_dropped``.

    Every row is returned. A null or empty text counts as one empty line and is returned empty, as
    is a text whose lines are all removed. Rows that share a ``doc_id``, including null, count as
    one document, but each row's text is cleaned separately. Empty input returns no rows. A task
    holds the lines of one whole text at a time, using about five times the text's size in memory.
    """
    return _remove_common_lines(docs, min_documents, min_length, "n_lines", "n_dropped")


def without_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Apply ``drop_common_lines`` without adding the count columns; only ``text`` changes."""
    count_cols = temp_column_name(), temp_column_name()
    return _remove_common_lines(docs, min_documents, min_length, *count_cols).drop(
        *count_cols
    )


def _remove_common_lines(
    docs: DataFrame,
    min_documents: int,
    min_length: int,
    n_lines_col: str,
    n_dropped_col: str,
) -> DataFrame:
    join_keys = {"doc_id": col("doc_id"), "text_hash": xxhash64(text_or_empty())}
    lines = checkpoint(_hash_lines(docs, join_keys, min_length))
    doc_counts = lines.groupBy(*_LINE_HASH_COLUMNS).agg(
        count_distinct(struct("doc_id")).alias("documents")
    )
    common_hashes = doc_counts.filter(col("documents") >= min_documents).select(
        *_LINE_HASH_COLUMNS
    )
    lines_to_drop = join_null_safe(
        lines, common_hashes, _LINE_HASH_COLUMNS, "left_semi"
    )

    lines_col = temp_column_name()
    dropped_col = temp_column_name()
    dropped_positions = lines_to_drop.groupBy(*join_keys).agg(
        collect_set("position").alias(dropped_col)
    )
    joined = join_lookup(docs, dropped_positions, join_keys).withColumns(
        {
            lines_col: _split_lines(),
            dropped_col: coalesce(dropped_col, array().cast("array<int>")),
        }
    )
    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_col
    )
    output_columns = {
        "text": array_join(
            transform(retained_positions, lambda position: col(lines_col)[position]),
            "\n",
        ),
        n_lines_col: size(lines_col).cast("long"),
        n_dropped_col: size(dropped_col).cast("long"),
    }
    return joined.withColumns(output_columns).drop(lines_col, dropped_col)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(
    docs: DataFrame, join_keys: dict[str, Column], min_length: int
) -> DataFrame:
    key_columns = [column.alias(name) for name, column in join_keys.items()]
    texts = docs.select(*key_columns, text_or_empty().alias("text"))
    lines = texts.select(
        *join_keys, posexplode(_split_lines()).alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(ASCII_WHITESPACE)))
    # For ASCII-only lines, lower() is equivalent to translate() and much faster.
    line_key = when(octet_length("line") == length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    keyed_lines = lines.filter(length("line") >= min_length).withColumn("key", line_key)
    hashes = [
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_LINE_HASH_COLUMNS)
    ]
    return keyed_lines.select(*join_keys, "position", *hashes)
