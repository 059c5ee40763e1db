"""Builders for small test corpora. All words, texts and labels are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "two words",
    "  Padded,  and\r\nbroken.\n\n",
    "ÉCOLE école ΟΔΟΣ İstanbul Straße ǅ é ́alone",
    "no  break  　 wide\u0085 next\x1c !\x1f ?",
    "日本語のテキスト 🙂🙂 ok\x00nul",
    "it's we'RE 12345 3.14 <|endoftext|>glued<|startoftext|> <|EndOfText|>",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the string columns in ``extra_cols``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *extra_cols), pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that requires quoting."""
    return df.withColumns({name: lit("mine") for name in (*col_names, "a.b c")})


def generate_words(
    count: int, seed: int = 0, alphabet: str = "aeioubdgklmnprst"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def generate_prose(vocabulary: list[str], n_words: int, seed: int) -> str:
    """Generate text with Zipf-distributed word frequencies, as in natural language."""
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=n_words))


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    fragments = [*"aaeinst AΣé́  \n\t'.,1日🙂", "'s", "  ", "<|endoftext|>", "ing"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(count)]


def brute_force_top_k(
    vectors: dict[int, np.ndarray], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return the exact top-k neighbours by dot product as (query_id, rank, vec_id, score) rows."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    results = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_indices = [
            idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id
        ][:k]
        results += [
            (query_id, rank + 1, int(ids[idx]), scores[idx])
            for rank, idx in enumerate(top_indices)
        ]
    return sorted(results)
