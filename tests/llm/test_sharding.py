from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    lpad,
    timestamp_micros,
    xxhash64,
)

from barlake.llm import sharding
from barlake.operators import relational
from tests.builders import data_files, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    add_conflicting_columns,
)

LIMIT = 400
TEXTS = [*EDGE_CASE_TEXTS, *("x" * (n * 7 % 90) for n in range(2500))]


def sizes_by_shard(df) -> dict[str, list[int]]:
    sizes = defaultdict(list)
    for shard, size in values(df, "shard", "n_bytes"):
        sizes[shard].append(size)
    return sizes


def reference_split(
    rows: list[tuple[int, str, int]], limit: int = LIMIT, prefix: str = ""
) -> list:
    if sum(size for *_, size in rows) <= limit or len(rows) == 1:
        return [(doc_id, f"h{prefix}") for doc_id, *_ in rows]
    buckets = {
        prefix + bit: [row for row in rows if row[1][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        assignment
        for bits, bucket in buckets.items()
        for assignment in reference_split(bucket, limit, bits)
    ]


@pytest.mark.parametrize("broadcast_bytes", [relational.BROADCAST_BYTES, 0])
def test_only_oversized_buckets_split(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    sharded_df = sharding.assign_shards(
        make_numbered_documents(spark, [*TEXTS, "y" * 100_000]), LIMIT
    )
    hash_bits = lpad(F.bin(xxhash64("doc_id")), 64, "0")
    rows = values(
        sharded_df.withColumn("bits", hash_bits), "doc_id", "bits", "n_bytes", "shard"
    )
    assert [(row[0], row[3]) for row in rows] == sorted(
        reference_split([row[:3] for row in rows])
    )
    assert max(len(row[3]) for row in rows) > 9
    assert rows[3][2] == len('{"doc_id":3,"text":"one"}\n')


def test_adding_rows_only_splits_existing_shards(spark):
    before, after = (
        dict(
            values(
                sharding.assign_shards(make_numbered_documents(spark, texts), 5000),
                "doc_id",
                "shard",
            )
        )
        for texts in (TEXTS[:1000], TEXTS)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_hot_key_and_duplicate_rows_stay_within_size_limit(spark):
    rows = [
        *[(1, f"text {n}") for n in range(60)],
        *[(2, "copy")] * 55,
        (None, None),
        (3, ""),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "hash", "depth", "prefix", "row", "page", "shard"
    )
    sharded_df = sharding.assign_shards(docs, LIMIT)
    sharded_df = spark.createDataFrame(sharded_df.toArrow())
    assert Counter(values(sharded_df, "doc_id", "text")) == Counter(rows)
    assert max(map(sum, sizes_by_shard(sharded_df).values())) <= LIMIT
    assert set(values(sharded_df, "hash", "depth", "prefix", "row", "page")) == {
        ("mine",) * 5
    }


def test_preserves_distinct_rows_on_hash_collision(spark):
    df = spark.range(400_000).select(
        col("id").alias("doc_id"), lit("hot").alias("source")
    )
    hashed_df = df.withColumn(
        "hash", sharding._shard_hash(sharding._row_as_json(), "source")
    )
    collisions_df = (
        hashed_df.groupBy("hash")
        .agg(collect_list("doc_id").alias("ids"))
        .filter("size(ids) > 1")
    )
    colliding_docs = df.filter(
        col("doc_id").isin([n for row in collisions_df.collect() for n in row.ids])
    )
    sharded_df = sharding.assign_shards(colliding_docs, 40, key="source").checkpoint()
    assert values(sharded_df, *df.columns) == values(colliding_docs)
    assert {shard[-2:] for shard in sizes_by_shard(sharded_df)} == {"-0", "-1"}


def test_preserves_distinct_rows_with_identical_json(spark):
    timestamp_col = timestamp_micros("id").alias("seen")
    df = spark.range(50).select(
        lit(1).alias("doc_id"), timestamp_col, expr("map(1, 2) AS tags")
    )
    sharded_df = sharding.assign_shards(df, LIMIT).checkpoint()
    assert values(sharded_df, *df.columns) == values(df)
    assert max(map(sum, sizes_by_shard(sharded_df).values())) <= LIMIT


def test_writes_one_file_per_shard(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    sharding.write_shards(make_numbered_documents(spark, TEXTS), output_dir, 20_000)
    stored_df = spark.read.parquet(output_dir)
    assert values(stored_df, "doc_id", "text") == list(enumerate(TEXTS))
    assert len(data_files(output_dir)) == len(sizes_by_shard(stored_df)) > 4


def test_empty_input_returns_no_shards(spark):
    assert (
        sharding.assign_shards(make_numbered_documents(spark, []), LIMIT).collect()
        == []
    )
