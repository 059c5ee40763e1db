"""Tests for the predefined queries and the corpus pipeline on sample and empty tables."""

import hashlib
import json
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from barlake.llm import queries, queries_sql, recipe, sharding
from barlake.llm.tokenizer_files import tokenizer_path
from tests.builders import get_file_mtimes, values
from tests.compare import assert_same_table
from tests.llm.corpus import (
    brute_force_top_k,
    generate_words,
    generate_prose,
    add_conflicting_columns,
)
from tests.llm.test_backoff_lm import counts_of, reference_score
from tests.llm.test_sharding import reference_split
from tests.llm.test_simhash import reference_clusters, plain_fingerprint
from tests.llm.test_vector_codes import reference_quantize

TABLES = ("documents", "embeddings", "labels")


def column(data_dir: str, table_name: str, col_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table.column(0).to_pylist(), table[col_name].to_pylist())))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(recipe.TOKENIZER))


@pytest.fixture(scope="module")
def sample_ids(sample_dir, library) -> dict[int, list[int]]:
    texts = column(sample_dir, "documents", "text")
    encodings = library.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize(
    "name",
    ["exact_top_k", "common_lines_dropped", "compressed_vectors", "minhash_classes"],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_token_digests_match_reference_tokenizer(
    spark, sample_dir, sample_ids, library
):
    assert values(queries.bpe_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
        for doc_id, ids in sample_ids.items()
    ]
    offset, expected = 0, []
    for doc_id, ids in sample_ids.items():
        stored_ids = np.array([*ids, recipe.END_ID], "<u4")
        expected.append((doc_id, offset, len(stored_ids), zlib.crc32(stored_ids)))
        offset += len(stored_ids)
    assert values(queries.stored_tokens(spark, sample_dir)) == expected


def test_simhash_classes_match_reference(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    doc_ids = list(texts)
    fingerprints = list(map(plain_fingerprint, texts.values()))
    assert values(queries.simhash_classes(spark, sample_dir)) == [
        (doc_id, f"{fingerprint:016x}", doc_ids[canonical_index])
        for doc_id, fingerprint, canonical_index in zip(
            doc_ids, fingerprints, reference_clusters(fingerprints, 3)
        )
    ]


def test_vector_codes_match_reference(spark, sample_dir):
    vectors, labels = (
        column(sample_dir, "embeddings", name) for name in ("embedding", "label")
    )
    codes, errors, codebooks = reference_quantize(
        list(vectors.values()), 8, 16, 6, 4096
    )
    error_by_label = Counter()
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())))
    for label, error in zip(labels.values(), errors):
        error_by_label[label] += error
    assert values(queries.compressed_vectors(spark, sample_dir)) == [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, code, error in zip(vectors, codes, errors)
    ]


def test_approximate_neighbours_meet_recall_target(spark, sample_dir):
    vectors = {
        vec_id: np.array(v)
        for vec_id, v in column(sample_dir, "embeddings", "embedding").items()
    }
    ground_truth = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = values(
        queries.approximate_neighbours(spark, sample_dir), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(ground_truth)
    assert len(
        {(query_id, *rest) for query_id, _, *rest in ground_truth} & set(actual)
    ) >= 0.9 * len(ground_truth)


def test_toxicity_model_generalizes_to_held_out_documents(spark, sample_dir):
    labels = column(sample_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1]
        >= 0.8 * (confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0
    )


def test_mixing_rates_match_budget_and_target_weights(spark, sample_dir):
    rates = queries.mixing_rates(spark, sample_dir).toPandas()
    tokens = rates.rate * rates.n_tokens
    assert tokens.sum() == pytest.approx(
        recipe.MIX_BUDGET * rates.n_tokens.sum(), rel=0.02
    )
    for domain, weight in recipe.DOMAIN_WEIGHTS.items():
        assert tokens @ rates[f"p_{domain}"] / tokens.sum() == pytest.approx(
            weight, abs=0.01
        )
    source_shares = tokens.groupby(rates.source).sum() / tokens.sum()
    assert source_shares.to_numpy() == pytest.approx(1 / len(source_shares), abs=0.005)


def test_backoff_scores_match_reference(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    counts = counts_of(list(texts.values()), 3)
    expected = []
    for doc_id, text in texts.items():
        counts.subtract(doc_counts := counts_of([text], 3))
        expected.append((doc_id, *reference_score(text, counts, 3)))
        counts.update(doc_counts)
    assert (
        values(queries.backoff_scores(spark, sample_dir).drop("perplexity")) == expected
    )


def test_hash_shards_match_reference(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(recipe, "SHARD_BYTES", 100_000)
    rows = []
    for doc in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        hash_bits = f"{xxh64_intdigest(doc['doc_id'].to_bytes(8, 'little'), 42):064b}"
        json_line = json.dumps(doc, ensure_ascii=False, separators=",:")
        rows.append((doc["doc_id"], hash_bits, len(json_line.encode()) + 1))
    shards = dict(reference_split(rows, limit=100_000))
    expected = [(doc_id, size, shards[doc_id]) for doc_id, _, size in rows]
    assert values(queries.hash_shards(spark, sample_dir)) == expected


def test_line_dedup_sharding_and_mixing_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    docs = recipe.read_table(spark, sample_dir, "documents").limit(100)
    record_plan_and_checkpoint(sharding.assign_shards(docs, 50_000))
    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.mix):
        record_plan_and_checkpoint(stage(spark, docs, sample_dir))
    assert len(plans) > 6
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, tmp_path, library
):
    docs = recipe.read_table(spark, sample_dir, "documents")
    edge_case_rows = "(-1, NULL, NULL, NULL, NULL), (-2, '', 'en', 'x', 0), (NULL, 'no id', 'en', 'x', 5)"
    docs = docs.union(spark.sql(f"VALUES {edge_case_rows}")).union(
        docs.where("doc_id < 20")
    )
    long_text = generate_prose(generate_words(2000), 8000, 0)
    near_duplicates = [
        (-4, long_text, "en", "x", 0),
        (-3, f"{long_text} more", "en", "x", 0),
    ]
    docs = docs.union(spark.createDataFrame(near_duplicates, docs.schema))
    conflicting_cols = ("score", "n_lines", "fingerprint", "copies", "toxic", "decoded")
    docs, outputs = add_conflicting_columns(docs, *conflicting_cols), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        outputs[name] = {row.doc_id: row for row in docs.collect()}
        assert name == "bpe" or docs.dtypes == input_df.dtypes
    assert set(input_df.columns) - set(docs.columns) == {"text"}
    assert set(values(docs, "decoded")) == {("mine",)}

    labels = column(sample_dir, "labels", "toxic")
    retained_by_label = Counter(
        label for doc_id, label in labels.items() if doc_id in outputs["toxicity"]
    )
    assert retained_by_label[0] >= 0.98 * Counter(labels.values())[0]
    assert retained_by_label[1] <= 0.15 * Counter(labels.values())[1]
    assert outputs["line_dedup"].keys() == outputs["toxicity"].keys() >= {-1, -2, None}
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"].values())
    assert any(
        row != outputs["toxicity"][doc_id]
        for doc_id, row in outputs["line_dedup"].items()
    )
    deduplicated = outputs["simhash_near_dedup"]
    assert {row.text for row in deduplicated.values()} < {
        row.text for row in outputs["line_dedup"].values()
    }
    assert -4 in deduplicated and -3 not in deduplicated
    assert len({row.text for row in deduplicated.values()}) == len(deduplicated)
    assert outputs["bpe"].keys() == outputs["mixing"].keys() < deduplicated.keys()
    for doc_id, row in outputs["bpe"].items():
        assert (
            row.ids
            == library.encode(deduplicated[doc_id].text, add_special_tokens=False).ids
        )


def test_failed_pipeline_resumes_from_first_incomplete_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    stage_calls = []

    def make_stage(name: str, condition: str) -> tuple:
        return name, lambda spark, docs, data_dir: stage_calls.append(
            name
        ) or docs.where(condition)

    first_stage = make_stage("even", "doc_id % 2 = 0")
    failing_stage = make_stage("small", "isnull(raise_error('lost'))")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "even")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("small", "doc_id IN (1, 2, 4)")],
    )
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
        assert values(result_df, "doc_id") == [(2,), (4,)]
    assert stage_calls == ["even", "small", "small"]
    assert get_file_mtimes(tmp_path / "even") == mtimes_before


def test_pipeline_and_write_queries_handle_empty_tables(spark, sample_dir, tmp_path):
    for table_name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table_name}.parquet")
    for query in (corpus_pipeline.run, queries.hash_shards, queries.stored_tokens):
        assert query(spark, str(tmp_path)).collect() == []
