import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import exact_search, learned_search, router, vector_blocks
from tests.builders import values
from tests.llm.corpus import brute_force_top_k, embeddings, add_conflicting_columns

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf, 1.0]),
]


def make_embeddings_df(spark, vectors: dict[int, np.ndarray]):
    return embeddings(
        spark, [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
    )


def generate_clustered_vectors(count: int, dim: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, dim))
    return centres[rng.integers(0, 40, count)] + 0.5 * rng.normal(size=(count, dim))


def run_exact_search(
    df, base_dir, k: int, queries=None, **index_options
) -> list[tuple]:
    exact_search.write_index(df, str(base_dir / "index"), **index_options)
    queries_df = df if queries is None else queries
    return values(exact_search.top_k(queries_df, str(base_dir / "index"), k))


def run_approximate_search(df, k: int) -> list[tuple]:
    return values(
        learned_search.search_nearest(learned_search.build_index(df), df, k),
        *RESULT_COLUMNS
    )


@pytest.mark.parametrize("bits, whole_numbers", [(2, True), (6, False)])
def test_exact_search_matches_brute_force(
    spark, tmp_path, monkeypatch, bits, whole_numbers
):
    monkeypatch.setattr(vector_blocks, "VISITS_PER_TASK", 40)
    matrix = (
        np.round(generate_clustered_vectors(900, 8))
        if whole_numbers
        else generate_clustered_vectors(900, 8) * 1e3
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix))
    df = make_embeddings_df(spark, vectors)
    result = run_exact_search(
        df, tmp_path, 7, df.filter("vec_id % 10 = 0"), bits=bits, block_rows=200
    )
    assert result == brute_force_top_k(vectors, range(0, 900, 10), 7)


def test_candidate_refinement_stops_early_once_top_k_is_final():
    vectors = np.arange(1000.0)[:, None]
    upper_bounds = vectors[:, 0] + 3
    indices, scores, read_count = exact_search.refine_candidates(
        vectors, np.ones(1), upper_bounds, -np.inf, 5
    )
    assert indices.tolist() == scores.tolist() == [999, 998, 997, 996, 995]
    assert read_count == 10


def test_exact_and_approximate_search_handle_edge_case_vectors(spark, tmp_path):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [9.0, 9.0]),
        (2, [2.0]),
        (3, [2.0, 0.0, 5.0]),
    ]
    df = embeddings(
        spark, [*valid_rows, *INVALID_VECTORS, (None, [1.0, 1.0]), (4, [0.0, 0.0])]
    )
    df = add_conflicting_columns(
        df, "block", "part", "lane", "query", "query_id", "score", "rank"
    )
    nonzero = {1: [1.0, 0, 0], 2: [2.0, 0, 0], 3: [2.0, 0, 5]}
    nonzero = {vec_id: np.array(vector) for vec_id, vector in nonzero.items()}
    assert run_exact_search(df, tmp_path, 20) == brute_force_top_k(
        nonzero | {4: np.zeros(3)}, [1, 2, 3, 4], 20
    )
    assert run_approximate_search(df, 20) == brute_force_top_k(nonzero, [1, 2, 3], 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), *INVALID_VECTORS]])
def test_search_without_candidates_returns_no_rows(spark, tmp_path, rows):
    assert run_exact_search(embeddings(spark, rows), tmp_path, 3) == []
    assert run_approximate_search(embeddings(spark, rows), 3) == []


def test_graph_partitions_are_balanced_and_preserve_clusters():
    sample = generate_clustered_vectors(2000, 16)
    neighbours = router.build_knn_graph(sample)
    labels = router.partition_graph(sample, neighbours, 10)
    assert np.bincount(labels).max() <= 210
    assert (labels[neighbours] == labels[:, None]).mean() > 0.75
    assert (router.fit_router(sample, 10).ranking(sample)[:, 0] == labels).mean() > 0.8


@pytest.mark.parametrize("structured", [True, False])
def test_learned_search_meets_recall_target(spark, structured):
    matrix = (
        generate_clustered_vectors(4000, 32)
        if structured
        else np.random.default_rng(1).normal(size=(4000, 32))
    )
    vectors = dict(enumerate(matrix))
    df = make_embeddings_df(spark, vectors)
    index = learned_search.build_index(df, sample_size=1500)
    result = learned_search.search_nearest(
        index, df.filter("vec_id % 20 = 0"), 10
    ).collect()

    ground_truth = {
        (row[0], row[2]) for row in brute_force_top_k(vectors, range(0, 4000, 20), 10)
    }
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in result}) / len(
        ground_truth
    )
    assert index.sizes.sum() == 4000
    assert len(result) == len(ground_truth)
    assert recall >= 0.9
    assert recall == pytest.approx(result[0].measured_recall, abs=0.01)
    assert result[0].probes <= index.router.parts * (0.2 if structured else 0.8)
    for row in result[::50]:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )


def test_recall_is_measured_on_holdout_given_enough_queries(spark, monkeypatch):
    df = make_embeddings_df(spark, dict(enumerate(generate_clustered_vectors(100, 4))))
    with pytest.raises(ValueError, match="cannot fill 4"):
        learned_search.build_index(df, parts=4)
    index = learned_search.build_index(df, parts=2)
    alternating_recalls = np.array([[1.0, 1.0], [0.5, 1.0]] * 200)
    monkeypatch.setattr(type(index), "recall_by_probes", lambda *_: alternating_recalls)
    result = learned_search.search_nearest(index, df.limit(1), 1).first()
    assert (result.probes, result.measured_recall) == (1, 0.5)


def test_partition_skewed_by_duplicates_is_split_into_blocks(spark):
    matrix = generate_clustered_vectors(1200, 8)
    matrix[::3] = 4 * matrix[0]
    vectors = dict(enumerate(matrix))
    df = make_embeddings_df(spark, vectors)
    index = learned_search.build_index(df, block_rows=50)
    assert index.rows.groupBy("block").count().agg(F.max("count")).first()[0] < 80
    result_df = index.search(df.filter("vec_id % 60 = 0"), 5, probes=1)
    assert values(result_df) == brute_force_top_k(vectors, range(0, 1200, 60), 5)
