import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from barlake.llm.vector_codes import Codebooks, assign_centroids, compress_vectors
from tests.builders import values
from tests.llm.corpus import embeddings, add_conflicting_columns


def reference_quantize(
    vectors: list,
    num_subspaces: int,
    num_centroids: int,
    num_iterations: int,
    scale: int,
) -> tuple:
    """Run Lloyd's algorithm without distance pruning and return the codes, errors and codebooks."""
    points = (
        np.floor(np.array(vectors, float) * scale)
        .astype(int)
        .reshape(len(vectors), num_subspaces, -1)
    )
    codebooks = points[:num_centroids].transpose(1, 0, 2).copy()
    for remaining in range(num_iterations, -1, -1):
        squared_distances = np.square(points[:, :, None] - codebooks).sum(axis=-1)
        assignments = squared_distances.argmin(axis=-1)
        for subspace, centroid in np.ndindex(codebooks.shape[:2]):
            if remaining and len(
                members := points[assignments[:, subspace] == centroid, subspace]
            ):
                codebooks[subspace, centroid] = members.sum(axis=0) // len(members)
    return (
        list(map(bytes, assignments.tolist())),
        squared_distances.min(axis=-1).sum(axis=1).tolist(),
        codebooks,
    )


def assert_matches_reference_quantization(spark, vectors: np.ndarray, *settings: int):
    compression = compress_vectors(embeddings(spark, enumerate(vectors)), *settings)
    codes, errors, codebooks = reference_quantize(vectors, *settings)
    assert compression.codebooks.entries.tolist() == codebooks.tolist()
    assert values(compression.codes) == list(zip(range(len(vectors)), codes, errors))
    return compression


def test_distance_bounds_skip_most_rescans_without_changing_results(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 12))[rng.integers(0, 12, 3000)]
    vectors += rng.normal(size=vectors.shape) / 8
    compression = assert_matches_reference_quantization(spark, vectors, 3, 12, 10, 4096)
    assert compression.rescans[0] == 9000
    assert compression.rescans[-1] < 9000 / 4

    codebooks = compression.codebooks
    assert values(codebooks.encode(embeddings(spark, enumerate(vectors)))) == values(
        compression.codes
    )
    decoded = values(
        compression.codes.withColumn("code", codebooks.decode(col("code")))
    )
    distances = np.linalg.norm([row[1] for row in decoded] - vectors, axis=1)
    assert distances == pytest.approx(
        np.sqrt([row[2] for row in decoded]) / 4096, abs=1e-3
    )


@pytest.mark.parametrize("entries, rounds", [(16, 4), (1, 1), (256, 0)])
def test_handles_ties_duplicates_and_unused_centroids(spark, entries, rounds):
    vectors = np.random.default_rng(1).integers(-3, 3, (400, 4)) / 2
    vectors[::3] = vectors[0]
    assert_matches_reference_quantization(spark, vectors, 2, entries, rounds, 3)


def test_oscillating_centroid_does_not_loosen_bounds():
    points = np.array([[[0, 0]]])
    # The second centroid moves by 30 per iteration, so its total movement soon exceeds its distance of 100.
    history = np.array([[[[10, 0], [100, 30 * (n % 2)]]] for n in range(9)])
    bounds = None
    for iteration in range(len(history)):
        bounds = assign_centroids(points, bounds, history[: iteration + 1])
    assert bounds[["entry", "upper_at", "lower_at"]].tolist() == [[(0, 0, 0)]]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 0.0], [-math.inf]]
    valid_rows = [
        (5, [-0.5, 1.0, 2.0]),
        (5, [1.0]),
        (5, [1.0]),
        (9, []),
        (None, [3.0, 3.0]),
    ]
    vectors = embeddings(spark, [*enumerate(invalid_vectors), *valid_rows[::-1]])
    vectors = add_conflicting_columns(vectors, "code", "cell", "total")
    compression = compress_vectors(vectors, parts=2, rounds=2, scale=1)
    padded = [[*vector, 0, 0, 0, 0][:4] for _, vector in valid_rows]
    codes, errors, codebooks = reference_quantize(padded, 2, 16, 2, 1)
    assert compression.codebooks.entries.tolist() == codebooks.tolist()
    expected = [
        (row[0], *code_and_error, "mine")
        for row, *code_and_error in zip(valid_rows, codes, errors)
    ]
    actual = values(compression.codes, "vec_id", "code", "error", "cell")
    assert actual == [expected[-1], *expected[:-1]]
    decoded_null = compression.codebooks.decode(lit(None).cast("binary"))
    assert spark.range(1).select(decoded_null).first()[0] is None


@pytest.mark.parametrize("count", [0, 300])
def test_codebooks_round_trip_through_storage(spark, tmp_path, count):
    vectors = embeddings(
        spark, enumerate(np.random.default_rng(2).normal(size=(count, 6)))
    )
    compression = compress_vectors(vectors, 3, 256, 1, 100)
    path = str(tmp_path / "codebooks")
    compression.codebooks.write(spark, path)
    with pytest.raises(AnalysisException):
        compression.codebooks.write(spark, path)
    stored = Codebooks.read(spark, path)
    assert (
        np.array_equal(stored.entries, compression.codebooks.entries)
        and stored.scale == 100
    )
    decoded = compression.codes.select(
        "vec_id", stored.decode(col("code")).alias("embedding")
    )
    if count:
        zero_error_rows = [
            (vec_id, code, 0) for vec_id, code, _ in values(compression.codes)
        ]
        assert values(stored.encode(decoded)) == zero_error_rows
    else:
        with pytest.raises(ValueError, match="no entries"):
            stored.encode(decoded)


def test_invalid_code_decodes_to_null_without_affecting_other_rows(spark):
    codebooks = Codebooks(np.array([[[1], [2]], [[3], [4]]]), scale=1)
    codes = [b"\0", b"\0\1", b"\1\0\0", None, b"\1\2", b"", b"\1\0"]
    df = spark.createDataFrame(list(enumerate(codes)), "n long, code binary").coalesce(
        1
    )
    decoded = dict(values(df.withColumn("code", codebooks.decode(col("code")))))
    assert decoded == dict.fromkeys(range(7)) | {1: [1.5, 4.5], 6: [2.5, 3.5]}


def test_handles_empty_input_and_rejects_overflowing_values(spark):
    compression = compress_vectors(embeddings(spark, []))
    assert compression.codes.collect() == []
    assert compression.codebooks.entries.size == 0
    with pytest.raises(ValueError, match="smaller scale"):
        compress_vectors(embeddings(spark, [(0, [1e30])]))
