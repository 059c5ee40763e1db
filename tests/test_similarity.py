"""Check correlation, connected components and neighbours against brute force, using small blocks."""

import itertools
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barlake.operators.components import merge_labels, connected_components
from barlake.operators.correlation import ComovementAnalyzer
from barlake.operators.neighbours import SearchQuality, TickerSimilaritySearch
from barlake.operators.returns import compute_plausible_returns
from barlake.operators.versions import get_current_bars
from barlake.queries import performance, performance_sql
from barlake.sources.inputs import Inputs
from tests.builders import make_bar, make_df, make_price_path, values, write_input
from tests.compare import assert_matches_sql


def reference_connected_components(edges: list[tuple]) -> dict:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.fixture(scope="module")
def drifting_dir(tmp_path_factory) -> str:
    """Write a chain of correlated tickers, a clique of identical series, and edge cases."""
    rng = np.random.default_rng(5)
    rows, returns = [], rng.normal(0, 0.02, 90)
    for ticker_id in rng.permutation(30):
        returns = 0.93 * returns + rng.normal(0, 0.0075, 90)
        rows += [
            row
            for row in make_price_path(f"C{ticker_id}", returns)
            if rng.random() > 0.05
        ]
    for ticker_id in range(12):
        rows += make_price_path(f"COPY{ticker_id}", -returns)
    rows += make_price_path("SHORT", returns[:59]) + make_price_path(
        "JUST", returns[:60]
    )
    rows += make_price_path("ELSEWHERE", returns, sector="Retail")
    rows += make_price_path("NONE", returns, sector="")
    rows += make_price_path("FLAT", [0.0] * 90) + make_price_path(
        "FLAT_TOO", [0.0] * 70 + [0.1] * 20
    )
    rows += [
        row for row in make_price_path("EARLY", returns) if row["datatrade"] < 20240310
    ]
    rows.append(make_bar("EMPTY", 20240101, None))
    input_dir = tmp_path_factory.mktemp("drifting")
    write_input(input_dir, "raw_stocks", rows)
    return str(input_dir)


@pytest.mark.parametrize("block_size", [5, 2048])
def test_pairs_and_groups_are_independent_of_block_size(
    spark, drifting_dir, block_size
):
    bars = get_current_bars(
        Inputs(spark, drifting_dir).read("raw_stocks"), "close_price", "sector"
    )
    analyzer = ComovementAnalyzer(block_size=block_size)
    pairs = analyzer.pairs(bars)
    assert (
        assert_matches_sql(pairs, performance_sql.CORRELATED_PAIRS, drifting_dir) > 90
    )
    groups = analyzer.groups(bars)
    assert_matches_sql(groups, performance_sql.COMOVEMENT_GROUPS, drifting_dir)
    assert max(values(groups, "group_size")) >= (30,)


def test_connected_components_on_long_chain_and_star_graph(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *[(1000, n) for n in range(900, 1100)],
        (5000, 5000),
    ]
    expected = sorted(
        (n, root)
        for n, root in reference_connected_components(edges).items()
        if n != root
    )
    assert (
        values(connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


def test_labels_merge_across_batches_of_edges():
    edges = np.random.default_rng(1).integers(0, 200, (160, 2))
    labels = np.arange(200)
    for batch in np.array_split(edges, 7):
        labels = merge_labels(labels, batch[:, 0], batch[:, 1])
    roots = reference_connected_components([tuple(edge) for edge in edges])
    assert labels.tolist() == [roots.get(n, n) for n in range(200)]


def check_similarity_ratio(bars, neighbours: pd.DataFrame) -> float:
    """Check neighbours against exact cosine similarities and return total / optimal similarity."""
    returns = compute_plausible_returns(bars).toPandas()
    series = returns.pivot(index="datatrade", columns="ticker", values="daily_return")
    series = series.loc[:, (series.count() >= 60) & (series.abs().sum() > 0)].fillna(0)
    unit_vectors = series / np.linalg.norm(series, axis=0)
    cosines = unit_vectors.T @ unit_vectors
    k = min(5, len(cosines) - 1)

    assert set(neighbours.ticker) == set(cosines.index)
    for ticker, rows in neighbours.sort_values("place").groupby("ticker"):
        assert rows.place.tolist() == list(range(1, k + 1))
        assert len({ticker, *rows.neighbour}) == k + 1
        assert rows.similarity.is_monotonic_decreasing
        np.testing.assert_allclose(
            rows.similarity, cosines.loc[ticker, rows.neighbour], atol=1e-12
        )
    top_k = np.sort(cosines.to_numpy() - 3 * np.eye(len(cosines)), axis=1)[:, -k:]
    return neighbours.similarity.sum() / top_k.sum()


def test_search_is_exact_for_small_market(spark, sample_dir):
    bars = get_current_bars(Inputs(spark, sample_dir).read("raw_stocks"), "close_price")
    neighbours = performance.approx_similar_tickers(spark, sample_dir).toPandas()
    assert check_similarity_ratio(bars, neighbours) == pytest.approx(1)


@pytest.mark.parametrize("structure", [0.0, 1.0])
def test_indexed_search_meets_quality_target_with_or_without_clusters(spark, structure):
    rng = np.random.default_rng(9)
    factors = rng.normal(0, 0.01 * structure, (12, 64))
    return_series = [factors[n % 12] + rng.normal(0, 0.01, 64) for n in range(400)]
    return_series += [return_series[0]] * 200 + [np.zeros(64), return_series[1][:59]]
    rows = [
        row
        for n, returns in enumerate(return_series)
        for row in make_price_path(f"T{n}", returns)
    ]
    bars = get_current_bars(make_df(spark, rows), "close_price")
    neighbours = TickerSimilaritySearch(probes=3, block_size=64).search(bars).toPandas()
    assert check_similarity_ratio(bars, neighbours) >= 0.9


def make_uncorrelated_market(spark, tickers: int, days: int = 61):
    """Return random-walk bars, with tickers named by index, and their unit return vectors."""
    closes = 100 * np.exp(
        np.random.default_rng(3).normal(0, 0.01, (tickers, days)).cumsum(axis=1)
    )
    columns = {
        "ticker": np.repeat(np.arange(tickers).astype(str), days),
        "datatrade": np.tile(np.arange(days, dtype=np.int32), tickers),
        "close_price": closes.ravel(),
    }
    returns = closes[:, 1:] / closes[:, :-1] - 1
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    return spark.createDataFrame(pa.table(columns)), unit_vectors


def compute_recall_and_similarity_ratio(
    neighbours: pd.DataFrame, unit_vectors: np.ndarray
) -> tuple[float, float]:
    top_k = np.vstack(
        [
            np.sort(chunk @ unit_vectors.T)[:, -6:-1].copy()
            for chunk in np.array_split(unit_vectors, 20)
        ]
    )
    assert len(neighbours) == top_k.size
    recall = (
        neighbours.similarity >= top_k[neighbours.ticker.astype(int), 0] - 1e-12
    ).mean()
    return recall, neighbours.similarity.sum() / top_k.sum()


def test_defaults_meet_quality_target_on_large_uncorrelated_market(spark):
    bars, unit_vectors = make_uncorrelated_market(spark, 9000)
    neighbours, quality = TickerSimilaritySearch().measured_search(bars)
    recall, similarity_ratio = compute_recall_and_similarity_ratio(
        neighbours.toPandas(), unit_vectors
    )
    assert 0.9 <= similarity_ratio < 1
    assert 0.9 <= recall < 1
    assert quality.recall == pytest.approx(recall, abs=0.03)
    assert quality.similarity_share == pytest.approx(similarity_ratio, abs=0.01)


def test_probe_count_increases_until_quality_target_is_met(spark):
    bars, unit_vectors = make_uncorrelated_market(spark, 1600)
    probe_counts = []
    for target_ratio in (0.0, 0.95, 1.0):
        search = TickerSimilaritySearch(
            probes=1, similarity_share=target_ratio, recall=0
        )
        neighbours, quality = search.measured_search(bars)
        recall, similarity_ratio = compute_recall_and_similarity_ratio(
            neighbours.toPandas(), unit_vectors
        )
        assert similarity_ratio >= target_ratio - 0.005
        assert quality.recall == pytest.approx(recall, abs=0.05)
        assert quality.similarity_share == pytest.approx(similarity_ratio, abs=0.015)
        probe_counts.append(quality.probes)
    assert 1 == probe_counts[0] < probe_counts[1] < probe_counts[2] == quality.cells


@pytest.mark.parametrize("tickers", [0, 1, 6])
def test_search_is_exhaustive_with_at_most_k_candidates(spark, tickers):
    bars = make_uncorrelated_market(spark, 6)[0].where(f"int(ticker) < {tickers}")
    neighbours, quality = TickerSimilaritySearch(probes=1).measured_search(bars)
    assert neighbours.count() == tickers * (tickers - 1)
    assert quality == SearchQuality(quality.cells, quality.cells, 1.0, 1.0)


@pytest.mark.parametrize(
    "setting", [{"probes": 0}, {"recall": 1.1}, {"sample_size": 1}]
)
def test_rejects_invalid_search_settings(setting):
    with pytest.raises(ValueError):
        TickerSimilaritySearch(**setting)


def test_all_other_tickers_are_neighbours_in_tiny_market(spark):
    rng = np.random.default_rng(4)
    rows = [
        row
        for ticker in "ABC"
        for row in make_price_path(ticker, rng.normal(0, 0.01, 60))
    ]
    bars = get_current_bars(make_df(spark, rows), "close_price")
    neighbours = TickerSimilaritySearch().search(bars).toPandas()
    assert check_similarity_ratio(bars, neighbours) == pytest.approx(1)
