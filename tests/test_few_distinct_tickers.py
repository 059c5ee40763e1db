"""Test ticker clustering when there are fewer distinct feature vectors than clusters."""

import numpy as np
import pytest

from barlake.models.risk_clusters import assign_clusters, fit_centres
from barlake.operators.neighbours import TickerSimilaritySearch
from barlake.operators.versions import get_current_bars
from tests.builders import make_df, make_price_path, values


@pytest.mark.parametrize(
    "levels", [[0], [0, 0, 0, 0, 0], [2, 0, 1], [1, 0, 1, 0, 1, 0]]
)
def test_assigns_one_cluster_per_distinct_risk_level(spark, levels):
    rows = [(f"T{n}", level - 4.0, 10.0) for n, level in enumerate(levels)]
    features_df = spark.createDataFrame(
        rows, "ticker string, log_range double, log_volume double"
    )
    clustered_df = assign_clusters(features_df, fit_centres(features_df))
    assert values(clustered_df, "ticker", "cluster") == [
        (f"T{n}", level) for n, level in enumerate(levels)
    ]


def test_similarity_search_matches_tickers_with_identical_price_paths(spark):
    paths = np.random.default_rng(6).normal(0, 0.01, (2, 60))
    rows = [
        row for n in range(150) for row in make_price_path(f"{n % 2}-{n}", paths[n % 2])
    ]
    bars_df = get_current_bars(make_df(spark, rows), "close_price")
    neighbours_df, quality = TickerSimilaritySearch(probes=1).measured_search(bars_df)
    pairs = values(neighbours_df, "ticker", "neighbour")
    assert len(set(pairs)) == 5 * 150
    assert all(
        ticker[0] == neighbour[0] and ticker != neighbour for ticker, neighbour in pairs
    )
    assert quality.recall == 1
