"""Tests for the transform's calculations against hand-computed results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand

from barlake.functions.dates import shift_date_key
from barlake.operators import screening, sectors
from barlake.operators.refinement import (
    refined_to_bars,
    refine,
    refine_as_of,
    find_restated_indicators,
)
from barlake.operators.versions import VERSION_ORDER, get_current_bars
from barlake.schemas import RAW_STOCKS, REFINED_STOCKS
from barlake.sources.inputs import Inputs
from tests.builders import make_bar, make_df, values
from tests.compare import assert_same_rows

RUN_DATE = 20240203

HISTORY = [
    dict(zip(RAW_STOCKS.names, row))
    for row in [
        (20240104, "AAA3", "Alpha", "Energy", 10, 12, 9, 11, 100, False, 20240105),
        (20240105, "AAA3", "Alpha", "Energy", 14, 15, 13, 13, 250, False, 20240106),
        (20240105, "AAA3", "Alpha", "Energy", 14, 15, 13, 14, 300, True, 20240107),
        (20240108, "AAA3", "Alpha", "Energy", 9, 10, 8, 9, 1, False, 20240109),
        (20240104, "BBB4", "Beta", "Energy", 20, 21, 19, 20, 200, False, 20240105),
        (20240108, "BBB4", "Beta", "Energy", 20, 23, 18, 22, 31, False, 20240109),
        (20240104, "CCC3", "", "", 5, 5, 5, 5, 0, False, 20240105),
        (20240105, "CCC3", "", "", 5, None, 3, None, 23, False, 20240106),
        (20240108, "CCC3", "", "", None, None, None, 4, None, False, 20240109),
        (20240105, "DDD11", "Delta", "", 7, 8, 6, 7, 137, False, 20240106),
        (20240105, "EEE3", "Echo", None, 1, 2, 1, 2, 50, False, 20240106),
    ]
]


def make_widening_bars(overrides: dict[int, dict] | None = None) -> list[dict]:
    """Build 40 bars where the n-th bar has a true range of n."""
    return [
        make_bar(
            "A",
            shift_date_key(20240101, n),
            100.0,
            low_price=100.0,
            high_price=100.0 + n,
        )
        | (overrides or {}).get(n, {})
        for n in range(1, 41)
    ]


def atr_by_bar(spark, rows: list[dict]) -> dict[int, float]:
    refined = values(refine(make_df(spark, rows), RUN_DATE), "datatrade", "atr")
    return {n: atr for n, (_, atr) in enumerate(refined, start=1)}


def test_refine_matches_hand_computed_results(spark):
    refined = refine(make_df(spark, HISTORY), RUN_DATE)
    assert refined.schema.simpleString() == REFINED_STOCKS.simpleString()
    measures = (
        "total_sector_traded_volume",
        "frac_sector_traded_volume",
        "tr",
        F.round("atr", 6),
    )
    assert values(refined, "ticker", "datatrade", *measures) == [
        ("AAA3", 20240104, 300, 33.33, 3, 3),  # first bar: true range is high - low
        ("AAA3", 20240105, 300, 100, 4, 3.5),  # the latest version is used
        ("AAA3", 20240108, 32, 3.13, 6, 4.333333),  # gap down from the corrected close
        ("BBB4", 20240104, 300, 66.67, 2, 2),
        ("BBB4", 20240108, 32, 96.88, 5, 3.5),  # the previous close is several days old
        (
            "CCC3",
            20240104,
            0,
            None,
            0,
            0,
        ),  # share is null when the sector total is zero
        (
            "CCC3",
            20240105,
            160,
            14.38,
            2,
            1,
        ),  # null high: uses the low and previous close
        (
            "CCC3",
            20240108,
            None,
            None,
            None,
            1,
        ),  # a null true range is excluded from the ATR
        (
            "DDD11",
            20240105,
            160,
            85.63,
            2,
            2,
        ),  # empty-string sectors are grouped together
        ("EEE3", 20240105, 50, 100, 1, 1),  # the null sector is a separate group
    ]
    assert values(refined.select("dataproc").distinct()) == [(RUN_DATE,)]


def test_atr_uses_14_bar_window(spark):
    atr = atr_by_bar(spark, make_widening_bars())
    assert [atr[n] for n in (1, 2, 13, 14, 15, 40)] == [1, 1.5, 7, 7.5, 8.5, 33.5]


def test_correction_changes_atr_of_corrected_bar_and_next_14(spark):
    before = atr_by_bar(spark, make_widening_bars())
    after = atr_by_bar(
        spark, make_widening_bars({20: {"high_price": 200.0, "close_price": 200.0}})
    )
    assert [n for n in before if before[n] != after[n]] == list(range(20, 35))


def test_nan_does_not_propagate_to_atr(spark):
    atr = atr_by_bar(spark, make_widening_bars({3: {"high_price": math.nan}}))
    assert all(map(math.isfinite, atr.values()))


def test_latest_version_replaces_entire_row_including_nulls(spark):
    null_version = make_bar(
        "A", 20240104, None, volume=None, sector=None, dataproc=20240106
    )
    rows = [make_bar("A", 20240104), null_version]
    current_bars = get_current_bars(make_df(spark, rows))
    assert values(current_bars, "close_price", "volume", "sector") == [
        (None, None, None)
    ]


@pytest.mark.parametrize("column", VERSION_ORDER)
def test_column_projection_does_not_change_selected_version(spark, awkward_dir, column):
    raw = Inputs(spark, awkward_dir).read("raw_stocks")
    expected = get_current_bars(raw).select("ticker", "datatrade", column)
    assert_same_rows(get_current_bars(raw, column), expected)


def test_refine_ignores_input_order_and_superseded_versions(spark, awkward_dir):
    raw = Inputs(spark, awkward_dir).read("raw_stocks")
    superseded = raw.withColumns({"dataproc": lit(20000101), "volume": lit(2**40)})
    shuffled = raw.unionByName(superseded).repartition(7).sortWithinPartitions(rand(1))
    assert_same_rows(refine(shuffled, RUN_DATE), refine(raw, RUN_DATE))


@pytest.mark.parametrize(
    "report", [screening.snapshot, screening.spikes, sectors.volume_leaders]
)
def test_reports_match_for_refined_and_raw_input(spark, awkward_dir, report):
    raw = Inputs(spark, awkward_dir).read("raw_stocks")
    assert_same_rows(
        report(refined_to_bars(refine(raw, RUN_DATE))), report(get_current_bars(raw))
    )


def test_refine_as_of_excludes_corrections_after_cutoff(spark):
    raw = make_df(spark, HISTORY)
    cutoffs = [20240104, 20240106, 20240108, 20240131]
    snapshots = refine_as_of(raw, cutoffs)
    for cutoff in cutoffs:
        expected = refine(raw.filter(col("dataproc") <= cutoff), cutoff)
        assert_same_rows(snapshots.filter(col("dataproc") == cutoff), expected)


def test_restatements_include_indirectly_affected_bars(spark):
    rows = [
        make_bar("A", 20240104),
        make_bar("B", 20240104),
        make_bar("C", 20240104, sector="Retail"),
    ]
    rows.append(make_bar("A", 20240104, volume=500, dataproc=20240201))
    restated = find_restated_indicators(make_df(spark, rows), 20240131)
    assert values(restated, "ticker", "old_sector_total", "new_sector_total") == [
        ("A", 200, 600),
        ("B", 200, 600),
    ]
