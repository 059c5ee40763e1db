import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from barlake.llm.periodic_runs import (
    remove_repeats,
    find_runs,
    summarise_runs,
    synchronising_set,
)
from barlake.llm.words import combine_hashes
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_numbered_documents,
    generate_prose,
    add_conflicting_columns,
)


def words_of(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def reference_runs(
    words: list[str], min_repeats: int = 4, min_words: int = 6
) -> list[tuple]:
    """Find periodic runs by brute force, keeping the smallest period for each span."""
    symbols = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        mismatches = np.flatnonzero(symbols[:-period] != symbols[period:])
        starts = np.append(0, mismatches + 1)
        stops = np.append(mismatches + period, len(words))
        for n in np.flatnonzero(stops - starts >= max(min_words, min_repeats * period)):
            period_by_span.setdefault(
                (int(starts[n]), int(stops[n] - starts[n])), period
            )
    return sorted(
        ((*span, q) for span, q in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(words) if n not in dropped_indices)


def reference_summary(words: list[str]) -> tuple:
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    texts = "".join("{},{},{}\n".format(*run) for run in runs), reference_collapse_runs(
        words, runs
    )
    return (
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate nested repeats from a three-word vocabulary with random truncations and insertions."""
    words = rng.choices("abc", k=rng.randint(1, 6))
    for _ in range(depth):
        words = (words * 7)[: round(len(words) * rng.uniform(1, 6))]
        words.insert(rng.randint(0, len(words)), rng.choice("abc"))
    return (words * 6)[: round(len(words) * rng.uniform(3.8, 5.6))]


def assert_finds_all_runs(spark, texts: list[str | None], *limits: int) -> list[tuple]:
    rows = sorted(find_runs(make_numbered_documents(spark, texts), *limits).collect())
    assert len(rows) == len(texts)
    for row, words in zip(rows, map(words_of, texts)):
        assert list(map(tuple, row.runs)) == reference_runs(words, *limits), row.text
        assert row.collapsed == reference_collapse_runs(words, row.runs)
    return [run for row in rows for run in row.runs]


@pytest.mark.parametrize("limits", [(4, 6), (4, 1), (5, 12)])
def test_nested_and_overlapping_runs_match_reference(spark, limits):
    rng = random.Random(sum(limits))
    texts = [" ".join(generate_nested_repeats(rng, n % 5)) for n in range(500)]
    texts += [" ".join(rng.choices("ab", k=n)) for n in range(200)]
    assert (
        len({run.period for run in assert_finds_all_runs(spark, texts, *limits)}) > 30
    )


def test_detection_requires_four_full_repeats_for_every_period(spark):
    rng, texts = random.Random(0), []
    for period in [*range(1, 70), 127, 128, 129, 255, 256, 257]:
        for pattern in (rng.choices("abcdefgh", k=period), [*"a" * (period - 1), "b"]):
            for padding in ([], ["x"] * rng.randint(1, 3)):
                texts += [
                    " ".join(padding + (pattern * 4)[offset:] + padding)
                    for offset in (0, 1)
                ]
    assert_finds_all_runs(spark, texts)
    assert_finds_all_runs(spark, texts[-4:-3])


def test_synchronising_set_satisfies_consistency_and_density():
    symbols = np.tile(np.random.default_rng(0).integers(0, 9, 1000, np.uint64), 2)
    for width in (1, 2, 4, 8):
        symbols = combine_hashes(symbols[:-width], symbols[width:])
    selected = synchronising_set(symbols, np.zeros(len(symbols), bool), 16)
    assert set(selected[selected < 900] + 1000) == {
        n for n in selected if 1000 <= n < 1900
    }
    assert np.diff(selected).max() <= 16
    assert len(selected) < 3 * 2000 / 16
    assert not len(synchronising_set(symbols, np.ones(len(symbols), bool), 16))


def test_finds_runs_in_very_long_text(spark):
    pattern = [f"w{n}" for n in range(50_000)]
    text = " ".join(["start", *pattern * 4, *["la"] * 300_000])
    (row,) = find_runs(make_numbered_documents(spark, [text])).collect()
    assert list(map(tuple, row.runs)) == [(1, 200_000, 50_000), (200_001, 300_000, 1)]
    assert row.collapsed == " ".join(["start", *pattern, "la"])


def test_summary_reports_first_run_with_most_repeats(spark):
    tied_text = "a b " * 6 + "c " * 6
    near_tie_text = f"{'a b c ' * 5}a x {'d e ' * 5}d"
    texts = [
        *EDGE_CASE_TEXTS,
        tied_text,
        near_tie_text,
        "Go go GO go Go go",
        generate_prose(generate_words(3), 900, 0),
    ]
    summary = values(summarise_runs(find_runs(make_numbered_documents(spark, texts))))
    assert summary == [
        (n, *reference_summary(words_of(text))) for n, text in enumerate(texts)
    ]
    assert [row[1:6] for row in summary[-4:-1]] == [
        (2, 0, 12, 2, 6000),
        (2, 17, 11, 2, 5500),
        (0, None, None, None, None),
    ]


def reference_remove_spans(text: str) -> tuple[str, list[tuple]]:
    word_ends = [word.end() for word in re.finditer("[^ \t-\r]+", text)]
    mask = ["."] * len(text)
    for start, length, period in reference_runs(words_of(text)):
        for offset in range(
            word_ends[start + period - 1], word_ends[start + length - 1]
        ):
            mask[offset] = "x"
    cleaned_text = "".join(char for char, flag in zip(text, mask) if flag == ".")
    return cleaned_text, [
        (match.start(), len(match[0])) for match in re.finditer("x+", "".join(mask))
    ]


def test_remove_repeats_matches_reference_spans_and_collapsed_words(spark):
    rng = random.Random(2)
    word_by_symbol = {"a": "é", "b": "日本🙂", "c": "c"}

    def render_text(words: list[str]) -> str:
        text = "".join(
            rng.choice([" ", "\n", "\r\n\t", "  "]) + word_by_symbol[word]
            for word in words
        )
        return rng.choice([text, text.lstrip(), f"{text}\n"])

    texts = [
        *EDGE_CASE_TEXTS,
        *(render_text(generate_nested_repeats(rng, n % 4)) for n in range(300)),
    ]
    texts.append("la " * 1_000_000)
    *rows, longest = sorted(
        remove_repeats(make_numbered_documents(spark, texts)).collect()
    )
    assert (longest.text, longest.cuts) == ("la ", [(2, 2_999_997)])
    assert [(row.text, row.cuts) for row in rows] == [
        reference_remove_spans(text or "") for text in texts[:-1]
    ]
    for row, words in zip(rows, map(words_of, texts)):
        assert " ".join(words_of(row.text)) == reference_collapse_runs(
            words, reference_runs(words)
        )
    assert sum(len(row.cuts) > 1 for row in rows) > 20


def test_remove_repeats_preserves_whitespace_and_all_rows(spark):
    repetitive_text = "Steps:\n" + "  - try again\n" * 5 + "\nDone.\n"
    rows = [(None, repetitive_text), (1, None), (2, " "), (3, "a  b"), (3, "a  b")]
    docs = add_conflicting_columns(documents(spark, rows), "cuts", "runs")
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.columns == docs.columns
    expected = [(None, "Steps:\n  - try again\n\nDone.\n"), (1, ""), *rows[2:]]
    assert values(cleaned_df, "doc_id", "text") == expected
    assert values(remove_repeats(make_numbered_documents(spark, [None]))) == [
        (0, "", [])
    ]
    assert remove_repeats(make_numbered_documents(spark, [])).collect() == []


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "x\tx\nx x\rx\x0bx"), (1, None), (2, " "), (3, "a  b"), (3, "a  b")]
    docs = add_conflicting_columns(documents(spark, rows), "runs", "best", "start")
    runs_df = find_runs(docs)
    assert runs_df.columns == [*docs.columns, "collapsed"]
    expected = [(None, "x"), (1, ""), (2, ""), (3, "a b"), (3, "a b")]
    assert values(runs_df, "doc_id", "collapsed") == expected
    assert values(summarise_runs(runs_df), "n_runs", "start") == [
        *[(0, None)] * 4,
        (1, 0),
    ]
    assert summarise_runs(find_runs(make_numbered_documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="at least 4"):
        find_runs(docs, min_repeats=3)
