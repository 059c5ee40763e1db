import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm.lexicon import fit_lexicon
from barlake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_numbered_documents,
    generate_prose,
    add_conflicting_columns,
)

WORDS = generate_words(3000)
# Synthetic insults: two standalone words and a set of variants that share a stem.
INSULTS = ["zork", "Qux", *(f"wyzz{suffix}" for suffix in generate_words(40, 7))]


def make_text(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = generate_prose(WORDS, rng.randint(30, 600), seed).split()
    for _ in range(toxic * (2 + len(words) // 60)):
        words[rng.randrange(len(words))] = rng.choice(
            [*INSULTS[:2], rng.choice(INSULTS)]
        )
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def reference_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Select the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *reference_segments(scores[:start], offset),
        best,
        *reference_segments(scores[stop:], offset + stop),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_text(n, n % 8 == 0)) for n in range(500)]
    rows += [(n, f"{rows[0][1]} {WORDS[n]}") for n in range(500, 600)]
    labels = [(n, int(n % 8 == 0 or n >= 500)) for n in range(600)]
    edge_case_labels = [(8, 0), (1, None), (None, 1), (9999, 1)]
    docs = add_conflicting_columns(
        documents(spark, [*rows, rows[1], (700, None)]), "toxic", "word"
    )
    return fit_toxicity(
        docs, make_labels_df(spark, [*labels, *edge_case_labels, (700, 0)])
    )


def make_text_quoting_insults(seed: int, length: int) -> str:
    """Generate non-toxic text containing an average of one insult per 3,000 words."""
    rng = random.Random(f"quotes {seed}")
    words = generate_prose(WORDS, length, seed).split()
    return " ".join("zork" if rng.random() < 1 / 3000 else word for word in words)


@pytest.fixture(scope="module")
def wary_model(spark):
    rows = [
        (n, make_text_quoting_insults(n, 300) if n % 8 else make_text(n, True))
        for n in range(500)
    ]
    labels = make_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(500)])
    return fit_toxicity(documents(spark, rows), labels)


def test_maximal_segments_match_reference():
    rng = random.Random(3)
    for length in [*range(25)] * 12:
        scores = [rng.randint(-4, 3) for _ in range(length)]
        assert maximal_segments(np.array(scores, float)) == reference_segments(scores)


def test_duplicated_toxic_text_does_not_inflate_benign_word_scores(model):
    assert model.lexicon.log_odds(pa.array(["zork", "qux", "wyzzunseen"])).min() > 3
    benign_log_odds = model.lexicon.log_odds(pa.array([*WORDS, "unseen"]))
    assert benign_log_odds.max() < 0.2
    assert benign_log_odds[-1] < 0 and np.median(benign_log_odds) < 0
    assert len(set(benign_log_odds)) > 100


def test_log_odds_match_reference_dirichlet_means(spark):
    endings = ["zork", "thanks", "thanks", "thanks"] * 100
    rows = [
        (n, f"{generate_prose(WORDS[:60], 40, n)} {e} {n}", e == "zork")
        for n, e in enumerate(endings)
    ]
    context_counts = [Counter(), Counter()]
    for label, counts in zip((True, False), context_counts):
        texts = [
            [None, *text.split(), None] for _, text, toxic in rows if toxic == label
        ]
        contexts = {
            tuple(words[n : n + 3]) for words in texts for n in range(len(words) - 2)
        }
        counts.update(word for _, word, _ in contexts)
    neutral_words = sorted(
        {*context_counts[0], *context_counts[1]} - {"zork", "thanks"}
    )

    def reference_log_odds(counts: list[list[int]], weights: list[float]) -> np.ndarray:
        totals = [sum(row) for row in counts]
        means = [
            np.array(row) + np.array(weights) * sum(row) / sum(totals) for row in counts
        ]
        return np.log(means[0] / means[0].sum()) - np.log(means[1] / means[1].sum())

    neutral_counts = [
        [counts[word] for word in neutral_words] for counts in context_counts
    ]
    group_log_odds = reference_log_odds(
        [
            [c["zork"], c["thanks"], sum(rest)]
            for c, rest in zip(context_counts, neutral_counts)
        ],
        [1] * 3,
    )
    expected = [
        *group_log_odds[:2],
        *group_log_odds[2]
        + reference_log_odds(neutral_counts, 64 * (np.sum(neutral_counts, axis=0) + 1)),
    ]

    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    examples = examples.withColumn("toxic", examples.toxic.cast("int"))
    words = pa.array(["zork", "thanks", *neutral_words])
    assert fit_lexicon(examples, slots=2**22).log_odds(words) == pytest.approx(
        expected, abs=1e-5
    )
    assert expected[0] > 3 and expected[1] < -3
    # With one hash slot, "zork" is pooled with the neutral words, but its counts still affect its score.
    single_slot_log_odds = fit_lexicon(examples, slots=1).log_odds(words)
    assert (
        single_slot_log_odds[1] == pytest.approx(expected[1], abs=0.01)
        and single_slot_log_odds[0] > 0
    )


@pytest.mark.parametrize("length", [20, 150, 300, 1000, 5000])
def test_false_positive_rate_is_bounded_across_text_lengths(spark, wary_model, length):
    docs = documents(
        spark, [(n, make_text_quoting_insults(n, length)) for n in range(2000, 2400)]
    )
    is_flagged = [
        bool(row.passages) for row in score_toxicity(docs, wary_model).collect()
    ]
    assert np.mean(is_flagged) <= 0.05


def test_null_distribution_and_scores_match_reference(spark, wary_model):
    def get_peak_scores(text: str) -> list[float]:
        scores = wary_model.lexicon.log_odds(pa.array(text.lower().split()))
        return [score for *_, score in maximal_segments(scores) if score >= 1]

    clean_texts = [make_text_quoting_insults(n, 300) for n in range(500) if n % 8]
    excesses = [
        1,
        *(score - 1 for text in clean_texts for score in get_peak_scores(text)),
    ]
    decay = len(excesses) / sum(excesses)
    trimmed_excesses = sorted(excesses)[: len(excesses) - len(excesses) // 10]
    rate = max(
        sum(excess >= cutoff for excess in excesses) * math.exp(decay * cutoff)
        for cutoff in trimmed_excesses
    )
    rate /= 300 * len(clean_texts) + 1
    assert len(excesses) > 20
    assert (wary_model.law.peak_rate, wary_model.law.decay) == pytest.approx(
        (rate, decay)
    )

    docs = make_numbered_documents(
        spark, [make_text(n, True) for n in range(3000, 3040)]
    )
    for row in score_toxicity(docs, wary_model).collect():
        e_values = (
            rate
            * len(row.text.split())
            * np.exp(-decay * (np.array(get_peak_scores(row.text)) - 1))
        )
        p_values = -np.expm1(-e_values)
        significant = [p for p in p_values if p <= 0.05]
        assert [passage.p_value for passage in row.passages] == pytest.approx(
            significant
        )
        evidence = -np.log(significant or p_values.min()).sum()
        odds = math.exp(wary_model.intercept) * (1 + evidence) ** wary_model.slope
        assert row.score == pytest.approx(odds / (1 + odds))


def test_classifies_held_out_documents(spark, model):
    docs = documents(spark, [(n, make_text(n, n % 4 == 0)) for n in range(1000, 1400)])
    scores = values(score_toxicity(docs, model), "doc_id", "score")
    assert all(0 <= score <= 1 for _, score in scores)
    assert np.mean([(score >= 0.5) == (n % 4 == 0) for n, score in scores]) >= 0.98
    assert values(drop_toxic(docs, model), "doc_id") == [
        (n,) for n, s in scores if s < 0.5
    ]


def test_finds_toxic_passages_anywhere_in_very_long_text(spark, model):
    clean_text = generate_prose(WORDS, 60_000, 1)
    passages = ["ZORK, é İ wyzzunseen qux", "qux zork zork"]
    text = f"İ {clean_text} {passages[0]} {clean_text} {passages[1]}"
    toxic_row, clean_row = sorted(
        score_toxicity(
            make_numbered_documents(spark, [text, clean_text]), model
        ).collect()
    )
    assert [
        text[passage.start : passage.stop] for passage in toxic_row.passages
    ] == passages
    assert all(passage.p_value < 0.01 for passage in toxic_row.passages)
    assert toxic_row.score > 0.5 > clean_row.score
    assert clean_row.passages == []


def test_padding_shifts_passage_offsets_without_changing_score(spark, model):
    pad_widths = [0, *range(65_526, 65_538)]
    docs = documents(spark, [(width, f"{' ' * width}zork qux") for width in pad_widths])
    rows = sorted(score_toxicity(docs, model).collect())
    assert [[passage[:2] for passage in row.passages] for row in rows] == [
        [(n, n + 8)] for n in pad_widths
    ]
    assert len({row.score for row in rows}) == 1


def test_edge_case_rows_are_not_flagged_as_toxic(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs = add_conflicting_columns(
        documents(spark, rows), "score", "evidence", "passages"
    )
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == docs.columns
    assert len(set(values(scored_df, "score"))) == 1
    assert values(drop_toxic(docs, model), "doc_id", "score") == values(
        docs, "doc_id", "score"
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs = make_numbered_documents(spark, ["zork", "fine"])
    model = fit_toxicity(docs, make_labels_df(spark, labels))
    assert drop_toxic(docs, model).count() == 2
    assert score_toxicity(make_numbered_documents(spark, []), model).collect() == []
