from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from barlake.llm.domains import NUM_FEATURES, fit_domains
from barlake.llm.mixing import equal_source_weights, fit_mixture, resample
from barlake.operators import relational
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_prose,
    add_conflicting_columns,
)

DOMAINS = ("law", "code", "news")
SOURCES = ("hot", "small0", "small1")
WORDS = {name: generate_words(150, seed) for seed, name in enumerate(DOMAINS)}


def make_corpus_rows(count: int, start_id: int = 0) -> list[tuple]:
    """Build rows skewed toward the law domain and one source; every tenth text is half code."""
    rows = []
    for n in range(start_id, start_id + count):
        domain = ("law", "law", "law", "law", "code", "news", "news")[n % 7]
        text = generate_prose(WORDS[domain], 20 + n % 30, n)
        text += f" {generate_prose(WORDS['code'], 20 + n % 30, n)}" * (n % 10 == 0)
        rows.append((n, text, "hot" if n % 3 else f"small{n % 2}", domain))
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [row for row in make_corpus_rows(200, 5000) if row[0] % 10]
    edge_case_rows = [
        (0, None, None, "law"),
        (1, "stray words", None, None),
        (2, "more", None, "other"),
    ]
    return fit_domains(
        documents(spark, [*rows, *edge_case_rows], "source", "domain"), DOMAINS
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, make_corpus_rows(2100), "source", "domain")


def shares(rows: list, weight_col: str) -> tuple[np.ndarray, dict[str, float]]:
    weighted_tokens = np.array([row[weight_col] * row.n_tokens for row in rows])
    source_shares = Counter()
    for row, share in zip(rows, weighted_tokens / weighted_tokens.sum()):
        source_shares[row.source] += share
    return weighted_tokens @ np.array(
        [row.posteriors for row in rows]
    ) / weighted_tokens.sum(), dict(source_shares)


def collect_by_group(mixture, value_col: str) -> dict[tuple, float]:
    return {(row.kind, row.name): row[value_col] for row in mixture.groups.collect()}


def test_posteriors_match_reference_naive_bayes(classifier, docs):
    def hash_features(text: str) -> list[int]:
        return [
            xxh64_intdigest(word.encode(), 42) % NUM_FEATURES for word in text.split()
        ]

    feature_counts = np.zeros((3, NUM_FEATURES))
    doc_counts = np.array([1.0, 0, 0])
    for _, text, _, domain in (
        row for row in make_corpus_rows(200, 5000) if row[0] % 10
    ):
        np.add.at(feature_counts[DOMAINS.index(domain)], hash_features(text), 1)
        doc_counts[DOMAINS.index(domain)] += 1
    token_counts = feature_counts.sum(axis=1, keepdims=True)
    smoothing = 0.1 * 3 * (token_counts + 1) / (token_counts.sum() + 3)
    weights = np.log(
        (feature_counts + smoothing) / (token_counts + smoothing * NUM_FEATURES)
    ) * feature_counts.any(axis=0)

    actual = dict(values(classifier.posteriors(docs), "doc_id", "posteriors"))
    for doc_id, text, *_ in make_corpus_rows(2100):
        log_likelihoods = weights[:, hash_features(text)]
        odds = doc_counts * np.exp(
            log_likelihoods.sum(axis=1) * min(30 / log_likelihoods.shape[1], 1)
        )
        assert actual[doc_id] == pytest.approx(odds / odds.sum())


@pytest.mark.parametrize("broadcast_bytes", [relational.BROADCAST_BYTES, 0])
def test_infeasible_targets_match_dense_solver_and_log_warning(
    classifier, docs, caplog, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    weights = {"law": 1, "code": 2, "news": 1}, dict.fromkeys(SOURCES, 1)
    mixture = fit_mixture(docs, classifier, *weights, budget=0.6, max_rate=1)
    rows = mixture.rates.collect()
    tokens = np.array([row.n_tokens for row in rows])
    membership = np.array(
        [[*row.posteriors, *(row.source == s for s in SOURCES)] for row in rows]
    ).T
    targets = 0.6 * tokens.sum() * np.array([1 / 4, 1 / 2, 1 / 4, 1 / 3, 1 / 3, 1 / 3])
    preconditioner = np.linalg.inv(
        membership * tokens @ membership.T + 1e-3 * np.diag(membership @ tokens)
    )

    rates = np.full(len(rows), 0.6)
    for step in range(1, 5000):
        rates = np.clip(
            rates
            + membership.T
            @ (preconditioner @ (targets - membership @ (tokens * rates))),
            0,
            1,
        )
        if step == mixture.steps:
            assert [row.rate for row in rows] == pytest.approx(rates, abs=1e-6)
    expected_tokens = [
        amount for _, amount in sorted(collect_by_group(mixture, "expected").items())
    ]
    assert expected_tokens == pytest.approx(
        (membership @ (tokens * rates))[[1, 0, 2, 3, 4, 5]], rel=0.02
    )
    assert mixture.steps > 8
    assert mixture.unmet_targets >= 3 and mixture.worst_miss > 0.2
    assert "cannot be met" in caplog.text


def test_balances_many_sources_with_one_hot_source(spark, classifier):
    rows = [
        (n, text, f"site{n // 3}" if n % 3 else "hot")
        for n, text, *_ in make_corpus_rows(15_000)
    ]
    docs = documents(spark, rows, "source")
    weights = {"law": 2, "code": 1, "news": 1}
    mixture = fit_mixture(
        docs, classifier, weights, equal_source_weights(docs), budget=0.5
    )
    by_domain, by_source = shares(mixture.rates.collect(), "rate")
    assert by_domain == pytest.approx([0.5, 0.25, 0.25], abs=0.003)
    assert list(by_source.values()) == pytest.approx([1 / 5001] * 5001, rel=0.01)
    assert mixture.unmet_targets == 0


def test_classifies_held_out_texts_with_soft_posteriors_for_mixed_domains(
    classifier, docs
):
    rows = classifier.posteriors(docs, "domain").collect()
    assert all(sum(row.posteriors) == pytest.approx(1) for row in rows)
    is_correct = [
        DOMAINS[np.argmax(row.posteriors)] == row.domain
        for row in rows
        if row.doc_id % 10
    ]
    assert np.mean(is_correct) > 0.99
    assert any(max(row.posteriors) < 0.9 for row in rows if row.doc_id % 10 == 0)


def test_expected_tokens_meet_domain_and_source_targets(classifier, docs):
    source_weights = equal_source_weights(docs)
    mixture = fit_mixture(
        docs, classifier, {"law": 1, "code": 2, "news": 1}, source_weights, budget=2
    )
    rows = mixture.rates.collect()
    by_domain, by_source = shares(rows, "rate")
    assert by_domain == pytest.approx([0.25, 0.5, 0.25], abs=0.003)
    assert by_source == pytest.approx(dict.fromkeys(SOURCES, 1 / 3), abs=0.003)
    assert collect_by_group(mixture, "expected") == pytest.approx(
        collect_by_group(mixture, "target"), rel=0.01
    )
    assert mixture.unmet_targets == 0
    assert min(row.rate for row in rows) == 0
    assert shares(rows, "copies")[0] == pytest.approx(by_domain, abs=0.02)

    resampled_df = resample(add_conflicting_columns(docs, "copies", "rate"), mixture)
    assert (
        resampled_df.columns == add_conflicting_columns(docs, "copies", "rate").columns
    )
    assert Counter(values(resampled_df, "doc_id")) == {
        (r.doc_id,): r.copies for r in rows if r.copies
    }


def test_unreachable_target_is_sampled_at_max_rate(classifier, docs):
    rows = fit_mixture(
        docs, classifier, {"code": 9, "news": 1}, max_rate=1
    ).rates.collect()
    assert {row.rate for row in rows if row.posteriors[1] > 0.999} == {1.0}
    assert max(row.rate for row in rows if row.posteriors[0] > 0.999) < 0.01


def test_handles_edge_case_rows(spark, classifier):
    rows = [
        (n, text, "web") for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [(3, "one", "web"), (None, "no id", "web"), (50, "no source", None)]
    docs = add_conflicting_columns(
        documents(spark, rows, "source"), "word", "feature", "shares", "w0"
    )
    weights = dict.fromkeys(DOMAINS, 1)
    mixture = fit_mixture(docs, classifier, weights, {"web": 1, "absent": 5})
    rates = {row.doc_id: row for row in mixture.rates.collect()}
    assert [rates[doc_id].n_tokens for doc_id in (0, 1, 2, 3, 10)] == [
        0,
        0,
        0,
        2,
        200_000,
    ]
    assert rates[0].posteriors[0] == max(rates[0].posteriors)
    targets = collect_by_group(mixture, "target")
    assert targets["source", None] == 0
    assert targets["source", "web"] == pytest.approx(
        sum(row.n_tokens for row in rates.values())
    )
    assert resample(docs, mixture).count() == sum(rates[row[0]].copies for row in rows)


def test_handles_empty_input(spark, docs):
    empty_df = docs.filter(lit(False))
    empty_classifier = fit_domains(empty_df, DOMAINS)
    assert fit_mixture(empty_df, empty_classifier, {"law": 1}).rates.collect() == []
    posteriors = empty_classifier.posteriors(docs).first().posteriors
    assert posteriors == pytest.approx([1 / 3] * 3)
