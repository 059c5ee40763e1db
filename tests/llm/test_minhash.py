import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from barlake.llm import minhash
from barlake.llm.minhash import drop_near_duplicates, cluster_near_duplicates
from barlake.llm.shingle_sets import Banding, count_shared_shingles
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_numbered_documents,
    generate_prose,
    generate_random_texts,
    add_conflicting_columns,
)

WORDS = generate_words(5000)


def reference_shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return set(zip(*(words[start:] for start in range(min(size, len(words))))))


def reference_clusters(
    texts: list[str | None], size: int, threshold: str = "0.8"
) -> list[tuple]:
    shingle_sets, labels = [reference_shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and left & right:
            if Fraction(len(left & right), len(left | right)) >= Fraction(threshold):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return list(zip(range(len(texts)), map(len, shingle_sets), labels))


def replace_random_words(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        rng.choice(WORDS) if n in positions else word for n, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return near-threshold variants, chained edits, shared-passage texts, duplicates and edge cases."""
    rng = random.Random(0)
    original = rng.sample(WORDS, 90)
    chain = [rng.sample(WORDS, 60)]
    for _ in range(40):
        chain.append(replace_random_words(chain[-1], 1, rng))
    variants = [
        replace_random_words(original, rng.randint(1, 7), rng) for _ in range(150)
    ]
    variants += [replace_random_words(words, 1, rng) for words in variants[::5]]
    passage = rng.sample(WORDS, 40)
    shared_passage_docs = [
        passage + rng.sample(WORDS, rng.randint(3, 30)) for _ in range(80)
    ]
    corpus = [" ".join(words) for words in (*chain, *variants, *shared_passage_docs)]
    corpus += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_random_texts(60),
        corpus[0].upper(),
        *[corpus[50]] * 30,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "size, threshold, block_bytes",
    [(2, "0.8", 2**20), (2, "0.8", 3000), (5, "0.55", 1)],
)
def test_clusters_match_all_pairs_reference(spark, texts, size, threshold, block_bytes):
    docs = make_numbered_documents(spark, texts)
    clusters = cluster_near_duplicates(
        docs, size, float(threshold), block_bytes=block_bytes
    )
    assert values(clusters) == reference_clusters(texts, size, threshold)


@pytest.mark.parametrize("size", [1, 3])
def test_shared_shingle_counts_are_exact(texts, size):
    shingle_sets = [reference_shingles(text, size) for text in texts]
    actual = count_shared_shingles(pa.array([text or "" for text in texts]), size)
    assert actual.tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]


def test_links_pairs_at_threshold_but_not_below(spark):
    def make_text(pair_id: int, length: int) -> str:
        return " ".join(f"{pair_id}-{n}" for n in range(length))

    lengths = [(5, 6), (41, 51), (40, 50), (4, 5)] * 300
    texts = [
        make_text(pair_id, length)
        for pair_id, pair_lengths in enumerate(lengths)
        for length in pair_lengths
    ]
    clusters = values(
        cluster_near_duplicates(make_numbered_documents(spark, texts), 2),
        "doc_id",
        "component_id",
    )
    assert clusters == [(n, n - n % 2 if n % 8 < 4 else n) for n in range(len(texts))]


def test_min_max_hash_estimate_is_unbiased_with_lower_variance():
    elements = np.random.default_rng(0).integers(0, 2**64, (20_000, 5), np.uint64)
    banding = Banding(rows=4, groups=4)
    full_signatures = banding.signatures(elements.ravel(), np.arange(20_000) * 5)
    subset_signatures = banding.signatures(
        elements[:, :4].ravel(), np.arange(20_000) * 4
    )
    estimates = (full_signatures == subset_signatures).mean(axis=(0, 1))
    assert full_signatures.shape == (2, 16, 20_000)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.85 * 0.8 * 0.2 / 32


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.8, 0.999, 1])
def test_banding_meets_target_false_negative_rate(threshold):
    banding = Banding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**banding.rows) ** (2 * banding.groups) <= 1e-6


def test_links_large_near_duplicate_cluster_without_extra_comparisons(
    spark, monkeypatch
):
    rng = random.Random(1)
    captured_results = []
    original_visits = minhash._visits

    def spy_visits(members):
        captured_results.append(original_visits(members))
        return captured_results[-1]

    monkeypatch.setattr(minhash, "_visits", spy_visits)
    original = rng.sample(WORDS, 100)
    docs = make_numbered_documents(
        spark, [" ".join(replace_random_words(original, 1, rng)) for _ in range(3000)]
    )
    assert set(values(cluster_near_duplicates(docs, 2), "component_id")) == {(0,)}
    assert captured_results[0].isEmpty()


def test_handles_edge_case_rows_conflicting_columns_and_long_texts(spark):
    long_text = generate_prose(WORDS, 200_000, 0)
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, long_text[: len(long_text) // 2]),
    ]
    rows += [
        (4, "one text"),
        (5, "ONE  text"),
        (5, "another"),
        (6, "another"),
        (6, "another"),
    ]
    rows += [(None, "one text"), (7, None), (8, None), (9, ""), (9, "")]
    docs = add_conflicting_columns(
        documents(spark, rows), "set", "load", "text_hash", "component_id"
    )
    expected = {None: None, 1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 9: 9}
    clusters = values(cluster_near_duplicates(docs), "doc_id", "component_id")
    assert (len(clusters), dict(clusters)) == (len(rows), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "set") == [
        (n, "mine") for n in (None, 1, 3, 4, 7, 8, 9, 9)
    ]


def test_keeps_preferred_document_per_cluster(spark):
    rows = [(1, "one text", None), (2, "One text", "good"), (3, "ONE TEXT", "good")]
    rows += [(4, "another", None), (-(2**63), "another", None), (5, "third", "bad")]
    rows += [
        (6, "third", "good"),
        (6, "third", "bad"),
        (7, None, None),
        (None, "third", "top"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows, "grade"), "merit", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs, prefer=col("grade"))
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "merit") == [
        (n, "mine") for n in (None, -(2**63), 2, 6, 6, 7)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_numbered_documents(spark, [])).collect() == []
