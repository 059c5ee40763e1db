import math
import re
import string
from collections import Counter
from dataclasses import replace

import pytest

from barlake.llm.backoff_lm import (
    count_ngrams,
    ngram_hash,
    score_corpus,
    score_documents,
)
from tests.builders import settings, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_numbered_documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.test_plans import NO_BROADCAST, AGGRESSIVE_SKEW_JOIN, get_final_plan

COLUMNS = ("doc_id", "n_words", "n_backoffs", "log_score")


def words_of(text: str | None) -> list[str]:
    words = [
        word.strip(string.punctuation) for word in re.split("[ \t-\r]", text or "")
    ]
    return ["".join(char.lower()[0] for char in word) for word in words if word]


def counts_of(texts: list[str | None], order: int) -> Counter:
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[start:] for start in range(n))))
    return counts


def reference_score(text: str | None, counts: Counter, order: int) -> tuple:
    words = words_of(text)
    log_score = 0.0
    n_backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = full_ngram = tuple(words[max(end - order, 0) : end])
        while len(ngram) > 1 and not counts[ngram]:
            ngram = ngram[1:]
            log_score = log_score + math.log(0.4)
        log_score += math.log(max(counts[ngram], 1) / max(counts[ngram[:-1]], 1))
        n_backoffs += ngram != full_ngram
    return len(words), n_backoffs, pytest.approx(log_score)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    vocabulary = generate_words(60)
    shared_phrase_texts = [
        f"{generate_prose(vocabulary, 5 + i, i)} Same old PHRASE, again."
        for i in range(50)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *shared_phrase_texts,
        shared_phrase_texts[0],
        generate_prose(vocabulary, 30_000, 99),
    ]


@pytest.mark.parametrize(
    "order, slab_bytes", [(1, 20_000), (3, 20_000), (1, None), (3, 1)]
)
def test_score_corpus_uses_leave_one_out_counts(spark, texts, order, slab_bytes):
    docs = add_conflicting_columns(
        make_numbered_documents(spark, texts), "slab", "n", "n_words", "log_score"
    )
    counts = counts_of(texts, order)
    assert values(score_corpus(docs, order, slab_bytes=slab_bytes), *COLUMNS) == [
        (doc_id, *reference_score(text, counts - counts_of([text], order), order))
        for doc_id, text in enumerate(texts)
    ]


def test_reloaded_model_scores_held_out_documents(spark, texts, tmp_path):
    model = count_ngrams(make_numbered_documents(spark, texts[::2]), order=4)
    model.counts.write.parquet(str(tmp_path / "counts"))
    model = replace(model, counts=spark.read.parquet(str(tmp_path / "counts")))
    counts = counts_of(texts[::2], 4)
    assert values(
        score_documents(make_numbered_documents(spark, texts[1::2]), model), *COLUMNS
    ) == [
        (doc_id, *reference_score(text, counts, 4))
        for doc_id, text in enumerate(texts[1::2])
    ]


def test_counts_and_scores_match_hand_computed_values(spark):
    model = count_ngrams(make_numbered_documents(spark, ["a b c", "a b d"]))
    docs = documents(spark, [(1, "a b c"), (1, "a b c"), (None, "c b d"), (2, None)])
    counts = dict(values(model.counts, "hash", "count"))
    assert [counts.get(ngram_hash(phrase)) for phrase in ("A b.", "a b d", "b a")] == [
        2,
        1,
        None,
    ]
    seen_score = 2 / 6 * 1 * (1 / 2)
    backoff_score = 1 / 6 * (0.4 * 2 / 6) * (0.4 * 1 / 2)
    assert values(
        score_documents(docs, model), "doc_id", "n_backoffs", "perplexity"
    ) == [
        (None, 2, pytest.approx(backoff_score ** (-1 / 3))),
        *[(1, 0, pytest.approx(seen_score ** (-1 / 3)))] * 2,
        (2, 0, None),
    ]


def test_hot_key_triggers_skew_join(spark):
    docs = make_numbered_documents(
        spark, [f"hot{'!' * (i % 150)}{'?' * (i // 150)}" for i in range(20_000)]
    )
    no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(spark, NO_BROADCAST | AGGRESSIVE_SKEW_JOIN | no_coalesce):
        assert "SortMergeJoin(skew=true)" in get_final_plan(
            score_corpus(docs, slab_bytes=None)
        )


@pytest.mark.parametrize("slab_bytes", [1000, None])
def test_handles_empty_corpora(spark, slab_bytes):
    assert (
        score_corpus(
            make_numbered_documents(spark, []), slab_bytes=slab_bytes
        ).collect()
        == []
    )
    null_text_scores = score_corpus(
        make_numbered_documents(spark, [None]), slab_bytes=slab_bytes
    )
    assert values(null_text_scores, *COLUMNS) == [(0, 0, 0, 0.0)]
    empty_model_scores = score_documents(
        make_numbered_documents(spark, ["a b"]),
        count_ngrams(make_numbered_documents(spark, [])),
    )
    assert values(empty_model_scores, *COLUMNS) == [
        (0, 2, 1, pytest.approx(math.log(0.4)))
    ]
