"""Find toxic passages as maximal-scoring segments of word log-odds, and score whole documents.

A ``Lexicon`` assigns each word its log-odds of toxic versus clean text. A linear-time scan (Ruzzo
and Tompa, 1999) finds all maximal segments. Their scores follow an extreme-value distribution
(Karlin and Altschul, 1990): a clean text of n words has about ``K * n * exp(-lambda * score)``
segments at or above a given score. K and lambda are fitted to the peaks of the clean examples,
giving length-adjusted p-values. A document's evidence is summed over its significant passages.

Scoring takes a single pass with no shuffle. Only the fixed-size lexicon is broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, log1p
from pyspark.sql.pandas.types import from_arrow_type

from barlake.llm.batches import convert_column
from barlake.llm.frames import bounded_sample, text_or_empty, with_struct_fields
from barlake.llm.lexicon import WORD, Lexicon, fit_lexicon, tokenize_lowercase
from barlake.storage.scratch import checkpoint

# Minimum score of a *peak* segment. The extreme-value distribution only holds for high scores.
PEAK_THRESHOLD = 1.0

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_DETECTIONS_TYPE = pa.struct(
    {"passages": pa.list_(_PASSAGE_TYPE), "evidence": pa.float64()}
)
_SEGMENT_SCORES_TYPE = pa.struct(
    {"n_words": pa.int64(), "heights": pa.list_(pa.float64())}
)

Segment = tuple[int, int, float]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores in clean text.

    ``peak_rate`` is the number of peaks per word, and ``decay`` is the exponential decay rate of
    their excess over ``PEAK_THRESHOLD``.
    """

    peak_rate: float
    decay: float
    significance: float

    @classmethod
    def fit(
        cls, n_words: int, segment_scores: np.ndarray, significance: float
    ) -> "ExtremeValueLaw":
        """Fit to the peaks in clean text, plus a theoretical prior peak at ``PEAK_THRESHOLD + 1``.

        Peaks cluster at the scores of a few words, where an average rate would be too low. The fit
        uses the smallest rate that bounds the empirical tail, excluding the top 10% as outliers.
        """
        excess = np.sort(
            np.append(
                segment_scores[segment_scores >= PEAK_THRESHOLD] - PEAK_THRESHOLD, 1.0
            )
        )[::-1]
        inlier_ranks = np.arange(len(excess) // 10, len(excess))
        estimated_peaks = np.max(
            (inlier_ranks + 1) * np.exp(excess[inlier_ranks] / excess.mean())
        )
        return cls(
            float(estimated_peaks / (n_words + 1)),
            float(1 / excess.mean()),
            significance,
        )

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log Gumbel probability that a clean text reaches this segment score.

        Below ``PEAK_THRESHOLD`` the result decreases linearly to 0.
        """
        log_expected = math.log(self.peak_rate * n_words) - self.decay * max(
            score - PEAK_THRESHOLD, 0
        )
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected))) * min(
            score / PEAK_THRESHOLD, 1
        )

    def is_significant(self, score: float, n_words: int) -> bool:
        return score >= PEAK_THRESHOLD and self.surprise(score, n_words) >= -math.log(
            self.significance
        )

    def evidence(self, segment_scores: list[float], n_words: int) -> float:
        """Sum the surprisal of significant segments, falling back to the top-scoring segment."""
        significant = [
            score for score in segment_scores if self.is_significant(score, n_words)
        ]
        return sum(
            self.surprise(score, n_words)
            for score in significant or sorted(segment_scores)[-1:]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity classifier. ``intercept`` and ``slope`` map evidence to a probability."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    significance: float = 0.05,
    **lexicon_settings: float,
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` documents whose ``toxic`` label is 0 or 1.

    Null labels and ids are ignored, and ids with conflicting labels are treated as toxic. If either
    class has no examples, all texts get the same score. Extra settings go to ``fit_lexicon``.
    """
    sample = checkpoint(_sample_labelled_docs(docs, labels, max_labelled))
    lexicon = fit_lexicon(sample, **lexicon_settings)

    def get_segment_scores(word_scores: np.ndarray, text: pa.Scalar) -> tuple:
        return len(word_scores), [
            score for *_, score in _find_peak_segments(word_scores)
        ]

    scanned = sample.select(
        "toxic",
        _scan(sample, lexicon, get_segment_scores, _SEGMENT_SCORES_TYPE).alias("found"),
    )
    examples = sorted(scanned.select("toxic", "found.*").collect())
    clean_examples = [row for row in examples if not row.toxic]
    clean_scores = np.array([score for row in clean_examples for score in row.heights])
    distribution = ExtremeValueLaw.fit(
        sum(row.n_words for row in clean_examples), clean_scores, significance
    )

    evidence = np.array(
        [distribution.evidence(row.heights, row.n_words) for row in examples]
    )
    targets = np.array([row.toxic for row in examples])
    return ToxicityModel(
        lexicon, distribution, *_fit_logistic_regression(np.log1p(evidence), targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``passages``, ``evidence`` and ``score``, the probability that the text is toxic.

    ``passages`` lists each significant passage as a ``[start, stop)`` range of code points. Results
    depend only on the text, so duplicate rows score identically. Null and empty texts get no
    passages and the lowest score. Empty input returns no rows. Each task holds a whole text in
    memory, at about 100 bytes per word.
    """
    scored = with_struct_fields(
        docs, _detect_toxic_passages(docs, model), "passages", "evidence"
    )
    return scored.withColumn("score", _probability(col("evidence"), model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, unchanged."""
    return docs.where(
        _probability(_detect_toxic_passages(docs, model)["evidence"], model) < threshold
    )


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the start, stop and sum of every maximal-scoring segment, from left to right."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each segment points to the nearest preceding segment that starts at a lower prefix sum.
    segments: list[tuple[int, int, int]] = []
    for index in np.flatnonzero(scores > 0).tolist():
        start, stop = index, index + 1
        while True:
            predecessor = len(segments) - 1
            while (
                predecessor >= 0
                and prefix_sums[segments[predecessor][0]] >= prefix_sums[start]
            ):
                predecessor = segments[predecessor][2]
            if (
                predecessor < 0
                or prefix_sums[segments[predecessor][1]] >= prefix_sums[stop]
            ):
                break
            start = segments[predecessor][0]
            del segments[predecessor:]
        segments.append((start, stop, predecessor))
    return [
        (start, stop, float(prefix_sums[stop] - prefix_sums[start]))
        for start, stop, _ in segments
    ]


def _find_peak_segments(scores: np.ndarray) -> list[Segment]:
    """Return a text's peaks. If it has none, skip the full scan and return its best segment."""
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    max_suffix_sums = prefix_sums - np.minimum.accumulate(prefix_sums)
    stop = int(max_suffix_sums.argmax())
    if max_suffix_sums[stop] >= PEAK_THRESHOLD:
        return [
            segment
            for segment in maximal_segments(scores)
            if segment[2] >= PEAK_THRESHOLD
        ]
    return (
        [(int(prefix_sums[:stop].argmin()), stop, float(max_suffix_sums[stop]))]
        if stop
        else []
    )


def _scan(
    docs: DataFrame,
    lexicon: Lexicon,
    result_fn: Callable[[np.ndarray, pa.Scalar], tuple],
    return_type: pa.DataType,
) -> Column:
    """Build a column by calling ``result_fn`` with each document's word log-odds and text."""
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(vars(lexicon))

    def scan_batch(texts: pa.Array) -> pa.Array:
        word_ids, offsets, vocabulary = tokenize_lowercase(texts)
        word_scores = Lexicon(**broadcast_lexicon.value).log_odds(vocabulary)[word_ids]
        return pa.array(
            map(result_fn, np.split(word_scores, offsets[1:-1]), texts), return_type
        )

    return convert_column(
        text_or_empty(), from_arrow_type(return_type).simpleString(), lambda: scan_batch
    )


def _detect_toxic_passages(docs: DataFrame, model: ToxicityModel) -> Column:
    distribution = model.law

    def detect_passages(word_scores: np.ndarray, text: pa.Scalar) -> tuple:
        segments = _find_peak_segments(word_scores)
        n_words = len(word_scores)
        significant = [
            segment
            for segment in segments
            if distribution.is_significant(segment[2], n_words)
        ]
        endpoints = {
            index for start, stop, _ in significant for index in (start, stop - 1)
        }
        matches = (
            zip(range(max(endpoints) + 1), WORD.finditer(text.as_py()))
            if endpoints
            else ()
        )
        spans = {index: match.span() for index, match in matches if index in endpoints}
        passages = [
            (
                spans[start][0],
                spans[stop - 1][1],
                score,
                math.exp(-distribution.surprise(score, n_words)),
            )
            for start, stop, score in significant
        ]
        return passages, distribution.evidence(
            [score for *_, score in segments], n_words
        )

    return _scan(docs, model.lexicon, detect_passages, _DETECTIONS_TYPE)


def _probability(evidence: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + exp(-model.intercept - model.slope * log1p(evidence)))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        col("toxic").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = bounded_sample(matched_labels, "doc_id", sample_size)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _fit_logistic_regression(
    values: np.ndarray, targets: np.ndarray
) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method, weakly regularised towards predicting clean."""
    features = np.column_stack([np.ones(len(values)), values])
    prior_mean = np.array([-1.0, 0.0])
    l2_penalty = 0.1
    weights = prior_mean
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - targets) + l2_penalty * (weights - prior_mean)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            2
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
