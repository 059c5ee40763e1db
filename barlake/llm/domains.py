"""A naive Bayes classifier of texts into domains, fitted and applied with built-in functions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from barlake.llm.frames import ASCII_WHITESPACE, text_or_empty
from barlake.operators.relational import broadcast_if_small
from barlake.storage.scratch import checkpoint

# Words are hashed into this many features, which bounds the rows of the table of weights.
NUM_FEATURES = 2**16


@dataclass(frozen=True)
class DomainClassifier:
    """``weights`` has, for each ``feature``, its log-likelihood ``w0``, ``w1``, ... by domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    def posteriors(
        self, docs: DataFrame, *carried: str, evidence: float = 30.0
    ) -> DataFrame:
        """Per ``doc_id`` and ``carried`` columns: ``n_tokens``, and ``posteriors`` by domain.

        Tokens are the words between ASCII blanks. They are far from independent, so a longer text
        weighs only as much as ``evidence`` of them, which keeps the posteriors of mixed texts
        soft. A null or empty text gets the priors. Rows that share an id are read as one text.
        """
        numbers = range(len(self.domains))
        words = docs.select("doc_id", *carried, explode(_split_words()).alias("word"))
        weighed = words.withColumn("feature", _feature_index()).join(
            self.weights, "feature", "left"
        )
        sums = weighed.groupBy("doc_id", *carried).agg(
            F.count("feature").alias("n_tokens"),
            *(F.sum(f"w{n}").alias(f"w{n}") for n in numbers),
        )
        tempering = evidence / greatest("n_tokens", lit(evidence))
        logits = [self.log_priors[n] + tempering * zeroifnull(f"w{n}") for n in numbers]
        scored = sums.withColumn("logits", array(*logits))
        scored = scored.withColumn(
            "odds", transform("logits", lambda logit: exp(logit - array_max("logits")))
        )
        total = aggregate("odds", lit(0.0), lambda so_far, odds: so_far + odds)
        posteriors = transform("odds", lambda odds: odds / total).alias("posteriors")
        return scored.select("doc_id", *carried, "n_tokens", posteriors)


def fit_domains(
    labelled: DataFrame, domains: Sequence[str], smoothing: float = 0.1
) -> DomainClassifier:
    """Learn ``domains`` from a table of ``text`` and ``domain``; other and null labels are ignored.

    A domain without examples is all but never predicted. Without any, all are equally likely.
    """
    if not domains:
        raise ValueError("A classifier needs a domain")
    number = array_position(lit(list(domains)), col("domain").cast("string")) - 1
    words = labelled.select(
        number.alias("domain"), posexplode(_split_words()).alias("place", "word")
    )
    words = words.filter(col("domain") >= 0).withColumn("feature", _feature_index())
    tallies = words.groupBy("domain", "feature")
    texts = count_if(col("place") == 0).alias("texts")
    counts = checkpoint(tallies.agg(F.count("feature").alias("words"), texts))
    sizes = {
        row[0]: row[1:]
        for row in counts.groupBy("domain").sum("words", "texts").collect()
    }
    words_in, texts_in = zip(*(sizes.get(n, (0, 0)) for n in range(len(domains))))

    def log_likelihood(n: int) -> Column:
        seen = zeroifnull(F.sum(when(col("domain") == n, col("words"))))
        # Pseudo-counts follow the domain's size, so that a rare word favours no small domain.
        pseudo = (
            smoothing
            * len(domains)
            * (words_in[n] + 1)
            / (sum(words_in) + len(domains))
        )
        return log((seen + pseudo) / (words_in[n] + pseudo * NUM_FEATURES)).alias(
            f"w{n}"
        )

    features = counts.filter(col("feature").isNotNull()).groupBy("feature")
    weights = checkpoint(features.agg(*map(log_likelihood, range(len(domains)))))
    log_priors = tuple(math.log(count) if count else -1e3 for count in texts_in)
    return DomainClassifier(tuple(domains), log_priors, broadcast_if_small(weights))


def _split_words() -> Column:
    """Never an empty array. Blanks at a text's ends give empty words, which have no feature."""
    return split(text_or_empty(), f"[{ASCII_WHITESPACE}]+")


def _feature_index() -> Column:
    return when(col("word") != "", pmod(xxhash64("word"), lit(NUM_FEATURES)))
