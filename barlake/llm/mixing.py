"""Resample a corpus to target source and domain weights, using only built-in Spark functions.

A document belongs fully to its source, and to each domain in proportion to a classifier's
posterior. Its sampling rate is its expected number of copies in the mix, so each group's expected
token count is linear in the rates. The rates are fitted to the group targets by least squares with
projected gradient descent.

Residuals are preconditioned by the inverse of the groups' overlap (Gram) matrix, which makes 1 a
safe step size. Sources are disjoint, so each can be eliminated from that system independently. They
stay in a DataFrame regardless of cardinality, and only per-domain sums are collected to the driver.
Each step is one partial aggregation over a narrow table, so a hot source causes no skew.
"""

import json
import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from barlake.llm.domains import DomainClassifier
from barlake.llm.frames import join_lookup, uniform, temp_column_name
from barlake.operators.relational import fits_broadcast, join_null_safe
from barlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)

# A target is unmet if its relative error exceeds this value.
MAX_TARGET_DEVIATION = 0.01

_MIN_PROGRESS_RATIO = 0.01
_RIDGE = 1e-3
_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and a report of how closely they meet the targets.

    ``rates`` has ``doc_id``, ``source``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies``.

    ``groups`` has the ``kind`` and ``name`` of each domain and constrained source, its ``target``
    and ``expected`` token counts, and ``miss``: their difference relative to the target, or to the
    mean target of its kind if that is larger.
    """

    rates: DataFrame
    groups: DataFrame
    unmet_targets: int
    worst_miss: float
    steps: int


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float],
    source_weights: DataFrame | Mapping[str, float] | None = None,
    budget: float = 1.0,
    max_rate: float = float("inf"),
    tolerance: float = 1e-3,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] for a mix of ``budget`` times the corpus's tokens.

    Weights are relative; source weights may be a DataFrame of ``source`` and ``weight``. Unlisted
    domains and sources, and the null source, have a target of 0. Without ``source_weights``,
    sources are unconstrained. The weights of groups with no tokens are redistributed to the others.
    Iteration stops when no group's ``miss`` changes by more than ``tolerance`` and no unmet target
    is still improving. If the targets cannot all be met, the least-squares solution is returned
    and a warning is logged.

    ``copies`` is the rate stochastically rounded using a hash of the id, so it is unbiased. Null
    and empty texts have no tokens but still get a rate. Rows with the same id and source get one
    rate. Empty input returns no rates. A task holds the words of one whole text at a time, using
    about ten times the text's size in memory.
    """
    if not tolerance > 0 or not 0 <= budget < float("inf"):
        raise ValueError(
            "The tolerance has to be positive, and the budget finite and not negative"
        )
    spark = docs.sparkSession
    domains = classifier.domains
    num_domains = len(domains)
    initial_rate = float(min(budget, max_rate))
    doc_stats = classifier.posteriors(docs.select("doc_id", "source", "text"), "source")
    doc_stats = checkpoint(doc_stats.withColumn("rate", lit(initial_rate)))

    overlap = _gram_matrix(doc_stats, "n_tokens", "posteriors", num_domains)
    domain_tokens = overlap.sum(axis=1)
    total_tokens = float(overlap.sum())
    weights = np.array([domain_weights.get(name, 0.0) for name in domains], float)
    _validate_weights(weights.min(), weights.sum())
    weights *= domain_tokens > 1e-9 * total_tokens
    targets = budget * total_tokens * weights / (weights.sum() or 1.0)
    scales = np.maximum(targets, targets.mean() or 1.0)

    sources = _build_source_table(
        doc_stats, source_weights, budget * total_tokens, initial_rate, num_domains
    )
    broadcast_sources = fits_broadcast(
        sources.select("source"), copies=num_domains + _STEPS_PER_CHECKPOINT
    )
    source_correction = _gram_matrix(sources, "inverse", "overlap", num_domains)
    preconditioner = np.linalg.pinv(
        overlap + _RIDGE * np.diag(domain_tokens) - source_correction, hermitian=True
    )

    (expected, source_adjustment, _), domain_updates = (
        _summarise_sources(sources, num_domains, tolerance),
        [],
    )
    for steps in count(1):
        domain_updates.append(
            (preconditioner @ (targets - expected - source_adjustment)).tolist()
        )
        sources = sources.withColumn(
            "moves", array_append("moves", _source_rate_update(domain_updates[-1]))
        )
        rates = _apply_projected_steps(
            doc_stats, sources, broadcast_sources, domain_updates, max_rate
        )
        if len(domain_updates) == _STEPS_PER_CHECKPOINT:
            doc_stats = rates = checkpoint(rates)
            sources = sources.withColumn("moves", F.slice("moves", 1, 0))
            domain_updates = []
        sources = checkpoint(
            _with_totals(sources, broadcast_sources, rates, num_domains)
        )
        previous_expected, (expected, source_adjustment, sources_converging) = (
            expected,
            _summarise_sources(sources, num_domains, tolerance),
        )
        change, error = (
            np.abs([expected - previous_expected, expected - targets]) / scales
        )
        if not (
            sources_converging or _is_still_converging(change, error, tolerance).any()
        ):
            break

    domain_rows = zip(domains, targets.tolist(), expected.tolist(), scales.tolist())
    groups = _build_group_report(
        spark, list(domain_rows), None if source_weights is None else sources
    )
    error_aggs = count_if(F.abs("miss") > MAX_TARGET_DEVIATION), F.max(
        struct(F.abs("miss"), "name")
    )
    num_unmet, worst_group = groups.agg(*error_aggs).first()
    if num_unmet:
        log.warning(
            "%d targets cannot be met; the worst miss is %.2f, of %s",
            num_unmet,
            *worst_group,
        )
    copies = floor(col("rate") + uniform(col("doc_id"), seed))
    return Mixture(
        rates.withColumn("copies", copies), groups, num_unmet, worst_group[0], steps
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row ``copies`` times, preserving the input columns."""
    copies_col = temp_column_name()
    copy_counts = mixture.rates.filter(col("copies") > 0)
    copy_counts = copy_counts.select(
        "doc_id", "source", col("copies").alias(copies_col)
    )
    sampled = join_lookup(
        docs, copy_counts, {name: col(name) for name in ("doc_id", "source")}, "inner"
    )
    return sampled.withColumn(
        copies_col, explode(sequence(lit(1), col(copies_col)))
    ).drop(copies_col)


def equal_source_weights(docs: DataFrame) -> DataFrame | None:
    """Return an equal ``weight`` for every non-null ``source``, or None if there are none."""
    sources = docs.select("source").dropna()
    return (
        None if sources.isEmpty() else sources.distinct().withColumn("weight", lit(1.0))
    )


def _validate_weights(min_weight: float, total_weight: float) -> None:
    if not (min_weight >= 0 and np.isfinite(total_weight)):
        raise ValueError("Weights have to be finite and cannot be negative")


def _build_source_table(
    doc_stats: DataFrame,
    weights: DataFrame | Mapping[str, float] | None,
    token_budget: float,
    initial_rate: float,
    num_domains: int,
) -> DataFrame:
    """Compute each source's ``target``, ``overlap`` with each domain and totals at ``initial_rate``.

    ``inverse`` is the source's entry in the inverse overlap matrix, or 0 if it is unconstrained.
    """
    is_constrained = weights is not None
    if not isinstance(weights, DataFrame):
        weights = _table(
            doc_stats.sparkSession, (weights or {}).items(), "source", "weight"
        )
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    domain_tokens = _weighted_vector_sum("n_tokens", "posteriors", num_domains).alias(
        "overlap"
    )
    source_totals = doc_stats.groupBy("source").agg(
        F.sum("n_tokens").alias("supply"), domain_tokens
    )
    sources = checkpoint(source_totals.join(weights, "source", "left"))

    source_tokens = col("supply")
    weight = when(source_tokens > 0, zeroifnull("weight")).otherwise(0.0)
    total_weight, min_weight, num_sources = sources.agg(
        F.sum(weight), F.min(weight), F.count("*")
    ).first()
    _validate_weights(min_weight or 0, total_weight or 0)
    target = weight * (token_budget / (total_weight or 1.0))
    return sources.select(
        "source",
        "overlap",
        target.alias("target"),
        greatest(target, lit(token_budget / max(num_sources, 1) or 1.0)).alias("scale"),
        when(source_tokens > 0, is_constrained / (1 + _RIDGE) / source_tokens)
        .otherwise(0.0)
        .alias("inverse"),
        array().cast("array<double>").alias("moves"),
        (initial_rate * source_tokens).alias("expected"),
        transform("overlap", lambda tokens: initial_rate * tokens).alias("by_domain"),
        lit(0.0).alias("gain"),
    )


def _summarise_sources(
    sources: DataFrame, num_domains: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return, per domain, the expected tokens and the tokens that meeting source targets would add.

    Also returns whether any constrained source was still converging in the last step.
    """
    sums = _weighted_vector_sum("1", "by_domain", num_domains), _weighted_vector_sum(
        "inverse * (target - expected)", "overlap", num_domains
    )
    change_and_error = expr("abs(gain) / scale"), expr("abs(expected - target) / scale")
    converging_agg = count_if(
        (col("inverse") > 0) & _is_still_converging(*change_and_error, tolerance)
    )
    expected, source_adjustment, num_converging = sources.agg(
        *sums, converging_agg
    ).collect()[0]
    return np.array(expected), np.array(source_adjustment), num_converging > 0


def _is_still_converging[T: (Column, np.ndarray)](
    change: T, error: T, tolerance: float
) -> T:
    """Check whether ``change`` exceeds ``tolerance`` or a minimum fraction of an unmet target's error."""
    return (change > tolerance) | (
        (error > MAX_TARGET_DEVIATION) & (change > _MIN_PROGRESS_RATIO * error)
    )


def _source_rate_update(domain_update: list[float]) -> Column:
    """Compute a source's update to its documents' rates, given the step's per-domain update."""
    domain_contribution = _dot(
        col("overlap"), _array_literal(domain_update, "array<double>")
    )
    return col("inverse") * (col("target") - col("expected") - domain_contribution)


def _apply_projected_steps(
    doc_stats: DataFrame,
    sources: DataFrame,
    broadcast_sources: bool,
    domain_updates: list[list[float]],
    max_rate: float,
) -> DataFrame:
    """Apply the updates since the last checkpoint, clipping rates to [0, ``max_rate``] after each."""

    def combine_updates(source_update: Column, domain_update: Column) -> Column:
        return source_update + _dot(col("posteriors"), domain_update)

    def apply_and_clip(rate: Column, update: Column) -> Column:
        return least(greatest(rate + update, lit(0.0)), lit(float(max_rate)))

    updates = zip_with(
        "moves", _array_literal(domain_updates, "array<array<double>>"), combine_updates
    )
    joined = _join_sources(
        doc_stats, sources.select("source", "moves"), broadcast_sources
    )
    return joined.withColumn(
        "rate", aggregate(updates, col("rate"), apply_and_clip)
    ).drop("moves")


def _with_totals(
    sources: DataFrame, broadcast_sources: bool, rates: DataFrame, num_domains: int
) -> DataFrame:
    by_source = rates.withColumn("tokens", col("rate") * col("n_tokens")).groupBy(
        "source"
    )
    domain_tokens = _weighted_vector_sum("tokens", "posteriors", num_domains).alias(
        "by_domain"
    )
    totals = by_source.agg(F.sum("tokens").alias("tokens"), domain_tokens)
    token_delta = col("tokens") - col("expected")
    joined = _join_sources(totals, sources.drop("by_domain"), broadcast_sources)
    return joined.withColumns({"gain": token_delta, "expected": col("tokens")}).drop(
        "tokens"
    )


def _join_sources(
    df: DataFrame, sources: DataFrame, broadcast_sources: bool
) -> DataFrame:
    return join_null_safe(
        df, broadcast(sources) if broadcast_sources else sources, ["source"]
    )


def _build_group_report(
    spark: SparkSession, domain_rows: list[tuple], sources: DataFrame | None
) -> DataFrame:
    value_cols = ("target", "expected", "scale")
    groups = _table(spark, domain_rows, "name", *value_cols).select(
        lit("domain").alias("kind"), "*"
    )
    if sources is not None:
        source_groups = sources.select(
            lit("source"), col("source").cast("string"), *value_cols
        )
        groups = groups.union(source_groups)
    relative_error = (col("expected") - col("target")) / col("scale")
    return groups.withColumn("miss", relative_error).drop("scale")


def _gram_matrix(df: DataFrame, weight: str, vector: str, size: int) -> np.ndarray:
    """Return the weighted sum of the outer products of each row's ``vector`` with itself."""
    by_index = df.select("*", posexplode(vector).alias("place", "part")).groupBy(
        "place"
    )
    matrix = np.zeros((size, size))
    for index, sums in by_index.agg(
        _weighted_vector_sum(f"{weight} * part", vector, size)
    ).collect():
        matrix[index] = sums
    return matrix


def _weighted_vector_sum(weight: str, vector: str, size: int) -> Column:
    """Sum an array column element-wise, weighting each row by the SQL expression ``weight``."""
    sums = (f"zeroifnull(sum({weight} * {vector}[{n}]))" for n in range(size))
    return expr(f"array({', '.join(sums)})")


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _array_literal(value: list, data_type: str) -> Column:
    """Build an array of any length from one JSON literal, so that steps reuse generated code."""
    return from_json(lit(json.dumps(value)), data_type)


def _table(
    spark: SparkSession, rows: Iterable[tuple], key: str, *value_cols: str
) -> DataFrame:
    fields = ", ".join([f"{key}: string", *(f"{name}: double" for name in value_cols)])
    records = [dict(zip((key, *value_cols), row)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(_array_literal(records, f"array<struct<{fields}>>"))
    )
