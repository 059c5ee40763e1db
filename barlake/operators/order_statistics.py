"""Exact ranks and medians for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    median,
    monotonically_increasing_id,
    percentile_approx,
    signum,
    spark_partition_id,
    when,
)

from barlake.operators.relational import join_null_safe
from barlake.schemas import BIGINT, DOUBLE
from barlake.storage.scratch import checkpoint

_BRACKET_ACCURACY = 50_000
_BRACKET_MARGIN = 5 / _BRACKET_ACCURACY
_BANDS_PER_DOUBLING = 32


def median_bracket(value: Column) -> Column:
    """Aggregate a group into tight lower and upper bounds that enclose its middle values."""
    quantiles = [0.5 - _BRACKET_MARGIN, 0.5 + _BRACKET_MARGIN]
    return percentile_approx(value.cast(DOUBLE), quantiles, _BRACKET_ACCURACY)


def bracketed_median(value: Column, bounds: Column) -> Column:
    """Aggregate a group into its exact median, given its ``median_bracket`` on every row.

    Spark's median holds every distinct value of a group in one task's memory. Clamping to the
    bounds preserves the median and leaves only about one value in 4,000 distinct.
    """
    clamped = least(greatest(value.cast(DOUBLE), bounds[0]), bounds[1])
    return median(when(value.isNotNull(), clamped))


def with_ranks(
    df: DataFrame, column: str, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rank a non-null numeric column in descending order within each scope; ties share a rank.

    ``scopes`` maps names to partition columns and must list the widest scope first. Adds
    ``<scope>_rank`` and the scope's row count, ``<scope>_count``.

    A plain ranking window would sort each scope in one task. Instead, rows are counted per distinct
    value and the counts are bucketed into bands of similar values. A rank is then the number of
    rows in higher bands plus the rank within the band.
    """
    keys = list(dict.fromkeys(key for scope in scopes.values() for key in scope))
    value = col(column)
    band = floor(signum(value) * log2(1 + F.abs(value)) * _BANDS_PER_DOUBLING)
    counts = (
        df.groupBy(*keys, column)
        .agg(count("*").alias("tally"))
        .withColumn("band", band)
    )
    ranked = counts.repartition(*next(iter(scopes.values())), "band")

    for name, scope in scopes.items():
        band_window = Window.partitionBy(*scope, "band").orderBy(column)
        ranked = ranked.withColumn(
            f"{name}_not_above", F.sum("tally").over(band_window)
        )
    for name, scope in scopes.items():
        scope_window = Window.partitionBy(*scope)
        bands = counts.groupBy(*scope, "band").agg(F.sum("tally").alias("tally"))
        bands = bands.select(
            *scope,
            "band",
            F.sum("tally")
            .over(scope_window.orderBy(desc("band")))
            .alias(f"{name}_from_top"),
            F.sum("tally").over(scope_window).alias(f"{name}_count"),
        )
        ranked = (
            join_null_safe(ranked, bands, [*scope, "band"])
            .withColumn(
                f"{name}_rank", col(f"{name}_from_top") - col(f"{name}_not_above") + 1
            )
            .drop(f"{name}_from_top", f"{name}_not_above")
        )
    return join_null_safe(df, ranked.drop("tally", "band"), [*keys, column])


def with_position(df: DataFrame, key: str) -> DataFrame:
    """Add ``position``, a 1-based global row number ordered by the unique column ``key``.

    Each task numbers one range partition. Spark picks range boundaries by sampling, so the
    checkpoint fixes them before the partition sizes are converted to offsets.
    """
    partitioned = checkpoint(
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stats = partitioned.groupBy("part").agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    preceding_count = coalesce(F.sum("size").over(preceding_window), lit(0))
    offsets = stats.select("part", (preceding_count - col("first") + 1).alias("offset"))
    position = (col("serial") + col("offset")).cast(BIGINT)
    # Broadcast the offsets, which have only one row per partition.
    joined = partitioned.join(broadcast(offsets), "part")
    return joined.select(*df.columns, position.alias("position"))
