"""Relational building blocks that the other operators share."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, struct

from barlake.operators.clustering import reduce_by_key
from barlake.schemas import STRING

BROADCAST_BYTES = 32 * 2**20


def greatest_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Per key, the row that is greatest by the ``order`` columns in turn, nulls lowest.

    The row is taken whole. This is an aggregation rather than a ranking window, so it also runs on
    streams, and further ``aggregates`` of the group come at no extra cost.
    """
    named = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = rows.groupBy(*keys).agg(F.max(struct(*order)).alias("winner"), *named)
    return grouped.select(*keys, "winner.*", *aggregates)


def greatest_row_bounded(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    together: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """``greatest_row`` for a stored table of any size, in the tasks of ``reduce_by_key``."""

    def winners(part: DataFrame) -> DataFrame:
        return greatest_row(part, keys, order, **aggregates)

    needed = rows if aggregates else rows.select(*keys, *order)
    return reduce_by_key(needed, keys, winners, together, repeatable=not aggregates)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating null as a value like any other, and keep the left side's keys.

    This is also the join for a left side with hot keys. Adaptive execution splits a hot key only if
    both sides come straight from a shuffle. A plain join reuses the partitioning of a right side
    that was just aggregated by the same keys, and so is never split; a null-safe one does not.
    """
    aliases = {key: f"right_{key}" for key in keys}
    same = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), reduce(and_, same), how)
    return joined.drop(*aliases.values())


def fits_broadcast(rows: DataFrame, copies: int = 1) -> bool:
    """Measure, with a job, whether this many copies of rows of numbers and text are small."""
    texts = [field.name for field in rows.schema if field.dataType == STRING]
    lengths = [coalesce(octet_length(name), lit(0)) for name in texts]
    size = rows.agg(F.sum(sum(lengths, lit(16 * len(rows.columns))))).first()[0]
    return (size or 0) * copies <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast checkpointed rows if they measure small; otherwise leave them to a shuffle join."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def collect_distinct_dates(rows: DataFrame, column: str) -> list[int]:
    """The sorted values of a date or month column. The calendar bounds how many there are."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())
