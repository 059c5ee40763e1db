"""Point-in-time lookups, either for a list of dates or for each row of another table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    greatest,
    lead,
    lit,
    struct,
)

from barlake.functions.dates import period_number
from barlake.operators.relational import (
    broadcast_if_small,
    greatest_row_bounded,
    join_null_safe,
)
from barlake.storage.scratch import checkpoint

RANGE_JOIN_MAX_VERSIONS = 64


def greatest_row_as_of(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    known_on: Column,
    dates: Sequence[int],
) -> DataFrame:
    """Compute ``greatest_row`` over the rows known as of each of ``dates``, in one pass.

    ``known_on`` is the date key from which a row is visible. The result has the date in ``as_of``.
    """
    dates = sorted(set(dates))
    known_df = df.filter(known_on <= dates[-1])
    if len(dates) == 1:
        return greatest_row_bounded(known_df, keys, order_cols).withColumn(
            "as_of", lit(dates[0])
        )

    known_df = known_df.withColumn("since", greatest(known_on, lit(dates[0])))
    # Partition by the first key only, so downstream windows over it need no extra shuffle.
    daily = greatest_row_bounded(known_df, [*keys, "since"], order_cols, together=True)
    key_window = Window.partitionBy(*keys).orderBy("since")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = daily.select(
        *keys,
        "since",
        lead("since", default=dates[-1] + 1).over(key_window).alias("until"),
        F.max(struct(*order_cols)).over(running_window).alias("winner"),
    )
    covered_dates = F.filter(
        lit(dates), lambda day: (day >= col("since")) & (day < col("until"))
    )
    return intervals.select(*keys, "winner.*", explode(covered_dates).alias("as_of"))


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Join each event to the version of its key that was valid at ``time_col``, or nulls if none.

    ``order_cols`` lists the version's columns: first the valid-from time, then the tie-breakers,
    then the remaining columns.

    Keys with few versions use a range join on their validity intervals. That would be quadratic for
    keys with many versions, so those are merged with their events in time order instead. In both
    cases the events are only ever joined, so adaptive query execution can split a hot key.
    """
    versions = versions.select(
        key, col(order_cols[0]).alias(time_col), struct(*order_cols).alias("version")
    )
    hot_keys = (
        versions.groupBy(key).count().filter(col("count") > RANGE_JOIN_MAX_VERSIONS)
    )
    hot_keys = broadcast_if_small(checkpoint(hot_keys.select(key)))

    def filter_inputs(how: str) -> list[DataFrame]:
        return [join_null_safe(df, hot_keys, [key], how) for df in (events, versions)]

    range_joined = _join_by_validity_range(*filter_inputs("left_anti"), key, time_col)
    timeline_joined = _join_by_merged_timeline(
        *filter_inputs("left_semi"), key, time_col
    )
    return range_joined.unionByName(timeline_joined).select(
        *events.columns, "version.*"
    )


def _join_by_validity_range(
    events: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    intervals = versions.select(
        col(key).alias("span_key"),
        col(time_col).alias("span_start"),
        lead(time_col)
        .over(Window.partitionBy(key).orderBy("version"))
        .alias("span_end"),
        "version",
    )
    event_time = col(time_col)
    start = col("span_start")
    end = col("span_end")
    join_condition = (
        col(key).eqNullSafe(col("span_key"))
        & (start <= event_time)
        & (end.isNull() | (event_time < end))
    )
    return events.join(intervals, join_condition, "left").select(
        *events.columns, "version"
    )


def _join_by_merged_timeline(
    events: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join to versions forward-filled in hourly buckets, each seeded with the last prior version."""
    timestamps = (
        events.select(key, time_col)
        .unionByName(versions, allowMissingColumns=True)
        .groupBy(key, time_col)
        .agg(F.max("version").alias("version"))
        .withColumn("hour", period_number(col(time_col), minutes=60))
    )
    prior_hours_window = (
        Window.partitionBy(key)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_versions = (
        timestamps.groupBy(key, "hour")
        .agg(F.max("version").alias("version"))
        .select(key, "hour", F.max("version").over(prior_hours_window).alias("version"))
    )
    running_window = Window.partitionBy(key, "hour").orderBy(asc_nulls_first(time_col))
    timeline = (
        timestamps.unionByName(seed_versions, allowMissingColumns=True)
        .select(key, time_col, F.max("version").over(running_window).alias("version"))
        .filter(col(time_col).isNotNull())
    )
    return join_null_safe(events, timeline, [key, time_col], "left")
