"""Recompute the refined rows affected by changed bars, without reading the rest of the table.

A changed bar affects its own indicators, those of its ticker's next ``ATR_LENGTH`` bars, and that
day's totals for its old and new sector. A deleted bar affects subsequent bars in the same way.
Each ticker's list of trade dates determines which partitions fall within the affected range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bit_or,
    broadcast,
    col,
    collect_list,
    explode,
    first,
    flatten,
    get,
    greatest,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from barlake.functions.bitmaps import bit_mask, members, word_index
from barlake.operators.clustering import task_count, with_bucket
from barlake.operators.indicators import (
    ATR_LENGTH,
    RANGE_COLUMNS,
    trailing_window,
    with_atr,
)
from barlake.operators.refinement import REFINED_COLUMN_MAPPING, refined_to_bars
from barlake.operators.relational import (
    broadcast_if_small,
    collect_distinct_dates,
    fits_broadcast,
)
from barlake.operators.sectors import (
    SECTOR_DAY_KEYS,
    SECTOR_SHARE_COLUMN,
    SECTOR_TOTAL_COLUMN,
    compute_sector_totals,
    with_volume_share,
)
from barlake.operators.versions import BAR_VALUE_COLUMNS
from barlake.schemas import BAR_KEY, INT
from barlake.storage.scratch import checkpoint
from barlake.storage.table import Table

_KEY_COLUMNS = list(BAR_KEY)
_INDICATOR_COLUMNS = ("tr", "atr")
_VALUE_COLUMNS = (
    *BAR_VALUE_COLUMNS,
    *_INDICATOR_COLUMNS,
    SECTOR_TOTAL_COLUMN,
    SECTOR_SHARE_COLUMN,
)


def dates_by_ticker(df: DataFrame) -> DataFrame:
    """Return each ticker's distinct trade dates as a sorted ``days`` array."""
    day = col("datatrade")
    bitmap_words_df = df.groupBy("ticker", word_index(day).alias("word")).agg(
        bit_or(bit_mask(day)).alias("bits")
    )
    days = flatten(collect_list(members(col("word"), col("bits"))))
    return bitmap_words_df.groupBy("ticker").agg(sort_array(days).alias("days"))


def read_stored_bars(refined: Table, dates: list[int]) -> DataFrame:
    return refined_to_bars(refined.read_partitions(dates)).select(
        *_KEY_COLUMNS, *BAR_VALUE_COLUMNS, *_INDICATOR_COLUMNS
    )


def find_changed_bars(bars_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the bars that are new or whose values differ from ``stored_df``."""

    def pack_values(df: DataFrame) -> DataFrame:
        return df.select(*_KEY_COLUMNS, struct(*BAR_VALUE_COLUMNS).alias("values"))

    changed_df = pack_values(bars_df).join(
        pack_values(stored_df), [*_KEY_COLUMNS, "values"], "left_anti"
    )
    return changed_df.select(*_KEY_COLUMNS, "values.*")


def build_patched_partitions(
    refined: Table,
    ticker_dates_df: DataFrame,
    changed_df: DataFrame,
    deleted_df: DataFrame | None = None,
) -> tuple[list[int], DataFrame]:
    """Return the affected trade dates and all their bars after patching, clustered for writing.

    ``changed_df`` holds new and updated bars and ``deleted_df`` the keys to delete; both are read
    several times. ``ticker_dates_df`` lists each ticker's trade dates after the change.
    The returned bars include indicators, volume shares, the stored ``dataproc`` and a ``differ``
    flag for rows that differ from the stored version. Full stored rows are shuffled once; all other
    steps select only the columns they need.
    """
    start_keys_df = replaced_keys_df = changed_df.select(*_KEY_COLUMNS)
    if deleted_df is not None:
        start_keys_df = checkpoint(
            start_keys_df.union(
                _find_successor_keys(deleted_df, ticker_dates_df)
            ).distinct()
        )
        replaced_keys_df = replaced_keys_df.unionByName(deleted_df)
    patches_df = _recompute_indicators(
        changed_df,
        start_keys_df,
        _read_context_bars(refined, start_keys_df, ticker_dates_df),
    )
    if deleted_df is not None:
        tombstones_df = deleted_df.withColumn("is_deleted", lit(True))
        patches_df = patches_df.unionByName(tombstones_df, allowMissingColumns=True)
    patches_df = checkpoint(patches_df)

    dates = collect_distinct_dates(patches_df, "datatrade")
    stored_df = refined.read_partitions(dates).withColumnsRenamed(
        {new: old for old, new in REFINED_COLUMN_MAPPING.items()}
    )
    volume_columns = [*_KEY_COLUMNS, "sector", "volume"]
    retained_df = stored_df.select(*volume_columns).join(
        broadcast_if_small(replaced_keys_df), _KEY_COLUMNS, "left_anti"
    )
    totals_df = checkpoint(
        compute_sector_totals(
            retained_df.unionByName(changed_df.select(*volume_columns))
        )
    )
    return dates, _apply_patches(stored_df, patches_df, totals_df)


def _apply_patches(
    stored_df: DataFrame, patches_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Merge patches into the stored rows, reusing the shuffle that clusters them by trade date."""
    patch = struct(
        *[name for name in patches_df.columns if name not in _KEY_COLUMNS]
    ).alias("patch")
    combined_df = stored_df.withColumn("is_stored", lit(True)).unionByName(
        patches_df.select(*_KEY_COLUMNS, patch, lit(False).alias("is_stored")),
        allowMissingColumns=True,
    )
    row_counts = [
        count for _, count in combined_df.groupBy("datatrade").count().collect()
    ]
    repartition_args = task_count(combined_df, sum(row_counts)), "datatrade", "bucket"
    combined_df = with_bucket(
        combined_df, "ticker", max(row_counts, default=0)
    ).repartition(*repartition_args)

    bar_window = Window.partitionBy("datatrade", "ticker", "bucket").orderBy(
        "is_stored"
    )
    running_window = bar_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged_df = combined_df.withColumns(
        {
            "patch": first("patch").over(running_window),
            "is_last": lead("is_stored").over(bar_window).isNull(),
        }
    ).filter(col("is_stored") | col("is_last"))
    if "is_deleted" in patches_df.columns:
        merged_df = merged_df.filter(col("patch.is_deleted").isNull())

    def override_columns(struct_name: str, names: tuple[str, ...]) -> list[Column]:
        overrides = col(struct_name)
        return [
            when(overrides.isNull(), col(n)).otherwise(overrides[n]).alias(n)
            for n in names
        ]

    bars_df = merged_df.select(
        *_KEY_COLUMNS,
        "bucket",
        "dataproc",
        *override_columns("patch.values", BAR_VALUE_COLUMNS),
        *override_columns("patch", _INDICATOR_COLUMNS),
        when(col("is_stored"), struct(*_VALUE_COLUMNS)).alias("stored"),
    )
    if fits_broadcast(totals_df):
        bars_df = with_volume_share(bars_df, broadcast(totals_df), SECTOR_DAY_KEYS)
    else:
        bars_df = with_volume_share(bars_df, totals_df, SECTOR_DAY_KEYS).repartition(
            *repartition_args
        )
    is_changed = ~struct(*_VALUE_COLUMNS).eqNullSafe(col("stored"))
    return bars_df.select(
        *_KEY_COLUMNS, *_VALUE_COLUMNS, "dataproc", is_changed.alias("differ")
    )


def _find_successor_keys(
    deleted_df: DataFrame, ticker_dates_df: DataFrame
) -> DataFrame:
    """Return the keys of the bars that immediately follow a deleted bar."""
    next_date = get(F.filter("days", lambda day: day > col("datatrade")), 0)
    return (
        deleted_df.join(ticker_dates_df, "ticker")
        .select("ticker", next_date.alias("datatrade"))
        .dropna()
    )


def _read_context_bars(
    refined: Table, start_keys_df: DataFrame, ticker_dates_df: DataFrame
) -> DataFrame:
    """Read stored price ranges and indicators within ``ATR_LENGTH`` bars of each start key."""
    change_dates_df = start_keys_df.groupBy("ticker").agg(
        collect_list("datatrade").alias("changes")
    )

    def get_surrounding_dates(day: Column) -> Column:
        position = array_position("days", day)
        start = greatest(position - ATR_LENGTH, lit(1))
        return F.slice(
            "days", start.cast(INT), (position + ATR_LENGTH - start + 1).cast(INT)
        )

    context_dates = array_distinct(flatten(transform("changes", get_surrounding_dates)))
    context_keys_df = change_dates_df.join(ticker_dates_df, "ticker").select(
        "ticker", explode(context_dates).alias("datatrade")
    )
    context_keys_df = checkpoint(context_keys_df)
    stored_df = read_stored_bars(
        refined, collect_distinct_dates(context_keys_df, "datatrade")
    )
    ranges_df = stored_df.select(
        *_KEY_COLUMNS, *RANGE_COLUMNS, struct(*_INDICATOR_COLUMNS).alias("stored")
    )
    return ranges_df.join(
        broadcast_if_small(context_keys_df), _KEY_COLUMNS, "left_semi"
    )


def _recompute_indicators(
    changed_df: DataFrame, start_keys_df: DataFrame, context_df: DataFrame
) -> DataFrame:
    """Return the changed bars' ``values`` and the new indicators wherever they have changed."""
    updates_df = changed_df.select(
        *_KEY_COLUMNS, *RANGE_COLUMNS, struct(*BAR_VALUE_COLUMNS).alias("values")
    )
    unchanged_df = context_df.join(changed_df, _KEY_COLUMNS, "left_anti")
    start_flags_df = start_keys_df.withColumn("is_start", lit(True))
    bars_df = updates_df.withColumn("is_start", lit(True)).unionByName(
        unchanged_df.join(start_flags_df, _KEY_COLUMNS, "left"),
        allowMissingColumns=True,
    )
    return (
        with_atr(bars_df)
        .withColumn("in_reach", F.max("is_start").over(trailing_window(ATR_LENGTH + 1)))
        .filter(
            col("in_reach") & ~struct(*_INDICATOR_COLUMNS).eqNullSafe(col("stored"))
        )
        .select(*_KEY_COLUMNS, "values", *_INDICATOR_COLUMNS)
    )
