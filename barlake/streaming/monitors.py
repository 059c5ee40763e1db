"""Streaming jobs that monitor the lake through its storage notifications.

No monitor keeps state on the executors. A redelivery has the same ``sent_at`` as its original, so
the IDs stored for that timestamp are enough to deduplicate it, however late it arrives.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from barlake.functions.dates import date_key, month_key
from barlake.operators import objects
from barlake.operators.relational import collect_distinct_dates, join_null_safe
from barlake.schemas import BIGINT, BOOLEAN, INT, STRING, UTC_TIME, declare
from barlake.sources.notifications import RECORD_KEY, parse_object_changes
from barlake.storage.lake import Lake
from barlake.storage.scratch import cached
from barlake.storage.table import Table
from barlake.streaming.runner import StreamJob

LAKE_ACTIVITY = declare(
    hour_start=UTC_TIME,
    zone=STRING,
    created_count=BIGINT,
    removed_count=BIGINT,
    created_bytes=BIGINT,
    commit_count=BIGINT,
    month=INT,
)

WRITE_SESSIONS = declare(
    zone=STRING,
    started_at=UTC_TIME,
    ended_at=UTC_TIME,
    object_count=BIGINT,
    total_bytes=BIGINT,
)

WRITE_BURSTS = declare(
    period=BIGINT, **{field.name: field.dataType for field in WRITE_SESSIONS}, month=INT
)
SEEN_DELIVERIES = declare(
    delivery_id=BIGINT, sent_at=UTC_TIME, sent_month=INT, batch_id=BIGINT
)

_WRITE_FIELDS = dict(
    delivery_id=BIGINT,
    record_index=INT,
    dataproc=INT,
    object_key=STRING,
    written_at=UTC_TIME,
)
RUN_WRITES = declare(**_WRITE_FIELDS, is_marker=BOOLEAN, run_month=INT, batch_id=BIGINT)
LATE_FILES = declare(**_WRITE_FIELDS, marker_at=UTC_TIME, run_month=INT)


def lake_activity(lake: Lake, deliveries: DataFrame) -> StreamJob:
    """Count writes, removals and commits per zone and hour. Each batch rewrites affected months."""
    keys = ("hour_start", "zone")
    metrics = LAKE_ACTIVITY.names[2:-1]

    def aggregate(changes_df: DataFrame) -> DataFrame:
        return objects.aggregate_hourly_activity(changes_df).withColumn(
            "month", _to_month_key("hour_start")
        )

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "month").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    table, on_batch = _build_running_totals(
        lake, "monitor/activity", LAKE_ACTIVITY, aggregate, merge
    )
    return StreamJob(
        lake, "lake_activity", deliveries, on_batch, lambda: table.read().drop("month")
    )


def write_sessions(lake: Lake, deliveries: DataFrame) -> StreamJob:
    """Reconstruct job runs by sessionizing the writes to each table.

    One row is stored per zone and half-hour window with a write. Sessions are recomputed from these
    rows after every batch, so a late record can merge two sessions.
    """
    table = Table(lake.spark, lake.path("monitor/sessions"), WRITE_SESSIONS, ("zone",))

    def aggregate(changes_df: DataFrame) -> DataFrame:
        return objects.aggregate_write_bursts(changes_df).withColumn(
            "month", _to_month_key("started_at")
        )

    def merge(df: DataFrame) -> DataFrame:
        return objects.merge_bursts(df, "zone", "period", "month")

    bursts, update_bursts = _build_running_totals(
        lake, "monitor/bursts", WRITE_BURSTS, aggregate, merge
    )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_bursts(batch_df, batch_id)
        table.replace_partitions(objects.write_sessions(bursts.read()))

    return StreamJob(lake, "write_sessions", deliveries, on_batch, table.read)


def late_file_alerts(lake: Lake, deliveries: DataFrame) -> StreamJob:
    """Alert on raw data files written after their run's marker, which a refresh may have missed.

    A late-arriving marker can reveal that files seen long before were late, so all writes are
    retained and each batch re-evaluates the runs it references.
    """
    writes_table = Table(
        lake.spark,
        lake.path("monitor/run_writes"),
        RUN_WRITES,
        ("run_month", "batch_id"),
        ("dataproc",),
    )
    alerts_table = Table(
        lake.spark, lake.path("monitor/late_files"), LATE_FILES, ("run_month",)
    )
    run_month = month_key(col("dataproc"))

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = {"run_month": run_month, "batch_id": lit(batch_id)}
        with cached(batch_df.distinct().withColumns(metadata)) as incoming_df:
            writes_table.replace_partitions(incoming_df)
            writes_df = writes_table.read_partitions(
                collect_distinct_dates(incoming_df, "run_month")
            )
            runs_df = incoming_df.select("dataproc").distinct()
            late_df = objects.late_files(
                join_null_safe(writes_df, runs_df, ["dataproc"], "left_semi")
            )
            alerts_table.upsert(late_df.withColumn("run_month", run_month), RECORD_KEY)

    stream_df = objects.run_writes(parse_object_changes(deliveries))
    return StreamJob(
        lake,
        "late_file_alerts",
        stream_df,
        on_batch,
        lambda: alerts_table.read().drop("run_month"),
    )


def _build_running_totals(
    lake: Lake,
    folder: str,
    schema: StructType,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> tuple[Table, Callable[[DataFrame, int], None]]:
    """Return a totals table partitioned by ``month`` and the batch handler that updates it.

    Each batch writes its delivery IDs and the partial aggregates of its new records to its own
    partitions. Totals for the affected months are then recomputed from all partial aggregates, so
    replaying a batch is idempotent.
    """
    spark, location = lake.spark, lake.path(folder)
    totals_table = Table(spark, location, schema, ("month",))
    partials_schema = StructType(list(schema)).add("batch_id", BIGINT)
    partials_table = Table(
        spark, f"{location}_parts", partials_schema, ("month", "batch_id")
    )
    seen_table = Table(
        spark,
        f"{location}_seen",
        SEEN_DELIVERIES,
        ("sent_month", "batch_id"),
        ("sent_at",),
    )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_id = lit(batch_id)
        batch_df = batch_df.withColumns(
            {"sent_month": _to_month_key("sent_at"), "batch_id": current_id}
        )
        with cached(batch_df.select(*SEEN_DELIVERIES.names).distinct()) as ids_df:
            bounds = (agg_fn("sent_at").cast(STRING) for agg_fn in (F.min, F.max))
            min_ts, max_ts, months = ids_df.agg(
                *bounds, collect_set("sent_month")
            ).first()
            seen_table.replace_partitions(ids_df)
        in_range = col("sent_at").between(
            *(lit(ts).cast(UTC_TIME) for ts in (min_ts, max_ts))
        )
        seen_df = seen_table.read_partitions(months).filter(
            in_range & (col("batch_id") < current_id)
        )
        new_df = batch_df.distinct().join(seen_df, "delivery_id", "left_anti")
        with cached(aggregate(parse_object_changes(new_df))) as partials_df:
            partials_table.replace_partitions(
                partials_df.withColumn("batch_id", current_id)
            )
            affected_months = collect_distinct_dates(partials_df, "month")
        totals_table.replace_partitions(
            merge(partials_table.read_partitions(affected_months))
        )

    return totals_table, on_batch


def _to_month_key(timestamp_col: str) -> Column:
    return month_key(date_key(col(timestamp_col)))
