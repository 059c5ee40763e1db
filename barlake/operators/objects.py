"""File inventory and job activity derived from object store notifications."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    regexp_extract,
    sequence,
    substring_index,
    timestamp_add,
    transform,
    when,
)

from barlake.functions.dates import date_key, hour_start, date_from_key, period_number
from barlake.operators.relational import greatest_row, join_null_safe
from barlake.sources.notifications import (
    RECORD_KEY,
    is_commit,
    extract_marker_run_date,
    extract_run_date,
)
from barlake.storage.lake import RAW_FOLDER, REFINED_FOLDER

SMALL_FILE_BYTES = 16_384
SESSION_GAP_MINUTES = 30

_FOLDER_PATTERN = r"\A(?:[^/]*/){0,3}"


def build_folder_inventory(
    events: DataFrame, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Replay all events and summarise the live objects per folder, up to three levels deep.

    An object's latest event determines its state, with removals taking precedence on ties.
    Duplicate deliveries do not affect the result.
    """
    key = col("object_key")
    is_small = key.endswith(".parquet") & (col("size") < small_bytes)
    latest = greatest_row(events, ["object_key"], ["event_time", "is_removed", "size"])
    return (
        latest.filter(~col("is_removed"))
        .groupBy(regexp_extract(key, _FOLDER_PATTERN, 0).alias("folder"))
        .agg(
            count("*").alias("object_count"),
            F.sum("size").alias("total_bytes"),
            count_if(is_small).alias("small_count"),
            F.max("event_time").alias("last_written_at"),
        )
    )


def compute_run_statuses(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the daily status, row count and commit marker count from first to last stored run."""
    row_counts = raw.groupBy("dataproc").agg(count("*").alias("row_count"))
    markers = commits.groupBy("dataproc").agg(
        count("*").alias("marker_count"), F.min("event_time").alias("first_marker_at")
    )
    start = date_from_key(F.min("dataproc"))
    end = date_from_key(F.max("dataproc"))
    date_range = row_counts.agg(transform(sequence(start, end), date_key).alias("days"))
    days = date_range.select(explode("days").alias("dataproc"))
    has_rows = col("row_count") > 0
    has_marker = col("marker_count") > 0
    status = (
        when(has_rows & has_marker, "committed")
        .when(has_rows, "uncommitted")
        .when(has_marker, "marker_only")
        .otherwise("missed")
    )
    return (
        days.join(row_counts, "dataproc", "left")
        .join(markers, "dataproc", "left")
        .fillna(0, ["row_count", "marker_count"])
        .withColumn("status", status)
    )


def aggregate_hourly_activity(events: DataFrame) -> DataFrame:
    """Count writes, removals and commits per hour and top-level folder in deduplicated events."""
    is_created = col("is_created")
    return events.groupBy(
        hour_start(col("event_time")).alias("hour_start"),
        substring_index("object_key", "/", 1).alias("zone"),
    ).agg(
        count_if(is_created).alias("created_count"),
        count_if("is_removed").alias("removed_count"),
        F.sum(when(is_created, col("size")).otherwise(0)).alias("created_bytes"),
        count_if(is_commit()).alias("commit_count"),
    )


def run_writes(events: DataFrame) -> DataFrame:
    """Return creation events for data files and markers in raw partitions, with their run date."""
    key = col("object_key")
    writes = events.filter("is_created").select(
        *RECORD_KEY,
        extract_run_date(key).alias("dataproc"),
        key,
        col("event_time").alias("written_at"),
        extract_marker_run_date(key).isNotNull().alias("is_marker"),
    )
    return writes.filter(
        col("dataproc").isNotNull() & (col("is_marker") | key.endswith(".parquet"))
    )


def late_files(writes: DataFrame) -> DataFrame:
    """Return distinct data file writes in ``run_writes`` made after their run's first marker."""
    first_marker = F.min("written_at").alias("marker_at")
    markers = writes.filter("is_marker").groupBy("dataproc").agg(first_marker)
    data_files = writes.filter(~col("is_marker"))
    return (
        join_null_safe(data_files, markers, ["dataproc"])
        .filter(col("written_at") > col("marker_at"))
        .select(*RECORD_KEY, "dataproc", "object_key", "written_at", "marker_at")
        .distinct()
    )


def aggregate_write_bursts(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate writes to the raw and refined tables into tumbling windows of ``gap_minutes``.

    Writes in the same window always belong to the same session, so sessionisation can use these
    few aggregated rows instead of every write to a zone.
    """
    key = col("object_key")
    in_table = key.startswith(f"{RAW_FOLDER}/") | key.startswith(f"{REFINED_FOLDER}/")
    return (
        events.filter(col("is_created") & in_table)
        .groupBy(
            substring_index(key, "/", 1).alias("zone"),
            period_number(col("event_time"), gap_minutes).alias("period"),
        )
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("object_count"),
            F.sum("size").alias("total_bytes"),
        )
    )


def write_sessions(
    bursts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionise ``aggregate_write_bursts`` output by zone, merging gaps up to ``gap_minutes``."""
    window = Window.partitionBy("zone").orderBy("period")
    timeout_at = timestamp_add("MINUTE", lit(gap_minutes), lag("ended_at").over(window))
    flagged = bursts.withColumn("after_pause", col("started_at") > timeout_at)
    sessionised = flagged.withColumn("session", count_if("after_pause").over(window))
    return merge_bursts(sessionised, "zone", "session").drop("session")


def merge_bursts(bursts: DataFrame, *keys: str) -> DataFrame:
    """Merge bursts with the same ``keys`` into a single row."""
    return bursts.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("object_count").alias("object_count"),
        F.sum("total_bytes").alias("total_bytes"),
    )
