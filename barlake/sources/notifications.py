"""Parse object store notifications for files written to and removed from the lake.

A delivery contains any number of records. It can arrive late, out of order or more than once, and
a redelivery is an exact duplicate row.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    regexp_extract,
    struct,
    transform,
    try_variant_get,
)

from barlake.functions.dates import parse_utc
from barlake.functions.documents import (
    VARIANT,
    allow_duplicate_json_keys,
    parse_json_object,
    url_decoded,
)
from barlake.schemas import INT, declare
from barlake.storage.lake import SUCCESS_MARKER, RAW_FOLDER

# Notification message format: the fields to parse and the event name prefixes.
PAYLOAD_SCHEMA = declare(Records=VARIANT)
RECORDS_DDL = (
    "array<struct<eventName: string, eventTime: string,"
    " s3: struct<object: struct<key: string, size: bigint>>>>"
)
CREATED_EVENT_PREFIX = "ObjectCreated:"
REMOVED_EVENT_PREFIX = "ObjectRemoved:"

RECORD_KEY = ("delivery_id", "record_index")

_RUN_FOLDER_PATTERN = rf"\A{re.escape(RAW_FOLDER)}/dataproc=([0-9]{{8}})/"


def parse_records(deliveries: DataFrame) -> DataFrame:
    """Explode well-formed payloads into one row per record, for batch or streaming input.

    Missing or malformed fields are null, except ``size``, which defaults to 0. Redeliveries are
    kept so that callers can filter before incurring the cost of deduplication.
    """
    # Configure the DataFrame's session, since streaming micro-batches run in a separate one.
    allow_duplicate_json_keys(deliveries.sparkSession)
    payload = parse_json_object(col("payload"), PAYLOAD_SCHEMA)
    # Decode before exploding; otherwise every downstream filter on a field would decode it again.
    records = transform(
        try_variant_get(payload["Records"], "$", RECORDS_DDL), _decode_record
    )
    exploded = deliveries.select(
        "delivery_id", posexplode(records).alias("record_index", "r")
    )
    return exploded.select(*RECORD_KEY, "r.*")


def parse_object_changes(deliveries: DataFrame) -> DataFrame:
    """Return the create and remove events that have an object key and an event time."""
    return parse_records(deliveries).filter(
        (col("is_created") | col("is_removed"))
        & col("object_key").isNotNull()
        & col("event_time").isNotNull()
    )


def is_commit() -> Column:
    """Check whether a record reports a success marker created anywhere under the raw folder."""
    key = col("object_key")
    return (
        col("is_created")
        & key.startswith(f"{RAW_FOLDER}/")
        & key.endswith(SUCCESS_MARKER)
    )


def extract_run_date(key: Column) -> Column:
    """Extract the run date from an object key in a raw partition; null for other keys."""
    return regexp_extract(key, _RUN_FOLDER_PATTERN, 1).try_cast(INT)


def extract_marker_run_date(key: Column) -> Column:
    """Extract the run date from the key of a run's success marker; null for other keys."""
    return regexp_extract(key, rf"{_RUN_FOLDER_PATTERN}{SUCCESS_MARKER}\z", 1).try_cast(
        INT
    )


def parse_commit_events(deliveries: DataFrame) -> DataFrame:
    """Return deduplicated commit events for raw batches, with the run date where available."""
    commits = parse_records(deliveries).filter(is_commit())
    dataproc = extract_marker_run_date(col("object_key")).alias("dataproc")
    return commits.select(*RECORD_KEY, "object_key", "event_time", dataproc).distinct()


def _decode_record(record: Column) -> Column:
    s3_object = record["s3"]["object"]
    return struct(
        record["eventName"].startswith(CREATED_EVENT_PREFIX).alias("is_created"),
        record["eventName"].startswith(REMOVED_EVENT_PREFIX).alias("is_removed"),
        url_decoded(s3_object["key"]).alias("object_key"),
        parse_utc(record["eventTime"]).alias("event_time"),
        coalesce(s3_object["size"], lit(0)).alias("size"),
    )
