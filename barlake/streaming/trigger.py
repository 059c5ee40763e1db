"""Refresh the refined table whenever a storage notification reports a committed raw batch."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame

from barlake.plans.transform import run_transform
from barlake.schemas import STORAGE_EVENTS, create_local_df
from barlake.sources.inputs import Inputs
from barlake.sources.notifications import CREATED_EVENT_PREFIX, is_commit, parse_records
from barlake.storage.lake import Lake, marker_key
from barlake.storage.lease import TableLockedError
from barlake.streaming.runner import StreamJob

log = logging.getLogger(__name__)

_RETRY_SECONDS = 1


def refresh_trigger(
    lake: Lake,
    deliveries: DataFrame,
    refresh: Callable[[Lake], object] = run_transform,
    wait_seconds: float = 0,
    time_limit: float | None = None,
) -> StreamJob:
    """Call ``refresh`` once for each micro-batch of notifications that contains a commit.

    Batches run sequentially, so refreshes never overlap, and a batch completes only when its
    refresh has finished. Pass ``run_increment`` to refresh incrementally. Do not limit the stream's
    batch size, so that a backlog of commits triggers a single refresh.

    A refresh is rejected while another job is writing the refined table. It is retried for up to
    ``wait_seconds``, after which the stream fails and reprocesses the same commits on restart.
    A refresh that runs for more than ``time_limit`` seconds fails the stream in the same way.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        log.info("Batch %d holds a commit; refreshing", batch_id)
        deadline = time.monotonic() + wait_seconds
        while True:
            try:
                with lake.limited(time_limit) as lake_with_timeout:
                    refresh(lake_with_timeout)
                return
            except TableLockedError:
                if time.monotonic() >= deadline:
                    raise
                time.sleep(_RETRY_SECONDS)

    def read_result() -> DataFrame:
        lake.publish_refined()
        return lake.scan_refined()

    commits_df = parse_records(deliveries).filter(is_commit()).select("object_key")
    return StreamJob(lake, "refresh_trigger", commits_df, on_batch, read_result)


def get_commit_log(lake: Lake) -> Inputs:
    """Return a reader for the lake's ``storage_events``, for file systems without notifications.

    A stream cannot read the marker files directly, because Spark skips names starting with ``_``.
    """
    return Inputs(lake.spark, lake.path("notifications"))


def publish_commit_events(lake: Lake, run_dates: Sequence[int]) -> None:
    """Append a synthetic storage notification for these runs' markers to the commit log."""
    now = datetime.now(timezone.utc)
    records = [
        {
            "eventName": f"{CREATED_EVENT_PREFIX}Put",
            "eventTime": now.isoformat(),
            "s3": {"object": {"key": quote(marker_key(run_date)), "size": 0}},
        }
        for run_date in run_dates
    ]
    sent_at = now.replace(tzinfo=None)
    delivery_id = (sent_at - datetime.min) // timedelta(microseconds=1)
    delivery = [(delivery_id, sent_at, json.dumps({"Records": records}))]
    events_df = create_local_df(lake.spark, STORAGE_EVENTS, delivery)
    events_df.write.parquet(get_commit_log(lake).path("storage_events"), mode="append")
