"""Write fencing: stop a job that is no longer allowed to write.

A *fence* is a function that raises once the job must stop. Writers call it before every change
visible to readers, and a watchdog thread polls it in between to cancel running Spark jobs.
"""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Fence = Callable[[], None]

_CANCEL_INTERVAL_SECONDS = 0.1


class JobStoppedError(RuntimeError):
    """A job was stopped before its next visible change. The next writer finishes a pending swap."""


class TimeLimitError(JobStoppedError):
    """A job exceeded its time limit."""


@contextmanager
def watched(spark: SparkSession, fence: Fence, every_seconds: float) -> Iterator[Fence]:
    """Once ``fence`` raises, cancel the block's Spark jobs and fail it with the fence's error.

    Jobs submitted by other threads in the same session are unaffected.
    """
    sc, tag, stop_event = (
        spark.sparkContext,
        f"barlake-{uuid.uuid4().hex}",
        threading.Event(),
    )
    stop_reason = None

    def poll_fence() -> None:
        nonlocal stop_reason
        while not stop_event.wait(
            _CANCEL_INTERVAL_SECONDS if stop_reason else every_seconds
        ):
            try:
                fence()
            except JobStoppedError as fence_error:
                stop_reason = fence_error
                sc.cancelJobsWithTag(tag)
            except Exception:
                log.exception("Could not tell whether the job may go on; trying again")

    watchdog = threading.Thread(target=poll_fence, name=tag, daemon=True)
    sc.addJobTag(tag)
    watchdog.start()
    try:
        yield fence
    except Exception as error:
        if stop_reason is None or isinstance(error, JobStoppedError):
            raise
        raise stop_reason from error
    finally:
        stop_event.set()
        watchdog.join()
        sc.removeJobTag(tag)


def time_limit(spark: SparkSession, seconds: float) -> AbstractContextManager[Fence]:
    """Stop the block with ``TimeLimitError`` when it has run for ``seconds``."""
    deadline = time.monotonic() + seconds

    def check_deadline() -> None:
        if time.monotonic() >= deadline:
            raise TimeLimitError(f"Stopped at the time limit of {seconds:g} seconds")

    return watched(spark, check_deadline, _CANCEL_INTERVAL_SECONDS)
