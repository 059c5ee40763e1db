"""A file-based lease that allows a single writer among processes sharing a file system.

Each writer creates its own lease file and then checks for others. If two start concurrently, at
least one sees the other, so no atomic create is needed and object stores work too. The holder
renews its file periodically, and the file of a killed process eventually expires. Ages are computed
from the store's own timestamps, so clock skew between machines does not matter.

A holder that was paused or disconnected may have been replaced in the meantime. Other writers can
start only while its file is expired, so it checks the file's age on every renewal and is
permanently fenced if the lease has ever expired.
"""

import re
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barlake.storage import files
from barlake.storage.fencing import Fence, JobStoppedError, watched

_RENEWALS_PER_LEASE = 6
# If the store is unreachable, give up after this fraction of the lease, before others can start.
_RENEWAL_DEADLINE_FRACTION = 2 / 3


class TableLockedError(RuntimeError):
    """Another job is writing to the table. The current job has made no changes."""


class LeaseLostError(JobStoppedError):
    """The job's lease expired, so another job may have written to the table since."""


@contextmanager
def exclusive(spark: SparkSession, folder: str, seconds: float) -> Iterator[Fence]:
    """Acquire the exclusive lease in ``folder``, or raise ``TableLockedError`` immediately.

    A killed holder blocks other writers for at most its own ``seconds``. Yields a fence that
    renews the lease for that duration or raises ``LeaseLostError``.
    """
    lease_name = f"{uuid.uuid4().hex}-{round(1000 * seconds)}ms"
    lease = _Lease(spark, f"{folder}/{lease_name}", seconds)
    files.touch(spark, lease.path)
    try:
        modification_times = files.list_modification_times(spark, folder)
        now = modification_times.pop(lease_name)
        for other_name, renewed_at in modification_times.items():
            ttl_match = re.search(r"-(\d+)ms$", other_name)
            if now - renewed_at < (int(ttl_match[1]) if ttl_match else 1000 * seconds):
                raise TableLockedError(
                    f"Another job is writing; it holds {folder}/{other_name}"
                )
        with watched(spark, lease.renew, seconds / _RENEWALS_PER_LEASE) as fence:
            yield fence
    finally:
        files.remove(spark, lease.path)


class _Lease:
    def __init__(self, spark: SparkSession, path: str, seconds: float) -> None:
        self.spark = spark
        self.path = path
        self.seconds = seconds
        self._renewed = time.monotonic()
        self._lost = False
        self._lock = threading.Lock()

    def renew(self) -> None:
        with self._lock:
            try:
                self._lost = self._lost or not self._touch_in_time()
            except Exception:
                if (
                    time.monotonic() - self._renewed
                    < _RENEWAL_DEADLINE_FRACTION * self.seconds
                ):
                    raise
                self._lost = True
            if self._lost:
                raise LeaseLostError(
                    f"{self.path} has run out; another job may be writing"
                )

    def _touch_in_time(self) -> bool:
        started_at = time.monotonic()
        age_ms = files.touch_again(self.spark, self.path)
        if age_ms is None or age_ms >= 1000 * self.seconds:
            files.remove(self.spark, self.path)
            return False
        self._renewed = started_at
        return True
