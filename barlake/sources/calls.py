"""Call a client that may hang or crash, inside a task, and get control back by a deadline.

A thread costs nothing, but a stuck one can only be left behind, and it stalls its whole task if it
keeps the interpreter's lock. A process can be killed, which also frees its connections.
"""

import os
import signal
import subprocess
import sys
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, wait
from contextlib import contextmanager, suppress
from functools import partial
from multiprocessing.connection import Connection, Pipe
from typing import Any, NamedTuple

from pyspark import cloudpickle

# Loading the client is no part of a call, so it has a limit of its own.
_STARTUP_TIMEOUT_SECONDS = 120
# A process whose task was killed ends this long after it notices, or after its call's deadline.
_PARENT_POLL_SECONDS = 1
_BOOTSTRAP = """
import sys
from multiprocessing.connection import Connection
requests, replies = (Connection(int(pipe)) for pipe in sys.argv[1:])
sys.path[:] = requests.recv()
requests.recv()(requests, replies)
"""

Client = Callable[[Any], Any]


class CallResult(NamedTuple):
    """What a call returned, or why it failed."""

    value: Any = None
    error: str | None = None
    timed_out: bool = False


@contextmanager
def in_threads(
    client: Client, seconds: float | None
) -> Iterator[Callable[[Any], CallResult]]:
    """Give each call a thread that keeps neither later calls nor its process waiting."""

    def call(request: Any) -> CallResult:
        reply = Future()

        def run() -> None:
            reply.set_result(_try_call(client, request))

        threading.Thread(target=run, name="barlake-lookup", daemon=True).start()
        return (
            reply.result() if wait([reply], seconds).done else _timeout_result(seconds)
        )

    yield call


@contextmanager
def in_processes(
    client: Client, seconds: float | None
) -> Iterator[Callable[[Any], CallResult]]:
    """Give each calling thread a process, which is replaced when a call hangs or ends it.

    The client keeps its state, such as a login, from call to call. Requests and answers must be
    picklable. A client that cannot be loaded raises, since no call could succeed.
    """
    program = cloudpickle.dumps(partial(_serve_requests, client, seconds))
    running = {}

    def call(request: Any) -> CallResult:
        thread = threading.get_ident()
        if thread not in running:
            running[thread] = _ClientProcess(program)
        try:
            return CallResult(*running[thread].ask(cloudpickle.dumps(request), seconds))
        except TimeoutError:
            running.pop(thread).kill()
            return _timeout_result(seconds)
        except (EOFError, OSError):
            status = running.pop(thread).kill()
            return CallResult(
                error=repr(ChildProcessError(f"The client ended with status {status}"))
            )

    try:
        yield call
    finally:
        for process in running.values():
            process.kill()


class _ClientProcess:
    """A new interpreter, because a fork would copy the locks that other threads hold."""

    def __init__(self, program: bytes) -> None:
        (its_requests, self._requests), (self._replies, its_replies) = Pipe(
            False
        ), Pipe(False)
        with its_requests, its_replies:
            pipes = its_requests.fileno(), its_replies.fileno()
            self._process = subprocess.Popen(
                [sys.executable, "-c", _BOOTSTRAP, *map(str, pipes)],
                stdin=subprocess.DEVNULL,
                pass_fds=pipes,
                process_group=0,
            )
        try:
            self._requests.send(sys.path)
            self.ask(program, _STARTUP_TIMEOUT_SECONDS)
        except (EOFError, OSError) as error:
            raise RuntimeError(
                f"The client did not load; status {self.kill()}"
            ) from error

    def ask(self, message: bytes, seconds: float | None) -> Any:
        self._requests.send_bytes(message)
        if not self._replies.poll(seconds):
            raise TimeoutError
        return self._replies.recv()

    def kill(self) -> int:
        """End the process and those that it has started, and return its exit status."""
        with suppress(ProcessLookupError):
            os.killpg(self._process.pid, signal.SIGKILL)
        self._requests.close()
        self._replies.close()
        return self._process.wait()


def _serve_requests(
    client: Client, seconds: float | None, requests: Connection, replies: Connection
) -> None:
    """The life of a client's process."""
    threading.Thread(target=_exit_with_parent, args=[os.getppid()], daemon=True).start()
    replies.send(None)
    with suppress(EOFError, BrokenPipeError):
        while True:
            request = requests.recv()
            # The kernel's timer ends even an orphan that never lets go of the interpreter's lock.
            signal.setitimer(
                signal.ITIMER_REAL, seconds + _PARENT_POLL_SECONDS if seconds else 0
            )
            reply = _try_call(client, request)
            signal.setitimer(signal.ITIMER_REAL, 0)
            replies.send_bytes(cloudpickle.dumps(tuple(reply)))


def _exit_with_parent(parent: int) -> None:
    while os.getppid() == parent:
        time.sleep(_PARENT_POLL_SECONDS)
    os.killpg(os.getpid(), signal.SIGKILL)


def _try_call(client: Client, request: Any) -> CallResult:
    """Clients also fail with ``SystemExit`` and ``CancelledError``, which are no ``Exception``."""
    try:
        return CallResult(client(request))
    except BaseException as error:
        return CallResult(error=repr(error))


def _timeout_result(seconds: float) -> CallResult:
    return CallResult(
        error=repr(TimeoutError(f"No answer within {seconds:g} seconds")),
        timed_out=True,
    )
