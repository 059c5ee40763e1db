"""Tests for call isolation, using fake clients that hang, busy-loop or crash."""

import os
import re
import subprocess
import sys
import threading
import time
from collections import UserDict
from datetime import datetime
from pathlib import Path

import pytest

from barlake import schemas
from barlake.plans import extract
from barlake.sources import calls
from barlake.sources.providers import PacedProvider
from tests.builders import make_df, make_ticker_list, values

RUN_DATE = 20240116
BAR = {"bar_ts": datetime(2024, 1, 15, 3), "close_price": 10.0}

KILLED_TASK_SCRIPT = """
import os, re, signal, sys, threading
from barlake.sources import calls

def client(spins):
    print(os.getpid(), flush=True)
    os.kill(os.getppid(), signal.SIGKILL)
    re.fullmatch("(a+)+b", "a" * 99) if spins else threading.Event().wait()

spins = sys.argv[1] == "spins"
with calls.in_processes(client, 1 if spins else None) as ask:
    ask(spins)
"""


def has_exited(pid: int) -> bool:
    for _ in range(100):
        state = subprocess.run(
            ["ps", "-o", "state=", "-p", str(pid)], capture_output=True
        ).stdout
        if state.strip() in (b"", b"Z"):
            return True
        time.sleep(0.1)
    return False


def fetch_outcomes(lake, lookup, *tickers: str, **options) -> tuple[list[tuple], int]:
    ticker_lists = make_df(
        lake.spark, [make_ticker_list(1, *tickers)], schemas.TICKER_LISTS
    )
    provider = PacedProvider(
        lookup, tasks=1, pause_seconds=(0, 0), deadline_seconds=2, **options
    )
    report = extract.run_extract(lake, provider, ticker_lists, RUN_DATE)
    assert lake.is_committed(RUN_DATE)
    return (
        values(lake.fetch_log.read(), "ticker", "outcome"),
        report.timed_out_calls[RUN_DATE],
    )


def test_busy_loop_or_crash_affects_only_its_ticker(lake):
    def lookup(request):
        if request.symbol == "SPINS.SA":
            re.fullmatch("(a+)+b", "a" * 99)
        if (request.symbol, request.attempt) == ("CRASHES.SA", 1):
            os._exit(3)
        return (
            None
            if request.symbol == "EMPTY.SA"
            else {**BAR, "session": threading.Lock()}
        )

    expected = {
        "CRASHES": "recovered",
        "EMPTY": "empty",
        "OK": "fetched",
        "SPINS": "failed",
    }
    actual = fetch_outcomes(lake, lookup, *expected, threads=2, isolated=True)
    assert actual == (list(expected.items()), 2)


@pytest.mark.parametrize("isolated", [False, True])
def test_sys_exit_fails_the_call_and_timeout_covers_lazy_responses(lake, isolated):
    class LazyResponse(UserDict):
        def __getitem__(self, name):
            threading.Event().wait()

    def lookup(request):
        if request.symbol == "EXITS.SA":
            sys.exit("no login")
        return (
            LazyResponse(BAR)
            if (request.symbol, request.attempt) == ("LAZY.SA", 1)
            else BAR
        )

    actual = fetch_outcomes(lake, lookup, "EXITS", "LAZY", isolated=isolated)
    assert actual == ([("EXITS", "failed"), ("LAZY", "recovered")], 1)


def test_worker_is_reused_until_timeout_then_killed_with_its_children(tmp_path):
    def client(pid_file: Path | None) -> int:
        if pid_file:
            child = subprocess.Popen(["sleep", "600"])
            pid_file.write_text(str(child.pid))
            child.wait()
        return os.getpid()

    with calls.in_processes(client, 2) as call:
        first_pid = call(None).value
        assert call(None).value == first_pid
        assert call(tmp_path / "helper").timed_out
        assert has_exited(first_pid) and has_exited(
            int((tmp_path / "helper").read_text())
        )
        second_pid = call(None).value
    assert second_pid != first_pid and has_exited(second_pid)


@pytest.mark.parametrize("manner", ["waits", "spins"])
def test_hung_worker_exits_when_parent_task_is_killed(manner):
    command = [sys.executable, "-c", KILLED_TASK_SCRIPT, manner]
    root = Path(__file__).parents[1]
    task = subprocess.run(command, cwd=root, capture_output=True, timeout=60)
    assert has_exited(int(task.stdout))


def test_raises_when_client_cannot_be_unpickled():
    class NeedsMissingModule:
        def __reduce__(self):
            return __import__, ("no_such_client",)

    with calls.in_processes(NeedsMissingModule(), 1) as call:
        with pytest.raises(RuntimeError, match="did not load"):
            call(None)
