"""Crash-and-restart helper shared by the streaming jobs."""

from collections.abc import Callable

from landonce.streaming.runner import RunResult
from landonce.tables.faults import InjectedCrashError


def run_and_restart(run_stream: Callable[[], RunResult]) -> None:
    """Run a stream twice, raising on any failure except an injected crash in the first run."""
    first_result = run_stream()
    if not isinstance(first_result.error, InjectedCrashError):
        first_result.check()
    run_stream().check()
