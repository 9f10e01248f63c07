"""Fault injection that crashes a job after it writes data but before it logs the write."""

from collections.abc import Callable
from unittest import mock

from tillroll.sources.records import RecordLog


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_before_log_record(should_crash: Callable[[dict], bool]):
    original_add = RecordLog.add

    def add_or_crash(log: RecordLog, record: dict) -> None:
        if should_crash(record):
            raise SimulatedCrash
        original_add(log, record)

    return mock.patch.object(RecordLog, "add", add_or_crash)
