"""Fault injection helpers that crash a job partway through its writes."""

from collections.abc import Callable
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from reknock.sources.files import Location


class SimulatedCrash(Exception):
    """Simulates a crash of the entire application."""


def crash_at_write(write_number: int):
    """Return a context manager that fails write ``write_number`` (1-based) and all later writes."""
    original_move_to = Location.move_to
    write_counter = count(1)

    def failing_move_to(source: Location, target: Location) -> None:
        if next(write_counter) >= write_number:
            raise SimulatedCrash(f"stopped before {target} was complete")
        original_move_to(source, target)

    return patch.object(Location, "move_to", failing_move_to)


def run_with_crashes[T](job: Callable[[], T]) -> tuple[T, int]:
    """Crash and restart ``job`` until it completes, allowing one successful write per restart.

    Returns the job's result and the number of crashes.
    """
    for n_crashes in range(100):
        try:
            with crash_at_write(2 if n_crashes else 1):
                return job(), n_crashes
        except (SimulatedCrash, StreamingQueryException) as error:
            if "stopped before" not in str(error):
                raise
    raise AssertionError("the job makes no progress")
