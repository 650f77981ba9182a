"""Queue constants and the retry policy that runs follow."""

from dataclasses import dataclass
from datetime import UTC, datetime

# Values of a request's profile_status.
PENDING = "CREATION_PENDING"
SUCCESS = "CREATION_SUCCESS"
FAILED = "CREATION_FAILED"

# Event names of the two profile creation messages.
CREATE = "profile.create"
FORCE_CREATE = "profile.force_create"

# Composite key of a request. Not enforced: either column may be null and duplicates may occur.
REQUEST_KEY = ("iden_no", "event_id")

# Fixed clock for simulations, i.e. jobs that are given neither a work directory nor a clock.
SIMULATION_CLOCK = datetime(2024, 2, 23, 5, 0, 0, 123456, tzinfo=UTC)


@dataclass(frozen=True)
class Policy:
    """The business rules of the retry queue.

    Attributes:
        trigger_name: The ``event_name`` a trigger must have to start a run.
        max_retries: Number of runs that send a request before it is dead-lettered.
        resolved_shift_hours: Hours added to the clock for a resolved request's ``updated_at``.
            Queue consumers expect seven hours; 0 stores the actual time.
        utc_offset_hours: UTC offset for message timestamps and for report days and months.
        run_day: Local day of the month on which a run is scheduled.
        run_hour: Local hour at which a run is scheduled.
        run_limit_seconds: Maximum time a run may spend sending messages.
    """

    trigger_name: str = "COMPAREGRADE"
    max_retries: int = 5
    resolved_shift_hours: int = 7
    utc_offset_hours: int = 7
    run_day: int = 23
    run_hour: int = 12
    run_limit_seconds: int = 540

    def __post_init__(self) -> None:
        if self.max_retries < 1:
            raise ValueError("max_retries must be at least 1")
        if not 1 <= self.run_day <= 28:
            raise ValueError("run_day must be a day that every month has")


DEFAULT_POLICY = Policy()
