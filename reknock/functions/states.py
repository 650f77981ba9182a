"""Request state predicates. Under SQL null semantics, a null status or retry count never matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reknock.functions.text import is_non_empty
from reknock.policy import PENDING, SUCCESS, Policy


def is_pending() -> Column:
    """Check whether the request is still waiting for its profile."""
    return F.col("profile_status") == PENDING


def is_successful() -> Column:
    """Check whether the request is marked successful. A null status returns false, not null."""
    return F.col("profile_status").eqNullSafe(SUCCESS)


def is_retryable(policy: Policy) -> Column:
    """Check whether the request is pending with retries left. Negative counts get extra retries."""
    return is_pending() & (F.col("retry_count") < policy.max_retries)


def is_exhausted(policy: Policy) -> Column:
    """Check whether the request is pending and exactly at the retry limit. Runs skip higher counts."""
    return is_pending() & (F.col("retry_count") == policy.max_retries)


def has_key() -> Column:
    """Check whether both key columns are non-null, so the row can be joined."""
    return F.col("iden_no").isNotNull() & F.col("event_id").isNotNull()


def key_rejection_reason() -> Column:
    """Return the reason an incoming request cannot be enqueued, or null if its key is complete."""
    return F.when(~is_non_empty(F.col("iden_no")), "no_identifier").when(
        ~is_non_empty(F.col("event_id")), "no_event_id"
    )


def route() -> Column:
    """Return the message type for a retry, or ``reject`` if ``force_create`` is null."""
    is_forced = F.col("force_create")
    return (
        F.when(is_forced, "force_create").when(~is_forced, "create").otherwise("reject")
    )
