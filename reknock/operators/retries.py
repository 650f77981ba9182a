"""Select the requests that are due and apply one run's retry logic to the queue."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.functions.states import is_exhausted, is_retryable, is_successful, route
from reknock.functions.times import timestamp_literal
from reknock.operators.resolve import (
    HAS_PROFILE,
    flag_profiles,
    is_resolved,
    resolution_updates,
    select_unresolved,
)
from reknock.operators.rows import update_where
from reknock.policy import Policy

# Column in which ``advance_queue`` records each request's outcome: one of the values below,
# ``exhausted`` or ``untouched``.
OUTCOME = "_outcome"
RESOLVED_OUTCOMES = ("newly_resolved", "restamped")
SENT_OUTCOMES = ("create", "force_create")
RETRIED_OUTCOMES = (*SENT_OUTCOMES, "reject")


def select_due(
    requests_df: DataFrame, profile_index_df: DataFrame, policy: Policy
) -> DataFrame:
    """Return the unresolved requests that a run retries or dead-letters."""
    return select_unresolved(
        requests_df.filter(is_retryable(policy) | is_exhausted(policy)),
        profile_index_df,
    )


def select_retryable(
    requests_df: DataFrame, profile_index_df: DataFrame, policy: Policy
) -> DataFrame:
    """Return the unresolved requests that have retries left."""
    return select_unresolved(requests_df.filter(is_retryable(policy)), profile_index_df)


def select_sendable(
    requests_df: DataFrame, profile_index_df: DataFrame, policy: Policy
) -> DataFrame:
    """Return the retryable requests that produce a message (non-null ``force_create``)."""
    routable_df = requests_df.filter(F.col("force_create").isNotNull())
    return select_retryable(routable_df, profile_index_df, policy)


def select_exhausted(
    requests_df: DataFrame, profile_index_df: DataFrame, policy: Policy
) -> DataFrame:
    """Return the unresolved requests that have used all their retries."""
    return select_unresolved(requests_df.filter(is_exhausted(policy)), profile_index_df)


def bump_retries(
    requests_df: DataFrame, run_time: datetime, policy: Policy
) -> DataFrame:
    """Return the full queue with ``retry_count`` incremented on pending requests with retries left.

    The count tracks runs, not deliveries: a rejected or failed send also consumes a retry.
    """
    retry_updates = {
        "retry_count": F.col("retry_count") + 1,
        "updated_at": timestamp_literal(run_time),
    }
    return update_where(requests_df, is_retryable(policy), retry_updates)


def classify_run_outcome(resolved_condition: Column, policy: Policy) -> Column:
    """Return a request's outcome for one run, given whether that run resolves it."""
    return (
        F.when(
            resolved_condition,
            F.when(is_successful(), "restamped").otherwise("newly_resolved"),
        )
        .when(is_retryable(policy), route())
        .when(is_exhausted(policy), "exhausted")
        .otherwise("untouched")
    )


def advance_queue(
    flagged_df: DataFrame, run_time: datetime, policy: Policy
) -> DataFrame:
    """Apply one run to the output of ``flag_profiles``, replacing ``HAS_PROFILE`` with ``OUTCOME``.

    The outcome is computed before the retry count is incremented, so a request that starts at 0
    is sent by five runs and exhausted in the sixth. It then stays pending, so a late-arriving
    profile can still resolve it.
    """
    classified_df = flagged_df.withColumn(
        OUTCOME, classify_run_outcome(is_resolved(), policy)
    )
    updated_df = update_where(
        classified_df,
        is_resolved(),
        resolution_updates(timestamp_literal(run_time), policy),
    )
    return bump_retries(updated_df, run_time, policy).drop(HAS_PROFILE)


def restore_profile_flags(advanced_df: DataFrame) -> DataFrame:
    """Derive ``HAS_PROFILE`` from ``OUTCOME`` to run against the same index without rejoining."""
    return advanced_df.withColumn(
        HAS_PROFILE, F.col(OUTCOME).isin(*RESOLVED_OUTCOMES)
    ).drop(OUTCOME)


def refresh_profile_flags(advanced_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Recompute ``HAS_PROFILE`` on a run's output after links are added to the index.

    Requests that the run resolved stay flagged even if they are not in ``links_df``.
    """
    was_resolved = F.col(OUTCOME).isin(*RESOLVED_OUTCOMES).eqNullSafe(True)
    return flag_profiles(advanced_df, links_df, was_resolved).drop(OUTCOME)
