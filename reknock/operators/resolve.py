"""Resolve requests against the profile index.

A request is resolved when its identifier is in the index and its event id is not null, regardless
of its status. Identifiers must match exactly, and the identifier type is ignored. The index is
only used for existence checks, so duplicates in it never fan out requests.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.functions.times import timestamp_literal, add_hours
from reknock.operators.in_place import flag_key_matches
from reknock.operators.rows import update_where
from reknock.operators.skew import anti_join, lookup_join
from reknock.policy import SUCCESS, Policy

HAS_PROFILE = "_has_profile"


def flag_profiles(
    requests_df: DataFrame,
    profile_index_df: DataFrame,
    known_match: Column | None = None,
) -> DataFrame:
    """Add the ``HAS_PROFILE`` flag used by ``is_resolved``, always true where ``known_match`` is."""
    return flag_key_matches(
        requests_df, profile_index_df, ["iden_no"], HAS_PROFILE, known_match
    )


def is_resolved() -> Column:
    """Check whether a run resolves a row returned by ``flag_profiles``. Never null."""
    return F.col(HAS_PROFILE) & F.col("event_id").isNotNull()


def select_unresolved(requests_df: DataFrame, profile_index_df: DataFrame) -> DataFrame:
    """Return the requests that a run does not resolve."""
    keyed_df = requests_df.withColumn(
        "_sought", F.when(F.col("event_id").isNotNull(), F.col("iden_no"))
    )
    index_keys_df = profile_index_df.select(F.col("iden_no").alias("_sought"))
    return anti_join(keyed_df, index_keys_df, ["_sought"]).drop("_sought")


def resolution_updates(resolved_at: Column, policy: Policy) -> dict[str, Column]:
    """Return the column updates for a request resolved at ``resolved_at``."""
    return {
        "profile_status": F.lit(SUCCESS),
        "updated_at": add_hours(resolved_at, policy.resolved_shift_hours),
    }


def mark_resolved(
    requests_df: DataFrame,
    profile_index_df: DataFrame,
    run_time: datetime,
    policy: Policy,
) -> DataFrame:
    """Return the full queue with resolved requests marked successful.

    ``updated_at`` is refreshed even for requests that were already successful.
    """
    flagged_df = flag_profiles(requests_df, profile_index_df)
    updated_df = update_where(
        flagged_df,
        is_resolved(),
        resolution_updates(timestamp_literal(run_time), policy),
    )
    return updated_df.drop(HAS_PROFILE)


def resolve_on_arrival(
    requests_df: DataFrame, links_df: DataFrame, policy: Policy
) -> DataFrame:
    """Return the full queue, resolving requests as of their identifier's latest ``received_at``."""
    latest_links_df = links_df.groupBy("iden_no").agg(
        F.max("received_at").alias("_linked_at")
    )
    linked_at = F.col("_linked_at")
    is_linked = linked_at.isNotNull() & F.col("event_id").isNotNull()
    joined_df = lookup_join(requests_df, latest_links_df, ["iden_no"])
    return update_where(
        joined_df, is_linked, resolution_updates(linked_at, policy)
    ).drop("_linked_at")


def get_earliest_links(profile_index_df: DataFrame) -> DataFrame:
    """Return each ``iden_no`` with ``HAS_PROFILE`` and its earliest link time, ``profile_at``.

    ``profile_at`` is null if none of the identifier's links has a timestamp.
    """
    return profile_index_df.groupBy("iden_no").agg(
        F.lit(True).alias(HAS_PROFILE), F.min("created_at").alias("profile_at")
    )


def get_profile_times(profile_index_df: DataFrame) -> DataFrame:
    """Return the earliest link time, ``profile_at``, of each ``iden_no`` that has one."""
    return (
        profile_index_df.filter(
            F.col("iden_no").isNotNull() & F.col("created_at").isNotNull()
        )
        .groupBy("iden_no")
        .agg(F.min("created_at").alias("profile_at"))
    )
