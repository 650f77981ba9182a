"""Build dead-letter records and compare them with the stored dead-letter table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.operators.in_place import left_anti_join
from reknock.operators.skew import with_exists_flag, present_in
from reknock.policy import FAILED, REQUEST_KEY, Policy
from reknock.schemas import DEAD_LETTERS_SCHEMA
from reknock.sources.scratch import materialize


def to_dead_letters(
    exhausted_df: DataFrame, recorded_at: Column, policy: Policy
) -> DataFrame:
    """Convert exhausted requests to the dead-letter schema, with both timestamps ``recorded_at``."""
    failure_columns = {
        "profile_status": F.lit(FAILED),
        "max_retry_count": F.lit(policy.max_retries).cast("long"),
        "created_at": recorded_at,
        "updated_at": recorded_at,
    }
    return exhausted_df.withColumns(failure_columns).select(*DEAD_LETTERS_SCHEMA.names)


def new_dead_letters(
    exhausted_df: DataFrame, stored_df: DataFrame, recorded_at: Column, policy: Policy
) -> DataFrame:
    """Return one dead letter to append for each exhausted request whose key is not yet stored.

    Requests are only checked against the stored table, so duplicates within the batch are all
    appended. A key that contains a null never matches, so every run appends it again.
    """
    return to_dead_letters(
        left_anti_join(exhausted_df, stored_df, REQUEST_KEY), recorded_at, policy
    )


def candidate_keys(exhausted_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the stored keys whose identifier and event id each occur in the exhausted requests.

    ``stored_rows`` is the number of dead letters for the key. ``exact_pair`` is false when the
    two key columns match different requests, which suggests that the dead letter was recorded
    for the wrong person.
    """
    batch_keys_df = materialize(exhausted_df.select(*REQUEST_KEY))
    stored_keys_df = stored_df.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("stored_rows")
    )
    for key_column in REQUEST_KEY:
        stored_keys_df = present_in(
            stored_keys_df, batch_keys_df, [key_column], origin=stored_df
        )
    return with_exists_flag(
        stored_keys_df, batch_keys_df, REQUEST_KEY, "exact_pair", origin=stored_df
    )
